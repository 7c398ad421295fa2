"""Import landed files into typed warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlight.functions.paths import (
    in_snapshot,
    matches_file_name,
    is_target_selected,
    get_target_table,
)
from ledgerlight.operators.frames import to_struct_type
from ledgerlight.operators.joins import lookup_join, with_join_hint
from ledgerlight.operators.ranking import first_per_key
from ledgerlight.plans.ingest.audit import COUNT_COLUMNS, AuditLog
from ledgerlight.plans.ingest.lookups import prepare_lookups
from ledgerlight.plans.ingest.quarantine import (
    LINEAGE_COLUMNS,
    LINEAGE_SCHEMA,
    REJECTION_SQL,
    read_rejects,
    extract_rejects,
    replace_rejects,
)
from ledgerlight.plans.ingest.records import (
    Delivery,
    read_ingest_batch,
    row_text_sql,
    parse_typed_rows,
)
from ledgerlight.plans.ingest.retention import expire_old_versions
from ledgerlight.session import parallel_map, run_concurrently
from ledgerlight.sources.catalog import Catalog, read_catalog
from ledgerlight.sources.landing import (
    LATEST,
    PREVIOUS,
    LandedFiles,
    open_landing_source,
)
from ledgerlight.sources.scratch import ScratchDirectory, scratch_scope
from ledgerlight.sources.tables import TableReader
from ledgerlight.sources.warehouse import StagedWrite, Warehouse

# Default targets for a partial reload: the receipts and filer tables.
RELOAD_TARGETS = ("RCPT", "FILER")


def stage_records(records: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Materialize validated records, partitioned by destination table (``loaded_into``, null for rejects)."""
    staged_df = records.selectExpr(
        *LINEAGE_COLUMNS,
        f"if(reason IS NULL, {row_text_sql()}, null) AS row_text",
        REJECTION_SQL,
        "if(reason IS NULL, target, null) AS loaded_into",
    )
    return scratch.pin(staged_df, partition_by=["loaded_into"])


def load_typed_tables(
    spark: SparkSession,
    data_dir: str,
    snapshot: str,
    targets: Sequence[str] = (),
    extra: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Return a snapshot's typed tables as an import would load them, backed by scratch storage.

    Includes each of ``targets`` that is in the catalog or, by default, every target with a valid record.
    Any ``extra`` lineage columns precede the table's own columns.
    """
    catalog = read_catalog(spark, data_dir)
    batch = read_ingest_batch(spark, data_dir, catalog, snapshot, targets)
    staged_df = stage_records(batch.checked(), ScratchDirectory(spark))
    table_names = targets or sorted(
        row[0] for row in staged_df.select("loaded_into").dropna().distinct().collect()
    )
    staged_df = batch.numbering.close_gaps(staged_df, staged_df) if extra else staged_df
    return {
        name: parse_typed_rows(
            staged_df.where(F.col("loaded_into") == name), catalog.tables[name], extra
        )
        for name in table_names
        if name in catalog.tables
    }


def import_files(
    store: Warehouse,
    batch: Delivery,
    run_id: int,
    publish: Callable[[str, DataFrame], None],
    aborted_targets: Sequence[str] = (),
    approve: Callable[[DataFrame], Collection[str]] | None = None,
    with_place: bool = False,
) -> None:
    """Audit the batch's files, quarantine their rejects, and ``publish`` each table's staged records.

    ``publish`` must record ``run_id`` in the table's metadata. A failed table write does not block the other
    tables; errors are raised together at the end. Files of ``aborted_targets`` remain incomplete.
    ``approve``, if given, selects the targets to publish from the files' audit rows; the rest are only audited.
    ``publish`` can rely on the records' line numbers only if ``with_place`` is set.
    """
    spark = store.spark
    audit = AuditLog(store)
    files = batch.files
    failures: list[Exception] = []

    def start_audit_run() -> list[str] | None:
        targets = [
            row[0]
            for row in files.selectExpr("if(catalogued, target, null)")
            .distinct()
            .collect()
        ]
        if not targets:
            return None
        audit.open(run_id, files)
        return sorted(filter(None, targets))

    def write_audit_and_rejects() -> None:
        rejected_df = staged_df.where("loaded_into IS NULL")
        # Commit audit outcomes only after the rejects are persisted, or a resumed run would skip those rejects.
        outcomes, _ = run_concurrently(
            spark,
            lambda: audit.draft_outcomes(run_id, files, staged_df),
            lambda: replace_rejects(
                store,
                files,
                extract_rejects(batch.numbering.close_gaps(rejected_df, staged_df)),
            ),
        )
        if approve:
            tables[:] = sorted(set(tables) & set(approve(store.read_draft(outcomes))))
        audit.expect(outcomes, [*tables, *aborted_targets])

    def publish_table(table: str) -> None:
        try:
            publish(table, output_df.where(f"loaded_into = '{table}'"))
        except (PySparkException, Py4JJavaError, OSError) as error:
            error.add_note(f"While writing table '{table}'")
            failures.append(error)

    with ScratchDirectory(spark) as scratch:
        staged_df, tables = run_concurrently(
            spark, lambda: stage_records(batch.checked(), scratch), start_audit_run
        )
        if tables is None:
            return
        try:
            output_df = (
                batch.numbering.close_gaps(staged_df, staged_df)
                if with_place
                else staged_df
            )
            if approve:
                write_audit_and_rejects()
                parallel_map(spark, publish_table, tables)
            else:
                run_concurrently(
                    spark,
                    write_audit_and_rejects,
                    lambda: parallel_map(spark, publish_table, tables),
                )
        finally:
            audit.close()
    if failures:
        raise ExceptionGroup("Some tables could not be written", failures)


class SnapshotLoader:
    """Overwrites warehouse tables with the contents of a snapshot."""

    def __init__(self, landing: LandedFiles, catalog: Catalog, store: Warehouse):
        self.landing = landing
        self.catalog = catalog
        self.store = store
        self.audit = AuditLog(store)

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, warehouse: str | None = None
    ) -> SnapshotLoader:
        return cls(
            open_landing_source(spark, data_dir),
            read_catalog(spark, data_dir),
            Warehouse(spark, warehouse),
        )

    def load(
        self,
        snapshot: str,
        include: Sequence[str] = (),
        skip: Sequence[str] = (),
        *,
        only_file: str | None = None,
        resume: bool = False,
        with_place: bool = False,
        stop_at: str | None = None,
        approve: Callable[[DataFrame], Collection[str]] | None = None,
    ) -> DataFrame:
        """Overwrite the table of every selected target, and return the headers of the selected files.

        ``resume`` skips targets already loaded from this snapshot. ``with_place`` stores each row's lineage
        (file and line number), which ``table`` can read back. ``stop_at`` simulates an interruption: the run
        ends at the first target that sorts at or after that name, after writing its files but before
        publishing them. For ``approve``, see ``import_files``.
        """
        snapshot = self.landing.resolve(snapshot)
        source_files = self.landing.data_files(snapshot)
        if include or skip:
            source_files = source_files.where(
                is_target_selected(get_target_table("filename"), include, skip)
            )
        if only_file:
            source_files = source_files.where(matches_file_name("filename", only_file))
        batch = Delivery.landed(source_files, self.catalog)
        self.audit.close()
        run_id = self.audit.last_run + 1
        pending_files = (
            self._unfinished(batch.files, snapshot)
            if resume and run_id > 1
            else batch.files
        )
        stop_target = (
            stop_at
            and pending_files.where(F.col("target") >= stop_at)
            .agg(F.min("target"))
            .first()[0]
        )
        if stop_target:
            pending_files = pending_files.where(F.col("target") <= stop_target)

        def overwrite_table(table: str, staged_df: DataFrame) -> None:
            staged_write = self.store.write(
                table,
                parse_typed_rows(
                    staged_df,
                    self.catalog.tables[table],
                    LINEAGE_COLUMNS if with_place else (),
                ),
            )
            if table != stop_target:
                self.store.publish(
                    replace(staged_write, schema=self.catalog.schema(table)),
                    snapshot=snapshot,
                    run=run_id,
                )

        aborted_targets = [stop_target] if stop_target else []
        import_files(
            self.store,
            replace(batch, files=pending_files),
            run_id,
            overwrite_table,
            aborted_targets,
            approve,
            with_place,
        )
        return batch.files

    def has_catalogued_columns(self, table: str) -> bool:
        """Return whether a stored table's columns exactly match the catalog, so that rows can be appended."""
        return self.store.version(table).schema.names == [
            column.name for column in self.catalog.tables[table]
        ]

    def table(self, name: str, snapshot: str, with_place: bool = False) -> DataFrame:
        """Read a catalog table loaded from ``snapshot``; empty if it holds another snapshot or was never loaded.

        A load using ``with_place`` writes lineage columns to the data files, but not to the table schema.
        """
        version = self.store.version(name)
        columns = [
            *(to_struct_type(LINEAGE_SCHEMA) if with_place else []),
            *self.catalog.schema(name),
        ]
        parts = version.parts if version.notes.get("snapshot") == snapshot else {}
        return self.store.read_draft(StagedWrite(name, StructType(columns), parts))

    def row_counts(self) -> DataFrame:
        """Return ``target`` and ``row_count`` for each non-empty stored table."""
        return self.store.row_counts(self.catalog.tables).withColumnRenamed(
            "table_name", "target"
        )

    def _unfinished(self, files: DataFrame, snapshot: str) -> DataFrame:
        """Return all files of targets that have an unaudited file, or a table with a stale snapshot or schema."""
        stale_tables = [
            table
            for table in self.catalog.tables
            if self.store.note(table, "snapshot") != snapshot
            or not self.has_catalogued_columns(table)
        ]
        completed_files = self.audit.completed().where(
            ~F.col("target").isin(stale_tables)
        )
        pending_targets = (
            files.join(completed_files, "filename", "anti").select("target").distinct()
        )
        return with_join_hint(lookup_join(files, pending_targets, ["target"], "semi"))


def import_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    snapshot: str = LATEST,
    include: Sequence[str] = (),
    skip: Sequence[str] = (),
    resume: bool = False,
    with_lookups: bool = False,
    keep: int | None = None,
) -> DataFrame:
    """Load a snapshot into typed tables, repairing malformed records, rejecting invalid ones and auditing each file.

    Returns the latest audit row for each file in the snapshot. ``num_read`` counts lines, including the
    header; ``error_count``, ``rows_loaded`` and ``knit_count`` count records. If ``keep`` is set, only that
    many versions of each table are retained after the load.
    """
    loader = SnapshotLoader.open(spark, data_dir, warehouse)
    snapshot = loader.landing.resolve(snapshot)
    with scratch_scope(spark):
        loader.load(snapshot, include, skip, resume=resume)
    if with_lookups:
        prepare_lookups(
            TableReader(spark, loader.store.root), loader.store, include, skip
        )
    if keep is not None:
        expire_old_versions(loader.store, keep)
    attempts = loader.audit.attempts().where(in_snapshot("filename", snapshot))
    return first_per_key(attempts, ["filename"], [F.desc("pk")]).select(
        "filename", "target", "status", *COUNT_COLUMNS
    )


def import_selected_files(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    base_snapshot: str = PREVIOUS,
    snapshot: str = LATEST,
    include: Sequence[str] = RELOAD_TARGETS,
    skip: Sequence[str] = ("FILERNAME",),
) -> DataFrame:
    """Reload only the selected tables from a snapshot, and return every table's refresh status and counts.

    A warehouse with no previous import is first bootstrapped from ``base_snapshot``.
    """
    loader = SnapshotLoader.open(spark, data_dir, warehouse)
    base_snapshot, snapshot = map(loader.landing.resolve, (base_snapshot, snapshot))
    if not loader.audit.last_run:
        loader.load(base_snapshot)
    previous_run_id = loader.audit.last_run
    loader.load(snapshot, include, skip)
    audit_summary = (
        loader.audit.attempts()
        .groupBy("target")
        .agg(F.max("run").alias("run"), F.count("*").alias("audit_rows"))
    )
    return (
        loader.landing.targets(base_snapshot, snapshot)
        .join(audit_summary, "target", "left")
        .join(loader.row_counts(), "target", "left")
        .fillna(0)
        .selectExpr(
            "target", f"run > {previous_run_id} AS refreshed", "row_count", "audit_rows"
        )
    )


def import_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    snapshot: str = PREVIOUS,
    stop_at: str = "rcpt",
) -> DataFrame:
    """Simulate failure recovery: interrupt an import, resume it, and summarize the warehouse contents.

    The first run stops after writing, but not publishing, the first table that sorts at or after ``stop_at``.
    The second relies only on warehouse state, like ``import_snapshot`` with ``resume`` after a real interruption.
    """
    initial_loader = SnapshotLoader.open(spark, data_dir, warehouse)
    snapshot = initial_loader.landing.resolve(snapshot)
    initial_loader.load(snapshot, resume=True, stop_at=stop_at)
    resumed_loader = SnapshotLoader(
        initial_loader.landing,
        initial_loader.catalog,
        Warehouse(spark, initial_loader.store.root),
    )
    resumed_loader.load(snapshot, resume=True)

    attempts = resumed_loader.audit.completed().where(in_snapshot("filename", snapshot))
    audit_summary = (
        first_per_key(attempts, ["filename"], [F.desc("pk")])
        .groupBy("target")
        .agg(
            F.max("run").alias("finished_in_run"),
            F.count("*").alias("files"),
            F.sum("num_read").alias("num_read"),
            F.sum("error_count").alias("error_count"),
        )
    )
    reject_counts = (
        read_rejects(resumed_loader.store, snapshot).groupBy("target").count()
    )
    return (
        audit_summary.join(resumed_loader.row_counts(), "target", "left")
        .join(reject_counts, "target", "left")
        .selectExpr(
            *audit_summary.columns,
            "coalesce(row_count, 0) AS stored_rows",
            "coalesce(count, 0) AS stored_rejects",
        )
    )


def _import_with_lineage(
    loader: SnapshotLoader, snapshot: str, table: str
) -> DataFrame:
    snapshot = loader.landing.resolve(snapshot)
    with scratch_scope(loader.store.spark):
        loader.load(snapshot, only_file=f"{table.upper()}_CD.TSV", with_place=True)
    return loader.table(table, snapshot, with_place=True)


def import_filer_names(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    snapshot: str = LATEST,
) -> DataFrame:
    """Load the filer name files with file and line lineage, merging records that are split across two lines."""
    return _import_with_lineage(
        SnapshotLoader.open(spark, data_dir, warehouse), snapshot, "filername"
    )


def import_receipts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    snapshot: str = LATEST,
) -> DataFrame:
    """Load the receipt files from all volumes into one typed table, with file and line lineage."""
    return _import_with_lineage(
        SnapshotLoader.open(spark, data_dir, warehouse), snapshot, "rcpt"
    ).drop("knit")
