"""Incrementally load the typed tables by applying only the changes in each daily full export.

Files are identified by fingerprint, and unchanged files are not parsed or stored again.
Records from changed files are stored as text and diffed against the records they replace, and only
the differences are cast and applied. A table modified since the last load, by another job or by an
interrupted run, is diffed row by row instead, so the result always matches a full import.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.functions.lines import join_fields, split_fields
from ledgerlight.functions.paths import (
    snapshot_relative_path,
    extract_snapshot,
    get_target_table,
)
from ledgerlight.functions.values import canonical_value_text
from ledgerlight.operators.frames import create_literal_df, repeat_rows, union_all
from ledgerlight.operators.joins import lookup_join, with_join_hint
from ledgerlight.plans.ingest.loader import SnapshotLoader
from ledgerlight.plans.ingest.records import (
    Delivery,
    row_text_sql,
    stored_row_text_sql,
    parse_typed_rows,
)
from ledgerlight.session import parallel_map
from ledgerlight.sources.catalog import Catalog
from ledgerlight.sources.landing import LandedFiles, LineTableSource
from ledgerlight.sources.scratch import ScratchDirectory, scratch_scope
from ledgerlight.sources.warehouse import relative_file_path

APPLIED_SNAPSHOTS_TABLE = "applied_snapshots"
APPLIED_SNAPSHOTS_SCHEMA = (
    "snapshot string, target string, inserted bigint, deleted bigint, rows_after bigint"
)
SNAPSHOT_RECORDS_TABLE = "snapshot_records"
# File manifest per snapshot. Records are deduplicated by file: ``stored_as`` is the first file with the same content.
SNAPSHOT_FILES_TABLE = "snapshot_files"
SNAPSHOT_FILES_SCHEMA = "filename string, fingerprint string, stored_as string"


def compute_fingerprints(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute a 128-bit fingerprint per file from its snapshot-relative path, its lines and the catalog.

    Unlike SHA-1, it is aggregated from per-line hashes, so one large file is no slower than many small ones. Line
    numbers only need to increase. If their gaps shift (e.g. with a new byte range size), the file is just diffed again.
    """
    hash_inputs = [
        F.lit(crc32(repr(catalog).encode())),
        snapshot_relative_path("filename"),
        "line_no",
        "line_bytes",
    ]
    hashes = (
        F.hex(F.bit_xor(F.xxhash64(*cols)))
        for cols in (hash_inputs, reversed(hash_inputs))
    )
    return lines.groupBy("filename").agg(F.concat_ws("-", *hashes).alias("fingerprint"))


def diff_rows(old_df: DataFrame, new_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the inserts and deletes that turn ``old_df`` into ``new_df``, both with ``target`` and ``row_text``.

    An inserted row appears once per occurrence with ``change`` 1. A deleted row appears once, with ``change`` set
    to minus the number of occurrences to delete. Only 128-bit hashes are shuffled to find the differing rows.
    Those rows are then canonicalized, so formatting-only differences cancel out.
    """

    def sum_net_changes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return (
            df.groupBy(*keys).agg(F.sum("change").alias("change")).where("change != 0")
        )

    hash_cols = {
        "high": F.xxhash64("target", "row_text"),
        "low": F.xxhash64("row_text", "target"),
    }
    signed_dfs = (
        df.selectExpr("target", "row_text", f"{sign}L AS change")
        for df, sign in ((old_df, -1), (new_df, 1))
    )
    hashed_df = union_all(signed_dfs).withColumns(hash_cols)
    changed_df = lookup_join(
        hashed_df,
        with_join_hint(sum_net_changes(hashed_df, list(hash_cols)).drop("change")),
        list(hash_cols),
        "semi",
    )

    canonical_sql = f"zip_with({split_fields('row_text')}, kinds, (field, kind) -> {canonical_value_text('field', 'kind')})"
    with_kinds = lookup_join(
        changed_df, catalog.table_frame(new_df.sparkSession), ["target"], "left"
    )
    changes = sum_net_changes(
        with_kinds.withColumn("row_text", F.expr(join_fields(canonical_sql))),
        ["target", "row_text"],
    )
    return repeat_rows(changes, F.expr("greatest(change, 1)")).withColumn(
        "change", F.expr("least(change, 1)")
    )


class IncrementalLoader:
    def __init__(self, loader: SnapshotLoader):
        self.loader = loader
        self.store = loader.store
        self.spark = loader.store.spark
        self.columns = loader.catalog.tables

    def catch_up(self) -> None:
        """Apply, in order, the landed snapshots that are newer than the last one applied."""
        last_applied = max(
            self.store.version(APPLIED_SNAPSHOTS_TABLE).parts, default=""
        )
        with ScratchDirectory(self.spark) as scratch:
            listing = self._listing(scratch)
            pending = listing.snapshots_after(last_applied)
            if pending:
                with scratch_scope(self.spark):
                    self._keep_records(last_applied, pending)
            for previous, snapshot in zip([last_applied, *pending], pending):
                with scratch_scope(self.spark):
                    self._apply(previous, snapshot, ScratchDirectory(self.spark))
                    self._log(previous, snapshot, listing)

    def _listing(self, scratch: ScratchDirectory) -> LandedFiles:
        """Return a source for listing files only. Directories cache their listing; tables are materialized to avoid rescans."""
        landing = self.loader.landing
        if not isinstance(landing, LineTableSource):
            return landing
        return LineTableSource(scratch.pin(landing.first_lines().drop("line_bytes")))

    def _files(self, *snapshots: str) -> DataFrame:
        return self.store.read_or_empty(
            SNAPSHOT_FILES_TABLE, SNAPSHOT_FILES_SCHEMA, snapshots
        )

    def _keep_records(self, last_applied: str, snapshots: Sequence[str]) -> None:
        """Write the snapshots' file manifests and store the loadable records of files with new content."""
        data_files = self.loader.landing.data_files(*snapshots)
        known_files = self._files(last_applied).select("fingerprint", "stored_as")
        first_filename = F.min("filename").over(Window.partitionBy("fingerprint"))
        files = compute_fingerprints(
            data_files.ordered_lines(), self.loader.catalog
        ).join(known_files, "fingerprint", "left")
        files = files.select(
            "filename",
            "fingerprint",
            F.coalesce("stored_as", first_filename).alias("stored_as"),
        )
        self.store.publish_parts(
            self.store.write_parts(
                SNAPSHOT_FILES_TABLE, files, extract_snapshot("filename")
            ),
            dropping=snapshots,
        )

        changed_files = data_files.among(
            self._files(*snapshots).where("filename = stored_as")
        )
        records = Delivery.landed(changed_files, self.loader.catalog).loadable()
        records = records.selectExpr(
            "filename AS stored_as", "target", f"{row_text_sql()} AS row_text"
        )
        staged_write = self.store.write_parts(
            SNAPSHOT_RECORDS_TABLE,
            records,
            extract_snapshot("stored_as"),
            sort_by=["target"],
        )
        self.store.publish_parts(staged_write, dropping=snapshots)

    def _records(self, files: DataFrame, all_of: str | None = None) -> DataFrame:
        """Return ``target`` and ``row_text`` for the given files, reading only the relevant partitions and targets.

        ``all_of`` names a snapshot for which ``files`` lists every file of those targets. If all their records are
        stored in that snapshot's partition, the semi join is skipped.
        """
        locations = (
            files.select(extract_snapshot("stored_as"), get_target_table("stored_as"))
            .distinct()
            .collect()
        )
        partitions = {partition for partition, _ in locations}
        records = self.store.read(SNAPSHOT_RECORDS_TABLE, partitions).where(
            F.col("target").isin([target for _, target in locations])
        )
        if partitions != {all_of}:
            records = lookup_join(
                records, files.select("stored_as"), ["stored_as"], "semi"
            )
        return records.drop("stored_as")

    def _with_text(self, table: str, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "row_text", F.expr(stored_row_text_sql(self.columns[table]))
        )

    def _first_rows(self, snapshot: str, loaded_tables: list[str]) -> DataFrame:
        """Return the initial load for tables not in ``loaded_tables``: one insert per record."""
        files = self._files(snapshot).where(
            ~get_target_table("filename").isin(loaded_tables)
        )
        return self._records(files, all_of=snapshot).withColumn(
            "change", F.lit(1).cast("bigint")
        )

    def _edits(
        self,
        previous: str,
        snapshot: str,
        loaded_tables: list[str],
        scratch: ScratchDirectory,
    ) -> DataFrame:
        """Return ``diff_rows`` for ``loaded_tables``, partitioned by table. Files in both snapshots cancel out without a read."""
        logged_versions = self.store.note(APPLIED_SNAPSHOTS_TABLE, "versions", {})
        unmodified_tables = [
            table
            for table in loaded_tables
            if logged_versions.get(table) == self.store.version(table).number
        ]
        is_loaded, is_unmodified = (
            get_target_table("filename").isin(tables)
            for tables in (loaded_tables, unmodified_tables)
        )
        old_files = self._files(previous).where(is_unmodified)
        new_files = self._files(snapshot)
        modified_table_dfs = (
            self._with_text(table, self.store.read(table)).selectExpr(
                f"'{table}' AS target", "row_text"
            )
            for table in loaded_tables
            if table not in unmodified_tables
        )
        old_df = union_all(
            [
                self._records(old_files.join(new_files, "stored_as", "anti")),
                *modified_table_dfs,
            ]
        )
        new_df = self._records(
            new_files.where(is_loaded).join(old_files, "stored_as", "anti")
        )
        return scratch.pin(
            diff_rows(old_df, new_df, self.loader.catalog), partition_by=["target"]
        )

    def _apply(self, previous: str, snapshot: str, scratch: ScratchDirectory) -> None:
        """Apply a snapshot's changes, appending new rows and rewriting only the files affected by deletes."""
        loaded_tables = [
            table for table in self.columns if self.store.version(table).parts
        ]
        initial_inserts = self._first_rows(snapshot, loaded_tables)
        changes = (
            self._edits(previous, snapshot, loaded_tables, scratch)
            if loaded_tables
            else initial_inserts.limit(0)
        )
        all_changes = initial_inserts.unionByName(changes)
        change_counts = (
            all_changes.groupBy("target")
            .agg(F.expr("count_if(change > 0)"), F.expr("-sum(least(change, 0))"))
            .collect()
        )

        # Save the counts first, so a resumed snapshot's log includes changes applied before the interruption.
        if self.store.note(APPLIED_SNAPSHOTS_TABLE, "begun") != snapshot:
            self.store.annotate(
                APPLIED_SNAPSHOTS_TABLE,
                APPLIED_SNAPSHOTS_SCHEMA,
                begun=snapshot,
                totals=change_counts,
            )

        def apply_table_changes(table_counts: tuple[str, int, int]) -> None:
            table, _, delete_count = table_counts
            table_changes = (
                (changes if table in loaded_tables else initial_inserts)
                .where(F.col("target") == table)
                .drop("target")
            )
            if delete_count:
                self._rewrite(table, table_changes, snapshot, scratch)
            else:
                partition = f"added-{self.store.version(table).number + 1}"
                self.store.put(
                    table,
                    partition,
                    parse_typed_rows(table_changes, self.columns[table]),
                    snapshot=snapshot,
                )

        parallel_map(self.spark, apply_table_changes, change_counts)

    def _rewrite(
        self, table: str, changes: DataFrame, snapshot: str, scratch: ScratchDirectory
    ) -> None:
        """Apply ``changes`` that include deletes: drop all matching rows, then reinsert the duplicates that should remain."""
        row_hash = F.unhex(F.md5("row_text"))
        deletes = changes.where("change < 0").withColumn("_digest", row_hash)
        delete_keys = with_join_hint(deletes.select("_digest"))

        def join_delete_keys(df: DataFrame, how: str) -> DataFrame:
            hashed_df = (
                self._with_text(table, df)
                .withColumn("_digest", row_hash)
                .drop("row_text")
            )
            return lookup_join(hashed_df, delete_keys, ["_digest"], how)

        matched_df = join_delete_keys(
            self.store.read(table).withColumn("_file", relative_file_path()), "semi"
        )
        match_counts, affected_files = scratch.pin_measured(
            matched_df.groupBy("_digest", "_file").count(), F.collect_set("_file")
        )
        deletes_with_counts = deletes.join(
            match_counts.groupBy("_digest").agg(F.sum("count").alias("count")),
            "_digest",
        )
        inserts = union_all(
            [
                changes.where("change > 0"),
                repeat_rows(deletes_with_counts, F.expr("count + change")),
            ]
        )

        def apply_changes(df: DataFrame) -> DataFrame:
            return (
                join_delete_keys(df, "anti")
                .drop("_digest")
                .unionByName(parse_typed_rows(inserts, self.columns[table]))
            )

        self.store.rewrite_files(
            table, set(affected_files), apply_changes, snapshot=snapshot
        )

    def _log(self, previous: str, snapshot: str, listing: LandedFiles) -> None:
        """Record the snapshot as applied, with one row per target that has a file in this or the previous snapshot."""
        change_counts = create_literal_df(
            self.spark,
            self.store.note(APPLIED_SNAPSHOTS_TABLE, "totals"),
            "target string, inserted long, deleted long",
        )
        log_df = (
            listing.targets(previous, snapshot)
            .join(change_counts, "target", "left")
            .join(self.loader.row_counts(), "target", "left")
            .select(
                F.lit(snapshot).alias("snapshot"),
                *change_counts.columns,
                F.col("row_count").alias("rows_after"),
            )
        )
        versions = {table: self.store.version(table).number for table in self.columns}
        self.store.put(
            APPLIED_SNAPSHOTS_TABLE, snapshot, log_df.fillna(0), versions=versions
        )
        self.store.drop_parts(SNAPSHOT_FILES_TABLE, [previous])
        referenced_partitions = {
            row[0]
            for row in self.store.read(SNAPSHOT_FILES_TABLE)
            .select(extract_snapshot("stored_as"))
            .distinct()
            .collect()
        }
        self.store.drop_parts(
            SNAPSHOT_RECORDS_TABLE,
            set(self.store.version(SNAPSHOT_RECORDS_TABLE).parts)
            - referenced_partitions,
        )


def incremental_import(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Apply each new snapshot's changes to the typed tables and return the change log."""
    loader = SnapshotLoader.open(spark, data_dir, warehouse)
    IncrementalLoader(loader).catch_up()
    return loader.store.read_or_empty(APPLIED_SNAPSHOTS_TABLE, APPLIED_SNAPSHOTS_SCHEMA)
