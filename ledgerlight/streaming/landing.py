"""Streaming jobs that process files as they arrive in the landing zone."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.paths import is_data_file, extract_snapshot
from ledgerlight.operators.joins import with_join_hint
from ledgerlight.operators.ranking import first_per_key
from ledgerlight.plans.ingest.audit import COUNT_COLUMNS, AuditLog
from ledgerlight.plans.ingest.loader import import_files
from ledgerlight.plans.ingest.records import Delivery, parse_typed_rows
from ledgerlight.plans.monitoring.snapshots import CONTENT_KEY, extract_line_contents
from ledgerlight.sources.catalog import Catalog, read_catalog
from ledgerlight.sources.landing import LandedFiles, open_landing_source
from ledgerlight.sources.scratch import ScratchDirectory
from ledgerlight.sources.warehouse import Warehouse
from ledgerlight.streaming.runner import run_stream

SEEN_LINES = "seen_lines"
SEEN_SCHEMA = "target string, line_sha1 string, byte_count int, content binary"


def append_files(
    store: Warehouse, catalog: Catalog, landed_files: LandedFiles, run_id: int
) -> None:
    """Append the data files in ``landed_files`` to their tables, skipping files imported by another run.

    Output is keyed by ``run_id``, so retries are idempotent: they replace the run's rows instead of duplicating them.
    """
    batch = Delivery.landed(landed_files.where(is_data_file("filename")), catalog)
    if run_id > 1:
        imported_df = AuditLog(store).completed().where(F.col("run") != run_id)
        batch = replace(
            batch,
            files=with_join_hint(batch.files.join(imported_df, "filename", "anti")),
        )

    def append_table(table: str, staged_df: DataFrame) -> None:
        tagged_df = staged_df.withColumn("snapshot", extract_snapshot("filename"))
        store.put(
            table,
            f"run-{run_id}",
            parse_typed_rows(tagged_df, catalog.tables[table], ["snapshot"]),
            run=run_id,
        )

    import_files(store, batch, run_id, append_table)


def append_new_lines(store: Warehouse, lines_df: DataFrame, part: str) -> None:
    """Deduplicate ``lines_df`` by content and write the lines not found in any other part as ``part``.

    The table itself serves as the deduplication state. That state never expires and grows with the data,
    which suits Parquet better than a state store, and duplicates are dropped before the shuffle.
    """
    previous_parts = [name for name in store.version(SEEN_LINES).parts if name != part]
    new_df = first_per_key(extract_line_contents(lines_df), CONTENT_KEY, ["snapshot"])
    if previous_parts:
        # Filter the history to this batch's keys first. If there are few enough, the history is not shuffled.
        new_df = ScratchDirectory(store.spark).pin(new_df)
        history_df = store.read(SEEN_LINES, previous_parts).select(*CONTENT_KEY)
        seen_df = history_df.join(
            with_join_hint(new_df.select(*CONTENT_KEY)), CONTENT_KEY, "semi"
        )
        new_df = new_df.join(with_join_hint(seen_df), CONTENT_KEY, "anti")
    store.put(
        SEEN_LINES,
        part,
        new_df.select(
            *CONTENT_KEY, F.octet_length("content").alias("byte_count"), "content"
        ),
    )


def stream_import_files(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    open_snapshots: int | None = None,
) -> DataFrame:
    """Import each data file exactly once as it lands, recording rejected rows and audit entries.

    Tables accumulate rows from all snapshots, each tagged with its snapshot, so the stream needs its own warehouse.
    """
    catalog = read_catalog(spark, data_dir)
    store = Warehouse(spark, warehouse)
    arrivals = open_landing_source(spark, data_dir).arrivals(
        store, "import_files", files_per_batch, open_snapshots
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_files(store, catalog, arrivals.unpack(batch_df), batch_id + 1)

    run_stream(
        arrivals.stream, store, "import_files", process_batch, every, feed=arrivals.look
    )
    attempts_df = (
        AuditLog(store).attempts().withColumn("snapshot", extract_snapshot("filename"))
    )
    return attempts_df.select(
        "snapshot", "filename", "target", "status", *COUNT_COLUMNS
    )


def stream_new_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    open_snapshots: int | None = None,
) -> DataFrame:
    """Deduplicate lines across incoming full snapshots, emitting only those not seen before."""
    store = Warehouse(spark, warehouse)
    arrivals = open_landing_source(spark, data_dir).arrivals(
        store, SEEN_LINES, files_per_batch, open_snapshots
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        data_files = arrivals.unpack(batch_df).where(is_data_file("filename"))
        append_new_lines(store, data_files.ordered_lines(), f"batch-{batch_id}")

    run_stream(
        arrivals.stream,
        store,
        SEEN_LINES,
        process_batch,
        every,
        pinned=False,
        feed=arrivals.look,
    )
    return store.read_or_empty(SEEN_LINES, SEEN_SCHEMA).drop("content")
