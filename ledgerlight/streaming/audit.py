"""Sessionize streaming audit rows into import runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.functions.paths import extract_snapshot
from ledgerlight.operators.frames import create_literal_df
from ledgerlight.sources.tables import TableReader
from ledgerlight.sources.warehouse import Warehouse
from ledgerlight.streaming.runner import run_stream

IMPORT_RUNS = "import_runs"
SESSION_GAP = "30 minutes"
SUM_COLUMNS = ("attempts", "zero_reads", "num_read", "error_count")


def aggregate_time_slots(imports_df: DataFrame) -> DataFrame:
    """Aggregate import totals per snapshot and time slot (tumbling window).

    A gap within a slot is always shorter than the session gap, so runs consist of whole slots. Unlike session
    windows, slots allow partial aggregation before the shuffle, and their number is bounded by elapsed time
    regardless of file count.
    """
    return imports_df.groupBy(
        extract_snapshot("filename").alias("snapshot"),
        F.window("import_dt", SESSION_GAP),
    ).agg(
        F.min("import_dt").alias("started_at"),
        F.max("import_dt").alias("last_file_at"),
        F.count("*").alias("attempts"),
        F.count_if(F.col("num_read") == 0).alias("zero_reads"),
        F.sum("num_read").alias("num_read"),
        F.sum("error_count").alias("error_count"),
    )


def sessionize_slots(slots_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("snapshot").orderBy("started_at")
    is_new_session = F.col("started_at") > F.lag("last_file_at").over(window) + F.expr(
        f"INTERVAL {SESSION_GAP}"
    )
    return (
        slots_df.withColumn("after_pause", is_new_session)
        .withColumn("run", F.count_if("after_pause").over(window))
        .groupBy("snapshot", "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_file_at").alias("last_file_at"),
            *(F.sum(name).alias(name) for name in SUM_COLUMNS),
        )
        .drop("run")
    )


def stream_import_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize incoming audit rows into import runs with size and error totals. A late row may merge two runs."""
    store = Warehouse(spark, warehouse)
    slots_df = aggregate_time_slots(
        TableReader(spark, data_dir).stream("file_imports", files_per_batch)
    )

    def process_batch(all_slots_df: DataFrame, batch_id: int) -> None:
        store.replace(IMPORT_RUNS, sessionize_slots(all_slots_df))

    run_stream(slots_df, store, IMPORT_RUNS, process_batch, every, "complete")
    return (
        store.read(IMPORT_RUNS)
        if IMPORT_RUNS in store
        else sessionize_slots(create_literal_df(spark, [], slots_df.schema))
    )
