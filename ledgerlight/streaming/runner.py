"""Run streaming queries that write to a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.sources.scratch import ScratchDirectory, scratch_scope
from ledgerlight.sources.warehouse import Warehouse


def run_stream(
    stream_df: DataFrame,
    store: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
    pinned: bool = True,
    feed: Callable[[], None] | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, resuming from the named checkpoint.

    The query stops once all available data is processed, unless ``trigger_interval`` is set, e.g. ``"5 minutes"``.
    After a failure Spark replays the last batch with the same ID, so ``process_batch`` must be idempotent.
    If ``pinned`` is true, each batch is materialized first; otherwise ``process_batch`` should read it only once.
    ``feed`` is called before the query starts, and then once per trigger interval.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            process_batch(
                ScratchDirectory(store.spark).pin(batch_df) if pinned else batch_df,
                batch_id,
            )

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{store.root}/_streams/{checkpoint_name}"
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    if feed:
        feed()
    query = writer.trigger(**trigger).foreachBatch(on_batch).start()
    try:
        poll_seconds = (
            _interval_to_seconds(store.spark, trigger_interval)
            if feed and trigger_interval
            else None
        )
        while poll_seconds and not query.awaitTermination(poll_seconds):
            feed()
        query.awaitTermination()
    finally:
        query.stop()


def _interval_to_seconds(spark: SparkSession, interval: str) -> int:
    epoch_plus_interval = F.timestamp_seconds(F.lit(0)) + F.lit(interval).cast(
        "interval"
    )
    return max(1, spark.range(1).select(F.unix_seconds(epoch_plus_interval)).first()[0])


def upsert_stream(
    updates_df: DataFrame,
    store: Warehouse,
    table: str,
    keys: list[str],
    trigger_interval: str | None,
) -> DataFrame:
    """Upsert a streaming aggregate with one row per ``keys`` into ``table``, and return the table."""
    run_stream(
        updates_df,
        store,
        table,
        lambda batch_df, _: store.upsert(table, batch_df, keys),
        trigger_interval,
        "update",
    )
    return store.read_or_empty(table, updates_df.schema)
