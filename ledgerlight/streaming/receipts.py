"""Streaming jobs that maintain current receipt totals per filing and join receipts to their memos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.labels import TOTAL_TYPE
from ledgerlight.operators.frames import union_all
from ledgerlight.operators.joins import with_join_hint
from ledgerlight.plans.money.amendments import VERSION_KEY, sum_current_versions
from ledgerlight.session import run_concurrently
from ledgerlight.sources.tables import TableReader
from ledgerlight.sources.warehouse import Warehouse
from ledgerlight.streaming.runner import run_stream

VERSION_TOTALS = "receipt_version_totals"
FILING_TOTALS = "receipt_totals"
FILING_TOTALS_SCHEMA = (
    f"filing_id bigint, max_amend_id int, receipts bigint, total {TOTAL_TYPE}"
)
MEMO_PAIRS = "receipt_memo_pairs"
CITING = "citing_receipts"
CITED = "citable_memos"
MEMO_KEY = [*VERSION_KEY, "ref_no"]


def aggregate_version_totals(receipts_df: DataFrame) -> DataFrame:
    by_version = receipts_df.where("filing_id IS NOT NULL").groupBy(*VERSION_KEY)
    return by_version.agg(
        F.count("*").alias("receipts"), F.sum("amount").alias("total")
    )


def compute_current_totals(version_totals_df: DataFrame) -> DataFrame:
    return version_totals_df.groupBy("filing_id").agg(
        F.max("amend_id").alias("max_amend_id"),
        sum_current_versions("receipts").alias("receipts"),
        sum_current_versions("total").cast(TOTAL_TYPE).alias("total"),
    )


def append_memo_pairs(
    store: Warehouse, receipts_df: DataFrame, memos_df: DataFrame, part: str
) -> None:
    """Write a batch's receipts, memos and newly matched pairs as ``part``.

    Either side of the join can arrive arbitrarily late, so each is stored once in a table and never expired. New
    rows are joined to those tables, which are scanned without a shuffle if the batch is small enough to broadcast.
    """
    previous_parts = [name for name in store.version(CITING).parts if name != part]
    run_concurrently(
        store.spark,
        lambda: store.put(CITING, part, receipts_df),
        lambda: store.put(CITED, part, memos_df),
    )
    pairs_df = store.read(CITING, [part]).join(store.read(CITED, [part]), MEMO_KEY)
    if previous_parts:
        for old, new in ((CITING, CITED), (CITED, CITING)):
            pairs_df = pairs_df.unionByName(
                store.read(old, previous_parts).join(
                    with_join_hint(store.read(new, [part])), MEMO_KEY
                )
            )
    store.put(MEMO_PAIRS, part, pairs_df)


def stream_filing_amounts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each filing's current receipt total as line items arrive and amendments supersede earlier versions.

    Each version is aggregated separately, so the result does not depend on arrival order. After each
    batch, current totals are recomputed for the filings with an updated version.
    """
    store = Warehouse(spark, warehouse)
    version_totals_df = aggregate_version_totals(
        TableReader(spark, data_dir).stream("rcpt", files_per_batch)
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        store.upsert(VERSION_TOTALS, updates_df, VERSION_KEY)
        if batch_id:
            updates_df = store.read(VERSION_TOTALS).join(
                with_join_hint(updates_df.select("filing_id")), "filing_id", "semi"
            )
        store.upsert(FILING_TOTALS, compute_current_totals(updates_df), ["filing_id"])

    run_stream(version_totals_df, store, FILING_TOTALS, process_batch, every, "update")
    return store.read_or_empty(FILING_TOTALS, FILING_TOTALS_SCHEMA)


def stream_receipt_memo_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join receipts to their memos as they arrive on separate streams."""
    tables = TableReader(spark, data_dir)
    store = Warehouse(spark, warehouse)
    receipts_df = tables.stream("rcpt", files_per_batch).selectExpr(
        *VERSION_KEY, "memo_refno AS ref_no", "line_item AS receipt_line", "amount"
    )
    memos_df = tables.stream("text_memo", files_per_batch).selectExpr(
        *MEMO_KEY, "line_item AS memo_line", "text4000"
    )
    combined_df = union_all(
        [receipts_df, memos_df.withColumn("is_memo", F.lit(True))]
    ).dropna(subset=MEMO_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        join_inputs = batch_df.where("is_memo IS NULL").select(
            receipts_df.columns
        ), batch_df.where("is_memo").select(memos_df.columns)
        append_memo_pairs(store, *join_inputs, f"batch-{batch_id}")

    run_stream(combined_df, store, MEMO_PAIRS, process_batch, every)
    return store.read_or_empty(MEMO_PAIRS, combined_df.drop("is_memo").schema)
