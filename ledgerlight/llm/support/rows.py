"""Helpers for computing per-row decisions on narrow projections and joining them back to the full documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators.joins import lookup_join, with_join_hint
from ledgerlight.operators.ranking import running_sum
from ledgerlight.sources.scratch import pin

ROW_IDENTITY_COLUMNS = ("doc_id", "row_key")


def row_identity(docs: DataFrame) -> list[Column]:
    """Return ``doc_id`` and ``row_key``, a hash of all columns. Together they distinguish rows that share an id."""
    values = [
        F.col(f"`{name.replace('`', '``')}`").cast("string") for name in docs.columns
    ]
    row_key = F.xxhash64(*values, *(value.isNull() for value in values))
    return [F.col("doc_id").cast("long").alias("doc_id"), row_key.alias("row_key")]


def replicate_rows(docs: DataFrame, decisions: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row of ``docs`` ``copies`` times. ``decisions`` has one row per input row, with its identity columns.

    The documents are shuffled only if the decisions are too large to broadcast. Exact duplicate rows cannot
    be joined one-to-one, so they are deduplicated and the remaining row is joined to all of their decisions.
    """
    copy_counts = pin(
        decisions.select(*ROW_IDENTITY_COLUMNS, copies.cast("int").alias("copies"))
    )
    counts_by_key = copy_counts.groupBy(*ROW_IDENTITY_COLUMNS).agg(
        F.count("*").alias("equal_rows"), F.max("copies").alias("copies")
    )
    selected_keys = with_join_hint(counts_by_key.where("copies > 0"))
    keyed_docs = docs.select(*row_identity(docs), F.struct("*").alias("document"))
    selected_docs = lookup_join(
        keyed_docs, selected_keys, ROW_IDENTITY_COLUMNS, nulls_match=True
    )
    if not selected_keys.where("equal_rows > 1").isEmpty():
        deduplicated = (
            selected_docs.where("equal_rows > 1")
            .drop("copies")
            .dropDuplicates(list(ROW_IDENTITY_COLUMNS))
        )
        duplicate_docs = lookup_join(
            copy_counts, deduplicated, ROW_IDENTITY_COLUMNS, nulls_match=True
        )
        selected_docs = selected_docs.where("equal_rows = 1").unionByName(
            duplicate_docs
        )
    return selected_docs.select(
        "document", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("document.*")


def exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over preceding rows with the same keys, or all preceding rows if ``keys`` is empty.

    Range partitioning splits even a hot key or a run of equal rows into similarly sized partitions. Each
    partition computes a local running sum and adds the totals of the preceding partitions.
    """
    repartitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *keys, *order_by, "_origin"
    )
    # Range bounds are sampled, so materialise the partitions to keep them consistent across both reads.
    materialised = pin(
        repartitioned.select(*df.columns, F.spark_partition_id().alias("_slice"))
    )
    inclusive_sums = running_sum(
        materialised, keys, F.col("_slice"), order_by, F.col(value_col), output_col
    )
    return inclusive_sums.select(
        *df.columns, (F.col(output_col) - F.col(value_col)).alias(output_col)
    )
