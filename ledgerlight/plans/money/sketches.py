"""Approximate aggregations using mergeable sketches, which need a fixed amount of memory regardless of group size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.labels import normalise_text
from ledgerlight.plans.money.amendments import (
    get_current_rows,
    get_current_rows_by_filer,
)
from ledgerlight.plans.money.contributors import (
    CONTRIBUTOR_KEY,
    filter_named_contributions,
)
from ledgerlight.sources.tables import TableReader

# 2 ** 13 HyperLogLog registers give a standard error of 1.2%.
HLL_REGISTER_BITS = 13
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Tracking this many employers limits the count error to 0.03% of all rows.
MAX_TRACKED_EMPLOYERS = 10_000
SKETCH_MERGE_PARTITIONS = 128


def estimate_contributor_counts(receipts: DataFrame, filings: DataFrame) -> DataFrame:
    sketch = F.hll_sketch_agg(F.xxhash64(*CONTRIBUTOR_KEY), HLL_REGISTER_BITS)
    return (
        filter_named_contributions(get_current_rows_by_filer(receipts, filings))
        .groupBy("filer_id")
        .agg(
            F.count("*").alias("receipts"),
            F.least(F.hll_sketch_estimate(sketch), F.count("*")).alias("contributors"),
        )
    )


def estimate_amount_quantiles(receipts: DataFrame) -> DataFrame:
    estimates = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        get_current_rows(receipts)
        .where("amount > 0")
        .groupBy(F.year("rcpt_date").alias("receipt_year"), "entity_cd")
        .agg(
            F.count("*").alias("receipts"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_frequent_employers(receipts: DataFrame, min_share: float) -> DataFrame:
    """Return employers on at least ``min_share`` of the receipts that list an employer. May include some just below."""
    threshold = 0.9 * min_share
    sketch_size = max(MAX_TRACKED_EMPLOYERS, math.ceil(40 / threshold))
    employers = (
        get_current_rows(receipts)
        .where("trim(ctrib_emp) != ''")
        .select(normalise_text("ctrib_emp").alias("employer"))
    )
    # Merge sketches into a fixed number of buckets first, so no task receives a sketch from every input partition.
    bucket_counts = (
        employers.withColumn("merger", F.spark_partition_id() % SKETCH_MERGE_PARTITIONS)
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k(employer, {sketch_size}, {sketch_size}) AS counts"),
            F.count("*").alias("rows"),
        )
    )
    return (
        bucket_counts.selectExpr("counts", "sum(rows) OVER () AS total_rows")
        .selectExpr("inline(counts) AS (employer, receipts)", "total_rows")
        .groupBy("employer")
        .agg(
            F.sum("receipts").alias("receipts"), F.max("total_rows").alias("total_rows")
        )
        .where(F.col("receipts") >= threshold * F.col("total_rows"))
    )


def approx_distinct_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct contributors per filer."""
    return estimate_contributor_counts(
        *TableReader(spark, data_dir).read("rcpt", "filer_filings")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of receipt amounts per year and contributor type."""
    return estimate_amount_quantiles(TableReader(spark, data_dir)["rcpt"])


def approx_frequent_employers(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find the employers most frequently listed by contributors, with estimated counts."""
    return find_frequent_employers(TableReader(spark, data_dir)["rcpt"], share)
