"""Contributor totals and overlap. Contributors are keyed by surname, first name and five-digit zip code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.functions.labels import TOTAL_TYPE, normalise_text, sum_or_zero
from ledgerlight.operators.joins import lookup_join
from ledgerlight.operators.pairs import overlap_join
from ledgerlight.operators.ranking import top_n_per_key
from ledgerlight.plans.money.amendments import (
    get_current_rows,
    get_current_rows_by_filer,
)
from ledgerlight.sources.scratch import pin
from ledgerlight.sources.tables import TableReader

CONTRIBUTOR_KEY = ["naml", "namf", "zip5"]
TRAILING_DAYS = 90


def with_contributor_key(receipts: DataFrame) -> DataFrame:
    """Add the ``CONTRIBUTOR_KEY`` columns, normalised for case and surrounding spaces."""
    zip5 = F.expr("coalesce(left(trim(ctrib_zip4), 5), '')")
    return receipts.withColumns(
        {
            "naml": normalise_text("ctrib_naml"),
            "namf": normalise_text("ctrib_namf"),
            "zip5": zip5,
        }
    )


def filter_named_contributions(receipts: DataFrame) -> DataFrame:
    return with_contributor_key(receipts.where("trim(ctrib_naml) != ''"))


def get_top_contributors(
    receipts: DataFrame, filings: DataFrame, limit: int
) -> DataFrame:
    totals = (
        filter_named_contributions(get_current_rows_by_filer(receipts, filings))
        .groupBy("filer_id", *CONTRIBUTOR_KEY)
        .agg(sum_or_zero("amount").alias("total"), F.count("*").alias("receipts"))
    )
    ranked = top_n_per_key(
        totals, ["filer_id"], [F.desc("total"), *CONTRIBUTOR_KEY], limit
    )
    return ranked.select("filer_id", "position", *CONTRIBUTOR_KEY, "total", "receipts")


def compute_running_contribution_totals(receipts: DataFrame) -> DataFrame:
    """Compute daily, year-to-date and trailing totals. Pre-aggregating by day bounds the size of each window."""
    daily_totals = (
        filter_named_contributions(get_current_rows(receipts))
        .dropna(subset=["rcpt_date", "amount"])
        .groupBy(*CONTRIBUTOR_KEY, "rcpt_date")
        .agg(F.sum("amount").alias("day_total"))
    )
    trailing_window = (
        Window.partitionBy(*CONTRIBUTOR_KEY)
        .orderBy(F.unix_date("rcpt_date"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    ytd_window = Window.partitionBy(*CONTRIBUTOR_KEY, F.year("rcpt_date")).orderBy(
        "rcpt_date"
    )
    # Apply the window with the coarser partitioning first, so the second window needs no extra shuffle.
    return (
        daily_totals.withColumn(
            "last_90_days", F.sum("day_total").over(trailing_window).cast(TOTAL_TYPE)
        )
        .withColumn(
            "year_to_date", F.sum("day_total").over(ytd_window).cast(TOTAL_TYPE)
        )
        .select(*daily_totals.columns, "year_to_date", "last_90_days")
    )


def compute_contributor_overlap(
    receipts: DataFrame, filings: DataFrame, min_shared: int
) -> DataFrame:
    contributions = filter_named_contributions(
        get_current_rows_by_filer(receipts, filings)
    )
    # Length prefixes prevent key collisions when a name contains the delimiter.
    contributor_key_sql = "concat_ws(':', length(naml), length(namf), naml, namf, zip5)"
    filer_contributors = pin(
        contributions.selectExpr(
            "filer_id AS set_id", f"{contributor_key_sql} AS item"
        ).distinct()
    )
    contributor_counts = filer_contributors.groupBy("set_id").count()
    pairs = overlap_join(filer_contributors, min_shared)
    for side in "ab":
        pairs = lookup_join(
            pairs, contributor_counts.toDF(side, f"size_{side}"), [side], "left"
        )
    return pairs.selectExpr(
        "a AS filer_a",
        "b AS filer_b",
        "shared",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def top_contributors(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Find each filer's top contributors by total amount."""
    return get_top_contributors(
        *TableReader(spark, data_dir).read("rcpt", "filer_filings"), limit
    )


def contributor_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contributor's daily running totals across all filings."""
    return compute_running_contribution_totals(TableReader(spark, data_dir)["rcpt"])


def shared_contributors(
    spark: SparkSession, data_dir: str, *, at_least: int = 5
) -> DataFrame:
    """Find pairs of filers that have contributors in common."""
    return compute_contributor_overlap(
        *TableReader(spark, data_dir).read("rcpt", "filer_filings"), at_least
    )
