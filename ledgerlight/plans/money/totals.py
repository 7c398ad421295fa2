"""Receipt and payment totals by filer, year, state and contributor type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.labels import TOTAL_TYPE, sum_or_zero
from ledgerlight.operators.frames import union_all
from ledgerlight.operators.joins import lookup_join
from ledgerlight.plans.identity.names import get_latest_names
from ledgerlight.plans.money.amendments import (
    VERSION_KEY,
    get_current_rows,
    get_filing_filer_pairs,
    filter_current_summaries,
)
from ledgerlight.sources.tables import TableReader

DIMENSIONS = ["receipt_year", "state", "entity"]


def compute_yearly_totals(
    receipts: DataFrame, payments: DataFrame, filings: DataFrame, names: DataFrame
) -> DataFrame:
    """Compute receipt and payment totals per filer and year.

    Line items are pre-aggregated by filing version and year, so only the aggregates are joined to the filers.
    """
    line_items = union_all(
        [
            receipts.selectExpr(
                *VERSION_KEY,
                "true AS incoming",
                "year(rcpt_date) AS calendar_year",
                "amount",
            ),
            payments.selectExpr(
                *VERSION_KEY,
                "false AS incoming",
                "year(expn_date) AS calendar_year",
                "amount",
            ),
        ]
    )
    version_totals = line_items.groupBy(*VERSION_KEY, "incoming", "calendar_year").agg(
        F.count("*").alias("lines"), F.sum("amount").alias("amount")
    )
    current_totals = filter_current_summaries(version_totals, ["incoming"])
    filer_totals = (
        lookup_join(get_filing_filer_pairs(filings), current_totals, ["filing_id"])
        .groupBy("filer_id", "calendar_year")
        .agg(
            F.expr("sum(if(incoming, lines, 0)) AS receipts"),
            F.expr("sum(if(incoming, 0, lines)) AS payments"),
            sum_or_zero(F.expr("if(incoming, amount, null)")).alias("raised"),
            sum_or_zero(F.expr("if(incoming, null, amount)")).alias("spent"),
        )
    )
    return filer_totals.join(get_latest_names(names), "filer_id", "left").selectExpr(
        "filer_id",
        "calendar_year",
        "coalesce(full_name, '') AS full_name",
        "receipts",
        "payments",
        "raised",
        "spent",
        f"cast(raised - spent AS {TOTAL_TYPE}) AS net",
    )


def roll_up_receipts(receipts: DataFrame) -> DataFrame:
    """Roll up current receipts into subtotals. ``depth`` distinguishes rollup nulls from nulls in the data."""
    filing_totals = (
        get_current_rows(receipts)
        .groupBy(
            "filing_id",
            F.year("rcpt_date").alias("receipt_year"),
            F.expr("nullif(lower(trim(ctrib_st)), '') AS state"),
            F.expr("nullif(lower(trim(entity_cd)), '') AS entity"),
        )
        .agg(
            F.count("*").alias("receipts"),
            F.sum("amount").alias("total"),
            F.max("amount").alias("largest"),
        )
    )
    return (
        filing_totals.rollup(*DIMENSIONS)
        .agg(
            (len(DIMENSIONS) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("receipts").alias("receipts"),
            F.count_distinct("filing_id").alias("filings"),
            F.sum("total").cast(TOTAL_TYPE).alias("total"),
            F.max("largest").alias("largest"),
        )
        .select("depth", *DIMENSIONS, "receipts", "filings", "total", "largest")
    )


def filer_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amounts each filer raised and spent per year, excluding superseded amendments."""
    return compute_yearly_totals(
        *TableReader(spark, data_dir).read("rcpt", "expn", "filer_filings", "filername")
    )


def receipts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current receipts by year, contributor state and contributor type, with subtotals."""
    return roll_up_receipts(TableReader(spark, data_dir)["rcpt"])
