"""Aggregate lobbying amounts by filer, two-year legislative session and quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.labels import sum_or_zero
from ledgerlight.operators.joins import lookup_join
from ledgerlight.plans.identity.names import get_latest_names
from ledgerlight.plans.ingest.loader import load_typed_tables
from ledgerlight.plans.money.amendments import get_latest_versions
from ledgerlight.plans.money.amounts import (
    get_nonzero_current_sums,
    with_source_labels,
    unpivot_amounts,
)
from ledgerlight.sources.landing import LATEST
from ledgerlight.sources.scratch import scratch_scope
from ledgerlight.sources.warehouse import Warehouse

SESSION_TOTALS_TABLE = "lobbying_session_totals"
# The lobbying disclosure tables that have money columns.
LOBBYING_TABLES = ("latt", "lccm", "lexp", "loth", "lpay")
QUARTERS = range(1, 9)


def compute_session_totals(
    sums: DataFrame, filings: DataFrame, names: DataFrame
) -> DataFrame:
    """Total ``sums`` per filer, session and table, pivoted by the quarter in which the filer's report starts.

    A filing counts in full for each of its filers. Sessions start in January of odd years. Amounts with no
    filer or date are kept under a null filer or session.
    """
    per_filing = sums.groupBy("filing_id", "table_name").agg(
        F.sum("amount").alias("amount")
    )
    report_periods = get_latest_versions(filings).selectExpr(
        "filing_id",
        "filer_id",
        "year(rpt_start) - 1 + year(rpt_start) % 2 AS session_year",
        "4 * (year(rpt_start) - session_year) + quarter(rpt_start) AS quarter",
    )
    quarterly_sums = (
        sum_or_zero(F.when(F.col("quarter") == n, F.col("amount"))).alias(f"qtr_{n}")
        for n in QUARTERS
    )
    totals = (
        lookup_join(per_filing, report_periods, ["filing_id"], "left")
        .groupBy("filer_id", "session_year", "table_name")
        .agg(
            F.count("*").alias("filings"),
            *quarterly_sums,
            sum_or_zero("amount").alias("session_total"),
        )
    )
    named_totals = lookup_join(
        totals,
        get_latest_names(names).select("filer_id", "full_name"),
        ["filer_id"],
        "left",
    )
    return named_totals.select(
        *totals.columns[:3], "full_name", *totals.columns[3:]
    ).fillna({"full_name": ""})


def lobbying_session_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    snapshot: str = LATEST,
) -> DataFrame:
    """Write each filer's current lobbying totals per session, table and quarter, directly from a landed snapshot."""
    store = Warehouse(spark, warehouse)
    with scratch_scope(spark):
        tables = load_typed_tables(
            spark, data_dir, snapshot, [*LOBBYING_TABLES, "filer_filings", "filername"]
        )
        filings = tables.pop("filer_filings")
        names = tables.pop("filername")
        sums = with_source_labels(
            get_nonzero_current_sums(unpivot_amounts(spark, tables))
        )
        return store.replace(
            SESSION_TOTALS_TABLE, compute_session_totals(sums, filings, names)
        )
