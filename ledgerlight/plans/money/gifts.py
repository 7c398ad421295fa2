"""Deduplicate contributions that are reported again in late notices and overlapping statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.labels import TOTAL_TYPE
from ledgerlight.plans.money.amendments import get_current_rows_by_filer
from ledgerlight.plans.money.contributors import CONTRIBUTOR_KEY, with_contributor_key
from ledgerlight.sources.tables import TableReader
from ledgerlight.sources.warehouse import Warehouse

DISTINCT_CONTRIBUTIONS_TABLE = "distinct_gifts"
CONTRIBUTION_KEY = ["filer_id", *CONTRIBUTOR_KEY, "rcpt_date", "amount"]


def deduplicate_contributions(receipts: DataFrame, filings: DataFrame) -> DataFrame:
    """Count current rows (``reports``) and distinct contributions (``gifts``) per filer, contributor, date and amount.

    Within a filing, each transaction ID counts as one contribution, as does each row without an ID. Other filings are
    assumed to restate the same contributions, so the highest per-filing count is used. If the surname, date or amount
    is missing, duplicates cannot be identified and the counts are summed across filings. Every step uses partial
    aggregation, so no single task has to collect all the rows of a group.
    """
    per_filing = (
        with_contributor_key(get_current_rows_by_filer(receipts, filings))
        .groupBy(*CONTRIBUTION_KEY, "filing_id")
        .agg(
            F.count("*").alias("reports"),
            F.expr("count(DISTINCT tran_id) + count_if(tran_id IS NULL) AS gifts"),
        )
    )
    contribution_counts = per_filing.groupBy(*CONTRIBUTION_KEY).agg(
        F.sum("reports").alias("reports"),
        F.count("*").alias("filings"),
        F.min("filing_id").cast("bigint").alias("first_filing_id"),
        F.expr(
            "if(naml = '' OR rcpt_date IS NULL OR amount IS NULL, sum(gifts), max(gifts)) AS gifts"
        ),
    )
    return contribution_counts.selectExpr(
        "*",
        f"cast(gifts * coalesce(amount, 0) AS {TOTAL_TYPE}) AS net_amount",
        f"cast((reports - gifts) * coalesce(amount, 0) AS {TOTAL_TYPE}) AS overcounted",
    )


def deduplicate_reported_gifts(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Write each filer's deduplicated contributions, with the amount that a plain sum of receipts would overcount."""
    contributions = deduplicate_contributions(
        *TableReader(spark, data_dir).read("rcpt", "filer_filings")
    )
    return Warehouse(spark, warehouse).replace(
        DISTINCT_CONTRIBUTIONS_TABLE, contributions
    )
