"""Aggregate outside spending for and against candidates and ballot measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.labels import normalise_text, sum_or_zero
from ledgerlight.operators.joins import lookup_join
from ledgerlight.plans.money.amendments import (
    VERSION_KEY,
    get_current_versions,
    get_filing_filer_pairs,
)
from ledgerlight.sources.scratch import pin
from ledgerlight.sources.tables import TableReader

RACE_KEY = ["kind", "name", "first_name", "office", "race_no", "spend_year"]
RACE_COLUMNS = (
    "cand_naml",
    "cand_namf",
    "office_cd",
    "dist_no",
    "bal_name",
    "bal_num",
    "sup_opp_cd",
)
STANCES = {
    "supporting": "sup_opp_cd = 's'",
    "opposing": "sup_opp_cd = 'o'",
    "unstated": "sup_opp_cd NOT IN ('s', 'o')",
}


def sum_spending_by_filing(payments: DataFrame) -> DataFrame:
    """Sum current outside spending per race, year, stance and filing. Line items are aggregated before any join."""
    outside_payments = payments.where("form_type = 'D' AND memo_code IS NULL")
    race_payments = outside_payments.withColumns(
        {name: normalise_text(name) for name in RACE_COLUMNS}
    ).selectExpr(
        "if(cand_naml != '', 'candidate', if(bal_name || bal_num != '', 'measure', 'unknown')) AS kind",
        "if(kind = 'candidate', cand_naml, bal_name) AS name",
        "if(kind = 'candidate', cand_namf, '') AS first_name",
        "if(kind = 'candidate', office_cd, '') AS office",
        "if(kind = 'candidate', dist_no, bal_num) AS race_no",
        "year(expn_date) AS spend_year",
        "sup_opp_cd",
        "amount",
        *VERSION_KEY,
    )
    version_sums = race_payments.groupBy(*RACE_KEY, "sup_opp_cd", *VERSION_KEY).agg(
        F.expr("count(*) lines"), F.expr("sum(amount) amount")
    )
    return lookup_join(
        version_sums,
        get_current_versions(payments),
        VERSION_KEY,
        "semi",
        nulls_match=True,
    )


def compute_race_totals(spending: DataFrame, filings: DataFrame) -> DataFrame:
    """Total spending per race before joining filers, so a joint filing counts once per race and in full per filer."""
    totals = spending.groupBy(*RACE_KEY).agg(
        F.sum("lines").alias("payments"),
        *(
            sum_or_zero(F.expr(f"if({condition}, amount, null)")).alias(stance)
            for stance, condition in STANCES.items()
        ),
    )
    spender_stats = (
        lookup_join(spending, get_filing_filer_pairs(filings), ["filing_id"])
        .groupBy(*RACE_KEY, "filer_id")
        .agg(sum_or_zero("amount").alias("spent"))
        .groupBy(*RACE_KEY)
        .agg(
            F.count("*").alias("spenders"),
            F.expr("min(struct(-spent, filer_id)).filer_id AS top_filer_id"),
        )
    )
    return lookup_join(
        totals, spender_stats, RACE_KEY, "left", nulls_match=True
    ).fillna(0, ["spenders"])


def outside_spending_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the outside spending for and against each candidate and measure per year, and identify the top spender."""
    payments, filings = TableReader(spark, data_dir).read("expn", "filer_filings")
    return compute_race_totals(pin(sum_spending_by_filing(payments)), filings)
