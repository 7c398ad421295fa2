"""Late filing metrics per filer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.labels import is_plausible_date
from ledgerlight.operators.joins import lookup_join
from ledgerlight.operators.ranking import first_per_key, running_sum
from ledgerlight.sources.code_lists import read_periods
from ledgerlight.sources.scratch import pin
from ledgerlight.sources.tables import TableReader

RANK_BLOCK_DAYS = 4096


def compute_filing_delays(filings: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the days from deadline to original filing, per filer and filing with a deadline; negative if early."""
    keys = ["filer_id", "filing_id"]
    originals = filings.dropna(subset=keys).where(
        (F.col("filing_sequence") == 0) & is_plausible_date()
    )
    with_deadline = lookup_join(
        originals, periods.select("period_id", "deadline").dropna(), ["period_id"]
    )
    earliest = first_per_key(with_deadline, keys, ["filing_date", "period_id"])
    return earliest.select(*keys, F.datediff("filing_date", "deadline").alias("delay"))


def rank_by_lateness(delays: DataFrame) -> DataFrame:
    """Rank filers by total days late. Ties share a rank.

    Ranks are derived from the number of filers per total, which avoids a global sort of the filers.
    """
    filer_stats = pin(
        delays.groupBy("filer_id").agg(
            F.expr("count(*) AS filings"),
            F.expr("count_if(delay > 0) AS late"),
            F.expr("sum(greatest(delay, 0)) AS total_days_late"),
            F.expr("max(greatest(delay, 0)) AS max_days_late"),
        )
    )
    histogram = filer_stats.groupBy("total_days_late").count()
    block = F.expr(f"-total_days_late div {RANK_BLOCK_DAYS}")
    cumulative_counts = running_sum(
        histogram, [], block, [F.desc("total_days_late")], F.col("count"), "as_late"
    )
    ranks = cumulative_counts.selectExpr(
        "total_days_late", "as_late - count + 1 AS late_rank"
    )
    return lookup_join(filer_stats, ranks, ["total_days_late"], "left")


def late_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often filers miss reporting deadlines and rank them by total days late."""
    tables = TableReader(spark, data_dir)
    return rank_by_lateness(
        compute_filing_delays(tables["filer_filings"], read_periods(tables))
    )
