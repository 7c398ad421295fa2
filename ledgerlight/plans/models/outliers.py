"""Detect filings that are outliers for their filer and form.

Each metric of a filing is compared with the filer's other filings of the same form. When there are few
of those, the baseline shrinks toward the form-wide statistics. The score combines the per-metric
z-scores, and the metric with the largest absolute z-score is reported as the reason.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.operators.joins import lookup_join
from ledgerlight.operators.ranking import add_row_numbers
from ledgerlight.plans.filings.deadlines import compute_filing_delays
from ledgerlight.plans.money.amounts import (
    get_nonzero_current_sums,
    compute_filing_totals,
    unpivot_amounts,
    reconcile_totals,
)
from ledgerlight.plans.money.columns import get_money_tables
from ledgerlight.sources.code_lists import read_periods
from ledgerlight.sources.scratch import pin
from ledgerlight.sources.tables import TableReader


class OutlierMetric(NamedTuple):
    formula: str
    least_spread: float
    only_if_high: bool


# Filing dates more than three years before the deadline or ten years after it are treated as data entry errors.
PLAUSIBLE_DATE_SQL = "days_late BETWEEN -1096 AND 3653"
# Amounts and delays span orders of magnitude and can be zero or negative, so asinh is used as a signed log transform.
OUTLIER_METRICS = {
    "money": OutlierMetric(
        "asinh(amounts_sum / 100)", least_spread=0.5, only_if_high=False
    ),
    "timing": OutlierMetric(
        f"if({PLAUSIBLE_DATE_SQL}, asinh(days_late / 14), null)",
        least_spread=0.5,
        only_if_high=False,
    ),
    "impossible_date": OutlierMetric(
        f"double(NOT {PLAUSIBLE_DATE_SQL})", least_spread=0.3, only_if_high=True
    ),
    "amendments": OutlierMetric(
        "ln(1 + amendments)", least_spread=0.3, only_if_high=True
    ),
    "unreconciled": OutlierMetric(
        "unreconciled_share", least_spread=0.2, only_if_high=True
    ),
}
# Pseudo-count: the form-wide prior has the same weight as this many of the filer's own filings.
FORM_PRIOR_WEIGHT = 3


def build_filing_features(
    filings: DataFrame, periods: DataFrame, totals: DataFrame, reconciled: DataFrame
) -> DataFrame:
    """Return the form, total amount, days late, amendment count and unreconciled share per filer and filing."""
    filing_key = ["filer_id", "filing_id"]
    filing_summaries = (
        filings.dropna(subset=filing_key)
        .groupBy(*filing_key)
        .agg(
            F.expr("min(upper(trim(form_id))) AS form_id"),
            F.expr("greatest(max(filing_sequence), 0) AS amendments"),
        )
    )
    discrepancies = reconciled.groupBy("filing_id").agg(
        F.expr(
            "try_divide(double(sum(abs(difference))), sum(greatest(abs(declared), abs(itemised)))) unreconciled_share"
        )
    )
    with_delays = filing_summaries.join(
        compute_filing_delays(filings, periods).withColumnRenamed("delay", "days_late"),
        filing_key,
        "left",
    )
    return lookup_join(
        with_delays,
        totals.select("filing_id", "amounts_sum").join(
            discrepancies, "filing_id", "full"
        ),
        ["filing_id"],
        "left",
    )


def impute_missing_amounts(features: DataFrame) -> DataFrame:
    """Fill null ``amounts_sum`` values with 0 for forms where most filings report an amount."""
    form_flags = features.groupBy("form_id").agg(
        F.expr("2 * count(amounts_sum) > count(*) AS carries_money")
    )
    flagged = lookup_join(features, form_flags, ["form_id"], nulls_match=True)
    return flagged.withColumn(
        "amounts_sum", F.expr("coalesce(amounts_sum, if(carries_money, 0, null))")
    )


def _deviation_sql(name: str, metric: OutlierMetric) -> str:
    """Build SQL for a metric's z-score (0 if null) against the filer's other filings, smoothed with the form prior."""
    weight = f"(own_{name}.n - 1 + {FORM_PRIOR_WEIGHT})"
    mean = f"(own_{name}.sum - x_{name} + {FORM_PRIOR_WEIGHT} * form_{name}.mean) / {weight}"
    mean_square = f"(own_{name}.squares - x_{name} * x_{name} + {FORM_PRIOR_WEIGHT} * form_{name}.mean_square) / {weight}"
    stddev = (
        f"sqrt(greatest({mean_square} - pow({mean}, 2), {metric.least_spread**2}d))"
    )
    z_score = f"coalesce((x_{name} - {mean}) / {stddev}, 0)"
    return f"greatest({z_score}, 0)" if metric.only_if_high else z_score


def rank_outliers(features: DataFrame) -> DataFrame:
    """Add per-metric z-scores, the overall ``score``, the ``reason`` and the rank (``position``) by descending score."""
    metric_exprs = (
        f"{metric.formula} AS x_{name}" for name, metric in OUTLIER_METRICS.items()
    )
    with_metrics = impute_missing_amounts(pin(features)).selectExpr("*", *metric_exprs)
    form_stats_sql = (
        "struct(avg(x_{0}) AS mean, avg(x_{0} * x_{0}) AS mean_square) AS form_{0}"
    )
    filer_stats_sql = "struct(count(x_{0}) AS n, sum(x_{0}) AS sum, sum(x_{0} * x_{0}) AS squares) AS own_{0}"
    form_stats = with_metrics.groupBy("form_id").agg(
        *(F.expr(form_stats_sql.format(name)) for name in OUTLIER_METRICS)
    )
    filer_stats = with_metrics.groupBy("filer_id", "form_id").agg(
        *(F.expr(filer_stats_sql.format(name)) for name in OUTLIER_METRICS)
    )
    with_filer_stats = lookup_join(
        with_metrics, filer_stats, ["filer_id", "form_id"], "left", nulls_match=True
    )
    z_scores = lookup_join(
        with_filer_stats, form_stats, ["form_id"], "left", nulls_match=True
    ).selectExpr(
        *features.columns,
        *(
            f"round({_deviation_sql(name, metric)}, 4) AS {name}_z"
            for name, metric in OUTLIER_METRICS.items()
        ),
    )
    reason_candidates_sql = ", ".join(
        f"struct(abs({name}_z) AS size, '{name}' AS name)" for name in OUTLIER_METRICS
    )
    scored = z_scores.withColumn(
        "score",
        F.expr(f"sqrt({' + '.join(f'pow({name}_z, 2)' for name in OUTLIER_METRICS)})"),
    )
    with_reason = scored.withColumn(
        "reason", F.expr(f"if(score > 0, greatest({reason_candidates_sql}).name, null)")
    )
    return add_row_numbers(
        with_reason, [], [F.desc("score"), "filing_id", "filer_id"], "position"
    )


def unusual_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all filings by how unusual their amounts, timing and amendments are for their filer and form."""
    tables = TableReader(spark, data_dir)
    money_tables = get_money_tables(tables)
    totals = compute_filing_totals(
        get_nonzero_current_sums(unpivot_amounts(spark, money_tables))
    )
    return rank_outliers(
        build_filing_features(
            tables["filer_filings"],
            read_periods(tables),
            totals,
            reconcile_totals(money_tables),
        )
    )
