"""Predict the probability that a filing will be amended.

The model is a logistic regression with one effect per form and one per filer. There are too many filers
for a coefficient vector, so each set of effects is a DataFrame fitted with a single aggregation.
Regularisation shrinks the effects of rare forms and filers toward zero, and unseen ones have no effect.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.labels import is_plausible_date
from ledgerlight.operators.joins import lookup_join
from ledgerlight.sources.scratch import ScratchDirectory, pin
from ledgerlight.sources.tables import TableReader

# Pseudo-count: each form's amendment rate is smoothed with this many filings at the overall rate.
FORM_PRIOR_FILINGS = 10
# L2 penalty: the inverse of the prior variance of the filer effects, on the log-odds scale.
FILER_PENALTY = 1.5
PROBABILITY_SQL = "1 / (1 + exp(-log_odds))"


def label_filing_outcomes(filings: DataFrame) -> DataFrame:
    """Return one row per filing, with the fields of its earliest original row and whether it was ever ``amended``."""
    is_original = (F.col("filing_sequence") == 0) & is_plausible_date()
    original = F.when(
        is_original,
        F.struct(F.col("filing_date").alias("first_date"), "form_id", "filer_id"),
    )
    return (
        filings.where("filing_id IS NOT NULL")
        .groupBy("filing_id")
        .agg(
            F.min(original).alias("original"),
            F.expr("count_if(filing_sequence > 0) > 0 AS amended"),
        )
        .where("original IS NOT NULL")
        .select("filing_id", "original.*", "amended")
    )


def predict_amendment_probabilities(
    filings: DataFrame, train_before: date
) -> DataFrame:
    """Train on filings first submitted before ``train_before``, and predict a ``probability`` for the rest."""
    is_training = F.col("first_date") < train_before
    outcomes, base_rate = ScratchDirectory(filings.sparkSession).pin_measured(
        label_filing_outcomes(filings),
        (F.count_if(is_training & F.col("amended")) + 1)
        / (F.count_if(is_training) + 2),
    )
    smoothed_rate_sql = f"(count_if(amended) + {FORM_PRIOR_FILINGS * base_rate}d) / (count(*) + {FORM_PRIOR_FILINGS})"
    form_log_odds = pin(
        outcomes.where(is_training)
        .groupBy("form_id")
        .agg(F.expr(f"-ln(1 / ({smoothed_rate_sql}) - 1) AS log_odds"))
    )
    baseline = lookup_join(
        outcomes, form_log_odds, ["form_id"], "left", nulls_match=True
    )
    baseline = baseline.fillna({"log_odds": math.log(base_rate / (1 - base_rate))})
    # Take one Newton step on the penalised likelihood, starting from the form-only predictions.
    filer_effects = (
        baseline.where(is_training)
        .withColumn("chance", F.expr(PROBABILITY_SQL))
        .groupBy("filer_id")
        .agg(
            F.expr(
                f"sum(int(amended) - chance) / (sum(chance * (1 - chance)) + {FILER_PENALTY}d) AS effect"
            )
        )
    )
    return (
        lookup_join(baseline.where(~is_training), filer_effects, ["filer_id"], "left")
        .withColumn("log_odds", F.expr("log_odds + coalesce(effect, 0)"))
        .selectExpr(
            "filing_id", "first_date", "amended", f"{PROBABILITY_SQL} AS probability"
        )
    )


def predict_amendment(
    spark: SparkSession, data_dir: str, *, train_before: date = date(2021, 1, 1)
) -> DataFrame:
    """Predict which recent filings will be amended, and therefore which totals are likely to change."""
    return predict_amendment_probabilities(
        TableReader(spark, data_dir)["filer_filings"], train_before
    )
