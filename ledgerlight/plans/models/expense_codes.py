"""Predict expense codes for payments with a naive Bayes model of their description, payee and amount."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.labels import normalise_text
from ledgerlight.plans.money.amendments import get_current_rows
from ledgerlight.sources.scratch import ScratchDirectory
from ledgerlight.sources.tables import TableReader
from ledgerlight.sources.warehouse import hash_bucket

NUM_HASHED_FEATURES = 2**15
SMOOTHING = 0.05
# A model stores one weight per code and feature, which takes 32 MB for this many codes.
CODES_PER_MODEL = 128
# One in this many filings is held out from training, so predictions can be evaluated against its actual codes.
HOLDOUT_MODULUS = 5


def tokenize_payment() -> Column:
    """Return tokens for each word in the description, the payee, and the amount's order of magnitude."""
    words = F.regexp_extract_all(
        normalise_text("expn_dscr"), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    extra_tokens = F.expr(
        "array('payee=' || lower(trim(payee_naml)), 'size=' || floor(log2(abs(amount) + 1)))"
    )
    return F.concat(words, F.array_compact(extra_tokens))


def predict_expense_codes(
    payments: DataFrame, is_training: Column, codes_per_model: int = CODES_PER_MODEL
) -> DataFrame:
    """Train on the labelled payments where ``is_training`` is true, and return the rest with a ``predicted_code``.

    Codes are unvalidated text, so their cardinality is unbounded. Naive Bayes scores each code independently, so
    one model is trained per hash bucket of about ``codes_per_model`` codes, sequentially, and the highest-scoring
    code across all buckets is selected.
    """
    output_columns = ["filing_id", "amend_id", "line_item", "expn_code"]
    is_training_example = (is_training & F.isnotnull("expn_code")).alias("learn")
    scratch = ScratchDirectory(payments.sparkSession)
    tokenized, num_codes = scratch.pin_measured(
        payments.select(
            *output_columns, tokenize_payment().alias("tokens"), is_training_example
        ),
        F.expr("approx_count_distinct(if(learn, expn_code, null))"),
    )
    predictions = tokenized.where("NOT learn").withColumn(
        "best", F.lit(None).cast("struct<score double, code string>")
    )
    num_buckets = math.ceil(num_codes / codes_per_model)
    for bucket in range(num_buckets):
        train_df = tokenized.where(
            F.col("learn") & (hash_bucket(["expn_code"], num_buckets) == bucket)
        )
        predictions = _update_best_predictions(
            scratch.pin(predictions) if bucket else predictions, train_df
        )
    return predictions.select(
        *output_columns, F.col("best.code").alias("predicted_code")
    )


def _update_best_predictions(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Fit a model on ``train_df`` and update each row's ``best`` score and code where that model scores higher."""
    num_train_rows = train_df.count()
    if not num_train_rows:
        return predictions
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    stages = [
        StringIndexer(inputCol="expn_code", outputCol="label"),
        hashing_tf,
        NaiveBayes(smoothing=SMOOTHING),
    ]
    indexer, _, classifier = Pipeline(stages=stages).fit(train_df).stages
    (codes,) = indexer.labelsArray
    scored = classifier.setProbabilityCol("").transform(
        hashing_tf.transform(predictions)
    )
    decoded = IndexToString(
        inputCol="prediction", outputCol="code", labels=codes
    ).transform(scored)
    # Class priors are normalised within each bucket. Convert them to counts so scores are comparable across buckets.
    score = F.array_max(vector_to_array(F.col("rawPrediction"))) + math.log(
        num_train_rows + SMOOTHING * len(codes)
    )
    return decoded.withColumn(
        "best", F.greatest("best", F.struct(score.alias("score"), "code"))
    ).select(predictions.columns)


def predict_expense_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict expense codes for current payments that have none, and for a 20% holdout set of filings."""
    return predict_expense_codes(
        get_current_rows(TableReader(spark, data_dir)["expn"]),
        F.col("filing_id") % HOLDOUT_MODULUS != 0,
    )
