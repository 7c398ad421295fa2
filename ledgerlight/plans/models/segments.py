"""Segment filers by filing behaviour using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.labels import form_category
from ledgerlight.session import parallel_map
from ledgerlight.sources.scratch import ScratchDirectory
from ledgerlight.sources.tables import TableReader

FEATURES = {
    "activity": "ln(count(*))",
    "campaign_share": "count_if(category = 'campaign') / count(*)",
    "lobbyist_share": "count_if(category = 'lobbyist') / count(*)",
    "amendment_share": "count_if(filing_sequence > 0) / count(*)",
}
# K-means can converge to a poor local optimum, so fit once per seed and keep the model with the lowest training cost.
SEEDS = (1, 2, 3)
CONVERGENCE_TOLERANCE = 0.02


def build_filer_features(filings: DataFrame) -> DataFrame:
    categorised = filings.where("filer_id IS NOT NULL").withColumn(
        "category", form_category()
    )
    return categorised.groupBy("filer_id").agg(
        *(F.expr(formula).alias(name) for name, formula in FEATURES.items())
    )


def assign_segments(filers: DataFrame, segments: int) -> DataFrame:
    """Assign a ``segment`` to each filer. Features are scaled to unit variance for clustering and returned unscaled."""
    spark = filers.sparkSession
    filers, stddevs = ScratchDirectory(spark).pin_measured(
        filers, F.array(*map(F.stddev_pop, FEATURES))
    )
    if not any(stddevs):
        return filers.withColumn("segment", F.lit(0))
    scaled_features = F.array(
        *(F.col(name) / stddev for name, stddev in zip(FEATURES, stddevs) if stddev)
    )
    features_df = filers.withColumn("features", array_to_vector(scaled_features))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=segments, seed=seed, tol=CONVERGENCE_TOLERANCE, predictionCol="segment"
        ).fit(features_df)

    best_model = min(
        parallel_map(spark, fit, SEEDS), key=lambda model: model.summary.trainingCost
    )
    return best_model.transform(features_df).drop("features")


def filer_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Cluster filers by activity level, mix of form categories and amendment rate."""
    return assign_segments(
        build_filer_features(TableReader(spark, data_dir)["filer_filings"]), segments
    )
