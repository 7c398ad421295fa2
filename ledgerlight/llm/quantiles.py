"""Mergeable quantile sketches, represented as rows so they can be stored, merged and rolled up with plain sums.

A sketch is a histogram with geometrically growing buckets, which bounds the relative error of any quantile
(Masson, Rim and Lee, "DDSketch", 2019). It has at most a few thousand buckets regardless of input size,
and merging is lossless.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators.joins import lookup_join

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
ZERO_THRESHOLD = 1e-6
# Blended counts are stored as fixed-point integers so that their sums stay exact.
FIXED_POINT_SCALE = 10**6


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count values per key and ``bucket``. Values up to ``ZERO_THRESHOLD`` are treated as 0, and nulls are ignored."""
    bucket = F.ceil(
        F.log(F.greatest(F.col(value_col) / ZERO_THRESHOLD, F.lit(1.0)))
        / math.log(BUCKET_GROWTH_FACTOR)
    ).cast("int")
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into one per key, for example to combine several days or roll up finer-grained keys."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def blend_with_priors(
    sketches: DataFrame,
    keys: Sequence[str],
    priors: DataFrame,
    join_keys: Sequence[str],
    weight: int,
) -> DataFrame:
    """Add ``weight`` pseudo-observations to each key's sketch, distributed like the prior matched on ``join_keys``.

    The prior's influence decreases smoothly as a key's own count grows, with no cutoff at any sample size.
    """
    observed = merge_sketches(sketches, keys)
    scaled_count = F.round(
        weight * FIXED_POINT_SCALE * (F.col("count") / F.col("values"))
    ).cast("long")
    prior_buckets = _collect_buckets(priors, join_keys).select(
        *join_keys, "values", F.inline("buckets")
    )
    scaled_priors = prior_buckets.select(
        *join_keys, "bucket", scaled_count.alias("count")
    )
    pseudo_counts = lookup_join(
        observed.select(*keys).distinct(), scaled_priors, join_keys, nulls_match=True
    )
    return observed.withColumn("count", F.col("count") * FIXED_POINT_SCALE).unionByName(
        pseudo_counts
    )


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per key with its total count in ``values`` and a column for each entry of ``quantiles``."""

    def estimate_quantile(probability: float) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            next_acc = entry.withField("count", acc["count"] + entry["count"])
            return F.when(acc["count"] >= probability * F.col("values"), acc).otherwise(
                next_acc
            )

        remaining_buckets = F.slice("buckets", 2, F.size("buckets"))
        bucket = F.aggregate(
            remaining_buckets,
            F.col("buckets")[0].cast("struct<bucket int, count bigint>"),
            accumulate,
        )["bucket"]
        return F.when(
            bucket > 0,
            F.pow(BUCKET_GROWTH_FACTOR, bucket)
            * (2 * ZERO_THRESHOLD / (1 + BUCKET_GROWTH_FACTOR)),
        ).otherwise(0.0)

    columns = (
        estimate_quantile(probability).alias(name)
        for name, probability in quantiles.items()
    )
    return _collect_buckets(sketches, keys).select(*keys, "values", *columns)


def _collect_buckets(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each key's sketch into one row with its total count in ``values`` and its sorted ``buckets``."""
    buckets = F.sort_array(F.collect_list(F.struct("bucket", "count")))
    return (
        merge_sketches(sketches, keys)
        .groupBy(*keys)
        .agg(F.sum("count").alias("values"), buckets.alias("buckets"))
    )
