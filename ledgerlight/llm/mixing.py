"""Mix sources to target weights using systematic sampling.

Every document in a source has the same expected number of copies: the source's target divided by its size.
A cumulative sum of these values is taken per source and shifted by one random offset, and a document is
emitted once for each integer the sum crosses at that row. Documents are sorted by size, so the word count
sampled from a source differs from its target by at most the size of its largest document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.support.rows import (
    row_identity,
    exclusive_prefix_sum,
    replicate_rows,
)
from ledgerlight.llm.support.words import WORD_PATTERN
from ledgerlight.operators.frames import create_literal_df
from ledgerlight.operators.joins import lookup_join, with_join_hint
from ledgerlight.operators.ranking import nulls_last, add_row_numbers
from ledgerlight.sources.scratch import pin

# Takes one row per ``source``, with its ``source_size`` in words, and adds a ``weight`` column.
WeightFunction = Callable[[DataFrame], DataFrame]

MAX_REPEATS = 3
# Decimal sums are exact, so the mix does not depend on how the rows are partitioned.
EXACT_DECIMAL_TYPE = "decimal(18, 12)"


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that assigns weights by source name. Unlisted sources are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_literal_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return lookup_join(sources, weights_df, ["source"], "left", nulls_match=True)

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(sources, [], nulls_last("source"), "number")
        weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        ).drop("number")

    return add_weights


def mix_corpus(
    docs: DataFrame,
    weight_fn: WeightFunction,
    *,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``docs``, with all its columns, by the number of copies that ``plan_mix`` assigns it."""
    return replicate_rows(
        docs,
        plan_mix(docs, weight_fn, share=share, max_repeats=max_repeats, seed=seed),
        F.col("copies"),
    )


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    *,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Return each row's identity columns, ``source``, ``size``, ``source_size``, source ``target`` and ``copies``.

    The mix targets ``share`` of the total word count, with at most ``max_repeats`` copies of any row. It is
    deterministic for the same rows and ``seed``. A null text has size 0, a null source is treated as its own
    source, and duplicate rows are sampled individually. Sampling depends on ``doc_id``, ``source`` and ``text``;
    other columns only break ties. Texts are never truncated, and an empty input returns no rows.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = pin(
        docs.select(
            *row_identity(docs),
            F.col("source").cast("string").alias("source"),
            word_count.alias("size"),
        )
    )
    sources = pin(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = compute_source_targets(weight_fn(sources), share, max_repeats)
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        EXACT_DECIMAL_TYPE
    )
    with_targets = lookup_join(
        doc_sizes,
        with_join_hint(targets.withColumn("expected", expected_copies)),
        ["source"],
        nulls_match=True,
    )

    with_prefix_sums = exclusive_prefix_sum(
        with_targets, ["source"], ["size", "doc_id", "row_key"], "expected", "before"
    )
    interval_start = F.col("before") + (
        F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(10**9)) / 1e9
    ).cast(EXACT_DECIMAL_TYPE)
    copies = (
        F.floor(interval_start + F.col("expected")) - F.floor(interval_start)
    ).cast("int")
    return with_prefix_sums.select(
        *doc_sizes.columns, "source_size", "target", copies.alias("copies")
    )


def compute_source_targets(
    sources: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Allocate the word budget by ``weight``, capping each ``target`` at ``max_repeats`` times the ``source_size``.

    Any excess is redistributed to the other sources by weight until none exceeds its cap (water-filling). A null
    or negative weight counts as 0. If every weighted source is capped, the mix falls short of the budget.
    """
    sources = pin(sources.withColumn("weight", F.greatest("weight", F.lit(0.0))))
    weight = F.col("weight")
    capacity = F.col("source_size") * max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= capacity)
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * words_per_weight, capacity).alias("target"),
            )
        words_per_weight = next_words_per_weight
