"""Quality rules with adaptive thresholds per language and source.

Long words are normal in German, and symbols are normal in a source about programming. Instead of fixed
cutoffs, each rule therefore uses Tukey fences around the quartiles of the document's group, estimated from
mergeable sketches of all documents. Unlike a percentile cutoff, a fence drops nothing from a clean group.
When most documents share a value, such as zero duplicate lines, the interquartile range is zero and the
spread is derived from the tail quantiles instead. Each group's sketch is smoothed towards its language's,
which is in turn smoothed towards the corpus's, so these priors strongly affect small groups and barely
affect large ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.quantiles import (
    blend_with_priors,
    estimate_quantiles,
    build_sketches,
)
from ledgerlight.llm.support import arrays
from ledgerlight.llm.support.batches import annotate
from ledgerlight.llm.support.rows import row_identity, replicate_rows
from ledgerlight.llm.support.words import Words
from ledgerlight.operators.joins import lookup_join, with_join_hint
from ledgerlight.sources.scratch import pin


class QualityRule(NamedTuple):
    """A limit on the ratio ``count / per``, where both are SQL expressions over the metric columns.

    A group's spread is the larger of its interquartile range and ``tail_share`` times the range between its tail
    quantiles. Use a small ``tail_share`` when the tail is the low-quality content to filter out, and a large one
    when valid documents have a long-tailed distribution.
    """

    name: str
    count: str
    per: str
    tail_share: float
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.1, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.01),
    QualityRule("capitals", "n_capitals", "word_chars", 0.3),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.5),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 1.0),
)
GROUP_KEYS = ("lang", "source")
FENCE_MULTIPLIER = 3.0
QUANTILES = {"low_tail": 0.01, "lower": 0.25, "upper": 0.75, "high_tail": 0.99}
PRIOR_DOCUMENTS = 30
# A count's standard error is about its square root. A rule fails only beyond this many standard errors past its limit.
NOISE_MULTIPLIER = 2.0
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    fence: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_rules``, with all their columns."""
    return replicate_rows(docs, evaluate_rules(docs, rules, fence), F.col("kept"))


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    fence: float = FENCE_MULTIPLIER,
    prior_weight: int = PRIOR_DOCUMENTS,
) -> DataFrame:
    """Return the ``compute_metrics`` columns, ``failed_rules`` and the ``kept`` flag for each row of ``docs``.

    A document is kept if it passes the base check and, for every rule, is within ``fence`` times the spread of
    its group's quartiles, with a tolerance for count noise. Limits are inclusive. A null language or source
    forms its own group. Duplicate rows all contribute to the quartiles and get the same result.
    Empty input returns no rows.
    """
    metrics = pin(compute_metrics(docs))
    return apply_limits(
        metrics,
        limits(pin(build_rule_sketches(metrics, rules)), rules, fence, prior_weight),
        rules,
    )


def compute_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's identity columns, group keys and metrics over its full ``text``, dropping other columns.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts
    words in any trigram that occurs more than once. ``base_failed`` flags texts that are too short or too
    repetitive regardless of group. This includes null and empty texts, whose counts are all 0.
    """
    texts = docs.select(
        *row_identity(docs),
        *(F.col(key).cast("string").alias(key) for key in GROUP_KEYS),
        "text",
    )
    metrics = annotate(
        texts,
        "text",
        count_features,
        ", ".join(f"{name} long" for name in METRIC_COLUMNS),
    ).drop("text")
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return metrics.withColumn("base_failed", F.expr(base_failed))


def build_rule_sketches(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a sketch per group and ``rule`` from documents that pass the base check. Results can be unioned."""
    ratios = [
        F.try_divide(F.expr(rule.count), F.expr(rule.per))
        .cast("double")
        .alias(rule.name)
        for rule in rules
    ]
    unpivoted = (
        metrics.where("NOT base_failed")
        .select(*GROUP_KEYS, *ratios)
        .unpivot(list(GROUP_KEYS), None, "rule", "value")
    )
    return build_sketches(unpivoted, [*GROUP_KEYS, "rule"], "value")


def limits(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    fence: float = FENCE_MULTIPLIER,
    prior_weight: int = PRIOR_DOCUMENTS,
) -> DataFrame:
    """Compute each group's ``limits``, a map from rule name to its ``low`` and ``high`` fence.

    Each group's parent level acts as a prior worth ``prior_weight`` additional documents.
    """
    blended = sketches
    for depth in range(len(GROUP_KEYS)):
        blended = blend_with_priors(
            sketches,
            [*GROUP_KEYS[: depth + 1], "rule"],
            blended,
            [*GROUP_KEYS[:depth], "rule"],
            prior_weight,
        )
    group_quantiles = estimate_quantiles(blended, [*GROUP_KEYS, "rule"], QUANTILES)
    low_tail, q1, q3, high_tail = map(F.col, QUANTILES)
    tail_share = F.create_map(
        *(F.lit(item) for rule in rules for item in (rule.name, rule.tail_share))
    )
    margin = fence * F.greatest(
        q3 - q1, tail_share[F.col("rule")] * (high_tail - low_tail)
    )
    low = F.when(
        F.col("rule").isin([rule.name for rule in rules if rule.two_sided]), q1 - margin
    )
    fences = F.struct("rule", F.struct(low.alias("low"), (q3 + margin).alias("high")))
    return group_quantiles.groupBy(*GROUP_KEYS).agg(
        F.map_from_entries(F.collect_list(fences)).alias("limits")
    )


def apply_limits(
    metrics: DataFrame, group_limits: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add the ``failed_rules`` and ``kept`` columns. Only the base check applies to groups without limits."""
    failures = []
    for rule in rules:
        count = F.expr(rule.count)
        denominator = F.expr(rule.per)
        fences = F.try_element_at("limits", F.lit(rule.name))
        excess = F.greatest(
            fences["low"] * denominator - count, count - fences["high"] * denominator
        )
        failures.append(F.when(excess > NOISE_MULTIPLIER * F.sqrt(count), rule.name))
    joined = lookup_join(
        metrics, with_join_hint(group_limits), GROUP_KEYS, "left", nulls_match=True
    )
    evaluated = joined.select(
        *metrics.columns, F.array_compact(F.array(*failures)).alias("failed_rules")
    )
    return evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND size(failed_rules) = 0")
    )


def count_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)
    data = words.data

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, words.text_bounds[:-1], dtype=np.int64)

    def count_per_text(text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=len(texts))

    has_word = words.count_between(words.line_bounds) > 0
    return {
        "n_words": words.per_text,
        # Count code points by skipping UTF-8 continuation bytes.
        "word_chars": count_bytes(words.inside & (data >> 6 != 0b10)),
        "n_symbols": count_bytes(np.isin(np.arange(256), list(SYMBOLS))[data]),
        "n_dup_lines": count_per_text(
            words.text_of_line[has_word & arrays.duplicate_mask(words.numbered_lines())]
        ),
        "n_repeat_words": count_per_text(
            words.text_of_word[_in_repeated_trigram(words)]
        ),
        "n_lines": count_per_text(words.text_of_line[has_word]),
        "n_capitals": count_bytes((data >= ord("A")) & (data <= ord("Z"))),
    }


def _in_repeated_trigram(words: Words) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text.

    Trigrams are compared by exact integer ids, not hashes. Re-encoding the bigrams keeps the ids within 64 bits.
    """
    (word_ids, vocab), text_ids = words.numbered(), words.text_of_word
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigram_ids = (text_ids[starts] * len(vocab) + word_ids[starts]) * len(
        vocab
    ) + word_ids[starts + 1]
    bigram_ids = np.unique(bigram_ids, return_inverse=True)[1]
    _, trigram_ids, counts = np.unique(
        bigram_ids * len(vocab) + word_ids[starts + 2],
        return_inverse=True,
        return_counts=True,
    )
    mask = np.zeros(len(word_ids), bool)
    mask[starts[counts[trigram_ids] > 1, None] + np.arange(3)] = True
    return mask
