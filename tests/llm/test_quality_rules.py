from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlight.llm import quality_rules
from ledgerlight.llm.jobs import rule_verdicts
from ledgerlight.llm.quality_rules import (
    METRIC_COLUMNS,
    count_features,
    filter_by_rules,
    evaluate_rules,
)
from ledgerlight.llm.quantiles import (
    RELATIVE_ERROR,
    merge_sketches,
    estimate_quantiles,
    build_sketches,
)
from ledgerlight.operators.frames import create_literal_df
from ledgerlight.sources.tables import TableReader
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
    split_words,
)


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_text_with_symbols(seed):
    """Return synthetic text with a symbol inserted before every space."""
    return prose(seed, 200).replace(" ", "# ")


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "b ", "a\n", "\n", "\r", "é#", "\x85"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_feature_counts_match_reference(texts):
    features = count_features(pa.array(texts))
    assert list(zip(*(features[name] for name in METRIC_COLUMNS[:5]))) == list(
        map(plain_counts, texts)
    )


def test_merged_sketches_match_global_sketch_and_meet_error_bound(spark):
    values = [0.0] * 300 + np.random.default_rng(1).lognormal(0, 3, 1700).tolist()
    rows = [(i % 3, value) for i, value in enumerate([*values, None])]
    df = create_literal_df(spark, rows, "day int, value double")
    daily_sketches = build_sketches(df, ["day"], "value")
    assert to_multiset(merge_sketches(daily_sketches, [])) == to_multiset(
        build_sketches(df, [], "value")
    )
    estimates = estimate_quantiles(
        daily_sketches, [], {"low": 0.1, "middle": 0.5, "high": 0.99}
    ).first()
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert list(estimates) == pytest.approx([2000, *exact], rel=RELATIVE_ERROR * 1.001)


def test_thresholds_are_per_group_and_small_groups_shrink_to_language_prior(spark):
    rows = [(doc_id, prose(doc_id, 200), "en", "news") for doc_id in range(200)]
    rows += [
        (doc_id, make_text_with_symbols(doc_id), "en", None)
        for doc_id in range(200, 240)
    ]
    rows += [
        (doc_id, make_text_with_symbols(doc_id), "de", f"site{doc_id}")
        for doc_id in range(240, 280)
    ]
    rows += [
        (300, make_text_with_symbols(1), "en", "news"),
        (301, make_text_with_symbols(2), "en", "tiny"),
        (302, prose(3, 49)),
    ]
    rejected_df = (
        evaluate_rules(make_documents_df(spark, rows))
        .where("NOT kept")
        .select("doc_id", "base_failed", "failed_rules")
    )
    expected = [
        (300, False, ["word_length", "symbols"]),
        (301, False, ["symbols"]),
        (302, True, []),
    ]
    assert to_multiset(rejected_df) == to_multiset(expected)


def reference_thresholds(metrics, group, rule):
    """Return a group's outlier thresholds and error tolerance from exact quantiles, weighted to blend in the priors."""
    same_language = metrics.lang == group[0]
    weights = np.ones(len(metrics))
    for mask in (same_language, same_language & (metrics.source == group[1])):
        weights = mask + quality_rules.PRIOR_DOCUMENTS * weights / weights.sum()
    values = metrics[rule.count] / metrics[rule.per]
    probabilities = list(quality_rules.QUANTILES.values())
    low_tail, lower, upper, high_tail = np.quantile(
        values, probabilities, method="inverted_cdf", weights=weights
    )
    margin = 3 * max(upper - lower, rule.tail_share * (high_tail - low_tail))
    error = RELATIVE_ERROR * (upper + 6 * max(upper, rule.tail_share * high_tail))
    return lower - margin if rule.two_sided else -np.inf, upper + margin, error


def test_rule_results_match_exact_quantiles_within_sketch_error(spark, large_dir):
    evaluated_pdf = (
        evaluate_rules(TableReader(spark, large_dir)["documents"])
        .where("NOT base_failed")
        .toPandas()
    )
    upper_thresholds = {rule.name: set() for rule in quality_rules.RULES}
    borderline_count = 0
    for group, rows in evaluated_pdf.groupby(["lang", "source"]):
        must_reject = may_reject = np.zeros(len(rows), bool)
        for rule in quality_rules.RULES:
            (low, high, error), count, denominator = (
                reference_thresholds(evaluated_pdf, group, rule),
                rows[rule.count],
                rows[rule.per],
            )
            excess = np.maximum(
                low * denominator - count, count - high * denominator
            ) - 2 * np.sqrt(count)
            must_reject = must_reject | (excess > error * denominator)
            may_reject = may_reject | (excess > -error * denominator)
            upper_thresholds[rule.name].add(high)
        assert not (rows.kept & must_reject).any() and (rows.kept | may_reject).all()
        borderline_count += (may_reject & ~must_reject).sum()
    assert (
        borderline_count < len(evaluated_pdf) / 200
        and min(map(len, upper_thresholds.values())) >= 10
    )


def test_thresholds_change_smoothly_with_group_size(spark):
    rng = np.random.default_rng(2)
    baseline_values = rng.normal(5, 0.2, 20_000).tolist()
    group_values = rng.normal(5.3, 0.2, 45).tolist()
    rows = [("web", value) for value in baseline_values] + [
        (str(size), value) for size in range(15, 45) for value in group_values[:size]
    ]
    values_df = create_literal_df(
        spark, rows, "source string, value double"
    ).selectExpr("*", "'en' lang", "'capitals' rule")
    threshold_rows = (
        quality_rules.limits(
            build_sketches(values_df, ["lang", "source", "rule"], "value")
        )
        .orderBy("source")
        .collect()
    )
    *group_thresholds, baseline_threshold = (
        row.limits["capitals"].high for row in threshold_rows
    )
    assert (
        np.abs(np.diff(group_thresholds)).max() < 0.25
        and min(group_thresholds) > baseline_threshold + 0.1
    )


def test_drops_low_quality_and_keeps_clean_sample_documents(spark, large_dir):
    evaluated_df = rule_verdicts(spark, large_dir)
    assert [dtype for _, dtype in evaluated_df.dtypes[:8]] == ["bigint"] * 6 + [
        "boolean"
    ] * 2
    rows = (
        evaluated_df.where("NOT base_failed")
        .join(TableReader(spark, large_dir)["labels"], "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.quality]) >= 0.99
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.05


def test_evaluates_all_edge_case_rows_and_filter_preserves_schema(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    evaluated_rows = (
        evaluate_rules(docs).select("doc_id", *METRIC_COLUMNS[:5], "kept").collect()
    )
    assert to_multiset(row[:-1] for row in evaluated_rows) == to_multiset(
        (row[0], *plain_counts(row[1])) for row in EDGE_CASE_ROWS
    )
    filtered_df = filter_by_rules(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert to_multiset(filtered_df.select("doc_id")) == {
        (None,): 1,
        (904,): 3,
        (907,): 1,
    }
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        row[:1] for row in evaluated_rows if row.kept
    )


def test_empty_input_returns_no_results(spark):
    assert evaluate_rules(make_documents_df(spark, [])).collect() == []
