from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerlight.llm.jobs import source_mix
from ledgerlight.llm.mixing import (
    round_robin_weights,
    mix_corpus,
    named_weights,
    plan_mix,
)
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
    split_words,
)


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while weights:
        size_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source in weights
            if size_per_weight * weights[source] > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                size_per_weight * weights.pop(source), 3 * sizes[source]
            )
    return targets


def assert_matches_targets(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows = by_source[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx(
            [float(target)] * len(rows)
        )
        assert abs(sum(row.size * row.copies for row in rows) - target) <= max(
            row.size for row in rows
        )
        assert all(
            row.copies <= 3 and abs(row.copies - target / max(sizes[source], 1)) < 1
            for row in rows
        )


def test_sources_meet_targets_on_sample_tables(spark, medium_dir):
    plan = source_mix(spark, medium_dir)
    assert (
        plan.schema[1:5].simpleString()
        == "struct<size:bigint,source_size:bigint,target:double,taken:bigint>"
    )
    assert_matches_targets(plan.collect())


def test_copy_counts_follow_systematic_sampling(spark, medium_dir):
    offset = F.pmod(F.xxhash64("source", F.lit(7)), F.lit(10**9))
    plan = (
        source_mix(spark, medium_dir, seed=7)
        .withColumn("offset", offset)
        .orderBy("size", "doc_id")
        .collect()
    )
    running_sums = {row.source: Fraction(row.offset, 10**9) for row in plan}
    for row in plan:
        previous_sum = running_sums[row.source]
        running_sums[row.source] += Fraction(row.target) / row.source_size
        assert row.copies == sum(
            previous_sum < integer <= running_sums[row.source]
            for integer in range(int(previous_sum) + 5)
        )


def test_plan_redistributes_excess_and_is_independent_of_partitioning(spark, configure):
    counts = {
        "a": 2,
        "b": 30,
        "c": 400,
        "d": 70,
        "￮": 9,
        "\N{GRINNING FACE}": 50,
        None: 3,
    }
    rows = [
        (doc_id, prose(doc_id, 5 + doc_id % 23), "en", source)
        for source, count in counts.items()
        for doc_id in range(count)
    ]
    docs = make_documents_df(spark, [*rows, (1, None, "en", "silent")])
    plan = plan_mix(docs, round_robin_weights([5, 2, 1])).collect()
    assert_matches_targets(plan)
    assert {row.copies for row in plan if row.source == "a"} == {3}
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.ledgerlight.broadcastBytes": -1,
        }
    )
    assert to_multiset(
        plan_mix(docs.repartition(7), round_robin_weights([5, 2, 1]))
    ) == to_multiset(plan)


def test_edge_case_rows_are_planned_individually_and_keep_all_columns(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    plan = plan_mix(docs, round_robin_weights([5, 2, 1])).collect()
    assert to_multiset((row.doc_id, row.size) for row in plan) == to_multiset(
        (row[0], len(split_words(row[1]))) for row in EDGE_CASE_ROWS
    )
    assert_matches_targets(plan)
    mixed_df = mix_corpus(docs, round_robin_weights([5, 2, 1]))
    assert mixed_df.dtypes == docs.dtypes
    output_counts = Counter(
        (row.doc_id, len(split_words(row.text))) for row in mixed_df.collect()
    )
    assert output_counts == Counter(
        (row.doc_id, row.size) for row in plan for _ in range(row.copies)
    )


def test_unlisted_sources_are_excluded_and_share_scales_output(spark):
    docs = make_documents_df(
        spark, [(doc_id, "one two", "en", "abc"[doc_id % 3]) for doc_id in range(120)]
    )
    assert to_multiset(
        mix_corpus(docs, named_weights({"a": 3, "b": 1}), share=0.5).select("source")
    ) == {("a",): 45, ("b",): 15}


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix_corpus(make_documents_df(spark, []), round_robin_weights([1])).count() == 0
    )
