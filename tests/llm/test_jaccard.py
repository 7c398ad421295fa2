import random
from fractions import Fraction
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlight.llm.jaccard import regions
from ledgerlight.llm.jaccard.groups import drop_near_duplicates, jaccard_join
from ledgerlight.llm.jaccard.metric_join import MetricJoin
from ledgerlight.llm.jaccard.shingles import ShingleSets
from ledgerlight.llm.jobs import near_duplicate_groups
from ledgerlight.operators.frames import create_literal_df
from tests.helpers import assert_matches_spec, to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
    split_words,
)


def make_shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def all_links(texts, width, threshold):
    sets = [make_shingles(text, width) for text in texts]
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in permutations(range(len(sets)), 2)
    )
    return {
        (a, b)
        for a, b, overlap in overlaps
        if overlap and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap)
    }


def brute_force_clusters(rows, width, threshold):
    edges = all_links([row[1] for row in rows], width, threshold)
    clusters = [{index} for index in range(len(rows))]
    for a, b in edges:
        if clusters[a] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    for index, (doc_id, text, *_) in enumerate(rows):
        min_doc_id = min(
            (
                rows[member][0]
                for member in clusters[index]
                if rows[member][0] is not None
            ),
            default=None,
        )
        yield doc_id, len(make_shingles(text, width)), min_doc_id, sum(
            a == index for a, _ in edges
        )


def make_near_duplicates(seed):
    """Generate near-duplicate texts: a dense cluster, a chain of successive edits, small clusters and singletons."""
    rng = random.Random(seed)

    def replace_random_words(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = str(rng.random())
        return " ".join(words)

    texts = [
        replace_random_words(prose(seed, 100), rng.randint(0, 4)) for _ in range(90)
    ]
    for _ in range(90):
        texts.append(replace_random_words(texts[-1], 1))
    texts += [
        replace_random_words(prose(seed + 1 + member // 3, 60), member % 3)
        for member in range(45)
    ]
    texts += [prose(99, 50) + " " + prose(100 + size, size) for size in range(1, 30)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "0.85", "1"])
def test_find_similar_pairs_emits_each_pair_of_home_members_once(threshold):
    texts = make_near_duplicates(1)
    is_home = np.arange(len(texts)) % 4 > 0
    batches = regions.find_similar_pairs(
        ShingleSets.of_texts(pa.array(texts), 4), is_home, Fraction(threshold)
    )
    pairs = [pair for batch in batches for pair in zip(*batch)]
    assert sorted(pairs) == sorted(
        pair for pair in all_links(texts, 4, Fraction(threshold)) if is_home[pair[0]]
    )


def test_pivots_partition_clusters_without_replication():
    sets = ShingleSets.of_texts(
        pa.array([f"{prose(member % 3, 80)} {member}" for member in range(12)]), 4
    )
    assignments = regions.assign_to_cells(
        sets,
        np.ones(12, bool),
        regions.choose_pivots(sets.take(np.array([0, 1, 3]))),
        0.2,
    )
    assert sorted(zip(assignments.member, assignments.cell, assignments.home)) == [
        (member, member % 3, True) for member in range(12)
    ]


@pytest.mark.parametrize("count_links", [True, False])
def test_regions_exceeding_task_capacity_match_brute_force(spark, count_links):
    rows = list(enumerate(make_near_duplicates(2)))
    result_df = jaccard_join(
        make_documents_df(spark, rows), 4, 0.85, count_links=count_links, capacity=40
    )
    result_df = result_df.drop("row_key", "is_first")
    assert to_multiset(result_df) == to_multiset(
        row[: 3 + count_links]
        for row in brute_force_clusters(rows, 4, Fraction("0.85"))
    )


def test_metric_join_is_exact_without_prepartitioning(spark):
    texts = sorted(set(make_near_duplicates(3)))
    sets = ShingleSets.of_texts(pa.array(texts), 5)
    digests = sets.digests().to_pylist()
    shingles_df = create_literal_df(
        spark,
        zip(digests, sets.to_binaries().to_pylist()),
        "digest binary, shingles binary",
    )
    shingles_df = shingles_df.withColumns(
        {"region": F.lit(0).cast("long"), "copies": F.lit(1).cast("long")}
    )
    rows_by_digest = {
        row.digest: row
        for row in MetricJoin(Fraction("0.8"), True, 60).run(shingles_df).collect()
    }
    expected = [
        row
        for row in brute_force_clusters(list(enumerate(texts)), 5, Fraction("0.8"))
        if row[3]
    ]
    assert {digest: row.n_links for digest, row in rows_by_digest.items()} == {
        digests[row[0]]: row[3] for row in expected
    }
    assert all(
        rows_by_digest[digests[row[0]]].component
        == rows_by_digest[digests[row[2]]].component
        for row in expected
    )
    assert len({row.component for row in rows_by_digest.values()}) == len(
        {row[2] for row in expected}
    )


def make_overlapping_documents(n_docs):
    """Generate documents of four paragraphs, each shared with one other document. Every tenth has a near duplicate."""
    paragraphs = [
        " ".join(f"p{index}w{word}" for word in range(30))
        for index in range(2 * n_docs)
    ] * 2
    random.Random(n_docs).shuffle(paragraphs)
    texts = [
        "\n".join(paragraphs[start : start + 4]) for start in range(0, 4 * n_docs, 4)
    ]
    return list(enumerate([*texts, *(f"{text} more" for text in texts[::10])]))


def test_join_input_scales_linearly_with_shared_paragraphs(spark, monkeypatch):
    original_join, row_counts = MetricJoin._join, []

    def counting_join(self, members):
        row_counts[-1] += members.count()
        return original_join(self, members)

    monkeypatch.setattr(MetricJoin, "_join", counting_join)
    for n_docs in (600, 2400):
        row_counts.append(0)
        result_df = jaccard_join(
            make_documents_df(spark, make_overlapping_documents(n_docs)),
            4,
            0.85,
            capacity=100,
        ).drop("row_key", "is_first")
        if n_docs == 600:
            assert to_multiset(result_df) == to_multiset(
                brute_force_clusters(
                    make_overlapping_documents(n_docs), 4, Fraction("0.85")
                )
            )
    assert 600 < row_counts[0] < 6 * 600 and row_counts[1] < 4.6 * row_counts[0]


def test_deduplicates_edge_case_rows_and_pair_exactly_at_threshold(spark):
    numbers = [str(number) for number in range(24)]
    rows = [
        *EDGE_CASE_ROWS,
        (1, " ".join(numbers)),
        (2, "\n".join(numbers[:20])),
        (3, "Two WORDS"),
        (4, "two\twords"),
    ]
    rows += [
        (5, "two"),
        (6, "É"),
        (7, "é"),
        (8, EDGE_CASE_ROWS[3][1]),
        (9, EDGE_CASE_ROWS[9][1] + " and more"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    expected = list(brute_force_clusters(rows, 5, Fraction("0.8")))
    assert (2, 16, 1, 1) in expected
    assert to_multiset(
        jaccard_join(docs_df).drop("row_key", "is_first")
    ) == to_multiset(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        zip([900, 901, 902, None, 904, 904, 906, 908, -909, 1, 3, 5, 6, 7, 8, 9])
    )


def test_empty_input_returns_no_groups(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []


def test_near_duplicate_groups_matches_sql_spec(spark, medium_dir):
    assert_matches_spec(
        near_duplicate_groups(spark, medium_dir), "near_duplicate_groups", medium_dir
    )
