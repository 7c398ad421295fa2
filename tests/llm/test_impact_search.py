import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from ledgerlight.llm.impact_search import (
    RESCORED_PER_RESULT,
    Shard,
    build_index,
    quantise,
    search,
)
from ledgerlight.llm.jobs import nearest_vectors
from ledgerlight.operators.frames import create_literal_df
from tests.helpers import assert_matches_spec, to_multiset
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scores = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


@pytest.mark.parametrize(
    ("spread", "density"), [(1, 1), (100, 1), (100, 0.1), (10**8, 1)]
)
def test_shard_returns_exact_top_k(spread, density):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (400, 12)) * (
        rng.random((400, 12)) < density
    )
    vectors[100:250] = vectors[7]
    rows = list(enumerate(vectors.tolist()))
    hits = Shard.of(np.arange(400), vectors).top(np.arange(20), vectors[:20], 3, True)
    assert list(zip(*hits)) == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows, rows[:20], 3)
    ]


def test_queries_terminate_early_and_rescore_few_candidates():
    vectors = np.random.default_rng(0).normal(0, 32, (5000, 64)).astype(np.int64)
    shard = Shard.of(np.arange(5000), vectors)
    query_indices, _, postings_read = shard.possible_members(
        vectors[:50].astype(float), np.ones((5000, 50), bool), 5
    )
    assert np.bincount(
        query_indices
    ).max() <= 5 * RESCORED_PER_RESULT and postings_read < 0.8 * 50 * len(shard.rows)


def test_sparse_queries_read_only_nonzero_dimensions_and_high_min_score_skips_shard():
    rng = np.random.default_rng(1)
    vectors = rng.integers(1, 99, (2000, 500)) * (rng.random((2000, 500)) < 0.02)
    shard = Shard.of(np.arange(2000), vectors)
    allowed_mask = np.ones((2000, 100), bool)
    matching_postings = np.count_nonzero(vectors, axis=0) @ np.count_nonzero(
        vectors[:100], axis=0
    )
    assert (
        0
        < shard.possible_members(vectors[:100].astype(float), allowed_mask, 5).postings
        <= matching_postings
    )
    query_indices, _, postings_read = shard.possible_members(
        vectors[:100].astype(float), allowed_mask, 5, floors=1e6
    )
    assert len(query_indices) == postings_read == 0


def test_ranks_large_magnitude_vectors_and_raises_only_on_actual_overflow(spark):
    def search_top_k(k, query, *candidates):
        embeddings_df = create_literal_df(
            spark,
            enumerate([query, *candidates]),
            "vec_id long, embedding array<double>",
        )
        vectors_df = quantise(embeddings_df, 256)
        return (
            search(build_index(vectors_df), vectors_df.where("vec_id = 0"), k)
            .select("vec_id", "score")
            .collect()
        )

    assert search_top_k(1, [1.0, 0.0], [3.0, 0.0], [2e7, 0.0]) == [
        (2, 256 * 256 * 20_000_000)
    ]
    assert search_top_k(1, [2e9, 2e9], [2e9, -2e9], [-2e9, -2e9]) == [(1, 0)]
    for overflow_vector in ([2e9, 2e9], [-2e9, -2e9], [1e30]):
        with pytest.raises(PySparkException, match="does not fit 64 bits"):
            search_top_k(1, [2e9, 2e9], overflow_vector)


def test_sharded_search_matches_brute_force_with_ties_duplicates_and_ragged_vectors(
    spark,
):
    rng = np.random.default_rng(5)
    rows = [
        (vec_id, rng.integers(-3, 4, rng.integers(0, 7)).tolist())
        for vec_id in range(-20, 200)
    ]
    rows += [(vec_id, [9, 9, 9]) for vec_id in range(200, 300)] + rows[:30]
    vectors_df = create_literal_df(spark, rows, VECTOR_SCHEMA)
    hits_df = search(
        build_index(vectors_df, shard_rows=60),
        vectors_df.where("vec_id % 10 = 0"),
        4,
        block_rows=12,
    )
    assert to_multiset(hits_df) == to_multiset(
        brute_force_top_k(
            rows, [row for row in dict(rows).items() if row[0] % 10 == 0], 4
        )
    )


def test_drops_invalid_vectors_and_small_index_returns_fewer_than_k_hits(spark):
    invalid_rows = [
        (None, [1.0]),
        (2, None),
        (3, [1.0, None]),
        (4, [math.nan]),
        (5, [-math.inf]),
    ]
    rows = [(0, [0.5, -0.001]), (1, [-1.0, 0.999]), *invalid_rows]
    embeddings_df = create_literal_df(
        spark, rows, "vec_id long, embedding array<float>"
    )
    vectors_df = quantise(with_conflicting_columns(embeddings_df), 256)
    assert to_multiset(vectors_df) == {(0, (128, -1)): 1, (1, (-256, 255)): 1}
    assert to_multiset(search(build_index(vectors_df), vectors_df, 5)) == {
        (0, 1, 1, -33023): 1,
        (1, 1, 0, -33023): 1,
    }
    assert search(build_index(vectors_df.limit(0)), vectors_df, 5).collect() == []


def test_nearest_vectors_matches_sql_spec(spark, large_dir):
    assert_matches_spec(nearest_vectors(spark, large_dir), "nearest_vectors", large_dir)
