import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from ledgerlight.llm.jobs import benchmark_matches, term_index
from ledgerlight.llm.lexical_search import (
    BM25Params,
    ShardSearcher,
    build_index,
    build_inverted_shard,
    search,
)
from ledgerlight.operators.frames import create_literal_df
from tests.helpers import assert_matches_spec, to_multiset, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

QUERY_SCHEMA = "query_id long, text string"


def count_terms(text):
    return Counter(
        term.decode()
        for term in re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    )


class ReferenceIndex:
    def __init__(self, rows):
        self.counts = [
            (row[0], counts) for row in rows if (counts := count_terms(row[1]))
        ]
        self.totals = len(self.counts), sum(counts.total() for _, counts in self.counts)
        doc_freqs = Counter(term for _, counts in self.counts for term in counts)
        self.weights = Counter(
            {
                term: math.floor(
                    1000 * math.log((2 * len(self.counts) + 2) / (2 * doc_freq + 1))
                )
                for term, doc_freq in doc_freqs.items()
            }
        )

    def best(self, text, k, k1=8, b=90):
        doc_scores = []
        query_terms = count_terms(text).keys()
        for doc_id, tf in self.counts:
            length_norm = 100 - b + b * tf.total() * self.totals[0] // self.totals[1]
            term_scores = (
                self.weights[term]
                * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
                for term in query_terms & tf
            )
            doc_scores.append((doc_id, sum(term_scores)))
        return sorted(
            (hit for hit in doc_scores if hit[1]),
            key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0),
        )[:k]

    def ranked(self, queries, k, *bm25_params):
        return [
            (query_id, rank, *hit)
            for query_id, text in queries
            for rank, hit in enumerate(self.best(text, k, *bm25_params), 1)
        ]


def search_single_shard(rows, text, k, min_score=None):
    """Run one query against a single shard and return the hits and the searcher."""
    reference = ReferenceIndex(rows)
    shard = build_inverted_shard(*map(pa.array, zip(*rows)))
    searcher = ShardSearcher(
        shard,
        BM25Params().damping(shard["lengths"].flatten().to_numpy(), *reference.totals),
    )
    terms = sorted(
        ((reference.weights[term], term) for term in count_terms(text)), reverse=True
    )
    query_block = {
        "query_id": [0],
        "terms": [[{"weight": weight, "term": term} for weight, term in terms]],
    }
    hits = searcher.answer(
        pa.table({**query_block, "floor": pa.array([min_score], pa.int64())}), k
    )
    return list(zip(hits["key"].to_pylist(), hits["score"].to_pylist())), searcher


@pytest.mark.parametrize("seed", range(30))
def test_shard_returns_exact_top_k_with_ties_and_min_score(seed):
    rng = random.Random(seed)

    def make_text(max_words):
        return " ".join(
            rng.choices(
                "abcdefghij", [2**-n for n in range(10)], k=rng.randint(1, max_words)
            )
        )

    rows = [(key, make_text(6)) for key in rng.sample(range(999), 150)]
    query = make_text(30)
    k = rng.choice([1, 4, 200])
    expected = ReferenceIndex(rows).best(query, k)
    assert search_single_shard(rows, query, k)[0] == expected
    min_score = rng.choice(expected)[1]
    assert search_single_shard(rows, query, k, min_score)[0] == [
        hit for hit in expected if hit[1] >= min_score
    ]


def test_frequent_terms_create_no_accumulators_and_high_min_score_skips_shard():
    passage = prose(0, 30)
    rows = [
        (key, f"{prose(key, 150)} {passage * (key % 200 == 0)}")
        for key in range(1, 2001)
    ]
    expected = ReferenceIndex(rows).best(passage, 2000)
    hits, searcher = search_single_shard(rows, passage, 10)
    matching_postings = sum(
        len(count_terms(text).keys() & count_terms(passage)) for _, text in rows
    )
    assert hits == expected[:10] and len(expected) == 2000
    assert searcher.created < 2000 / 5 and searcher.updates < matching_postings / 20
    hits, searcher = search_single_shard(rows, passage, 10, 3 * expected[0][1])
    assert (hits, searcher.updates) == ([], 0)


@pytest.mark.parametrize(
    ("block_terms", "scoring", "broadcast_bytes"),
    [
        (1 << 16, BM25Params(), 1 << 26),
        (900, BM25Params(12, 75), 1 << 26),
        (900, BM25Params(12, 75), -1),
    ],
)
def test_sharded_search_matches_brute_force_on_edge_case_rows(
    spark, configure, block_terms, scoring, broadcast_bytes
):
    configure({"spark.ledgerlight.broadcastBytes": broadcast_bytes})
    rows = [
        *EDGE_CASE_ROWS,
        *((key, prose(key % 90, 40)) for key in range(300)),
        (300, "É snake_case R2D2"),
        (301, "?!"),
    ]
    queries = [(key, prose(key, 12)) for key in range(20)] + list(
        enumerate([row[1] for row in EDGE_CASE_ROWS], 20)
    )
    queries += [(40, "é"), (41, "É CASE,r2d2"), (42, "unheard"), (None, "ba de")]
    index = build_index(
        with_conflicting_columns(make_documents_df(spark, rows)), shard_bytes=4_000
    )
    queries_df = with_conflicting_columns(
        create_literal_df(spark, [*queries, *queries[:3], (None, "de")], QUERY_SCHEMA)
    )
    hits_df = search(index, queries_df, 5, scoring, block_terms=block_terms)
    assert index.n_shards > 15 and to_multiset(hits_df) == to_multiset(
        ReferenceIndex(rows).ranked(queries, 5, *scoring)
    )


def test_broadcasts_query_blocks_instead_of_shuffling_shards(spark):
    rows = [
        (key, prose(key, 40))
        for key in range(2 * spark.sparkContext.defaultParallelism)
    ]
    index = build_index(make_documents_df(spark, rows), shard_bytes=1)
    queries = [(key, prose(key, 12)) for key in range(9)]
    hits_df = search(
        index, create_literal_df(spark, queries, QUERY_SCHEMA), 3, block_terms=10
    )
    assert "lane" not in get_executed_plan(hits_df) and to_multiset(
        hits_df
    ) == to_multiset(ReferenceIndex(rows).ranked(queries, 3))


def test_term_in_every_document_scores_zero(spark):
    index = build_index(
        make_documents_df(
            spark, [(key, "all" if key else "all one") for key in range(600)]
        )
    )
    hits_df = search(
        index, create_literal_df(spark, [(1, "all"), (2, "one all")], QUERY_SCHEMA), 3
    )
    assert to_multiset(hits_df.drop("score")) == to_multiset([(2, 1, 0)])


def test_empty_input_returns_no_hits(spark):
    docs_df = make_documents_df(spark, [(1, "word"), (2, None)])
    queries_df = create_literal_df(spark, [(1, "word")], QUERY_SCHEMA)
    assert search(build_index(docs_df.limit(0)), queries_df, 3).collect() == []
    assert search(build_index(docs_df), queries_df.limit(0), 3).collect() == []


def test_benchmark_matches_job_matches_sql_spec(spark, medium_dir):
    assert_matches_spec(
        benchmark_matches(spark, medium_dir), "benchmark_matches", medium_dir
    )


def test_separately_stored_indexes_rank_as_one_corpus_without_source_documents(
    spark, tmp_path
):
    old_rows = [(key, prose(key, 60)) for key in range(40)]
    new_rows = [(key, prose(key % 50, 9)) for key in range(40, 99)]
    for name, rows in {"old": old_rows, "new": new_rows, "empty": []}.items():
        make_documents_df(spark, rows).write.parquet(
            str(tmp_path / name / "documents.parquet")
        )
        term_index(spark, str(tmp_path / name)).write.parquet(
            str(tmp_path / name / "index")
        )
    queries = [(key, prose(key, 12)) for key in range(0, 50, 7)]
    create_literal_df(spark, queries, "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    index_paths = [
        str(tmp_path / name / "index") for name in ("old", "empty", "new", "old")
    ]
    hits_df = benchmark_matches(spark, str(tmp_path), k=4, indexes=index_paths)
    assert to_multiset(hits_df) == to_multiset(
        ReferenceIndex(old_rows + new_rows).ranked(queries, 4)
    )
