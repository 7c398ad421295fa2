from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlight.llm.support.batches import chunks
from ledgerlight.llm.support.rows import (
    row_identity,
    exclusive_prefix_sum,
    replicate_rows,
)
from ledgerlight.llm.support.training import (
    is_held_out,
    collect_labelled_sample,
    minimise_lbfgs,
)
from ledgerlight.llm.support.words import Words
from ledgerlight.operators.frames import create_literal_df
from tests.helpers import to_multiset, column
from tests.llm.corpus import make_documents_df, split_words


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab é\N{GRINNING FACE}\n\t\0\x1c", max_size=40), max_size=6
    )
)
def test_words_match_regex_and_hash_consistently_without_collisions(texts):
    words = Words(pa.array([None, *texts], pa.string())[1:])
    word_ids, vocabulary = words.numbered()
    expected = [word for text in texts for word in split_words(text)]
    assert [word.decode() for word in vocabulary.take(word_ids).to_pylist()] == expected
    assert words.per_text.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(words.hashes()))
        == len(set(expected))
    )


def test_chunks_cover_all_texts_without_splitting_long_ones():
    texts = pa.array(["aaaa", "bbbb", "c" * 50, "", None, "dd"])
    assert list(chunks(texts, 8)) == [slice(0, 2), slice(2, 3), slice(3, 6)]


def test_prefix_sum_spans_partitions_for_hot_key_with_ties(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(3000).selectExpr(
        "if(id % 10 = 0, null, 'hot') AS source", "id % 7 AS size"
    )
    rows = exclusive_prefix_sum(df, ["source"], ["size"], "size", "before").collect()
    for source in ("hot", None):
        source_rows = sorted(
            (row.size, row.before) for row in rows if row.source == source
        )
        assert [prefix_sum for _, prefix_sum in source_rows] == list(
            accumulate([size for size, _ in source_rows], initial=0)
        )[:-1]


def test_replicate_rows_sums_copy_counts_of_duplicate_rows(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "a"), (1, "a"), (1, "b"), (None, None), (2, "c")]
    ).coalesce(1)
    decisions_df = docs.select(
        *row_identity(docs), F.monotonically_increasing_id().cast("int").alias("place")
    )
    replicated_df = replicate_rows(
        docs, decisions_df, F.lit([2, 0, 3, 1, 2, 0])[F.col("place")]
    )
    assert to_multiset(replicated_df.select("doc_id", "text")) == {
        (1, "a"): 5,
        (1, "b"): 1,
        (None, None): 2,
    }


def test_holdout_split_selects_one_quarter_by_crc32(spark):
    ids = [None, *range(-5, 40)]
    result_df = create_literal_df(spark, zip(ids), "doc_id long").select(
        is_held_out().alias("held_out")
    )
    assert column(result_df, "held_out") == [
        doc_id is not None and crc32(str(doc_id).encode()) % 4 == 2 for doc_id in ids
    ]


def test_labelled_sample_respects_size_limits_and_keeps_minority_class(spark):
    docs = make_documents_df(
        spark,
        [(doc_id, f"{doc_id:10}") for doc_id in range(1000)]
        + [(0, "x" * 5000), (None, "y"), (1000, None)],
    )
    labels = docs.selectExpr(
        "doc_id", "if(doc_id = 7, null, int(doc_id % 50 = 0)) AS toxic"
    )
    row_limited = collect_labelled_sample(docs, labels, "toxic", 40, 1000)
    assert (
        len(row_limited.texts) <= 40 and Counter(row_limited.labels.tolist())[1] >= 10
    )
    byte_limited = collect_labelled_sample(
        docs.repartition(5), labels, "toxic", 40, 205
    )
    assert len(byte_limited.texts) == 20 and set(byte_limited.texts.to_pylist()) < set(
        row_limited.texts.to_pylist()
    )


def test_lbfgs_converges_on_ill_conditioned_problem():
    scales = np.array([1, 30, 900.0])
    optimum = np.array([3, -2, 1.0])
    solution = minimise_lbfgs(
        lambda x: (1 + scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)),
        np.zeros(3),
        50,
        1e-12,
    )
    assert np.allclose(solution, optimum, atol=1e-4)
