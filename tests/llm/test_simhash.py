import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlight.llm.jobs import fingerprint_groups
from ledgerlight.llm.simhash import variants
from ledgerlight.llm.simhash.fingerprints import compute_fingerprints
from ledgerlight.llm.simhash.groups import (
    add_fingerprints,
    drop_simhash_duplicates,
    from_hex,
    simhash_groups,
    to_hex,
)
from ledgerlight.operators.frames import create_literal_df
from ledgerlight.sources.tables import TableReader
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text, shingle_size=3):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = np.array(
        [
            xxh64_intdigest(b" ".join(words[start : start + shingle_size]), 42)
            for start in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def signed(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def find_close_pairs(fingerprints, max_distance):
    values = np.array(list(fingerprints), np.uint64)
    return (
        (int(a), b)
        for a in values
        for b in values[np.bitwise_count(values ^ a) <= max_distance].tolist()
    )


def reference_clusters(rows):
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    distinct = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(distinct, find_close_pairs(distinct, 3))
    min_ids = dict(
        sorted(
            (
                (fingerprint, doc_id)
                for doc_id, fingerprint in doc_fingerprints
                if doc_id is not None
            ),
            reverse=True,
        )
    )
    for doc_id, fingerprint in doc_fingerprints:
        yield doc_id, fingerprint, min(
            (
                min_ids[member]
                for member in components[fingerprint]
                if member in min_ids
            ),
            default=None,
        )


def make_clustered_fingerprints(max_distance):
    """Generate fingerprints: pairs at and just over the Hamming distance limit, a chain, and clusters with shared bits."""
    rng = random.Random(max_distance)

    def flip_bits(fingerprint, count, positions=range(64)):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(positions, count))

    fingerprints = [
        0,
        1 << 63,
        (1 << 64) - 1,
        *(rng.getrandbits(64) for _ in range(200)),
    ]
    fingerprints += [
        flip_bits(fingerprint, max_distance + i % 2)
        for i, fingerprint in enumerate(fingerprints)
    ]
    for _ in range(40):
        fingerprints.append(flip_bits(fingerprints[-1], max_distance))
    fingerprints += [
        flip_bits(fingerprints[5], rng.randint(0, 6), range(1, 64, 3))
        for _ in range(150)
    ]
    same_prefix = [
        fingerprints[6] >> 32 << 32 | rng.getrandbits(32) for _ in range(100)
    ]
    return {
        *fingerprints,
        *same_prefix,
        *(
            flip_bits(fingerprint, max_distance + i % 2)
            for i, fingerprint in enumerate(same_prefix)
        ),
    }


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé \n\t\x85\0", max_size=40), min_size=1), st.integers(1, 4)
)
def test_fingerprints_match_reference(texts, shingle_size):
    assert compute_fingerprints(pa.array(texts), shingle_size).tolist() == [
        signed(reference_fingerprint(t, shingle_size)) for t in texts
    ]


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    result_df = add_fingerprints(make_documents_df(spark, [(1, " Two\n\tWÖRDS ")]))
    assert result_df.select(
        F.col("fingerprint") == F.xxhash64(F.lit("two wÖrds"))
    ).first()[0]


@pytest.mark.parametrize(
    ("most_bits", "capacity"), [(3, 1024), (3, 6), (1, 6), (4, 40)]
)
def test_connected_components_match_brute_force(spark, most_bits, capacity):
    fingerprints = make_clustered_fingerprints(most_bits)
    df = create_literal_df(spark, zip(map(signed, fingerprints)), "fingerprint long")
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in variants.find_spanning_edges(df, most_bits, capacity).collect()
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, most_bits)
    )


def test_oversized_bucket_is_split_instead_of_compared_pairwise(spark, monkeypatch):
    original_verify = variants._verify
    max_bucket_sizes = []

    def verify_spy(candidates_df, max_distance):
        max_bucket_sizes.append(
            candidates_df.groupBy(*variants.CELL_PAIR_KEYS)
            .count()
            .agg(F.max("count"))
            .first()[0]
            or 0
        )
        return original_verify(candidates_df, max_distance)

    monkeypatch.setattr(variants, "_verify", verify_spy)
    skewed_df = (
        spark.range(5_000)
        .selectExpr("shiftrightunsigned(xxhash64(id), 32) AS fingerprint")
        .distinct()
    )
    variants.find_spanning_edges(skewed_df, 3)
    assert len(max_bucket_sizes) == 2 and max(max_bucket_sizes) < 20


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "One two"),
        (2, "one\tTWO"),
        (3, "a b c d"),
        (4, EDGE_CASE_ROWS[9][1] + " and more"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "fingerprint", F.lit("")
    )
    expected = list(reference_clusters(rows))
    assert {(902, 0, 900), (None, 0, 900)} <= set(expected) and expected[9][2] == 4
    result_df = simhash_groups(docs).select("doc_id", "fingerprint", "component_id")
    assert to_multiset(result_df) == to_multiset(
        (doc_id, signed(fingerprint), component_id)
        for doc_id, fingerprint, component_id in expected
    )
    deduplicated_df = drop_simhash_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        zip([900, None, 904, 904, 906, 908, -909, 1, 3, 4])
    )


def test_empty_input_returns_no_clusters(spark):
    assert simhash_groups(make_documents_df(spark, [])).collect() == []


def test_sample_document_clusters_match_brute_force(spark, large_dir):
    expected = list(
        reference_clusters(TableReader(spark, large_dir)["documents"].collect())
    )
    assert len({component_id for _, _, component_id in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )
    result_df = fingerprint_groups(spark, large_dir)
    assert to_multiset(result_df) == to_multiset(
        (doc_id, f"{fingerprint:016x}", component_id, doc_id == component_id)
        for doc_id, fingerprint, component_id in expected
    )


def test_incremental_clustering_matches_full_recompute(spark, medium_dir, tmp_path):
    docs = TableReader(spark, medium_dir)["documents"]
    for name, condition in {"old": "doc_id % 3 = 0", "new": "doc_id % 3 != 0"}.items():
        docs.where(condition).write.parquet(str(tmp_path / name / "documents.parquet"))
    fingerprint_groups(spark, str(tmp_path / "old")).write.parquet(
        stored_path := str(tmp_path / "stored")
    )
    full_result = list(reference_clusters(docs.collect()))
    seen_components = {
        component_id for doc_id, _, component_id in full_result if doc_id % 3 == 0
    }
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            component_id,
            doc_id == component_id and doc_id not in seen_components,
        )
        for doc_id, fingerprint, component_id in full_result
        if doc_id % 3
    ]
    assert any(doc_id in seen_components for doc_id, *_ in expected) and any(
        component_id % 3 == 0 for _, _, component_id, _ in expected
    )
    assert to_multiset(
        fingerprint_groups(spark, str(tmp_path / "new"), earlier=[stored_path])
    ) == to_multiset(expected)


def test_edge_case_seen_rows_match_transitively_and_only_within_max_distance(spark):
    near, far, null_id_fingerprint = (reference_fingerprint(text) for text in "abc")
    seen_rows = [
        (9, near ^ 0b111),
        (9, near ^ 0b111),
        (1, near ^ 0b111111),
        (2, far ^ 0b1111),
        (None, null_id_fingerprint),
        (3, 0),
    ]
    seen_df = create_literal_df(
        spark,
        [
            (0, None),
            *((doc_id, signed(fingerprint)) for doc_id, fingerprint in seen_rows),
        ],
        "doc_id int, fingerprint long",
    )
    docs = make_documents_df(spark, [(5, "a"), (6, "b"), (7, "c"), (8, None)])
    result_df = simhash_groups(
        docs, seen=seen_df.withColumn("serial", F.lit(0))
    ).select("doc_id", "component_id", "is_first")
    assert to_multiset(result_df) == to_multiset(
        [(5, 1, False), (6, 6, True), (7, 7, False), (8, 3, False)]
    )


def test_hex_encoding_round_trips_and_rejects_invalid_input(spark):
    df = create_literal_df(
        spark, zip([0, 1, -1, 2**63 - 1, -(2**63), None]), "fingerprint long"
    )
    assert to_multiset(
        df.select(from_hex(to_hex(F.col("fingerprint"))))
    ) == to_multiset(df)
    with pytest.raises(Exception, match="16 hex digits: 12345"):
        df.select(from_hex(F.lit("12345"))).collect()
