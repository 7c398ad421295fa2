from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerlight.llm.jobs import dataset_changes, dataset_manifest
from ledgerlight.llm.manifest import (
    MANIFEST_FIELDS,
    build_manifest,
    diff_against_manifest,
    proof_digest,
    recompute_root,
    verify_documents,
)
from ledgerlight.sources.tables import TableReader
from tests.helpers import to_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in MANIFEST_FIELDS
        )
    )


def reference_merkle_tree(nodes, fanout):
    """Return the Merkle root and each leaf's inclusion proof, as (left, right) sibling hashes per level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        chunks = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, (chunk_index, offset) in zip(
            proofs, (divmod(position, fanout) for position in positions)
        ):
            proof.append(
                (
                    "".join(chunks[chunk_index][:offset]),
                    "".join(chunks[chunk_index][offset + 1 :]),
                )
            )
        nodes, positions = [digest(*chunk) for chunk in chunks], [
            position // fanout for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, fanout):
    """Yield the expected (row, leaf, subroot, root, proof) for each row."""
    langs = sorted(
        {row["lang"] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows,
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, leaf_of(row)),
    )
    groups = [[row for row in sorted_rows if row["lang"] == lang] for lang in langs]
    trees = [
        reference_merkle_tree(list(map(leaf_of, group)), fanout) for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    for group, (subroot, proofs), subroot_proof in zip(groups, trees, subroot_proofs):
        yield from (
            (row, leaf_of(row), subroot, root, proof + subroot_proof)
            for row, proof in zip(group, proofs)
        )


def assert_matches_reference_manifest(manifest, docs, fanout):
    expected = reference_manifest(docs.select(*MANIFEST_FIELDS).collect(), fanout)
    assert to_multiset(
        manifest.select(
            "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof"))
        )
    ) == to_multiset(
        (row.doc_id, leaf, subroot, root, digest(*sum(proof, ())))
        for row, leaf, subroot, root, proof in expected
    )


def make_documents_with_char_counts(spark, rows):
    return make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )


@pytest.mark.parametrize("fanout", [2, 3, 5])
def test_edge_case_rows_and_uneven_groups_match_reference_and_verify(
    spark, configure, fanout
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.ledgerlight.broadcastBytes": -1,
        }
    )
    group_sizes = {
        "": 1,
        "Z": 2,
        "\N{FULLWIDTH TILDE}": 3,
        "\N{GRINNING FACE}": 9,
        "en": 8,
    }
    rows = [
        (i - 4, str(i), lang) for lang, size in group_sizes.items() for i in range(size)
    ]
    docs = with_conflicting_columns(
        make_documents_with_char_counts(spark, rows + EDGE_CASE_ROWS)
    ).withColumns(dict.fromkeys(["group", "leaf"], F.lit(0)))
    manifest = build_manifest(docs, fanout=fanout)
    assert_matches_reference_manifest(manifest, docs, fanout)
    assert to_multiset(verify_documents(docs, manifest).select("verified")) == {
        (True,): docs.count()
    }


def test_single_leaf_is_root_and_empty_input_returns_no_entries(spark):
    docs = make_documents_with_char_counts(spark, [(7, "é", None, "")])
    (entry,) = verify_documents(docs, build_manifest(docs)).collect()
    assert (
        entry.leaf
        == entry.subroot
        == entry.root
        == digest("1:7", "0:", "-", "1:1", "2:é")
    )
    assert entry.verified and entry.proof == []
    assert (
        verify_documents(docs.limit(0), build_manifest(docs.limit(0))).collect() == []
    )


def test_stored_manifest_detects_altered_added_and_missing_rows(
    spark, small_dir, tmp_path
):
    docs = TableReader(spark, small_dir)["documents"]
    manifest = dataset_manifest(spark, small_dir)
    assert_matches_reference_manifest(manifest, docs, 2)
    manifest.write.parquet(str(tmp_path / "manifest.parquet"))
    updates = {
        "text": "if(doc_id = 3, text || ' ', text)",
        "lang": "if(doc_id = 4, null, lang)",
    }
    modified_df = docs.withColumns(
        {name: F.expr(expr) for name, expr in updates.items()}
    ).replace(5, -5, "doc_id")
    modified_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (3, "altered", 1),
        (4, "altered", 1),
        (5, "missing", 1),
        (-5, "unrecorded", 1),
    ]
    assert to_multiset(dataset_changes(spark, str(tmp_path))) == to_multiset(expected)


def test_diff_counts_duplicate_rows_and_duplicate_ids(spark):
    recorded_rows = [
        (1, "a"),
        (2, "b"),
        (2, "b"),
        (3, "c"),
        (3, "d"),
        (None, "e"),
        (None, None),
        (4, "f"),
        (4, "f"),
    ]
    current_rows = [
        (1, "a"),
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (None, "x"),
        (None, ""),
        (None, None),
        (4, "f"),
        (4, "f"),
    ]
    docs = make_documents_with_char_counts(spark, current_rows)
    manifest = build_manifest(make_documents_with_char_counts(spark, recorded_rows))
    expected = [
        (1, "repeated", 2),
        (2, "missing", 1),
        (3, "missing", 1),
        (None, "altered", 1),
        (None, "unrecorded", 1),
    ]
    assert to_multiset(
        diff_against_manifest(with_conflicting_columns(docs), manifest)
    ) == to_multiset(expected)
    assert to_multiset(
        diff_against_manifest(docs.limit(0), manifest).groupBy("finding").sum("n_rows")
    ) == to_multiset([("missing", 9)])
    assert to_multiset(
        diff_against_manifest(docs, manifest.limit(0)).groupBy("finding").sum("n_rows")
    ) == to_multiset([("unrecorded", 10)])


def test_trusted_root_detects_row_deleted_from_both_data_and_manifest(spark, tmp_path):
    docs = make_documents_with_char_counts(
        spark, [(doc_id, "text", "en" if doc_id % 2 else None) for doc_id in range(5)]
    )
    manifest = build_manifest(docs)
    data_dir = str(tmp_path)
    root = manifest.first().root
    manifest.write.parquet(f"{data_dir}/published")
    manifest.where("doc_id != 4").write.parquet(f"{data_dir}/manifest.parquet")
    docs.where("doc_id != 4").write.parquet(f"{data_dir}/documents.parquet")
    assert dataset_changes(spark, data_dir).isEmpty()
    with pytest.raises(ValueError, match="not to the trusted root"):
        dataset_changes(spark, data_dir, trusted_root=root)
    changes_df = dataset_changes(
        spark, data_dir, recorded=f"{data_dir}/published", trusted_root=root.upper()
    )
    assert (
        to_multiset(changes_df) == to_multiset([(4, "missing", 1)])
        and recompute_root(manifest.limit(0)) is None
    )
