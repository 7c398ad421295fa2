from collections import defaultdict
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlight.llm.hilbert import hilbert_keys
from ledgerlight.llm.jobs import TOKENIZER, packed_sequences
from ledgerlight.llm.packing import assemble_sequences, pack
from ledgerlight.llm.tokens import TokenEncoder, tokenizer_path
from ledgerlight.sources.tables import TableReader
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\v",
    "\x1c",
    "\x85",
    "'s",
    "'",
    "<|endoftext|>",
    "Σ",
    "J",
    "1",
    ".",
    "\N{COMBINING CARON}",
]


@pytest.fixture(
    scope="module",
    params=[(TOKENIZER, True), ("byte_bpe_50k.json", False)],
    ids=["by word", "whole"],
)
def encoders(request):
    path = tokenizer_path(request.param[0])
    encoder = TokenEncoder(path, 1)
    assert encoder.by_word == request.param[1]
    return encoder, Tokenizer.from_file(path)


def assert_packs_exactly(pieces, docs, sequence_length):
    """Assert that the pieces fill sequences without gaps or overlaps and reconstruct each document's token IDs."""
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    total_tokens, ids_by_doc = 0, defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        ids = ids_by_doc[piece.doc_id, piece.doc_tokens, piece.position]
        assert (piece.sequence_id, piece.offset, piece.start) == (
            *divmod(total_tokens, sequence_length),
            len(ids),
        )
        assert 0 < piece.length == len(piece.ids) // 4 <= sequence_length - piece.offset
        ids += np.frombuffer(piece.ids, "<u4").tolist()
        total_tokens += piece.length
    expected = [
        (row[0], tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [1])
        for row in docs
    ]
    assert to_multiset(
        (*key[:2], ids) for key, ids in ids_by_doc.items()
    ) == to_multiset((doc_id, len(ids), ids) for doc_id, ids in expected)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, counts = encoder.encode(pa.array(texts))
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [1] for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


@pytest.mark.parametrize("room", [0, 100, 10**6])
def test_token_ids_are_independent_of_word_cache_size(monkeypatch, room):
    monkeypatch.setattr("ledgerlight.llm.tokens.REMEMBERED_BYTES", room)
    path = tokenizer_path(TOKENIZER)
    encoder = TokenEncoder(path, 1)
    tokenizer = Tokenizer.from_file(path)
    for text in [prose(0, 200), "", prose(1, 200), "long" * 20 + " word"] * 2:
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [
            1
        ]


def test_packs_sample_documents_exactly(spark, small_dir):
    pieces = packed_sequences(spark, small_dir, with_ids=True)
    column_names = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    assert pieces.dtypes[:7] == [(name, "bigint") for name in column_names]
    pieces = pieces.collect()
    assert_packs_exactly(
        pieces, TableReader(spark, small_dir)["documents"].collect(), 2048
    )
    assert all(piece.ids_crc32 == crc32(piece.ids) for piece in pieces)


def test_packs_and_assembles_edge_case_rows(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.ledgerlight.broadcastBytes": -1,
        }
    )
    pieces = pack(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)),
        tokenizer_path(TOKENIZER),
        1,
        length=500,
    )
    rows = pieces.orderBy("sequence_id", "offset").collect()
    assert_packs_exactly(rows, EDGE_CASE_ROWS, 500)
    token_ids = np.frombuffer(b"".join(piece.ids for piece in rows), "<u4").tolist()
    sequences = assemble_sequences(pieces, 7, 500).orderBy("sequence_id").collect()
    assert [token for row in sequences for token in row.input_ids] == token_ids + [
        7
    ] * (-len(token_ids) % 500)


def test_same_topic_documents_are_packed_adjacently(spark):
    topics = [
        ("ba", "de", "fi"),
        ("sch", "tz", "ung"),
        ("qui", "ox", "yl"),
        ("wor", "pl", "ee"),
    ]
    docs = make_documents_df(
        spark,
        [(doc_id, prose(doc_id, 400, topics[doc_id % 4])) for doc_id in range(120)],
    )
    ordered_rows = (
        pack(docs, tokenizer_path(TOKENIZER), 1)
        .where("start = 0")
        .orderBy("position")
        .select("doc_id")
        .collect()
    )
    assert (
        np.mean(
            [
                left.doc_id % 4 == right.doc_id % 4
                for left, right in pairwise(ordered_rows)
            ]
        )
        > 0.8
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack(make_documents_df(spark, []), tokenizer_path(TOKENIZER), 1).collect() == []
    )
