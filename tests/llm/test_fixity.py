"""Tests for WARC archive fixity audits. All pages and archive corruption are synthetic."""

import gzip
import random
import tracemalloc
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlight.llm.fixity import (
    ROOT_LEVEL,
    audit,
    compare_trees,
    build_merkle_trees,
    build_subtree,
)
from ledgerlight.llm.jobs import archive_audit
from ledgerlight.llm.warc import (
    ArchiveReader,
    list_archives,
    read_responses,
    write_archives,
)
from ledgerlight.operators.frames import create_literal_df
from tests.helpers import to_multiset
from tests.llm.corpus import prose, with_conflicting_columns

ARCHIVE_SCHEMA = "replica string, archive string, uri string, n_bytes long"


def make_warc_record(index):
    body = prose(index, 400).encode()
    return (
        b"WARC/1.0\r\nWARC-Target-URI: page:%d\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (index, len(body), body)
    )


RECORDS = [make_warc_record(index) for index in range(100)]
VALID_ARCHIVE = b"".join(RECORDS)


def get_record_offset(index):
    return len(b"".join(RECORDS[:index]))


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def open_archive(content):
    return ArchiveReader(pa.BufferReader(content))


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that writes (replica, archive, content) rows as files and lists them in a DataFrame."""

    def write_and_list(rows):
        listing = []
        for index, (replica, archive, content) in enumerate(rows):
            (file := tmp_path / str(index)).write_bytes(content or b"")
            listing.append(
                (
                    replica,
                    archive,
                    None if content is None else f"file:{file}",
                    file.stat().st_size,
                )
            )
        return create_literal_df(spark, listing, ARCHIVE_SCHEMA)

    return write_and_list


@pytest.mark.parametrize("store", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_bit_flip_changes_only_its_leaf_and_ancestors(store):
    records = [store(record) for record in RECORDS[:3]]
    intact_tree = build_subtree(open_archive(b"".join(records)))
    assert [(node.length, node.url) for node in intact_tree[:3]] == [
        (len(record), f"page:{n}") for n, record in enumerate(records)
    ]
    for offset in range(len(records[1])):
        corrupt_tree = build_subtree(
            open_archive(records[0] + flip_bit(records[1], offset) + records[2])
        )
        assert [
            left == right for left, right in zip(intact_tree, corrupt_tree, strict=True)
        ] == [True, False, True] + [False] * ROOT_LEVEL


@pytest.mark.parametrize("compress", [False, True])
def test_pages_round_trip_through_warc_files(spark, tmp_path, compress):
    pages = [
        (1, "page:1", "<p>é\r\n\r\n" + RECORDS[0].decode()),
        (2, "page:\n2", "x" * 3_000_000),
        (None, None, None),
    ]
    pages += [(3, "page:3", "")] * 2 + [
        (4, "page:" + "4" * 200_000, "a very long header")
    ]
    pages_df = with_conflicting_columns(
        create_literal_df(spark, pages, "page_id long, url string, html string")
    ).coalesce(1)
    written_df = write_archives(
        pages_df, str(tmp_path / "a crawl"), datetime(2024, 1, 2), 2, compress
    )
    archives_df = list_archives(spark, str(tmp_path / "a crawl"))
    files = list(tmp_path.glob("*/*"))
    assert (
        to_multiset(written_df)
        == to_multiset(archives_df)
        == to_multiset(
            (file.name, f"file:{file}", file.stat().st_size) for file in files
        )
    )
    assert len(files) == 3 and all(
        record.fields
        for file in files
        for record in open_archive(file.read_bytes()).records()
    )
    expected = [
        ((url or "about:blank").replace("\n", "%0A"), html or "")
        for _, url, html in pages
    ]
    assert to_multiset(
        read_responses(archives_df).select("url", "html")
    ) == to_multiset(expected)


def test_read_responses_reports_unparseable_span(stored):
    rows = read_responses(
        stored([("a", "one", RECORDS[0] + b"junk" + RECORDS[1])])
    ).collect()
    assert rows == [("one", len(RECORDS[0]), None, None)]


def test_hashes_large_record_and_large_gap_in_bounded_memory(tmp_path):
    size = 40_000_000
    with open(tmp_path / "sparse.warc", "wb") as file:
        file.write(b"WARC/1.0\r\nContent-Length: %d\r\n\r\n" % size)
        for bytes_after_gap in (b"\r\n\r\n", RECORDS[0]):
            file.seek(size, 1)
            file.write(bytes_after_gap)
    tracemalloc.start()
    with pa.OSFile(str(tmp_path / "sparse.warc")) as file:
        leaves = build_subtree(ArchiveReader(file), top=0)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [leaf.length for leaf in leaves[1:]] == [
        size,
        len(RECORDS[0]),
    ] and peak_bytes < size / 8


def test_range_reads_build_same_tree_as_sequential_read_with_nested_records(stored):
    wrapper_record = b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        len(VALID_ARCHIVE),
        VALID_ARCHIVE,
    )
    contents = {
        "plain": VALID_ARCHIVE,
        "nested": VALID_ARCHIVE
        + wrapper_record
        + b"junk"
        + wrapper_record
        + bytes(150_000)
        + VALID_ARCHIVE
        + b"cut",
        "stored in gzip": b"".join(
            gzip.compress(record, 0) for record in [wrapper_record, *RECORDS]
        ),
    }
    trees_df = build_merkle_trees(
        stored([("a", *item) for item in contents.items()]), task_level=1
    )
    assert to_multiset(trees_df) == to_multiset(
        ("a", name, *node)
        for name in contents
        for node in build_subtree(open_archive(contents[name]))
    )


def test_findings_match_brute_force_record_comparison(stored):
    rng, rows, expected = random.Random(3), [], []
    for name in map(str, range(8)):
        corrupt_replicas = rng.choices("abc-", [1, 1, 1, 40], k=len(RECORDS))
        for replica in "abc":
            flip_offset = rng.randrange(80, 900)
            records = [
                flip_bit(record, flip_offset) if corrupt_replica == replica else record
                for corrupt_replica, record in zip(corrupt_replicas, RECORDS)
            ]
            rows.append((replica, name, b"".join(records)))
            expected += [
                (replica, name, get_record_offset(n), "altered")
                for n, record in enumerate(records)
                if record != RECORDS[n]
            ]
    findings_df = audit(stored(rows), list("abc")).where("scope = 'record'")
    assert to_multiset(
        findings_df.select("replica", "archive", "offset", "finding")
    ) == to_multiset(expected)


def test_audits_hidden_and_empty_files(spark, tmp_path):
    for replica, hidden_content, visible_content in (
        ("a", VALID_ARCHIVE, VALID_ARCHIVE),
        (".b", VALID_ARCHIVE, VALID_ARCHIVE),
        ("c", flip_bit(VALID_ARCHIVE, 99), b""),
    ):
        (tmp_path / replica / "_2024").mkdir(parents=True)
        (tmp_path / replica / "_2024" / ".x.warc").write_bytes(hidden_content)
        (tmp_path / replica / "y.warc").write_bytes(visible_content)
    findings_df = (
        archive_audit(spark, str(tmp_path))
        .where("scope = 'archive'")
        .select("replica", "archive", "finding")
    )
    expected_findings = {"a": "intact", ".b": "intact", "c": "damaged"}
    assert to_multiset(findings_df) == to_multiset(
        (key, name, expected_findings[key])
        for key in expected_findings
        for name in ("_2024/.x.warc", "y.warc")
    )


def test_reports_offset_and_replica_for_each_corruption_type(stored):
    replica_c_archives = {
        "sound": VALID_ARCHIVE,
        "flip": flip_bit(VALID_ARCHIVE, get_record_offset(70) + 500),
        "cut": VALID_ARCHIVE[: get_record_offset(98) + 9],
        "gap": VALID_ARCHIVE.replace(RECORDS[97], b""),
        "tail": VALID_ARCHIVE + b"junk",
        "lost": None,
    }
    rows = [
        (replica, name, VALID_ARCHIVE)
        for replica in "ab"
        for name in replica_c_archives
    ] + [("c", *item) for item in replica_c_archives.items()]
    rows += [
        ("a", "sound", VALID_ARCHIVE),
        ("other", "sound", b"x"),
        (None, "sound", b"x"),
    ]
    rows += [(replica, None, b"") for replica in "abc"]
    report = audit(with_conflicting_columns(stored(rows)), ["a", "b", "c"]).collect()

    expected_findings = {"sound": "intact", "": "intact", "lost": "absent"}
    assert to_multiset(
        (row.replica, row.archive, row.finding)
        for row in report
        if row.scope == "archive"
    ) == to_multiset(
        (
            replica,
            name,
            expected_findings.get(name, "damaged") if replica == "c" else "intact",
        )
        for replica in "abc"
        for name in [*replica_c_archives, ""]
    )
    record_findings = [row for row in report if row.scope == "record"]
    assert to_multiset(
        (row.replica, row.archive, row.finding, row.offset, row.url)
        for row in record_findings
    ) == to_multiset(
        [
            ("c", "flip", "altered", get_record_offset(70), "page:70"),
            ("c", "cut", "altered", get_record_offset(98), "page:98"),
            ("c", "cut", "missing", get_record_offset(99), "page:99"),
            ("c", "gap", "missing", get_record_offset(97), "page:97"),
            ("c", "gap", "moved", get_record_offset(97), "page:98"),
            ("c", "gap", "moved", get_record_offset(99) - len(RECORDS[97]), "page:99"),
            ("c", "tail", "unexpected", len(VALID_ARCHIVE), None),
        ]
    )


@pytest.mark.parametrize(
    ("order", "findings"),
    [
        ([0, 9, 1, 2], [("unexpected", 9), ("moved", 1), ("moved", 2)]),
        ([1, 0, 2], [("moved", 0), ("moved", 1)]),
        ([0, 0, 1, 2], [("unexpected", 0), ("moved", 1), ("moved", 2)]),
        ([1, 2, 1], [("missing", 0), ("moved", 1), ("moved", 2), ("unexpected", 1)]),
    ],
    ids=["inserted", "swapped", "doubled", "lost and doubled"],
)
def test_shifted_record_is_not_reported_as_altered_or_missing(stored, order, findings):
    order_by_replica = {"a": [0, 1, 2], "b": [0, 1, 2], "c": order}
    rows = [
        (replica, "one", b"".join(RECORDS[index] for index in indices))
        for replica, indices in order_by_replica.items()
    ]
    findings_df = audit(stored(rows), list(order_by_replica)).where("scope = 'record'")
    expected = [("c", finding, f"page:{index}") for finding, index in findings]
    assert to_multiset(findings_df.select("replica", "finding", "url")) == to_multiset(
        expected
    )


def test_skips_subtrees_with_matching_digests(stored):
    rows = [
        ("a", "one", VALID_ARCHIVE),
        ("b", "one", VALID_ARCHIVE),
        ("c", "one", flip_bit(VALID_ARCHIVE, 300)),
    ]
    trees_df = build_merkle_trees(stored(rows))
    # Tamper with a leaf in an otherwise matching subtree. It would be reported if the audit traversed that subtree.
    tampered_digest = F.expr(
        f"if(replica = 'b' AND level = 0 AND node = {get_record_offset(99)}, X'00', digest)"
    )
    report_df = compare_trees(
        trees_df.withColumn("digest", tampered_digest), ["a", "b", "c"]
    )
    assert to_multiset(
        report_df.where("scope = 'record'").select("replica", "offset")
    ) == {("c", 0): 1}


def test_third_replica_is_intact_when_two_are_corrupt_at_different_offsets(stored):
    rows = [
        ("a", "one", VALID_ARCHIVE),
        ("b", "one", flip_bit(VALID_ARCHIVE, 300)),
        ("c", "one", flip_bit(VALID_ARCHIVE, get_record_offset(60))),
    ]
    report_df = audit(stored(rows), ["a", "b", "c"]).select(
        "replica", "finding", "offset"
    )
    assert to_multiset(report_df) == to_multiset(
        [
            ("a", "intact", 0),
            ("b", "damaged", 0),
            ("b", "altered", 0),
            ("c", "damaged", 0),
        ]
        + [("c", "altered", get_record_offset(60))]
    )


def test_two_mismatched_replicas_are_both_disputed(spark, tmp_path):
    for replica, content in (
        ("east", VALID_ARCHIVE),
        ("west", flip_bit(VALID_ARCHIVE, get_record_offset(5))),
    ):
        (tmp_path / replica / "2024").mkdir(parents=True)
        (tmp_path / replica / "2024" / "one.warc").write_bytes(content)
    assert to_multiset(
        archive_audit(spark, str(tmp_path)).select(
            "replica", "archive", "scope", "finding", "offset"
        )
    ) == to_multiset(
        (replica, "2024/one.warc", scope, "disputed", offset)
        for replica in ("east", "west")
        for scope, offset in (("archive", 0), ("record", get_record_offset(5)))
    )


def test_empty_input_returns_empty_report(spark):
    assert (
        audit(create_literal_df(spark, [], ARCHIVE_SCHEMA), ["a", "b"]).collect() == []
    )
