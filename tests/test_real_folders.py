"""Listing and reading real files on the executors. All file contents are made up."""

import hashlib
import io
import os
import time
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.java_gateway import GatewayClient
from pyspark.errors import PythonException, StreamingQueryException

from ledgerlight import streaming
from ledgerlight.plans import ingest, monitoring
from ledgerlight.session import parallel_map
from ledgerlight.sources import access, byte_ranges, raw
from ledgerlight.sources.byte_ranges import ByteRanges
from ledgerlight.sources.landing import open_landing_source
from ledgerlight.streaming.runner import run_stream
from tests.helpers import (
    to_multiset,
    column,
    get_executed_plan,
    write_snapshot_files,
    list_scratch_files,
)

SNAPSHOTS = [f"data_2022010{day}" for day in range(1, 5)]
CATALOG = "filers\nfiler_id int\n\nnames\n" + "".join(
    f"c{number} varchar(3)\n" for number in range(10)
)


@pytest.fixture
def root(tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "catalog.txt").write_text(CATALOG)
    return tmp_path / "landing"


def backdate_folders(root):
    """Make every folder look as if it had last changed on one day long ago."""
    for folder, _, _ in os.walk(root):
        os.utime(folder, (1e9, 1e9))


class ByteCountingFile:
    def __init__(self, content):
        self.file = pa.BufferReader(content)
        self.bytes_read = 0

    def size(self):
        return self.file.size()

    def read_at(self, count, offset):
        self.bytes_read += count
        return self.file.read_at(count, offset)


def read_chunks_by_range(file, stride):
    ranges = (
        (start, min(start + stride, file.size()))
        for start in range(0, file.size() or 1, stride)
    )
    return [
        run
        for start, stop in ranges
        for run in byte_ranges._read_line_chunks(file, start, stop)
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\n", b"\r", b"a", b"\xff"]), max_size=30).map(b"".join),
    st.integers(1, 9),
)
def test_every_line_belongs_to_exactly_one_range(content, stride):
    found = [
        byte_ranges._to_record_batch("f", 0, *run).to_pylist()
        for run in read_chunks_by_range(ByteCountingFile(content), stride)
    ]
    lines = io.BytesIO(content).readlines() or [b""]
    expected = list(zip(accumulate(map(len, lines), initial=0), lines))
    assert [
        (row["offset"], row["line_bytes"]) for rows in found for row in rows
    ] == expected


def test_ranges_of_several_blocks_read_each_byte_about_once():
    file = ByteCountingFile(content := Random(0).randbytes(9 * raw.BLOCK_BYTES))
    assert (
        b"".join(run for _, run in read_chunks_by_range(file, 5 * raw.BLOCK_BYTES // 2))
        == content
    )
    assert file.bytes_read < 1.01 * len(content)


def test_an_import_numbers_its_rejects_without_counting_lines_first(
    spark, configure, root, store, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": 400})
    numbers = [
        "x" * 900 if number == 50 else "x" if number % 37 == 0 else str(number)
        for number in range(2, 400)
    ]
    names = [
        "|".join(f"C{number}" for number in range(10)),
        *["a|b", "|" * 8, "|" * 9, "bad"] * 50,
    ]
    write_snapshot_files(
        root, SNAPSHOTS[0], {"DATA/FILERS_CD.TSV": "\n".join(["FILER_ID", *numbers])}
    )
    write_snapshot_files(root, SNAPSHOTS[0], {"DATA/NAMES_CD.TSV": "\n".join(names)})
    before = spark.conf.getAll
    monkeypatch.delattr(ByteRanges, "_count")
    audit = ingest.import_snapshot(spark, str(root), warehouse=store.root)
    assert to_multiset(audit.select("target", "num_read", "knit_count")) == to_multiset(
        [("filers", 399, 0), ("names", 201, 50)]
    )
    rejected = [
        ("filers", line_no) for line_no, text in enumerate(numbers, 2) if "x" in text
    ]
    rejected += [("names", line_no) for line_no in range(5, 202, 4)]
    assert to_multiset(
        store.read("rejects").select("target", "line_no")
    ) == to_multiset(rejected)
    assert spark.conf.getAll == before


def test_reports_on_a_file_of_many_ranges_need_no_pass_that_counts_lines(
    spark, root, monkeypatch
):
    (root / "catalog.txt").write_text(
        "payees\nfiling_id int\npayee_naml varchar(9)\npayee_city varchar(9)\n"
    )
    shapes = ["{}|Doe|Town"] * 9 + [
        "x{}|Doe|Town",
        "{}||Doe|Town",
        "{}",
        "{}|" + "long" * 200 + "|Town",
    ]
    lines = [
        shape.format(number)
        for number, shape in enumerate(Random(2).choices(shapes, k=150))
    ]
    for day, landed in zip(SNAPSHOTS, (lines[:120], [*lines[5:], "a|b|c|d|e"])):
        write_snapshot_files(
            root,
            day,
            {
                "DATA/PAYEES_CD.TSV": "\n".join(
                    ["FILING_ID|PAYEE_NAML|PAYEE_CITY", *landed]
                )
            },
        )
    jobs = (
        ingest.incremental_import,
        ingest.import_column_profile,
        ingest.import_rejects,
        ingest.line_width_profile,
        ingest.reject_field_alignment,
        ingest.repair_blank_surname,
        ingest.type_check_errors,
        monitoring.snapshot_line_diff,
        streaming.stream_new_lines,
    )

    def results():
        return dict(
            parallel_map(
                spark,
                lambda job: (job.__name__, to_multiset(job(spark, str(root)))),
                jobs,
            )
        )

    in_one_range = results()
    monkeypatch.setattr(byte_ranges, "task_bytes", lambda spark: 300)
    monkeypatch.delattr(ByteRanges, "_count")
    assert all(in_one_range.values()) and results() == in_one_range


def test_many_files_and_their_headers_cost_the_driver_nothing_each(
    spark, root, monkeypatch
):
    write_snapshot_files(
        root,
        SNAPSHOTS[0],
        {
            f"DATA_{number % 9}/T{number}_CD.TSV": f"H{number}\nrest"
            for number in range(6_000)
        },
    )
    send, commands = GatewayClient.send_command, []

    def noted(self, command, *more, **options):
        answer = send(self, command, *more, **options)
        commands.append(f"{command}{answer}")
        return answer

    monkeypatch.setattr(GatewayClient, "send_command", noted)
    headers = open_landing_source(spark, str(root)).first_lines()
    right = headers.where(
        r"string(line_bytes) = 'H' || regexp_extract(filename, r'/T(\d+)_CD', 1) || '\n'"
    ).count()
    assert (
        right == 6_000
        and sum(command.startswith("c\n") for command in commands) < 2_000
    )
    assert not any("_CD.TSV" in command for command in commands)


def test_lines_are_never_taken_for_small_enough_to_broadcast(spark, root):
    write_snapshot_files(root, SNAPSHOTS[0], {"DATA/FILERS_CD.TSV": "A\n"})
    lines = open_landing_source(spark, str(root)).lines()
    planned = (
        lines.join(lines.toDF("filename", "a", "b"), "filename")
        ._jdf.queryExecution()
        .sparkPlan()
        .toString()
    )
    assert "Broadcast" not in planned


def test_a_file_of_many_blocks_is_hashed_without_a_shuffle_and_refused_once_it_changes(
    spark, root
):
    content = Random(1).randbytes(5 * raw.BLOCK_BYTES // 2)
    write_snapshot_files(root, SNAPSHOTS[0], {"export.zip": content})
    landing = open_landing_source(spark, str(root))
    described = landing.describe().select("size", "line_feeds", "sha1_digest")
    assert to_multiset(described) == to_multiset(
        [(len(content), content.count(b"\n"), hashlib.sha1(content).hexdigest())]
    )
    assert "Exchange" not in get_executed_plan(described)
    write_snapshot_files(root, SNAPSHOTS[0], {"export.zip": content + b"more"})
    with pytest.raises(PythonException, match="export.zip has changed"):
        landing.describe().collect()


def test_a_folder_behind_a_mount_table_is_read(spark, root):
    write_snapshot_files(root, SNAPSHOTS[0], {"DATA/FILERS_CD.TSV": "A\nb"})
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tests.link./mounted", root.as_uri()
    )
    assert column(
        open_landing_source(spark, "viewfs://tests/mounted").lines(), "line_bytes"
    ) == [b"A\n", b"b"]


def test_a_days_import_lists_only_its_snapshot_and_passes_over_an_empty_folder(
    spark, root, store, monkeypatch
):
    for day in SNAPSHOTS[:3]:
        write_snapshot_files(root, day, {"DATA/FILERS_CD.TSV": f"FILER_ID\n{day[-1]}"})
    write_snapshot_files(root, SNAPSHOTS[3], {"DATA/_SUCCESS": ""})
    list_files, listed = access.list_files, []

    def noted(folder, paths, *more):
        listed.extend(column(paths, "path"))
        return list_files(folder, paths, *more)

    monkeypatch.setattr(access, "list_files", noted)
    ingest.import_snapshot(spark, str(root), warehouse=store.root)
    assert column(store.read("filers"), "filer_id") == [3] and listed == [
        f"data/{SNAPSHOTS[3]}",
        f"data/{SNAPSHOTS[2]}",
    ]


def test_only_changed_folders_are_listed_again_and_a_failed_reader_sees_them_again(
    spark, root, store
):
    def unseen(**options):
        with open_landing_source(spark, str(root)).unseen(
            store, "reader", **options
        ) as landed:
            return sorted(
                name.rpartition("/")[2] for name in column(landed.files(), "filename")
            )

    write_snapshot_files(root, SNAPSHOTS[0], {"DATA/a": "", "DATA_2/b": ""})
    write_snapshot_files(root, SNAPSHOTS[1], {"DATA/c": ""})
    backdate_folders(root)
    with pytest.raises(KeyboardInterrupt), open_landing_source(spark, str(root)).unseen(
        store, "reader"
    ):
        raise KeyboardInterrupt
    assert unseen() == ["a", "b", "c"]
    assert unseen() == [] and store.version("reader_folders").number == 1
    write_snapshot_files(root, SNAPSHOTS[0], {"DATA_2/late": ""})
    write_snapshot_files(root, SNAPSHOTS[2], {"DATA/new": ""})
    write_snapshot_files(root, SNAPSHOTS[3], {"DATA/newer": ""})
    backdate_folders(root / "data" / SNAPSHOTS[2])
    # A folder whose time is too recent to rely on is listed every time.
    os.utime(root / "data" / SNAPSHOTS[3] / "DATA", (time.time() + 600,) * 2)
    assert unseen(open_snapshots=1) == ["new", "newer"]
    assert unseen() == ["b", "late", "newer"]


def test_a_stream_takes_hidden_folders_a_file_at_a_time_and_leaves_no_scratch(
    spark, root, store
):
    write_snapshot_files(
        root,
        SNAPSHOTS[0],
        {
            "_DATA/FILERS_CD.TSV": "FILER_ID\n1\n2\n",
            ".more/FILERS_CD.TSV": "FILER_ID\n2\n3\n",
        },
    )
    before = list_scratch_files(spark)
    assert (
        streaming.stream_new_lines(
            spark, str(root), warehouse=store.root, files_per_batch=1
        ).count()
        == 3
    )
    assert (
        len(store.version("seen_lines").parts) == 2
        and list_scratch_files(spark) == before
    )


def test_a_running_stream_finds_what_lands_later(spark, root, store):
    write_snapshot_files(root, SNAPSHOTS[0], {"DATA/first": ""})
    arrivals = open_landing_source(spark, str(root)).arrivals(
        store, "reader", None, None
    )
    seen = []
    deadline = time.monotonic() + 120

    def look():
        assert time.monotonic() < deadline
        arrivals.look()

    def handle(batch, number):
        seen.extend(column(arrivals.unpack(batch).files(), "filename"))
        write_snapshot_files(root, SNAPSHOTS[1], {"DATA/second": ""})
        if number:
            raise RuntimeError("enough")

    with pytest.raises(StreamingQueryException, match="enough"):
        run_stream(arrivals.stream, store, "reader", handle, "1 second", feed=look)
    assert seen == [
        f"data/{SNAPSHOTS[0]}/DATA/first",
        f"data/{SNAPSHOTS[1]}/DATA/second",
    ]
