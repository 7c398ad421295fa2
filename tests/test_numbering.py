"""Tests that jobs return and store correct line numbers without a separate line-counting pass over large files."""

from itertools import groupby
from operator import itemgetter
from random import Random
from shutil import copyfile

import pyarrow.parquet as pq
import pytest

from ledgerlight.plans import ingest, models, monitoring
from ledgerlight.plans.ingest.merging import KEYLESS_RECEIPTS_TABLE
from ledgerlight.plans.ingest.records import Delivery
from ledgerlight.sources import byte_ranges
from ledgerlight.sources.landing import open_landing_source
from tests.helpers import assert_matches_spec, to_multiset, write_snapshot_files

SNAPSHOT = "data_20220101"
NUMBERING_JOBS = (
    ingest.import_filer_names,
    ingest.import_receipts,
    ingest.knit_broken_records,
    ingest.normalise_dates,
    ingest.repair_extra_field,
    ingest.repair_trailing_blanks,
    ingest.upsert_receipts,
    monitoring.append_only_check,
)


@pytest.fixture(scope="module")
def unpacked(small_dir, tmp_path_factory):
    """Write the sample's dump_lines table out as raw files and return the root directory."""
    root = tmp_path_factory.mktemp("unpacked")
    copyfile(f"{small_dir}/catalog_lines.parquet", root / "catalog_lines.parquet")
    lines = sorted(
        pq.read_table(f"{small_dir}/dump_lines.parquet").to_pylist(),
        key=itemgetter("filename", "line_no"),
    )
    for filename, file_lines in groupby(lines, itemgetter("filename")):
        _, snapshot, relative_path = filename.split("/", 2)
        write_snapshot_files(
            root,
            snapshot,
            {relative_path: b"".join(line["line_bytes"] for line in file_lines)},
        )
    return str(root)


@pytest.fixture
def cut_every(monkeypatch):
    """Return a function that sets the byte range size for file reads and disables the line-counting pass."""

    def set_range_size(range_bytes):
        monkeypatch.setattr(byte_ranges, "task_bytes", lambda spark: range_bytes)
        monkeypatch.delattr(byte_ranges.ByteRanges, "_count")

    return set_range_size


@pytest.mark.parametrize("job", NUMBERING_JOBS, ids=lambda job: job.__name__)
def test_jobs_match_spec_when_files_span_many_byte_ranges(
    spark, small_dir, unpacked, cut_every, job
):
    cut_every(700)
    assert_matches_spec(job(spark, unpacked), job.__name__, small_dir)


@pytest.mark.parametrize("stride", [3, 40])
def test_split_records_are_merged_across_byte_range_boundaries(
    spark, tmp_path, cut_every, stride
):
    # Synthetic leading fragments, trailing fragments and complete records. A three-byte range holds at most one line.
    lines = Random(stride).choices(["a|b", "|" * 8, "|" * 9], [3, 3, 1], k=200)
    write_snapshot_files(
        tmp_path, SNAPSHOT, {"DATA/NAMES_CD.TSV": "\n".join(["HEADER", *lines])}
    )
    expected = to_multiset(
        Delivery.landed(open_landing_source(spark, str(tmp_path))).records
    )
    cut_every(stride)
    batch = Delivery.landed(open_landing_source(spark, str(tmp_path)))
    assert (
        to_multiset(batch.records) != expected
        and sum(is_merged for *_, is_merged in expected) > 30
    )
    assert to_multiset(batch.numbering.pick(batch.records)) == expected


def test_null_key_and_realigned_receipts_keep_source_line_numbers_among_rejects(
    spark, tmp_path, store, cut_every
):
    columns = (
        "filing_id int",
        "amend_id int",
        "line_item int",
        "tran_id char(2)",
        "ctrib_naml varchar(9)",
    )
    columns += "rcpt_date date", "amount decimal(12,2)"
    (tmp_path / "catalog.txt").write_text("\n".join(["rcpt", *columns]))
    header = "|".join(column.split()[0].upper() for column in columns)
    # Synthetic receipts: one valid, one with a null line_item, and one truncated.
    valid_line = "1|0|1|T|Doe|7/4/2021|5"
    null_key_line = "1|0||T|Doe|7/4/2021|5"
    truncated_line = "1|0|1|T|Doe"
    lines = dict(
        enumerate(
            Random(0).choices([valid_line, null_key_line, truncated_line], k=60), 2
        )
    )
    write_snapshot_files(
        tmp_path, SNAPSHOT, {"DATA/RCPT_CD.TSV": "\n".join([header, *lines.values()])}
    )
    cut_every(100)
    assert (
        ingest.upsert_receipts(spark, str(tmp_path), warehouse=store.root).count() == 1
    )
    proposals_df = models.realign_rejected_records(spark, str(tmp_path))
    for df, text in (store.read(KEYLESS_RECEIPTS_TABLE), null_key_line), (
        proposals_df,
        truncated_line,
    ):
        assert to_multiset(df.select("line_no")) == to_multiset(
            (line_no,) for line_no in lines if lines[line_no] == text
        )
