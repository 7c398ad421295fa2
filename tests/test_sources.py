"""Test the landing source, catalog and warehouse. The corrupted file contents are synthetic."""

import hashlib
import io
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerlight.operators.frames import create_literal_df
from ledgerlight.plans import ingest
from ledgerlight.session import run_concurrently
from ledgerlight.sources import warehouse
from ledgerlight.sources.catalog import Catalog, read_catalog, text_to_lines_df
from ledgerlight.sources.landing import open_landing_source
from ledgerlight.sources.listing import ENTRY_SCHEMA
from ledgerlight.sources.scratch import (
    ScratchDirectory,
    pin,
    get_scratch_root,
    scratch_scope,
)
from ledgerlight.sources.warehouse import relative_file_path
from tests.helpers import to_multiset, column, write_snapshot_files, list_scratch_files

MANY_LINES = b"".join(b"%d\t%s\r\r\n" % (n, b"x" * (n % 17)) for n in range(1500))
FILES = {
    "DATA/LONG_CD.TSV": MANY_LINES + b"y" * 2000 + b"\nend",
    "DATA/MARKED_CD.TSV": b"\xef\xbb\xbfA\n\n\xff\rb\n",
    "DATA/MARKED_OPEN_CD.TSV": b"\xef\xbb\xbfA\nb",
    "DATA/ONLY_MARK_CD.TSV": b"\xef\xbb\xbf",
    "DATA 2/A+B [1] 5% É_CD.TSV": b"\n",
    "_DATA_3/WIDE_CD.TSV": b"W" * 9000 + b"\n1\n",
    "DATA/EMPTY_CD.TSV": b"",
    "DATA/.UPLOAD_CD.TSV": b"x",
    "export.zip": bytes(range(256)) * 5,
}
SNAPSHOT_DIR = "data/data_20220101"


@pytest.fixture
def landed(configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 512,
            "spark.sql.files.openCostInBytes": 64,
        }
    )
    root = tmp_path / "landing zone"
    write_snapshot_files(root, "data_20220101", {**FILES, "DATA/_SUCCESS": b"x"})
    (root / "catalog.txt").write_text("long\nid int\n")
    return root


def test_landing_source_preserves_bytes_and_line_order_without_staging_a_copy(
    spark, landed
):
    expected = [
        (f"{SNAPSHOT_DIR}/{name}", line_no, line)
        for name, content in FILES.items()
        for line_no, line in enumerate(io.BytesIO(content).readlines() or [b""], 1)
    ]
    files_before = list_scratch_files(spark)
    landing = open_landing_source(spark, str(landed))
    assert to_multiset(landing.first_lines()) == to_multiset(
        line for line in expected if line[1] == 1
    )
    assert ingest.header_check(spark, str(landed)).count() == len(FILES) - 1
    assert {
        tuple(pq.read_schema(file).names)
        for file in list_scratch_files(spark) - files_before
    } == {tuple(ENTRY_SCHEMA.names)}
    assert to_multiset(landing.lines()) == to_multiset(expected)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_scratch_files(spark) - files_before
        )
        < len(expected) / 10
    )


def test_describe_hashes_full_file_contents(spark, landed):
    file_stats_df = (
        open_landing_source(spark, str(landed)).describe().drop("modified_at")
    )
    assert to_multiset(file_stats_df) == to_multiset(
        (
            f"{SNAPSHOT_DIR}/{name}",
            len(content),
            content.count(b"\n"),
            hashlib.sha1(content).hexdigest(),
        )
        for name, content in FILES.items()
    )


def test_catalog_serialization_round_trip(spark, small_dir):
    catalog = read_catalog(spark, small_dir)
    assert catalog.schema("ballot_measures").names[0] == "election_date"
    assert len(catalog.tables_with("memo_refno")) == 13
    assert Catalog.from_lines(catalog.to_lines(spark)) == catalog


def test_unknown_type_error_includes_column_name(spark):
    with pytest.raises(PySparkException, match=r"notes\.body.*blob"):
        Catalog.from_lines(
            text_to_lines_df(spark, "notes\npk int primary key\nid int\nbody blob\n")
        )


def test_uncommitted_and_failed_writes_are_not_visible(spark, store):
    store.replace("t", spark.range(3))
    store.write("t", spark.range(100))
    with pytest.raises(Exception, match="broken"):
        store.replace(
            "t",
            spark.range(9).selectExpr("if(id = 8, raise_error('broken'), id) AS id"),
        )
    assert store.read("t").count() == 3
    assert store.unused_folders("t")


def test_readers_have_snapshot_isolation(spark, store):
    before_df = store.replace("t", spark.range(3))
    after_df = store.replace("t", before_df.union(before_df))
    assert (before_df.count(), after_df.count()) == (3, 6)


def test_put_overwrites_existing_part_and_rejects_schema_mismatch(spark, store):
    for part, size in (("a", 2), ("b", 3), ("b", 4)):
        store.put("t", part, spark.range(size))
    assert to_multiset(store.row_counts(["t", "absent"])) == to_multiset([("t", 6)])
    with pytest.raises(ValueError, match="columns"):
        store.put("t", "c", spark.range(1).toDF("other"))


def test_rewrite_files_leaves_other_files_untouched(spark, store):
    original_files = set(
        store.replace("t", spark.range(0, 40, numPartitions=4)).inputFiles()
    )
    for deleted_id in (3, 25, 4):
        files = column(
            store.read("t")
            .where(F.col("id") == deleted_id)
            .select(relative_file_path().alias("file")),
            "file",
        )
        store.rewrite_files(
            "t",
            files,
            lambda df, deleted_id=deleted_id: df.where(F.col("id") != deleted_id),
        )
    assert sorted(column(store.read("t"), "id")) == sorted(set(range(40)) - {3, 4, 25})
    assert len(original_files & set(store.read("t").inputFiles())) == 2
    assert to_multiset(store.row_counts(["t"])) == to_multiset([("t", 37)])


def test_upsert_writes_only_deltas_and_compacts_periodically(spark, store, monkeypatch):
    monkeypatch.setattr(warehouse, "MOST_UNFOLDED", 3)
    store.upsert(
        "t", spark.range(20_000).selectExpr("nullif(id, 0) AS k", "-1 AS v"), ["k"]
    )
    original_files = set(store.read("t").inputFiles())
    for batch_id in range(1, 7):
        store.upsert(
            "t",
            create_literal_df(
                spark, [(None, batch_id), (batch_id, batch_id)], "k long, v int"
            ).coalesce(1),
            ["k"],
        )
    assert to_multiset(store.read("t").where("v >= 0")) == to_multiset(
        [(None, 6), *zip(range(1, 7), range(1, 7))]
    )
    assert store.read("t").count() == 20_000
    assert (
        original_files < set(store.read("t").inputFiles())
        and len(store.version("t").parts) <= 3
    )


def test_scratch_scope_cleans_up_files_from_any_thread(spark):
    files_before = list_scratch_files(spark)
    with scratch_scope(spark):
        run_concurrently(spark, lambda: pin(spark.range(1)))
        assert list_scratch_files(spark) > files_before
    assert list_scratch_files(spark) == files_before


def test_scratch_directory_is_under_checkpoint_dir_and_deletes_only_its_own_files(
    spark,
):
    retained_df = ScratchDirectory(spark).pin(spark.range(1))
    with ScratchDirectory(spark) as scratch:
        file = Path(scratch.pin(spark.range(1)).inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(get_scratch_root(spark).removeprefix("file:"))
    assert not file.exists()
    assert column(retained_df, "id") == [0]


def test_pin_counted_falls_back_to_reading_output_when_observation_is_missing(
    spark, monkeypatch
):
    monkeypatch.setattr(Observation, "get", {})
    assert ScratchDirectory(spark).pin_counted(spark.range(7))[1] == 7


def test_missing_data_dir_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        open_landing_source(spark, str(tmp_path / "nowhere"))
