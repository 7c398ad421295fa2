"""Tests that Hadoop file access, used for filesystems Arrow does not support, matches Arrow. All data is synthetic."""

import gzip
import io
from random import Random

import pyarrow as pa
import pytest

from ledgerlight import streaming
from ledgerlight.plans import ingest
from ledgerlight.plans.ingest.export import read_export, write_export
from ledgerlight.sources import raw
from ledgerlight.sources.access import (
    FILE_ACCESS_CONF_KEY,
    ArrowFileAccess,
    HadoopFileAccess,
)
from ledgerlight.sources.files import HadoopFileSystem
from ledgerlight.sources.landing import open_landing_source
from tests.helpers import to_multiset, column, write_snapshot_files

DAY, NEXT_DAY = "data_20220101", "data_20220102"
UTF8_BOM = b"\xef\xbb\xbf"
FILE_CONTENTS = {
    "DATA/empty": b"",
    "DATA/feed": b"\n",
    "DATA/mark": UTF8_BOM,
    "DATA/marked": UTF8_BOM + b"A\r\nb\r\r\n\n",
    "DATA/marked and open": UTF8_BOM + b"A\nb",
    "_hidden/[a]{b}*+%41é": b"\xff\n\r",
    "export.zip": Random(0).randbytes(30_000),
    "DATA/long": b"x" * 10_000 + b"\ny\n",
}


@pytest.fixture
def root(tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "catalog.txt").write_text("filers\nfiler_id int\n")
    return tmp_path / "landing"


@pytest.fixture
def unknown_to_arrow(monkeypatch):
    def raise_unrecognized_filesystem(uri):
        raise pa.ArrowInvalid(f"Unrecognized filesystem type in URI: {uri}")

    monkeypatch.setattr(raw, "_store", raise_unrecognized_filesystem)


def test_hadoop_and_arrow_return_same_lines_headers_and_digests(spark, configure, root):
    write_snapshot_files(root, DAY, FILE_CONTENTS)
    arrow_source = open_landing_source(spark, str(root))
    configure(
        {FILE_ACCESS_CONF_KEY: "hadoop", "spark.sql.files.maxPartitionBytes": 4_000}
    )
    conf_before = spark.conf.getAll
    hadoop_source = open_landing_source(spark, str(root))
    assert isinstance(arrow_source.access, ArrowFileAccess) and isinstance(
        hadoop_source.access, HadoopFileAccess
    )
    expected_lines = [
        (f"data/{DAY}/{name}", line_no, line)
        for name, content in FILE_CONTENTS.items()
        for line_no, line in enumerate(io.BytesIO(content).readlines() or [b""], 1)
    ]
    assert (
        to_multiset(hadoop_source.lines()) == to_multiset(expected_lines)
        and spark.conf.getAll == conf_before
    )
    assert to_multiset(hadoop_source.first_lines()) == to_multiset(
        line for line in expected_lines if line[1] == 1
    )
    metadata_exprs = (
        "filename",
        "size",
        "line_feeds",
        "sha1_digest",
        "date_format(modified_at, 'yyyyMMddHHmmss')",
    )
    assert to_multiset(
        hadoop_source.describe().selectExpr(*metadata_exprs)
    ) == to_multiset(arrow_source.describe().selectExpr(*metadata_exprs))


def test_imports_and_streams_from_filesystem_unsupported_by_arrow(
    spark, root, store, unknown_to_arrow
):
    write_snapshot_files(
        root,
        DAY,
        {
            "DATA/FILERS_CD.TSV": "FILER_ID\n1\nx\n2",
            "DATA_2/FILERS_CD.TSV": "",
            "DATA/_SUCCESS": "done",
        },
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./landing", root.as_uri()
    )
    ingest.import_snapshot(spark, "viewfs://remote/landing", warehouse=store.root)
    assert sorted(column(store.read("filers"), "filer_id")) == [1, 2]
    assert column(store.read("rejects"), "line_no") == [3]
    assert (
        streaming.stream_new_lines(
            spark, "viewfs://remote/landing", warehouse=store.root
        ).count()
        == 3
    )
    write_snapshot_files(root, NEXT_DAY, {"DATA/FILERS_CD.TSV": "FILER_ID\n1\n4\n"})
    assert (
        streaming.stream_new_lines(
            spark, "viewfs://remote/landing", warehouse=store.root
        ).count()
        == 4
    )


def test_file_access_config_can_disable_fallback_and_rejects_unknown_values(
    spark, configure, root, unknown_to_arrow
):
    write_snapshot_files(root, DAY, {"DATA/a": ""})
    configure({FILE_ACCESS_CONF_KEY: "arrow"})
    with pytest.raises(pa.ArrowInvalid):
        open_landing_source(spark, str(root))
    configure({FILE_ACCESS_CONF_KEY: "hdfs"})
    with pytest.raises(ValueError, match="auto, arrow or hadoop"):
        open_landing_source(spark, str(root))


@pytest.mark.parametrize(
    ("name", "complaint"),
    [("_A_CD.TSV", "Rename these: .*_A_CD"), ("a.gz", "gz is compressed")],
)
def test_hidden_or_compressed_file_raises_error_with_filename(
    spark, configure, root, name, complaint
):
    write_snapshot_files(root, DAY, {name: gzip.compress(b"line\n" * 100)})
    configure({FILE_ACCESS_CONF_KEY: "hadoop"})
    with pytest.raises(Exception, match=complaint):
        open_landing_source(spark, str(root)).lines()


def test_failed_export_commit_keeps_previous_export(spark, tmp_path, monkeypatch):
    def export(value):
        df = spark.sql(
            f"SELECT 'file' AS source_file, 2 AS source_line, '{value}' AS name"
        )
        write_export(spark, {"filers": df}, str(tmp_path))

    def fail_on_drafts(fs, path, new_path, original_rename=HadoopFileSystem.rename):
        if "/_drafts/" in path:
            raise OSError("The store is busy.")
        original_rename(fs, path, new_path)

    export("old")
    monkeypatch.setattr(HadoopFileSystem, "rename", fail_on_drafts)
    with pytest.raises(OSError, match="busy"):
        export("new")
    assert [row.cell_values for row in read_export(spark, str(tmp_path)).collect()] == [
        ["old"]
    ]
