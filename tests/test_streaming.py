"""Test that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

import os
import shutil
import time
from itertools import count
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from ledgerlight import streaming
from tests.helpers import to_multiset, column, write_snapshot_files

A_YEAR_AGO = time.time() - 365 * 24 * 3600
INPUT_TABLES_BY_JOB = {
    "stream_daily_form_counts": ["filer_filings"],
    "stream_filing_amounts": ["rcpt"],
    "stream_import_files": ["dump_lines"],
    "stream_import_runs": ["file_imports"],
    "stream_latest_filer_names": ["filername"],
    "stream_new_lines": ["dump_lines"],
    "stream_receipt_memo_pairs": ["rcpt", "text_memo"],
}


def crash_after_batch(monkeypatch, crash_batch_id: int) -> None:
    """Make streams fail after writing the given micro-batch but before committing it, so it is replayed on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == crash_batch_id:
                raise RuntimeError("made-up crash")

        return original_foreach_batch(writer, process_then_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


def test_stream_imports_each_file_exactly_once(spark, store, tmp_path):
    root = tmp_path / "landing"
    write_snapshot_files(
        root,
        "data_20220101",
        {"DATA/FILERS_CD.TSV": "FILER_ID\n1\n", "DATA/OTHER_CD.TSV": "X\n1\n"},
    )
    (root / "catalog.txt").write_text("filers\nfiler_id int\n")
    streaming.stream_import_files(spark, str(root), warehouse=store.root)
    write_snapshot_files(root, "data_20220102", {"DATA/FILERS_CD.TSV": ""})
    streaming.stream_import_files(spark, str(root), warehouse=store.root)
    write_snapshot_files(
        root, "data_20220103", {"DATA/FILERS_CD.TSV": "FILER_ID\n1\nx\n"}
    )
    audit_df = streaming.stream_import_files(spark, str(root), warehouse=store.root)
    assert column(audit_df.orderBy("filename"), "status") == [
        "loaded",
        "failed",
        "empty",
        "loaded",
    ]
    assert to_multiset(store.read("filers")) == to_multiset(
        [("data_20220101", 1), ("data_20220103", 1)]
    )


def test_stream_rejects_warehouse_table_as_source(spark, small_dir, store):
    store.replace("rcpt", spark.read.parquet(f"{small_dir}/rcpt.parquet"))
    with pytest.raises(LookupError, match="rcpt.parquet"):
        streaming.stream_filing_amounts(spark, store.root)
