"""Tests for import job output, idempotency and crash recovery. All file contents are synthetic."""

import hashlib
import json
import re
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerlight.cli import main
from ledgerlight.operators.frames import create_literal_df
from ledgerlight.plans import filings, ingest, models, money, monitoring, refresh
from ledgerlight.plans.ingest.audit import AuditLog
from ledgerlight.plans.ingest.knitting import merge_split_records
from ledgerlight.plans.ingest.lookups import look_up
from ledgerlight.sources.catalog import read_catalog
from ledgerlight.sources.digests import compute_file_stats_from_lines
from ledgerlight.sources.warehouse import Warehouse
from tests.helpers import (
    assert_matches_spec,
    to_multiset,
    column,
    get_executed_plan,
    write_snapshot_files,
)

CATALOG = """\
rcpt
filing_id int
amend_id int
line_item int
tran_id varchar(4)
ctrib_naml varchar(5)
rcpt_date date
amount decimal(12,2)

filers
filer_id varchar(3)
"""
HEADER = "FILING_ID|AMEND_ID|LINE_ITEM|TRAN_ID|CTRIB_NAML|RCPT_DATE|AMOUNT\r\n"
AMES_LINE = "1|0|1|T1|Ames |7/4/2021 12:00:00 AM|12.5\r\n"
BOLT_LINE = "1|0|2|T2||Bolt|2/30/2021|3\r\r\n"
INVALID_LINES = "1|0|3|T3|Cranberry||4\n1|0|4|T4|Dunnington|soon|5\n1|0\n"
FIRST = "data_20221125"
SECOND = "data_20221126"
THIRD = "data_20221127"


class SimulatedCrash(BaseException):
    """Simulates the process being killed."""


@pytest.fixture
def landing(tmp_path):
    root = tmp_path / "landing"
    write_snapshot_files(
        root,
        FIRST,
        {
            "DATA/RCPT_CD.TSV": HEADER + AMES_LINE * 3 + BOLT_LINE + INVALID_LINES,
            "DATA/FILERS_CD.TSV": "FILER_ID\n1\n2",
        },
    )
    (root / "catalog.txt").write_text(CATALOG)
    return root


@pytest.fixture
def captured(given, tmp_path):
    """Write three daily snapshots to dump_lines, with duplicate and null rows and empty, late or missing files."""
    files = {
        (FIRST, "FILERS"): ["FILER_ID\n", "1\n", "1\n", "\n"],
        (FIRST, "RCPT"): [HEADER],
        (SECOND, "FILERS"): ["FILER_ID\n", "1\n", "\n", "\n"],
        (SECOND, "RCPT"): [HEADER, AMES_LINE, AMES_LINE],
        (THIRD, "FILERS"): [""],
    }
    lines = [
        (
            f"data/{snapshot}/DATA/{name}_CD.TSV",
            line_no,
            line.replace("|", "\t").encode(),
        )
        for (snapshot, name), content in files.items()
        for line_no, line in enumerate(content, 1)
    ]
    (tmp_path / "catalog.txt").write_text(CATALOG)
    return given(dump_lines=("filename line_no line_bytes", lines))


@pytest.fixture
def run(spark, landing, store):
    return lambda job, **options: job(
        spark, str(landing), warehouse=store.root, **options
    )


@pytest.fixture
def crash_before(monkeypatch):
    """Return a function that runs an action and injects a failure just before a table's next version is committed."""

    def run_with_crash(table, action, error=SimulatedCrash, skip=0):
        original_commit = Warehouse._commit
        commit_calls = []

        def commit_or_raise(self, name, version):
            commit_calls.append(name)
            if name == table and commit_calls.count(table) > skip:
                raise error
            original_commit(self, name, version)

        with monkeypatch.context() as patch, pytest.raises(
            (SimulatedCrash, ExceptionGroup)
        ):
            patch.setattr(Warehouse, "_commit", commit_or_raise)
            action()

    return run_with_crash


def get_table_versions(store):
    return {table: store.version(table).number for table in store.tables()}


def test_split_records_are_merged_in_line_order_across_blocks(spark):
    field_counts = Random(1).choices([2, 9, 10], [9, 9, 1], k=150) + [9, 2] * 20 + [9]
    texts = [
        "\t".join([str(line_no)] * field_count)
        for line_no, field_count in enumerate(field_counts, 2)
    ]
    lines = [
        ("d/NAMES_CD.TSV", line_no, f"{text}\n".encode())
        for line_no, text in enumerate(["A\tB", *texts], 1)
    ]
    expected, index = [], 0
    while index < len(field_counts):
        is_pair = set(field_counts[index : index + 2]) == {2, 9}
        if field_counts[index] != 10:
            expected.append(
                (index + 2, is_pair, 10 if is_pair else field_counts[index])
            )
        index += 1 + is_pair
    records_df = merge_split_records(
        create_literal_df(
            spark, lines, "filename string, line_no long, line_bytes binary"
        ),
        block_rows=5,
    )
    assert to_multiset(
        (row.line_no, row.knit, row.text.count("\t") + 1)
        for row in records_df.collect()
    ) == to_multiset(expected)


def test_import_writes_tables_rejects_and_audit_log(spark, landing, store, run):
    extra_files = {
        "DATA_2/RCPT_CD.TSV": "AMOUNT|FILING_ID\n7|2\n",
        "DATA_3/RCPT_CD.TSV": "ODD\n1\n",
        "DATA/X_CD.TSV": "",
    }
    write_snapshot_files(landing, FIRST, extra_files)
    audit_df = run(ingest.import_snapshot, snapshot=FIRST, with_lookups=True)
    assert to_multiset(audit_df.drop("filename")) == to_multiset(
        [
            ("rcpt", "loaded", 8, 3, 4, 0),
            ("rcpt", "loaded", 2, 0, 1, 0),
            ("rcpt", "failed", 1, 0, 0, 0),
            ("filers", "loaded", 3, 0, 2, 0),
            ("x", "empty", 0, 0, 0, 0),
        ]
    )
    assert to_multiset(store.read("rcpt")) == {
        (1, 0, 1, "T1", "Ames ", date(2021, 7, 4), Decimal("12.5")): 3,
        (1, 0, 2, "T2", "Bolt", None, 3): 1,
        (2, None, None, None, None, None, 7): 1,
    }
    assert (8, "width", b"1\t0\n") in to_multiset(
        store.read("rejects").select("line_no", "reason", "line_bytes")
    )
    assert to_multiset(
        money.filing_amounts(spark, store.root).select("filing_id", "amount")
    ) == to_multiset([(1, 40.5), (2, 7)])
    assert look_up(store, "rcpt", filing_id=1, line_item=1).count() == 3


def test_rerun_overwrites_only_selected_tables_and_their_rejects(landing, store, run):
    write_snapshot_files(
        landing, FIRST, {"DATA/FILERS_CD.TSV": "FILER_ID\n1\ntoo long\n"}
    )
    run(ingest.import_snapshot, snapshot=FIRST)
    write_snapshot_files(landing, FIRST, {"DATA/RCPT_CD.TSV": ""})
    run(ingest.import_snapshot, snapshot=FIRST, skip=["FIL"])
    assert (store.read("rcpt").count(), store.version("filers").number) == (0, 1)
    assert column(store.read("rejects"), "target") == ["filers"]
    assert sorted(column(store.read("file_imports"), "pk")) == [1, 2, 3]


def test_interrupted_import_resumes_and_is_idempotent(store, run):
    report_df = run(ingest.import_resume_after_stop)
    assert to_multiset(report_df) == to_multiset(
        [("filers", 1, 1, 3, 0, 2, 0), ("rcpt", 2, 1, 8, 3, 4, 3)]
    )
    attempts_df = store.read("file_imports").where("target = 'rcpt'").orderBy("pk")
    assert [(row.status, row.num_read) for row in attempts_df.collect()] == [
        ("started", 0),
        ("loaded", 8),
    ]
    versions_before = get_table_versions(store)
    run(ingest.import_snapshot, snapshot=FIRST, resume=True)
    assert (
        get_table_versions(store) == versions_before
        and versions_before["filers"] == versions_before["rcpt"] == 1
    )


def test_tables_committed_before_crash_are_not_reloaded(store, run, crash_before):
    crash_before(
        "file_imports", lambda: run(ingest.import_snapshot, snapshot=FIRST), skip=2
    )
    assert AuditLog(store).completed().count() == 0
    assert sorted(
        column(run(ingest.import_snapshot, snapshot=FIRST, resume=True), "num_read")
    ) == [3, 8]
    assert store.version("rcpt").number == 1


def test_write_failure_does_not_block_other_tables(store, run, crash_before):
    crash_before("filers", lambda: run(ingest.import_snapshot, snapshot=FIRST), OSError)
    statuses_df = store.read("file_imports").select("target", "status")
    assert to_multiset(statuses_df) == to_multiset(
        [("filers", "started"), ("rcpt", "loaded")]
    )


def test_incremental_import_matches_full_import_after_crash(
    spark, landing, store, run, crash_before, tmp_path
):
    run(ingest.incremental_import)
    reformatted_line = "01|0|1|T1|Ames |07/04/2021|12.50\n"
    receipts = HEADER + AMES_LINE + reformatted_line + "2|0|1||||\n"
    write_snapshot_files(
        landing,
        SECOND,
        {"DATA/RCPT_CD.TSV": receipts, "DATA/FILERS_CD.TSV": "FILER_ID\n2\n1"},
    )
    crash_before("applied_snapshots", lambda: run(ingest.incremental_import), skip=1)
    log_df = run(ingest.incremental_import).where(F.col("snapshot") == SECOND)
    assert to_multiset(log_df.drop("snapshot")) == to_multiset(
        [("rcpt", 1, 2, 3), ("filers", 0, 0, 2)]
    )

    full_store = Warehouse(spark, str(tmp_path / "full"))
    ingest.import_snapshot(
        spark, str(landing), warehouse=full_store.root, snapshot=SECOND
    )
    assert to_multiset(store.read("rcpt")) == to_multiset(full_store.read("rcpt"))
    versions_before = get_table_versions(store)
    run(ingest.incremental_import)
    assert get_table_versions(store) == versions_before and (
        versions_before["filers"],
        versions_before["rcpt"],
    ) == (1, 2)


def test_incremental_import_updates_table_loaded_by_another_job(landing, store, run):
    run(ingest.import_receipts, snapshot=FIRST)
    write_snapshot_files(
        landing, SECOND, {"DATA/RCPT_CD.TSV": HEADER + BOLT_LINE + "2|0|1||||\n"}
    )
    log_df = run(ingest.incremental_import).where("target = 'rcpt'")
    assert to_multiset(log_df.drop("target")) == to_multiset(
        [(FIRST, 0, 0, 4), (SECOND, 1, 3, 2)]
    )
    assert to_multiset(
        store.read("rcpt").select("tran_id", "filing_id")
    ) == to_multiset([("T2", 1), (None, 2)])
    assert store.read("filers").count() == 0


def test_incremental_import_skips_unchanged_file_and_reloads_reverted_file(
    landing, store, run
):
    run(ingest.incremental_import)
    receipts = HEADER + AMES_LINE * 3 + BOLT_LINE + INVALID_LINES
    for snapshot, filers, expected_counts in (
        (SECOND, "FILER_ID\n1", (0, 1, 1)),
        ("data_20221127", "FILER_ID\n1\n2", (1, 0, 2)),
    ):
        write_snapshot_files(
            landing,
            snapshot,
            {"DATA/RCPT_CD.TSV": receipts, "DATA/FILERS_CD.TSV": filers},
        )
        log_df = run(ingest.incremental_import).where(F.col("snapshot") == snapshot)
        assert to_multiset(log_df.drop("snapshot")) == to_multiset(
            [("rcpt", 0, 0, 4), ("filers", *expected_counts)]
        )
        assert set(column(store.read("snapshot_records", [snapshot]), "target")) == {
            "filers"
        }


def test_incremental_import_counts_duplicate_and_null_rows_and_treats_missing_files_as_empty(
    spark, captured
):
    assert to_multiset(ingest.incremental_import(spark, captured)) == to_multiset(
        [
            (FIRST, "filers", 3, 0, 3),
            (FIRST, "rcpt", 0, 0, 0),
            (SECOND, "filers", 1, 1, 3),
            (SECOND, "rcpt", 2, 0, 2),
            (THIRD, "filers", 0, 3, 0),
            (THIRD, "rcpt", 0, 2, 0),
        ]
    )


def test_incremental_import_prunes_partitions_and_log_does_not_scan_raw_lines(
    spark, captured, configure, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plans, original_write = {}, Warehouse.write

    def capture_plan_and_write(store, table, rows, *args, **kwargs):
        plans.setdefault(table, []).append(get_executed_plan(rows))
        return original_write(store, table, rows, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "write", capture_plan_and_write)
    ingest.incremental_import(spark, captured)
    assert "Join" not in plans["filers"][0] + plans["rcpt"][0]
    assert re.search(
        r"PartitionFilters: \[[^]]*target#\d+ = filers", plans["filers"][1]
    )
    assert not any("dump_lines" in plan for plan in plans["applied_snapshots"])


def test_snapshot_defaults_to_latest_and_unknown_snapshot_raises(landing, store, run):
    write_snapshot_files(
        landing, "data_20240101", {"DATA/FILERS_CD.TSV": "FILER_ID\n7"}
    )
    assert column(run(ingest.import_snapshot), "filename") == [
        "data/data_20240101/DATA/FILERS_CD.TSV"
    ]
    for job in (ingest.import_snapshot, refresh.daily_refresh):
        with pytest.raises(LookupError, match="data_20240102"):
            run(job, snapshot="data_20240102")


def test_line_numbers_are_returned_but_not_stored(spark, landing, store, run):
    assert sorted(column(run(ingest.import_receipts), "line_no")) == [2, 3, 4, 5]
    assert store.read("rcpt").schema == read_catalog(spark, str(landing)).schema("rcpt")
    assert store.read("rcpt").distinct().count() == 2


def test_interrupted_upsert_preserves_previous_state(landing, store, run, crash_before):
    initial_rows = to_multiset(run(ingest.upsert_receipts))
    write_snapshot_files(
        landing,
        SECOND,
        {"DATA/RCPT_CD.TSV": HEADER + AMES_LINE + "1|0|1||||9\n1||5|T5|||1\n"},
    )
    crash_before("merged_receipts", lambda: run(ingest.upsert_receipts))
    assert store.read("merged_receipts").count() == initial_rows.total() == 2
    merged_df = run(ingest.upsert_receipts).select(
        "line_item", "tran_id", "first_snapshot", "last_snapshot", "withdrawn"
    )
    assert to_multiset(merged_df) == to_multiset(
        [(1, None, FIRST, SECOND, False), (2, "T2", FIRST, FIRST, True)]
    )
    assert column(store.read("keyless_receipts"), "line_item") == [5]


def test_column_widening_recovers_each_record_exactly_once(
    spark, landing, store, run, crash_before
):
    crash_before(
        "rejects", lambda: run(ingest.widen_and_reload, snapshot=FIRST), skip=1
    )
    for _ in range(2):
        assert to_multiset(run(ingest.widen_and_reload, snapshot=FIRST)) == to_multiset(
            [("rcpt", "ctrib_naml", 5, 10, 2, 1, 5)]
        )
        assert store.read("rcpt").count() == 5
        assert to_multiset(
            store.read("rejects").select("line_no", "failed_fields")
        ) == to_multiset([(7, 1), (8, None)])
    max_lengths = [
        read_catalog(spark, directory).tables["rcpt"][4].max_length
        for directory in (str(landing), store.root)
    ]
    assert max_lengths == [5, 10]


def test_corrected_records_are_reloaded_from_quarantine_exactly_once(
    store, run, tmp_path
):
    corrections = [
        (7, "1\t0\t4\tT4\tDunn\tlater\t5"),
        (8, "1\t0\t9\t\t\t\t1"),
        (2, "a line that was never rejected"),
    ]
    corrections += [(6, f"1\t0\t3\tT3\t{name}\t\t4") for name in ("Cran", "Berry")]
    corrections_path = tmp_path / "corrections.json"
    filename = f"data/{FIRST}/DATA/RCPT_CD.TSV"
    corrections_path.write_text(
        "\n".join(
            json.dumps({"filename": filename, "line_no": line_no, "record_text": text})
            for line_no, text in corrections
        )
    )
    for recovered_count in (1, 0):
        report_df = run(
            models.reload_corrected_records,
            snapshot=FIRST,
            corrections=str(corrections_path),
        )
        assert to_multiset(report_df) == to_multiset(
            [("rcpt", recovered_count, 2, 5, 1)]
        )
    assert 9 in column(store.read("rcpt"), "line_item")
    assert (
        sorted(column(store.read("rejects"), "record_text"))
        == INVALID_LINES.replace("|", "\t").splitlines()[:2]
    )


def test_model_corrections_do_not_drop_or_duplicate_records(spark, medium_dir, store):
    report_df = models.reload_corrected_records(spark, medium_dir, warehouse=store.root)
    audit_df = (
        store.read("file_imports").groupBy("target").sum("error_count", "rows_loaded")
    )
    counts_before_df = report_df.selectExpr(
        "target", "rescued + still_rejected", "rows_after - rescued"
    )
    assert to_multiset(counts_before_df) == to_multiset(
        row for row in audit_df.collect() if row[1]
    )
    assert sum(column(report_df, "rescued")) > 0 and store.read(
        "rejects"
    ).count() == sum(column(report_df, "still_rejected"))


def test_inventory_records_each_file_once(spark, landing, store, run):
    assert sorted(column(run(ingest.inventory_landed_files), "pk")) == [1, 2]
    write_snapshot_files(landing, SECOND, {"DATA/RCPT_CD.TSV": "", "notes.txt": "x"})
    new_files_df = run(ingest.inventory_landed_files).select(
        "pk", "num_bytes", "num_lines", "sha1_digest", "target"
    )
    assert to_multiset(new_files_df) == to_multiset(
        [(3, 0, 0, hashlib.sha1().hexdigest(), "rcpt")]
    )
    assert run(ingest.inventory_landed_files).count() == 0
    assert column(monitoring.snapshot_list(spark, store.root), "files") == [1, 2]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_inventory_from_dump_lines_matches_spec(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    new_files_df = ingest.inventory_landed_files(spark, data_dir)
    assert_matches_spec(new_files_df.drop("pk"), "unrecorded_files", data_dir)
    max_pk = max(column(spark.read.parquet(f"{data_dir}/recorded_files.parquet"), "pk"))
    assert sorted(column(new_files_df, "pk")) == list(
        range(max_pk + 1, max_pk + 1 + new_files_df.count())
    )


def test_file_digest_spans_chunks_and_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 4})
    lines = [(name, n, bytes([n, 255, 10])) for n in range(200, 0, -1) for name in "ab"]
    digest = hashlib.sha1(
        b"".join(bytes([n, 255, 10]) for n in range(1, 201))
    ).hexdigest()
    lines_df = create_literal_df(
        spark, lines, "filename string, line_no long, line_bytes binary"
    )
    stats_df = compute_file_stats_from_lines(
        lines_df.withColumn("modified_at", F.localtimestamp()), 7
    ).drop("modified_at")
    assert to_multiset(stats_df) == to_multiset(
        [("a", 600, 201, digest), ("b", 600, 201, digest)]
    )


def test_lookup_tables_contain_all_rows_and_are_built_once(spark, odd_dir, store):
    for _ in range(2):
        ingest.prepare_lookup_tables(
            spark, odd_dir, warehouse=store.root, include=["FILER_F"]
        )
        assert get_table_versions(store) == {
            "filer_filings_by_key": 1,
            "filer_index": 1,
        }
    source_df = spark.read.parquet(f"{odd_dir}/filer_filings.parquet")
    assert to_multiset(store.read("filer_filings_by_key")) == to_multiset(source_df)
    matched_df = look_up(store, "filer_filings", filing_id=3)
    assert (
        to_multiset(matched_df) == to_multiset(source_df.where("filing_id = 3"))
        and len(matched_df.inputFiles()) == 1
    )


def test_daily_refresh_resumes_from_incomplete_stage(
    spark, odd_dir, store, crash_before
):
    crash_before(
        refresh.LISTING_TABLE,
        lambda: refresh.daily_refresh(spark, odd_dir, warehouse=store.root),
    )
    versions_before = get_table_versions(store)
    assert {
        "recorded_files",
        "rcpt",
        "rejects",
        "memo_check",
        "memo_refs",
        "import_status",
    } <= set(versions_before)
    for _ in range(2):
        assert_matches_spec(
            refresh.daily_refresh(spark, odd_dir, warehouse=store.root),
            "daily_refresh",
            odd_dir,
        )
        assert get_table_versions(store) == {
            **versions_before,
            refresh.LISTING_TABLE: 1,
        }

    listing_without_lookups_df = filings.filing_listing_range(spark, store.root)
    assert to_multiset(
        listing_without_lookups_df.drop("form_name", "period")
    ) == to_multiset(store.read(refresh.LISTING_TABLE).drop("form_name", "period"))


def test_cli_runs_import_and_report_jobs(spark, landing, store, tmp_path, capsys):
    main(
        [
            "import_snapshot",
            str(landing),
            "--warehouse",
            store.root,
            "--snapshot",
            "latest",
            "--include",
            "RCPT",
        ]
    )
    assert "loaded" in capsys.readouterr().out and "filers" not in store
    output_path = str(tmp_path / "dossier")
    main(
        [
            "filing_dossier",
            store.root,
            "--filing-ids",
            "1",
            "9",
            "--output",
            output_path,
            "--format",
            "json",
        ]
    )
    assert spark.read.json(output_path).count() == 4 * 7
