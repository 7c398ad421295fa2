"""Tests for successive daily job runs against the same warehouse. All file contents are synthetic."""

from datetime import date

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerlight.plans import filings, ingest, money, refresh
from ledgerlight.plans.filings.dossiers import get_requested_rows
from tests.helpers import assert_matches_spec, to_multiset, column, write_snapshot_files

CATALOG = """\
rcpt
filing_id int
amend_id int
tran_id varchar(4)
ctrib_naml varchar(9)
amount decimal(12,2)

filer_filings
filer_id varchar(3)
filing_id int
filing_date date

filername
filer_id varchar(3)
effect_dt date
naml varchar(9)
"""
SNAPSHOTS = [f"data_2022010{day}" for day in range(1, 8)]


@pytest.fixture
def run(spark, store, tmp_path):
    (tmp_path / "catalog.txt").write_text(CATALOG)
    return lambda job, **options: job(
        spark, str(tmp_path), warehouse=store.root, **options
    )


def receipts(*lines):
    return {"DATA/RCPT_CD.TSV": "\n".join(["FILING_ID|AMEND_ID|AMOUNT", *lines])}


def test_daily_refresh_excludes_stale_amounts_when_source_file_is_missing(
    spark, small_dir, store, tmp_path
):
    for table in ("catalog_lines", "filing_period", "form_type_names"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{table}.parquet"), tmp_path / f"{table}.parquet"
        )
    lines = pq.read_table(f"{small_dir}/dump_lines.parquet")
    keep_mask = pc.match_substring_regex(
        lines["filename"], "1125/.*/RCPT|112[56]/.*/(FILER_FILINGS|FILERNAME|EXPN)_CD"
    )
    pq.write_table(lines.filter(keep_mask), tmp_path / "dump_lines.parquet")
    previous_df = refresh.daily_refresh(
        spark, str(tmp_path), warehouse=store.root, snapshot="previous"
    )
    assert previous_df.where("amounts LIKE '%rcpt%'").count() > 0
    current_df = refresh.daily_refresh(spark, str(tmp_path), warehouse=store.root)
    assert_matches_spec(current_df, "daily_refresh", str(tmp_path))


def test_publishes_only_valid_snapshots_and_audits_all(store, run, tmp_path):
    daily_files = [
        receipts(*["1|0|1"] * 10),
        receipts(*["2|0|1"] * 8),
        receipts(*["3|0|1"] * 11, *["x|0|1"] * 3),
        {"DATA/RCPT_CD.TSV": "ODD\n1"},
        {"notes.txt": "nothing today"},
        receipts(*["6|0|1"] * 12, *["x|0|1"] * 3),
    ]
    for snapshot, files in zip(SNAPSHOTS, daily_files[:-1]):
        write_snapshot_files(tmp_path, snapshot, files)
    run(ingest.publish_checked_snapshots)
    assert set(column(store.read("rcpt"), "filing_id")) == {1}
    write_snapshot_files(tmp_path, SNAPSHOTS[5], daily_files[5])
    for _ in range(2):
        assert to_multiset(
            run(ingest.publish_checked_snapshots, snapshot="latest").drop("target")
        ) == to_multiset(
            [
                (SNAPSHOTS[0], 10, 0, "published", SNAPSHOTS[0], 10),
                (SNAPSHOTS[1], 8, 0, "shrunk", SNAPSHOTS[0], 10),
                (SNAPSHOTS[2], 11, 3, "errors", SNAPSHOTS[0], 10),
                (SNAPSHOTS[3], 0, 0, "failed", SNAPSHOTS[0], 10),
                (SNAPSHOTS[4], 0, 0, "missing", SNAPSHOTS[0], 10),
                (SNAPSHOTS[5], 12, 3, "published", SNAPSHOTS[5], 12),
            ]
        )
    assert column(store.read("file_imports").orderBy("pk"), "num_read") == [
        11,
        9,
        15,
        1,
        16,
    ]
    assert store.read("rejects").count() == 6


def test_daily_changes_use_stored_totals_from_previous_snapshot(run, tmp_path):
    write_snapshot_files(
        tmp_path,
        SNAPSHOTS[0],
        receipts("1|0|5", "2|0|5", "3|2|5", "4|0|5", "5|1|2", "5|1|3"),
    )
    assert run(money.daily_money_changes).count() == 0
    write_snapshot_files(tmp_path, SNAPSHOTS[0], receipts())
    write_snapshot_files(
        tmp_path,
        SNAPSHOTS[1],
        receipts(
            "2|0|5", "2|1|7", "3|1|5", "4||2", "4|0|3", "5|1|3", "5|0|9", "5|1|2", "6||"
        ),
    )
    for _ in range(2):
        assert to_multiset(
            run(money.daily_money_changes, snapshot=SNAPSHOTS[1]).drop(
                "snapshot", "table_name"
            )
        ) == to_multiset(
            [
                (1, "withdrawn", 0, None, 1, 0, 5, 0, -5),
                (2, "amended", 0, 1, 1, 1, 5, 7, 2),
                (3, "reverted", 2, 1, 1, 1, 5, 5, 0),
                (4, "edited", 0, 0, 1, 2, 5, 5, 0),
                (6, "new", None, None, 0, 1, 0, 0, 0),
            ]
        )


def test_ledger_deduplicates_joint_filings_and_is_idempotent(run, tmp_path):
    filer_files = {
        "DATA/FILER_FILINGS_CD.TSV": "FILER_ID|FILING_ID\n9|1\n10|1\n10|1",
        "DATA/FILERNAME_CD.TSV": "FILER_ID|EFFECT_DT|NAML\n10|9/1/2019|Old\n10|10/1/2019|New",
    }
    write_snapshot_files(
        tmp_path,
        SNAPSHOTS[0],
        {
            **receipts("1|0|5", "1|1|6", "1|1|0", "2|0|-1", "3|0|4", "3|1|"),
            **filer_files,
        },
    )
    for _ in range(2):
        ledger_df = run(money.money_ledger).select(
            "line_no", "amount", "tran_date", "filers", "filer_id", "full_name"
        )
        assert to_multiset(ledger_df) == to_multiset(
            [(3, 6, None, 2, "10", " New"), (5, -1, None, 0, None, "")]
        )


def test_lookups_scan_one_bucket_and_never_return_stale_data(
    spark, store, run, tmp_path
):
    filer_files = {"DATA/FILER_FILINGS_CD.TSV": "FILER_ID|FILING_ID\n7|3"}
    write_snapshot_files(
        tmp_path,
        SNAPSHOTS[0],
        {**receipts(*(f"{filing_id}|0|1" for filing_id in range(100))), **filer_files},
    )
    served_df = run(filings.import_then_serve_dossiers, filing_ids=[3], filer_ids=["7"])
    assert to_multiset(
        served_df.groupBy("key_value", "table_name").count()
    ) == to_multiset(
        [("3", "rcpt", 5), ("3", "filer_filings", 3), ("7", "filer_filings", 3)]
    )
    (input_file,) = get_requested_rows(
        {"rcpt": store.read("rcpt")}, store, "filing_id", [3], date.min
    )["rcpt"].inputFiles()
    assert (
        "rcpt_by_key" in input_file and len(store.read("rcpt_by_key").inputFiles()) > 1
    )

    write_snapshot_files(tmp_path, SNAPSHOTS[1], receipts("3|0|2"))
    run(ingest.import_snapshot)
    fallback_df = filings.filing_dossier(spark, store.root, filing_ids=[3])
    assert column(fallback_df.where("column_name = 'amount'"), "cell_value") == ["2.00"]
    served_df = run(filings.import_then_serve_dossiers, filing_ids=[3])
    assert column(served_df.orderBy("position"), "cell_value") == [
        "3",
        "0",
        None,
        None,
        "2.00",
    ]
    assert store.version("rcpt").number == 2


def test_imports_and_queries_catalog_with_eighty_tables(spark, store, tmp_path):
    # 40 tables have a filing_id and 24 have a filer_id. The widest table has 90 columns.
    key_columns = [
        ["filing_id int"] * (n < 40) + ["filer_id varchar(9)"] * (30 <= n < 54)
        for n in range(80)
    ]
    tables = {
        f"t{n}": [*keys, *(f"c{i} int" for i in range(89 if n == 0 else 1 + n % 9))]
        for n, keys in enumerate(key_columns)
    }
    (tmp_path / "catalog.txt").write_text(
        "\n\n".join("\n".join([name, *columns]) for name, columns in tables.items())
    )
    for name, columns in tables.items():
        lines = [
            [column_def.split()[0] for column_def in columns],
            ["1"] * len(columns),
            ["2"] * len(columns),
        ]
        write_snapshot_files(
            tmp_path,
            SNAPSHOTS[0],
            {f"DATA/{name.upper()}_CD.TSV": "\n".join(map("|".join, lines))},
        )
    assert (
        column(
            ingest.import_snapshot(spark, str(tmp_path), warehouse=store.root),
            "rows_loaded",
        )
        == [2] * 80
    )

    def get_expected_cells(column_def):
        return [
            (name, position)
            for name, columns in tables.items()
            if column_def in columns
            for position in range(len(columns))
        ]

    filing_df = filings.filing_dossier(spark, store.root, filing_ids=[2]).select(
        "table_name", "position", "cell_value"
    )
    assert to_multiset(filing_df) == to_multiset(
        (*cell, "2") for cell in get_expected_cells("filing_id int")
    )
    filer_df = filings.filer_dossier(spark, store.root, filer_ids=["1"]).select(
        "table_name", "position", "cell_values"
    )
    assert to_multiset(filer_df) == to_multiset(
        (*cell, ["1"]) for cell in get_expected_cells("filer_id varchar(9)")
    )
