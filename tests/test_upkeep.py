"""Tests for the filer index, retention and exports of a warehouse that is reloaded daily. All data is synthetic."""

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerlight.cli import main
from ledgerlight.jobs import WAREHOUSE_JOBS
from ledgerlight.plans import filings, ingest
from ledgerlight.plans.filings.serving import serve_dossiers
from ledgerlight.plans.ingest.filer_index import FILER_INDEX_TABLE
from ledgerlight.plans.ingest.lookups import (
    BUCKET_BYTES_KEY,
    index_filers,
    look_up,
    prepare_tables,
    read_rows_by_ids,
)
from ledgerlight.plans.ingest.retention import expire_old_versions, expire_versions
from ledgerlight.sources import warehouse
from ledgerlight.sources.warehouse import Warehouse
from tests.helpers import to_multiset, column, write_snapshot_files

CATALOG = """\
filer_filings
filer_id varchar(3)
filing_id int

filers
filer_id int
xref_filer_id varchar(3)

notes
body varchar(30)
noted datetime
fee decimal(12,2)
"""
SNAPSHOTS = [f"data_202201{day:02d}" for day in range(1, 11)]


@pytest.fixture
def root(tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "catalog.txt").write_text(CATALOG)
    return tmp_path / "landing"


@pytest.fixture
def run(spark, store, root):
    return lambda job, **options: job(spark, str(root), warehouse=store.root, **options)


def make_filings_file(*lines):
    return {"DATA/FILER_FILINGS_CD.TSV": "\n".join(["FILER_ID|FILING_ID", *lines])}


def list_stored_files(store, table):
    return set(Path(store.root.removeprefix("file:"), table).rglob("*.parquet"))


def read_stored_values(store, table, column_name):
    """Return a column's sorted values from all of the table's files, including those no version references."""
    columns = (
        pq.ParquetFile(file).read()[column_name]
        for file in list_stored_files(store, table)
    )
    return sorted(value for values in columns for value in values.to_pylist())


def opened_files(rows):
    return {Path(uri.removeprefix("file://")) for uri in rows.inputFiles()}


def test_filer_lookup_reads_only_matching_files_and_needs_no_landing_files(
    spark, store, root, run
):
    lines = [f"{i % 90}|{i}" for i in range(180)] + ["07|7", "7|7", "7|", "|8"]
    write_snapshot_files(
        root,
        SNAPSHOTS[0],
        make_filings_file(*lines)
        | {"DATA/FILERS_CD.TSV": "FILER_ID|XREF_FILER_ID\n7|\n8|7\n9|"},
    )
    run(ingest.import_snapshot, with_lookups=True)
    root.rename(root.with_name("archived"))

    results = read_rows_by_ids(store, "filer_id", ["7"])
    all_files = list_stored_files(store, "filer_filings_by_key")
    matching_files = {
        file
        for file in all_files
        if "7" in pq.ParquetFile(file).read()["filer_id"].to_pylist()
    }
    assert (
        opened_files(results["filer_filings"]) == matching_files
        and len(matching_files) < len(all_files) / 2
    )
    assert to_multiset(results["filer_filings"]) == to_multiset(
        [("7", 7), ("7", 7), ("7", 97), ("7", None)]
    )
    assert (
        to_multiset(results["filers"])
        == to_multiset(read_rows_by_ids(store, "filer_id", ["07"])["filers"])
        == to_multiset([(7, None)])
    )
    assert opened_files(look_up(store, "filer_filings", filer_id="7")) == matching_files
    assert (
        len(opened_files(read_rows_by_ids(store, "filing_id", [7])["filer_filings"]))
        == 1
    )
    assert not any(
        map(opened_files, read_rows_by_ids(store, "filer_id", ["nobody"]).values())
    )

    served_df = serve_dossiers(spark, store.root, filer_ids=["07", "9"], filing_ids=[8])
    assert to_multiset(
        served_df.where("position = 0").groupBy("key_value", "table_name").count()
    ) == to_multiset(
        [
            ("07", "filer_filings", 1),
            ("7", "filers", 1),
            ("9", "filer_filings", 2),
            ("9", "filers", 1),
        ]
        + [("8", "filer_filings", 2)]
    )
    dossier_df = filings.filer_dossier(spark, store.root, filer_ids=["7"]).where(
        "column_name = 'filing_id'"
    )
    assert column(dossier_df, "cell_values") == [[None, "7", "7", "97"]]


def test_reload_replaces_only_its_own_index_entries_and_lookups_ignore_stale_ones(
    spark, store, root, run
):
    write_snapshot_files(
        root,
        SNAPSHOTS[0],
        make_filings_file("1|10", "1|10", "2|20")
        | {"DATA/FILERS_CD.TSV": "FILER_ID\n1"},
    )
    run(ingest.import_snapshot)
    assert set(
        column(index_filers(spark, store.root, skip=["FILERS"]), "table_name")
    ) == {"filer_filings"}
    assert index_filers(spark, store.root).count() == 3
    unchanged_parts = {
        part: path
        for part, path in store.version(FILER_INDEX_TABLE).parts.items()
        if part.startswith("filers-")
    }

    write_snapshot_files(
        root,
        SNAPSHOTS[1],
        make_filings_file("1|11", "3|30") | {"DATA/FILERS_CD.TSV": "FILER_ID\n2"},
    )
    run(ingest.import_snapshot, include=["FILER_F"])
    assert to_multiset(
        read_rows_by_ids(store, "filer_id", ["2", "3"])["filer_filings"]
    ) == to_multiset([("3", 30)])
    for _ in range(2):
        assert to_multiset(index_filers(spark, store.root)) == to_multiset(
            [
                ("1", "filer_filings", 11, 1, SNAPSHOTS[1]),
                ("3", "filer_filings", 30, 1, SNAPSHOTS[1]),
            ]
            + [("1", "filers", None, 1, SNAPSHOTS[0])]
        )
    assert (
        store.version(FILER_INDEX_TABLE).number == 3
        and unchanged_parts.items() < store.version(FILER_INDEX_TABLE).parts.items()
    )


def test_bucket_count_scales_with_table_size_to_bound_rows_read(
    spark, store, configure
):
    configure({BUCKET_BYTES_KEY: 16_000, "spark.sql.shuffle.partitions": 2})
    rows_read = []
    for row_count in (6_000, 48_000):
        df = spark.range(row_count, numPartitions=1).selectExpr(
            "string(id div 2) AS filer_id", "id AS filing_id"
        )
        prepare_tables(
            store,
            {
                "filer_filings": store.replace(
                    "filer_filings", df, snapshot=SNAPSHOTS[0]
                )
            },
        )
        filing_df, filer_df = look_up(store, "filer_filings", filing_id=77), look_up(
            store, "filer_filings", filer_id="38"
        )
        assert to_multiset(filing_df) == to_multiset([("38", 77)]) and to_multiset(
            filer_df
        ) == to_multiset([("38", 76), ("38", 77)])
        assert len(opened_files(filer_df)) <= 2
        rows_read.append(
            sum(pq.read_metadata(file).num_rows for file in opened_files(filing_df))
        )
    assert rows_read[1] < 2 * rows_read[0]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_request_table_and_id_list_return_same_rows_from_same_files(
    spark, store, configure, tmp_path, broadcast_bytes
):
    filer_filings_df = spark.range(180).selectExpr(
        "string(id % 90) AS filer_id", "int(id) AS filing_id"
    )
    prepare_tables(
        store,
        {
            "filer_filings": store.replace(
                "filer_filings", filer_filings_df, snapshot=SNAPSHOTS[0]
            )
        },
    )
    store.replace(
        "filers",
        spark.range(9).selectExpr("int(id) AS filer_id"),
        snapshot=SNAPSHOTS[0],
    )
    configure({"spark.ledgerlight.broadcastBytes": broadcast_bytes})
    ids = {"filer_id": ["7", "7", "07", "nobody"], "filing_id": [8, 8, 2**40, -1]}
    requests_path = tmp_path / "requests.parquet"
    pq.write_table(
        pa.table({key: [*values, None] for key, values in ids.items()}), requests_path
    )

    for key, values in ids.items():
        table_lookup_df = read_rows_by_ids(
            store, key, spark.read.parquet(str(requests_path)).select(key)
        )["filer_filings"]
        list_lookup_df = read_rows_by_ids(store, key, values)["filer_filings"]
        assert opened_files(table_lookup_df) & list_stored_files(
            store, "filer_filings_by_key"
        ) == opened_files(list_lookup_df)
    served_rows = to_multiset(
        serve_dossiers(spark, store.root, requests=str(requests_path))
    )
    assert served_rows == to_multiset(
        serve_dossiers(
            spark, store.root, filer_ids=ids["filer_id"], filing_ids=ids["filing_id"]
        )
    )
    assert served_rows.total() == 7


def test_rejects_ambiguous_requests(spark, store, tmp_path):
    store.replace("t", spark.range(1), snapshot=SNAPSHOTS[0])
    pq.write_table(
        pa.table({"filer": ["7"]}), requests_path := str(tmp_path / "requests.parquet")
    )
    with pytest.raises(ValueError, match="needs a column filing_id or filer_id"):
        serve_dossiers(spark, store.root, requests=requests_path)
    with pytest.raises(ValueError, match="not both"):
        serve_dossiers(spark, store.root, requests=requests_path, filing_ids=[1])


def test_retains_only_latest_versions_after_repeated_reloads(spark, store):
    for i, snapshot in enumerate(SNAPSHOTS):
        store.replace("t", spark.range(i, i + 1), snapshot=snapshot)
        store.annotate("t", "id long", checked=True)
        expire_old_versions(store, keep=3)
    assert (
        read_stored_values(store, "t", "id") == [7, 8, 9]
        and expire_old_versions(store, keep=3).count() == 0
    )
    log_df = (
        store.read("dropped_versions").select("snapshot", "dropped_after").distinct()
    )
    assert to_multiset(log_df) == to_multiset(zip(SNAPSHOTS, SNAPSHOTS[3:]))


def test_import_retains_requested_number_of_versions_and_their_lookup_copies(
    store, root, run
):
    for i, snapshot in enumerate(SNAPSHOTS[:3]):
        write_snapshot_files(root, snapshot, make_filings_file(f"1|{i}"))
        run(ingest.import_snapshot, with_lookups=True, keep=2)
    for table in ("filer_filings", "filer_filings_by_key"):
        assert read_stored_values(store, table, "filing_id") == [1, 2]
    assert (
        read_stored_values(store, FILER_INDEX_TABLE, "filing_id") == [2]
        and store.read("file_imports").count() == 3
    )


def test_expiration_preserves_folders_shared_with_retained_versions(spark, store):
    for i, snapshot in enumerate(SNAPSHOTS[:3]):
        store.put(
            "t", "first" if i < 2 else "added", spark.range(i, i + 1), snapshot=snapshot
        )
    expire_old_versions(store)
    assert (
        read_stored_values(store, "t", "id")
        == sorted(column(store.read("t"), "id"))
        == [1, 2]
    )


def test_interrupted_drop_preserves_retained_versions_and_retry_deletes_lookup_copies(
    spark, store, root, run, monkeypatch
):
    write_snapshot_files(
        root,
        SNAPSHOTS[0],
        make_filings_file("1|10") | {"DATA/FILERS_CD.TSV": "FILER_ID\n1"},
    )
    run(ingest.drop_replaced_tables, with_lookups=True)
    write_snapshot_files(root, SNAPSHOTS[1], make_filings_file("2|20", "2|21"))

    def raise_interrupt(folder):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Warehouse, "discard", staticmethod(raise_interrupt))
        run(ingest.drop_replaced_tables)
    assert (
        store.read("filer_filings").count() == 2
        and len(read_stored_values(store, "filer_filings", "filing_id")) == 3
    )
    assert to_multiset(run(ingest.drop_replaced_tables)) == to_multiset(
        [
            ("filers", SNAPSHOTS[0], 1, None, 1, 1),
            ("filer_filings", SNAPSHOTS[0], 1, SNAPSHOTS[1], 0, 1),
            ("filer_filings", SNAPSHOTS[1], 2, None, 2, 1),
        ]
    )
    assert not list_stored_files(store, "filer_filings_by_key") and read_stored_values(
        store, "filers_by_key", "filer_id"
    ) == [1]
    assert column(store.read(FILER_INDEX_TABLE), "table_name") == ["filers"]
    assert read_rows_by_ids(store, "filer_id", ["2"])["filer_filings"].count() == 2


def test_expired_folders_from_previous_run_are_listed_but_not_deleted(
    spark, store, monkeypatch, tmp_path
):
    store.replace("t", spark.range(1), snapshot=SNAPSHOTS[0])
    monkeypatch.setattr(warehouse, "_written_in_this_run", {})
    store.replace("t", spark.range(1, 2), snapshot=SNAPSHOTS[1])
    Path(store.root.removeprefix("file:"), "t", "somebody's notes").mkdir()
    main(
        [
            "expire_versions",
            store.root,
            "--output",
            str(tmp_path / "expired"),
            "--format",
            "text",
        ]
    )
    (expired_folder,) = column(spark.read.text(str(tmp_path / "expired")), "value")
    assert column(spark.read.parquet(expired_folder), "id") == [
        0
    ] and read_stored_values(store, "t", "id") == [0, 1]
    assert column(expire_versions(spark, store.root), "folder") == [expired_folder]


@pytest.mark.parametrize("name", WAREHOUSE_JOBS)
def test_missing_warehouse_raises_lookup_error(spark, tmp_path, name):
    with pytest.raises(LookupError, match="nowhere"):
        WAREHOUSE_JOBS[name](spark, str(tmp_path / "nowhere"))


def test_export_round_trips_values_as_standard_csv_and_rerun_overwrites_it(
    spark, root, tmp_path
):
    bodies = [
        "a,b",
        '"',
        '""x"',
        "back\\slash\\",
        '\\"',
        "a\rb\r",
        " both ",
        " ",
        "NULL",
        "#é\N{GRINNING FACE}\x85\0",
    ]
    write_snapshot_files(root, SNAPSHOTS[0], make_filings_file("1|10"))
    notes = (
        "FEE|BODY|NOTED\n"
        + "".join(f"1.5|{body}|7/4/2021\n" for body in bodies)
        + "||\nbad"
    )
    write_snapshot_files(root, SNAPSHOTS[1], {"DATA/NOTES_CD.TSV": notes})
    for snapshot in SNAPSHOTS[:2]:
        exported_df = ingest.export_clean_snapshot(
            spark, str(root), export_dir=str(tmp_path / "out"), snapshot=snapshot
        )

    expected_values = [[body, "2021-07-04 00:00:00", "1.50"] for body in bodies] + [
        [None] * 3
    ]
    expected = [
        (f"data/{SNAPSHOTS[1]}/DATA/NOTES_CD.TSV", line_no, values)
        for line_no, values in enumerate(expected_values, 2)
    ]
    assert to_multiset(exported_df) == to_multiset(("notes", *row) for row in expected)
    records = []
    for file in (tmp_path / "out" / "current").rglob("*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file, strict=True)
        assert header == [
            "source_file",
            "source_line",
            "body",
            "noted",
            "fee",
        ] and file.read_bytes().endswith(b"\r\n")
        records += rows
    assert to_multiset(records) == to_multiset(
        (path, str(line_no), *(cell or "" for cell in values))
        for path, line_no, values in expected
    )
