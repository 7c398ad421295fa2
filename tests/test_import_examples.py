"""Tests for import reports, using deliberately malformed synthetic lines and hand-computed results."""

from datetime import date

import pytest

from ledgerlight.plans import ingest, money, quality
from tests.helpers import to_multiset, write_snapshot_files

SNAPSHOT = "data_20200101"
TABLE = {"t": ["n int", "d date", "s varchar(2)"]}
LINES = b"N\tD\tS\n1\t7/4/2021 12:00:00 AM\tab\n-\t2/30/2021\t\nx\tsoon\t abc \n1\t\n\xff\n1\t\tab\r\n"


@pytest.fixture
def landed(tmp_path):
    """Return a factory that builds a data directory from each target's file contents and each table's columns."""

    def make_data_dir(files, tables=TABLE, snapshot=SNAPSHOT):
        write_snapshot_files(
            tmp_path,
            snapshot,
            {f"DATA/{target.upper()}_CD.TSV": text for target, text in files.items()},
        )
        blocks = (
            "\n".join([name, "pk int primary key", *columns, "\n"])
            for name, columns in tables.items()
        )
        (tmp_path / "catalog.txt").write_text("".join(blocks))
        return str(tmp_path)

    return make_data_dir


def fields(width, filled):
    """Build a tab-separated line of ``width`` fields. ``filled`` maps positions to values; the rest are empty."""
    return "\t".join(filled.get(position, "") for position in range(width))


def test_catalog_lists_column_types_and_tables_with_key_column(spark, landed):
    tables = {
        "b": ["filer_id char(9) ", "at datetime"],
        "a": ["xref_filer_id int", "filer_id int NOT NULL"],
    }
    data_dir = landed({}, tables)
    assert to_multiset(ingest.catalog_columns(spark, data_dir)) == to_multiset(
        [
            ("b", 0, "filer_id", "char(9)", "string", 9),
            ("b", 1, "at", "datetime", "timestamp_ntz", None),
            ("a", 0, "xref_filer_id", "int", "int", None),
            ("a", 1, "filer_id", "int NOT NULL", "int", None),
        ]
    )
    expected = [("filer_id", "a", "int NOT NULL", 1), ("filer_id", "b", "char(9)", 2)]
    assert to_multiset(ingest.tables_with_column(spark, data_dir)) == to_multiset(
        expected
    )


EXPECTED_REPORTS = {
    ingest.line_width_profile: [(3, 3, 4, 2), (2, 3, 1, 5), (None, 3, 1, 6)],
    ingest.normalise_dates: [
        (2, "d", "2021-07-04", date(2021, 7, 4)),
        (3, "d", "2021-02-30", None),
        (4, "d", "soon", None),
    ],
    ingest.type_check_errors: [
        (4, "n", "int", "x"),
        (4, "d", "date", "soon"),
        (4, "s", "varchar(2)", "abc"),
    ],
    ingest.import_rejects: [
        (4, "type", 3, 3, "x\tsoon\t abc "),
        (5, "width", 2, None, "1\t"),
        (6, "encoding", None, None, None),
    ],
    ingest.reject_field_alignment: [
        (4, 0, "n", "x", "both"),
        (4, 1, "d", "soon", "both"),
        (4, 2, "s", " abc ", "both"),
        (5, 0, "n", "1", "both"),
        (5, 1, "d", "", "both"),
        (5, 2, "s", "MISSING", "header_only"),
    ],
    ingest.import_column_profile: [
        ("t", "n", 3, 0, 1, 1),
        ("t", "d", 3, 1, 1, 1),
        ("t", "s", 3, 1, 0, 1),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_REPORTS, ids=lambda job: job.__name__)
def test_reports_on_malformed_file(spark, landed, job):
    assert to_multiset(
        job(spark, landed({"t": LINES})).drop("filename")
    ) == to_multiset(EXPECTED_REPORTS[job])


def test_merges_split_records_in_line_order_using_each_fragment_once(spark, landed):
    tail = fields(9, {0: "lost", 8: "z"})
    long_tail = fields(12, {11: "z"})
    files = {
        "names": "\n".join(["H", tail, "a|b", tail, "whole", "c|d", tail]),
        "filername": "\n".join(["H", long_tail, fields(6, {0: "a"}), long_tail]),
    }
    assert to_multiset(
        ingest.knit_broken_records(spark, landed(files)).drop("filename")
    ) == to_multiset(
        [
            (2, fields(10, {0: "a", 1: "b", 9: "z"})),
            (6, fields(10, {0: "c", 1: "d", 9: "z"})),
            (3, fields(17, {0: "a", 16: "z"})),
        ]
    )


def test_loads_merged_name_record_and_skips_unmatched_fragment(spark, landed):
    column_names = (
        "xref_filer_id filer_id filer_type status effect_dt naml namf namt nams"
    )
    column_names += " adr1 adr2 city st zip4 phon fax email"
    columns = [
        f"{name} {'date' if name == 'effect_dt' else 'varchar(9)'}"
        for name in column_names.split()
    ]
    fragments = [
        fields(6, {4: "03/09/2018", 5: "Lee "}),
        fields(12, {1: "Dale"}),
        fields(6, {5: "Alone"}),
    ]
    lines = [
        "|".join(column_names.upper().split()),
        *fragments,
        fields(17, {4: "2/30/2018", 5: "Oak"}),
    ]
    loaded_df = ingest.import_filer_names(
        spark, landed({"filername": "\n".join(lines)}, {"filername": columns})
    )
    expected = [
        (2, True, date(2018, 3, 9), "Lee ", "Dale"),
        (5, False, None, "Oak", None),
    ]
    assert to_multiset(
        loaded_df.select("line_no", "knit", "effect_dt", "naml", "namf")
    ) == to_multiset(expected)


def test_drops_extra_field_only_when_repair_rule_matches(spark, landed):
    pattern_lines = [
        fields(13, {8: "C12"}),
        fields(13, {8: "c12"}),
        fields(13, {7: " ", 8: "12"}),
    ]
    listed_lines = [
        fields(72, {0: "1719434", 1: amend_id, 38: "x", 39: "y"}) for amend_id in "10"
    ]
    files = {
        "cvr2_registration": "\n".join(["H", *pattern_lines]),
        "cvr_registration": "\n".join(["H", *listed_lines]),
    }
    assert to_multiset(
        ingest.repair_extra_field(spark, landed(files)).drop("filename")
    ) == to_multiset(
        [
            (2, "pattern", fields(12, {7: "C12"})),
            (3, "listed", fields(71, {0: "1719434", 1: "0", 38: "y"})),
        ]
    )


def test_trims_trailing_blanks_to_expected_width_or_last_value(spark, landed):
    aligned_values = dict.fromkeys((0, 5, 20, 21), "1")
    lines = [
        "H",
        fields(65, aligned_values),
        fields(66, aligned_values | {63: " "}),
        fields(65, aligned_values | {20: "1.5"}),
    ]
    repaired_df = ingest.repair_trailing_blanks(
        spark, landed({"rcpt": "\n".join(lines)})
    )
    expected = [
        (2, 2, True, fields(63, aligned_values)),
        (3, 2, False, fields(64, aligned_values | {63: " "})),
    ]
    assert to_multiset(repaired_df.drop("filename")) == to_multiset(expected)


def test_drops_blanks_before_surname_only_within_extra_field_count(spark, landed):
    lines = ["ID|A_NAML|B_NAML", "1||Lee||Dale", "2|||Lee", "3||Lee|Dale|x", "4||Dale"]
    repaired_df = ingest.repair_blank_surname(spark, landed({"t": "\n".join(lines)}))
    # Line 3 has one extra field: too few to drop both blanks at the first surname, but enough for the one at the second.
    expected = [
        (2, 2, True, "1\tLee\tDale"),
        (3, 1, True, "2\t\tLee"),
        (4, 1, False, "3\tLee\tDale\tx"),
    ]
    assert to_multiset(repaired_df.drop("filename")) == to_multiset(expected)


def test_overwrites_selected_table_even_when_file_is_empty(spark, landed):
    tables = {"rcpt": ["n int"], "filername": ["n int"], "expn": ["n int"]}
    landed(dict.fromkeys(tables, "N\n1\n2\n"), tables)
    data_dir = landed(
        {"rcpt": "", "filername": "N\n3\n", "expn": "N\n3\n"}, tables, "data_20200102"
    )
    expected = [("rcpt", True, 0, 2), ("filername", True, 1, 2), ("expn", False, 2, 1)]
    assert to_multiset(ingest.import_selected_files(spark, data_dir)) == to_multiset(
        expected
    )


def test_rejected_amendment_does_not_supersede_loaded_amendment(spark, landed):
    lines = [
        "FILING_ID|AMEND_ID|AMOUNT",
        "1|0|9",
        "1|1|2.5",
        "1|1|2.5",
        "1|2|much",
        "2|0|4",
        "2|0|-4",
    ]
    data_dir = landed(
        {"rcpt": "\n".join(lines)},
        {"rcpt": ["filing_id int", "amend_id int", "amount decimal(12,2)"]},
    )
    assert to_multiset(money.snapshot_filing_amounts(spark, data_dir)) == to_multiset(
        [(1, "rcpt", "amount", 5)]
    )


def test_memo_check_includes_referencing_table_without_source_file(spark, landed):
    tables = {
        "rcpt": ["memo_refno char(9)"],
        "loan": ["memo_refno char(9)"],
        "text_memo": ["ref_no char(9)"],
    }
    data_dir = landed(
        {"rcpt": "MEMO_REFNO\nA\nA\nb\n", "text_memo": "REF_NO\nA\nB\nB\n"}, tables
    )
    expected = [("rcpt", 2, 2, 1), ("loan", 0, 3, 0), ("all", 2, 2, 1)]
    assert to_multiset(quality.import_then_check_memos(spark, data_dir)) == to_multiset(
        expected
    )
