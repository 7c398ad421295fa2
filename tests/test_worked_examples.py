"""Tests that run jobs on small synthetic datasets and compare the output with hand-calculated results."""

from datetime import date

from ledgerlight.plans import filings, identity, ingest, money
from tests.helpers import to_multiset, make_date, write_snapshot_files


def test_late_filings_counts_only_earliest_original_per_filing(spark, given):
    filing_rows = [
        ("a", 1, 0, make_date(15), 1),
        ("a", 1, 0, make_date(20), 1),
        ("a", 2, 0, make_date(10), 1),
        ("a", 3, 1, make_date(30), 1),
        ("b", 4, 0, make_date(12), 1),
        ("b", 5, 0, make_date(13), 1),
        ("c", 6, 0, make_date(1), 1),
        ("c", 7, 0, date(2031, 1, 1), 1),
        ("d", 8, 0, make_date(30), 2),
    ]
    data_dir = given(
        filer_filings=(
            "filer_id filing_id filing_sequence filing_date period_id",
            filing_rows,
        ),
        filing_period=("period_id deadline", [(1, make_date(10)), (2, None)]),
    )
    expected = [("a", 2, 1, 5, 5, 1), ("b", 2, 2, 5, 3, 1), ("c", 1, 0, 0, 0, 3)]
    assert to_multiset(filings.late_filings(spark, data_dir)) == to_multiset(expected)


def test_amendment_changes_compares_with_previous_version(spark, given):
    line_items = [(0, "kept", 5), (0, "gone", 7), (0, "raised", 1)]
    line_items += [
        (2, "kept", 2),
        (2, "kept", 3),
        (2, "raised", 4),
        (2, None, 99),
        (3, "gone", 7),
        (3, "kept", None),
    ]
    data_dir = given(
        rcpt=("filing_id amend_id tran_id amount", [(1, *item) for item in line_items])
    )
    expected = [(1, 2, 0, 0, 1, 1, 1, -4), (1, 3, 2, 1, 1, 1, 0, -2)]
    assert to_multiset(money.amendment_changes(spark, data_dir)) == to_multiset(
        expected
    )


def test_reconciles_declared_totals_with_current_line_items_excluding_memos(
    spark, given
):
    summary_rows = [
        (1, 0, "A", "1", 8),
        (1, 0, "A", "2", 50),
        (2, 0, "E", "1", 3),
        (3, 0, "A", "1", 1),
    ]
    receipt_rows = [
        (1, 0, "A", None, 99),
        (1, 1, "A", None, 8),
        (1, 1, "A", "X", 5),
        (3, 0, "A", None, 4),
    ]
    data_dir = given(
        smry=("filing_id amend_id form_type line_item amount_a", summary_rows),
        rcpt=("filing_id amend_id form_type memo_code amount", receipt_rows),
        expn=(
            "filing_id amend_id form_type amount",
            [(1, 0, "E", 6), (2, 0, "E", 3), (2, 1, "G", 3)],
        ),
    )
    assert to_multiset(money.summary_reconciliation(spark, data_dir)) == to_multiset(
        [
            (1, "A", 8, 8, 0, "match"),
            (1, "E", None, 6, -6, "no_summary"),
            (2, "E", 3, None, 3, "no_lines"),
            (3, "A", 1, 4, -3, "mismatch"),
        ]
    )


def test_matches_payment_to_nearest_receipt_within_thirty_days(spark, given):
    payment_rows = [
        (1, " b ", make_date(10), 5),
        (1, "b", make_date(10), 5),
        (1, "b", make_date(11, 2), 5),
        (1, "b", make_date(12, 2), 5),
    ]
    data_dir = given(
        filer_filings=("filer_id filing_id", [("a", 1), ("b", 2)]),
        expn=(
            "filing_id cmte_id expn_date amount",
            [*payment_rows, (1, "b", make_date(10), 6), (1, " ", make_date(10), 5)],
        ),
        rcpt=(
            "filing_id cmte_id rcpt_date amount",
            [(2, "a", make_date(8), 5), (2, "a", make_date(12), 5)],
        ),
    )
    assert to_multiset(money.transfer_matching(spark, data_dir)) == to_multiset(
        [
            ("a", "b", make_date(10), 5, make_date(8), True),
            ("a", "b", make_date(11, 2), 5, make_date(12), True),
            ("a", "b", make_date(12, 2), 5, None, False),
            ("a", "b", make_date(10), 6, None, False),
        ]
    )


def test_filing_register_returns_latest_version_per_filer(spark, given):
    filing_rows = [
        ("a", 1, 0, make_date(9), "F460", 1),
        ("a", 1, 1, make_date(5), "F460", 1),
        ("b", 1, None, None, "F9", 2),
    ]
    data_dir = given(
        filer_filings=(
            "filer_id filing_id filing_sequence filing_date form_id period_id",
            filing_rows * 2,
        ),
        filername=(
            "filer_id effect_dt naml namt",
            [("a", make_date(1), "Old", None), ("a", make_date(20), "New", "Dr")],
        ),
        filing_period=(
            "period_id start_date period_desc",
            [(1, make_date(1), "Quarter 1")],
        ),
        form_type_names=("form_type form_name", [("F460", "Statement")]),
        rcpt=("filing_id amend_id amount", [(1, 0, 9), (1, 1, 1000), (1, 1, 234)]),
        expn=("filing_id amend_id amount", [(1, 0, -4)]),
    )
    columns = (
        "filer_id",
        "filing_date",
        "versions",
        "form_name",
        "full_name",
        "period",
        "amounts",
        "amounts_sum",
    )
    amounts = ("expn-amount: $-4.00; rcpt-amount: $1,234.00", 1230)
    assert to_multiset(
        filings.filing_register(spark, data_dir).select(*columns)
    ) == to_multiset(
        [
            ("a", make_date(5), 2, "Statement", "Dr  New", "2020 Q1", *amounts),
            ("b", None, 0, None, "", None, *amounts),
        ]
    )


def test_header_check_classifies_each_header_type(spark, tmp_path):
    cases = {
        "1/T_CD.TSV": ("A|B\r\n1|2", "ok", "", "", True),
        "2/T_CD.TSV": ("b|a\n", "reordered", "", "", True),
        "3/T_CD.TSV": ("B", "missing_column", "", "a", True),
        "4/T_CD.TSV": ("A|A", "repeated_column", "", "b", False),
        "5/T_CD.TSV": ("PK|A |B", "unknown_column", "pk,a ", "a", False),
        "6/U_CD.TSV": ("A|B", "unknown_table", None, None, False),
        "7/T_CD.TSV": (b"\xff\n", "undecodable", None, None, False),
        "8/T_CD.TSV": ("", "empty", None, None, False),
    }
    write_snapshot_files(
        tmp_path, "data_20200101", {name: case[0] for name, case in cases.items()}
    )
    (tmp_path / "catalog.txt").write_text("t\npk int primary key\na int\nb date\n")
    result_df = (
        ingest.header_check(spark, str(tmp_path))
        .orderBy("filename")
        .drop("filename", "target")
    )
    assert result_df.collect() == [case[1:] for case in cases.values()]


def test_outside_spending_is_not_double_counted_for_joint_filers(spark, given):
    expenditure_rows = [
        (1, "D", None, " LEE", None, "S", make_date(1), 10),
        (2, "D", None, "lee", "Ignored", "o ", make_date(2), 7),
        (2, "D", "X", "lee", None, "S", make_date(2), 100),
        (2, "E", None, "lee", None, "S", make_date(2), 100),
        (3, "D", None, " ", "Parks", None, None, None),
        (3, "D", None, None, None, "?", None, 1),
    ]
    data_dir = given(
        expn=(
            "filing_id form_type memo_code cand_naml bal_name sup_opp_cd expn_date amount",
            expenditure_rows,
        ),
        filer_filings=("filer_id filing_id", [("b", 1), ("a", 1), ("a", 1), ("c", 2)]),
    )
    assert to_multiset(
        money.outside_spending_by_race(spark, data_dir).drop(
            "first_name", "office", "race_no"
        )
    ) == to_multiset(
        [
            ("candidate", "lee", 2020, 2, 10, 7, 0, 3, "a"),
            ("measure", "parks", None, 1, 0, 0, 0, 0, None),
            ("unknown", "", None, 1, 0, 0, 1, 0, None),
        ]
    )


def test_name_search_returns_names_matching_all_query_terms(spark, given, store):
    receipt_rows = [
        (1, "O'Dale-Smith", "Zoë", None),
        (1, " o dale  smith", "ZOË", "Smith & Smith"),
        (None, "Dale", "Zoë", ""),
    ]
    data_dir = given(
        rcpt=("filing_id ctrib_naml ctrib_namf tres_naml", receipt_rows),
        expn=("filing_id payee_naml", [(2, "--")]),
        filername=("filer_id naml namf", [("07", "Dale", "Zoe")]),
    )
    index_df = identity.name_search_index(spark, data_dir, warehouse=store.root)
    assert to_multiset(index_df.select("word")) == to_multiset(
        zip(["zoë", "o", "dale", "smith", "smith", "zoe", "dale"])
    )
    matches_df = identity.name_search_index(
        spark, data_dir, warehouse=store.root, search="DALE, Zoë"
    )
    assert to_multiset(matches_df) == to_multiset(
        [("zoë o dale smith", "rcpt", "ctrib_naml", "1", 2)]
    )
    assert store.version("name_index").number == 1


def test_daily_filing_counts_classifies_forms_by_exact_prefix(spark, given):
    filing_rows = [
        (make_date(1), form) for form in ("F460", "F460", "F601", "f460", None)
    ]
    filing_rows += [(make_date(9), " F460"), (date(2030, 1, 1), "F460"), (None, "F460")]
    counts_df = filings.daily_filing_counts(
        spark, given(filer_filings=("filing_date form_id", filing_rows))
    )
    assert to_multiset(counts_df) == to_multiset(
        [(make_date(9), 1, 0, 0, 1, 1), (make_date(1), 5, 2, 1, 2, 2)]
    )


def test_form_year_counts_includes_undated_filings_in_total_and_lists_unused_forms(
    spark, given
):
    filing_rows = [
        (filing_date, "F460")
        for filing_date in (
            date(2015, 1, 1),
            make_date(1),
            make_date(1),
            date(1901, 1, 1),
            None,
        )
    ]
    data_dir = given(
        filer_filings=("filing_date form_id", [*filing_rows, (make_date(1), "F460 ")]),
        form_type_names=("form_type form_name", [("F460", "Statement"), ("F9", None)]),
    )
    expected = [
        ("F460", "Statement", 1, 0, 0, 0, 0, 2, 0, 0, 5),
        ("F9", None, *[0] * 9),
    ]
    assert to_multiset(filings.form_year_counts(spark, data_dir)) == to_multiset(
        expected
    )


def test_document_links_uses_latest_amendment_across_tables(spark, given):
    data_dir = given(
        filer_filings=("filing_id filing_sequence", [(1, 0), (2, 7)]),
        rcpt=("filing_id amend_id", [(1, 0), (1, 1), (None, 9)]),
        expn=("filing_id amend_id", []),
        smry=("filing_id amend_id", [(1, 3)]),
        text_memo=("filing_id amend_id", [(3, None)]),
    )
    assert to_multiset(filings.document_links(spark, data_dir)) == to_multiset(
        [
            (
                1,
                3,
                "https://filings.example/pdf?filingid=1&amendid=3",
                "filer_filings,rcpt,smry",
                4,
            ),
            (
                2,
                0,
                "https://filings.example/pdf?filingid=2&amendid=0",
                "filer_filings",
                1,
            ),
            (3, 0, "https://filings.example/pdf?filingid=3&amendid=0", "text_memo", 1),
        ]
    )


def test_filing_listings_return_first_matching_filing_per_filer(spark, given):
    requested_date = date(2022, 8, 1)
    later_date = date(2022, 12, 31)
    filing_rows = [
        ("a", 3, requested_date, "F9"),
        ("a", 4, requested_date, "F460"),
        (None, 3, requested_date, "f460"),
        ("b", 1, later_date, "F460"),
    ]
    data_dir = given(
        filer_filings=("filer_id filing_id filing_date form_id", filing_rows),
        filername=("filer_id namf naml", [("a", "Oak", "Club")]),
        filing_period=("period_id", []),
        form_type_names=("form_type", [("F460",)]),
        rcpt=("filing_id amend_id amount", [(4, 0, 9), (4, 1, 2)]),
    )
    columns = ("filer_id", "filing_id", "full_name", "amounts_sum")
    by_day_df = filings.filing_listing_day(spark, data_dir).select(*columns, "position")
    assert to_multiset(by_day_df) == to_multiset(
        [("a", 3, " Oak Club", 0, 1), (None, 3, "", 0, 2)]
    )
    by_form_df = filings.filing_listing_form(spark, data_dir).select(*columns)
    assert by_form_df.collect() == [("b", 1, "", 0), ("a", 4, " Oak Club", 2)]


def test_front_page_zero_fills_date_form_matrix_and_excludes_latest_day(spark, given):
    filing_rows = [
        (make_date(21), "F460"),
        (make_date(21), "F460"),
        (make_date(22), None),
        (make_date(25), "F601"),
        (date(2031, 1, 1), "F460"),
    ]
    front_page_df = filings.front_page_latest(
        spark, given(filer_filings=("filing_date form_id", filing_rows))
    )
    expected_cells = [
        (make_date(21), "F460", "campaign", 2, 2),
        (make_date(21), None, "others", 0, 2),
        (make_date(22), "F460", "campaign", 0, 1),
        (make_date(22), None, "others", 1, 1),
    ]
    assert to_multiset(front_page_df) == to_multiset(
        (*cell, make_date(1), make_date(21), make_date(25), make_date(14, 2))
        for cell in expected_cells
    )
