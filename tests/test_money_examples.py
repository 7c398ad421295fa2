"""Tests for the money reports, using small synthetic inputs and hand-computed expected results."""

from datetime import date

import pytest

from ledgerlight.operators.frames import create_literal_df
from ledgerlight.plans import money
from ledgerlight.plans.money.lobbying import compute_session_totals
from ledgerlight.sources.tables import TableReader
from tests.helpers import to_multiset, make_date

FILERS = ("filer_id filing_id", [("a", 1), ("b", 2), ("c", 3), ("d", 4)])


def test_transfer_is_attributed_to_each_joint_filer_except_payer(spark, given):
    receipts = [
        (1, 0, "c", make_date(1), 99),
        (1, 1, " c ", make_date(9), 5),
        (1, 1, "c", make_date(3), None),
        (1, 1, "a", None, -2),
        (1, 1, "unlisted", make_date(1), 7),
    ]
    data_dir = given(
        filer_filings=(
            "filer_id filing_id",
            [("a", 1), ("a", 1), ("b", 1), ("c", None)],
        ),
        rcpt=("filing_id amend_id cmte_id rcpt_date amount", receipts),
    )
    assert to_multiset(money.committee_transfers(spark, data_dir)) == to_multiset(
        [
            ("c", "a", 2, 5, make_date(3), make_date(9)),
            ("c", "b", 2, 5, make_date(3), make_date(9)),
            ("a", "b", 1, -2, None, None),
        ]
    )


def test_reachability_handles_cycles_and_excludes_refunded_transfers(spark, given):
    receipts = [(2, "a", 1), (3, "b", 1), (1, "c", 1), (4, "c", 5), (4, "c", -5)]
    data_dir = given(filer_filings=FILERS, rcpt=("filing_id cmte_id amount", receipts))
    assert to_multiset(money.money_flow_reach(spark, data_dir)) == to_multiset(
        [
            ("a", "b", 1),
            ("a", "c", 2),
            ("b", "c", 1),
            ("b", "a", 2),
            ("c", "a", 1),
            ("c", "b", 2),
        ]
    )


def test_pagerank_is_weighted_by_transfer_amount(spark, given):
    data_dir = given(
        filer_filings=FILERS,
        rcpt=("filing_id cmte_id amount", [(2, "a", 3), (3, "a", 1), (4, "a", 0)]),
    )
    ranked = sorted(money.committee_flow_rank(spark, data_dir).collect())
    assert [(row.filer_id, row.received, row.paid) for row in ranked] == [
        ("a", 0, 4),
        ("b", 3, 0),
        ("c", 1, 0),
    ]
    # All three nodes get the same base score. The payer has no incoming edges and distributes 85% of its score.
    base_score = 1 / 3.85
    assert [row.score for row in ranked] == pytest.approx(
        [base_score, base_score * 1.6375, base_score * 1.2125]
    )


def test_year_to_date_total_resets_but_rolling_90_day_total_spans_years(spark, given):
    new_years_eve = date(2019, 12, 31)
    contributions = [
        (" LEE", new_years_eve, 100),
        ("Lee", make_date(29, 3), 10),
        ("lee", make_date(29, 3), -3),
        ("Lee", make_date(30, 3), 1),
    ]
    contributions += [
        ("Lee", None, 50),
        ("Lee", make_date(1), None),
        (" ", make_date(1), 50),
    ]
    data_dir = given(
        rcpt=(
            "filing_id ctrib_zip4 ctrib_naml rcpt_date amount",
            [(1, "12345-6", *row) for row in contributions],
        )
    )
    expected_totals = [
        (new_years_eve, 100, 100, 100),
        (make_date(29, 3), 7, 7, 107),
        (make_date(30, 3), 1, 8, 8),
    ]
    assert to_multiset(
        money.contributor_running_totals(spark, data_dir)
    ) == to_multiset(("lee", "", "12345", *row) for row in expected_totals)


def test_yearly_totals_use_latest_amendment_per_table(spark, given):
    data_dir = given(
        filer_filings=("filer_id filing_id", [("a", 1), ("a", 1), ("b", 2)]),
        filername=("filer_id namf naml", [("a", "Oak", "Club")]),
        rcpt=(
            "filing_id amend_id rcpt_date amount",
            [(1, 0, make_date(1), 99), (1, 1, make_date(1), 10), (1, 1, None, None)],
        ),
        expn=(
            "filing_id amend_id expn_date amount",
            [(1, 0, make_date(5), 4), (2, 0, make_date(5), 3), (3, 0, make_date(5), 8)],
        ),
    )
    assert to_multiset(money.filer_year_totals(spark, data_dir)) == to_multiset(
        [
            ("a", 2020, " Oak Club", 1, 1, 10, 4, 6),
            ("a", None, " Oak Club", 1, 0, 0, 0, 0),
            ("b", 2020, "", 0, 1, 0, 3, -3),
        ]
    )


def test_rollup_distinguishes_null_dimensions_from_subtotals(spark, given):
    receipts = [
        (1, make_date(1), "CA", "IND", 5),
        (1, make_date(2), " ca", "", 2),
        (2, make_date(3), None, None, None),
    ]
    data_dir = given(rcpt=("filing_id rcpt_date ctrib_st entity_cd amount", receipts))
    assert to_multiset(money.receipts_rollup(spark, data_dir)) == to_multiset(
        [
            (3, 2020, "ca", "ind", 1, 1, 5, 5),
            (3, 2020, "ca", None, 1, 1, 2, 2),
            (3, 2020, None, None, 1, 1, None, None),
            (2, 2020, "ca", None, 2, 1, 7, 5),
            (2, 2020, None, None, 1, 1, None, None),
            (1, 2020, None, None, 3, 2, 7, 5),
            (0, None, None, None, 3, 2, 7, 5),
        ]
    )


def test_filer_pairs_require_at_least_five_shared_contributors(spark, given):
    contributors_by_filing = {1: "pqrstu", 2: "PQRSTvvw", 3: "pqrssss"}
    receipts = [
        (filing_id, name)
        for filing_id, names in contributors_by_filing.items()
        for name in names
    ]
    data_dir = given(filer_filings=FILERS, rcpt=("filing_id ctrib_naml", receipts))
    assert to_multiset(money.shared_contributors(spark, data_dir)) == to_multiset(
        [("a", "b", 5, 5 / 8)]
    )


def test_shared_contributors_ignores_duplicates_and_missing_names_or_ids(spark, given):
    receipts = [
        (filing_id, name)
        for filing_id in (1, 2, 3, None)
        for name in (*"pqrst", "", " ", None)
    ]
    data_dir = given(
        filer_filings=(
            "filer_id filing_id",
            [("a", 1), ("a", 1), ("b", 2), (None, 3), ("c", None)],
        ),
        rcpt=("filing_id ctrib_naml", [*receipts, *receipts, (1, "u")]),
    )
    assert to_multiset(money.shared_contributors(spark, data_dir)) == to_multiset(
        [("a", "b", 5, 5 / 6)]
    )


def test_restated_contributions_are_deduplicated_unless_unidentifiable(spark, given):
    transactions = [(1, "x"), (1, "x"), (1, None), (1, None), (2, "y"), (9, "z")]
    receipts = [
        (filing_id, 0, tran_id, name, make_date(1), 5)
        for filing_id, tran_id in transactions
        for name in (" Ames", None)
    ]
    receipts += [
        (2, 0, "w", "AMES ", make_date(1), 5),
        (1, 0, "v", "Ames", make_date(1), None),
        (2, 0, "v", "Ames", make_date(1), None),
    ]
    data_dir = given(
        rcpt=("filing_id amend_id tran_id ctrib_naml rcpt_date amount", receipts),
        filer_filings=("filer_id filing_id", [("a", 1), ("a", 1), ("a", 2)]),
    )
    deduplicated_df = money.deduplicate_reported_gifts(spark, data_dir).drop(
        "filer_id", "namf", "zip5", "rcpt_date"
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        [
            ("ames", 5, 6, 2, 1, 3, 15, 15),
            ("", 5, 5, 2, 1, 4, 20, 5),
            ("ames", None, 2, 2, 1, 2, 0, 0),
        ]
    )


def test_lobbying_totals_use_session_and_quarter_of_each_filer(spark, given):
    filings = [
        ("a", 1, 0, date(2019, 1, 1)),
        ("a", 1, 1, date(2020, 12, 31)),
        ("b", 1, 0, date(2021, 4, 1)),
    ]
    filings += [("a", 2, 0, date(2019, 3, 31))] * 2 + [("b", 3, 0, None)]
    data_dir = given(
        filer_filings=("filer_id filing_id filing_sequence rpt_start", filings),
        filername=("filer_id naml", [("a", "Ames")] * 2),
    )
    amounts = [
        (1, "lpay", 3),
        (1, "lpay", 4),
        (2, "lpay", -7),
        (3, "lexp", 2),
        (4, "lexp", 1),
    ]
    amounts_df = create_literal_df(
        spark, amounts, "filing_id long, table_name string, amount decimal(22,2)"
    )
    assert to_multiset(
        compute_session_totals(
            amounts_df, *TableReader(spark, data_dir).read("filer_filings", "filername")
        )
    ) == to_multiset(
        [
            ("a", 2019, "lpay", " Ames", 2, -7, 0, 0, 0, 0, 0, 0, 7, 0),
            ("b", 2021, "lpay", "", 1, 0, 7, 0, 0, 0, 0, 0, 0, 7),
            ("b", None, "lexp", "", 1, *[0] * 8, 2),
            (None, None, "lexp", "", 1, *[0] * 8, 1),
        ]
    )
