"""Test data quality checks on small synthetic inputs against hand-computed results."""

from ledgerlight.plans import quality
from tests.helpers import to_multiset


def test_broken_memo_links_reports_case_and_amendment_mismatches(spark, given):
    data_dir = given(
        rcpt=(
            "filing_id amend_id memo_refno",
            [(1, 0, "m1 "), (1, 1, "M2"), (2, None, "M3"), (None, 0, "M4")],
        ),
        expn=("filing_id amend_id memo_refno", [(1, 0, "m1 "), (1, 0, None)]),
        text_memo=(
            "filing_id amend_id ref_no",
            [(1, 0, "M1"), (1, 0, "M2"), (2, None, "M3")],
        ),
    )
    assert to_multiset(quality.broken_memo_links(spark, data_dir)) == to_multiset(
        [
            (1, 0, "m1 ", "no_memo", 2, True),
            (1, 0, "M1", "not_cited", 1, True),
            (1, 1, "M2", "no_memo", 1, False),
            (1, 0, "M2", "not_cited", 1, False),
        ]
    )


def test_memo_lines_are_concatenated_in_order_without_join_fanout(spark, given):
    memo_lines = [
        (None, "last"),
        (2, "b"),
        (2, "a"),
        (2, "a"),
        (1, "first "),
        (3, None),
    ]
    receipts = [
        (1, 0, 1, "M", 9),
        (1, 1, 1, "M", 5),
        (1, 1, 1, "M", 5),
        (1, 1, 2, "m", 6),
        (1, 1, 3, None, 7),
    ]
    data_dir = given(
        rcpt=("filing_id amend_id line_item memo_refno amount", receipts),
        text_memo=(
            "filing_id amend_id ref_no line_item text4000",
            [(1, 1, "M", *line) for line in memo_lines],
        ),
    )
    expected = [(1, 1, 1, "M", 5, 4, "first  a b last")] * 2 + [
        (1, 1, 2, "m", 6, 0, None)
    ]
    assert to_multiset(quality.receipts_with_memos(spark, data_dir)) == to_multiset(
        expected
    )


def test_expense_parent_chains_are_classified_as_rooted_dangling_or_loop(spark, given):
    parents = [
        ("top", None),
        ("mid", "top"),
        ("low", "mid"),
        ("low", "zzz"),
        ("self", "self"),
        ("into", "self"),
    ]
    expenses = [
        *((1, *pair) for pair in parents),
        (2, "stray", "top"),
        (2, "below", "stray"),
    ]
    assert to_multiset(
        quality.expense_parent_chains(
            spark, given(expn=("filing_id tran_id bakref_tid", expenses))
        )
    ) == to_multiset(
        [
            (1, "mid", "rooted", "top", 1),
            (1, "low", "rooted", "top", 2),
            (1, "self", "loop", None, None),
            (1, "into", "loop", None, None),
            (2, "stray", "dangling", None, None),
            (2, "below", "dangling", None, None),
        ]
    )


def test_orphan_key_audit_covers_every_foreign_key_including_empty_tables(spark, given):
    filings = [("a", 1, 1, "F460"), ("a", 1, 1, "F460"), ("A", 2, None, "f460")]
    data_dir = given(
        filer_filings=("filer_id filing_id period_id form_id", filings),
        filername=("filer_id", [("a",), ("a",)]),
        filing_period=("period_id", [(2,)]),
        form_type_names=("form_type", [("F460",)]),
        rcpt=("filing_id", [(1,), (8,), (8,), (9,), (None,)]),
        expn=("filing_id", [(2,)]),
        smry=("filing_id", [(None,)]),
        text_memo=("filing_id", []),
    )
    assert to_multiset(quality.orphan_key_audit(spark, data_dir)) == to_multiset(
        [
            ("rcpt", "filing_id", 5, 1, 3, 2),
            ("expn", "filing_id", 1, 0, 0, 0),
            ("smry", "filing_id", 1, 1, 0, 0),
            ("text_memo", "filing_id", 0, 0, 0, 0),
            ("filer_filings", "filer_id", 3, 0, 1, 1),
            ("filer_filings", "period_id", 3, 1, 2, 1),
            ("filer_filings", "form_id", 3, 0, 1, 1),
        ]
    )


def test_duplicate_keys_differing_only_in_null_position_are_conflicts(spark, given):
    receipts = [
        (1, "Lee", None, 5),
        (1, "Lee", None, 5),
        (2, "Lee", None, None),
        (2, None, "Lee", None),
    ]
    receipts += [(3, "Lee", None, 1), (None, "Lee", None, 1), (None, "Lee", None, 1)]
    data_dir = given(
        rcpt=(
            "filing_id amend_id line_item ctrib_naml ctrib_namf amount",
            [(1, 0, *row) for row in receipts],
        ),
        expn=("filing_id amend_id line_item", [(1, 0, 3)]),
    )
    expected = [
        ("rcpt", 1, 0, 1, 2, 1, "copy", 10),
        ("rcpt", 1, 0, 2, 2, 2, "conflict", None),
    ]
    assert to_multiset(quality.repeated_line_keys(spark, data_dir)) == to_multiset(
        expected
    )
