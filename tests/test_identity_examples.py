"""Tests for name history and grouping jobs, using small synthetic inputs and hand-computed results."""

from ledgerlight.plans import identity
from tests.helpers import to_multiset, make_date

NAME_ROWS = [
    (None, "Undated"),
    (make_date(2), "Oak"),
    (make_date(4), "Oak"),
    (make_date(6), "Pine"),
    (make_date(6), "Elm"),
    (make_date(8), "Oak"),
]
NAMES = ("filer_id effect_dt naml", [("a", *row) for row in NAME_ROWS])


def test_reverting_to_earlier_name_creates_new_version(spark, given):
    history_df = identity.filer_name_history(spark, given(filername=NAMES))
    assert to_multiset(
        history_df.select("version", "valid_from", "valid_to", "naml")
    ) == to_multiset(
        [
            (1, make_date(2), make_date(6), "Oak"),
            (2, make_date(6), make_date(8), "Elm"),
            (3, make_date(8), None, "Oak"),
        ]
    )


def test_joins_filer_name_as_of_filing_date(spark, given):
    filings = [
        ("a", 1, make_date(1)),
        ("a", 2, make_date(5)),
        ("a", 3, make_date(6)),
        ("a", 3, make_date(6)),
        ("a", 4, None),
        ("b", 5, make_date(9)),
    ]
    data_dir = given(
        filername=NAMES, filer_filings=("filer_id filing_id filing_date", filings)
    )
    # Display names keep a leading space when the first name is missing.
    assert to_multiset(identity.filer_name_at_filing(spark, data_dir)) == to_multiset(
        [
            ("a", 1, make_date(1), None, None, " Oak", False),
            ("a", 2, make_date(5), make_date(4), " Oak", " Oak", False),
            ("a", 3, make_date(6), make_date(6), " Elm", " Oak", True),
            ("b", 5, make_date(9), None, None, None, False),
        ]
    )


def test_legacy_id_links_filers_but_is_not_a_group_member(spark, given):
    xrefs = [
        ("9", "0-old"),
        (" 10", "0-old "),
        ("11", "9"),
        ("12", "12"),
        ("13", " "),
        ("14", ""),
        (None, "12"),
    ]
    groups_df = identity.filer_alias_groups(
        spark, given(filername=("filer_id xref_filer_id", xrefs))
    )
    assert to_multiset(groups_df) == to_multiset(
        [
            ("9", "10", 3),
            ("10", "10", 3),
            ("11", "10", 3),
            ("12", "12", 1),
            ("13", "13", 1),
            ("14", "14", 1),
        ]
    )


def test_groups_names_one_edit_apart_transitively_within_zip_code(spark, given):
    contributions = [
        ("IND", "11111", name) for name in ("Dale", "Dales", " DALES", "Tales", "Dael")
    ]
    contributions += [
        ("IND", "22222-1", "Dale"),
        ("OTH", "11111", "Dale"),
        ("IND", "1111", "Dale"),
    ]
    groups_df = identity.contributor_spelling_groups(
        spark, given(rcpt=("entity_cd ctrib_zip4 ctrib_naml", contributions))
    )
    assert to_multiset(groups_df) == to_multiset(
        [
            ("11111", "dale, ", 1, "dales, ", 3),
            ("11111", "dales, ", 2, "dales, ", 3),
            ("11111", "tales, ", 1, "dales, ", 3),
            ("11111", "dael, ", 1, "dael, ", 1),
            ("22222", "dale, ", 1, "dale, ", 1),
        ]
    )
