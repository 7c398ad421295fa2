"""Unit tests for the line, field and label expressions. All records are synthetic."""

from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerlight.functions import labels, lines, paths, repairs, values
from ledgerlight.functions.values import UNCHECKED_LENGTH, ColumnKind
from ledgerlight.operators.frames import create_literal_df


@pytest.fixture
def evaluate(spark):
    def run(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        result_col = F.expr(expression) if isinstance(expression, str) else expression
        return [
            row[0]
            for row in create_literal_df(spark, rows, schema)
            .select(result_col)
            .collect()
        ]

    return run


def test_line_parsing_strips_only_line_endings(evaluate):
    raw_lines = [b'a\t"b\t\r\r\n', b"\r a\rb \n", b"\n", b"", b"x\xe2\r\n"]
    fields_expr = lines.split_fields(lines.line_text("b"))
    assert evaluate(fields_expr, "b binary", raw_lines) == [
        ["a", '"b', ""],
        [" a\rb "],
        [""],
        [""],
        None,
    ]
    assert evaluate(
        lines.count_fields(lines.line_text("b")), "b binary", raw_lines
    ) == [3, 1, 1, 1, None]
    assert evaluate(lines.strip_line_ending("b"), "b binary", raw_lines) == [
        b'a\t"b\t',
        b" a\rb ",
        b"",
        b"",
        b"x\xe2",
    ]


def test_realigns_surname_fields_from_left_to_right(evaluate):
    valid_record = "7,Ames,Jo,x,Bolt,Kim,y,Crane,Lou,z"
    records = [
        valid_record,
        "7,,Ames,Jo,x,Bolt,Kim,y,Crane,Lou,z",
        "7,,Ames,Jo,x,,Bolt,Kim,y,,,Crane,Lou,z",
    ]
    unrepairable = [
        "7" + "," * 13,
        "7,,,Ames,x,Bolt,Kim,y,Crane,Lou,z",
        "7, ,Ames,Jo,x,Bolt,Kim,y,Crane,Lou,z",
    ]
    repair_expr = repairs.realign_surname_fields(
        "split(text, ',')", "10", "array(1, 4, 7)"
    )
    assert (
        evaluate(
            f"array_join({repair_expr}, ',')", "text string", records + unrepairable
        )
        == [valid_record] * 3 + unrepairable
    )


def test_repairs_keep_non_empty_fields_and_never_trim_below_expected_width(evaluate):
    rng = Random(3)
    records = [
        rng.choices(["", "", "1", "2", " "], k=rng.randint(60, 70)) for _ in range(2000)
    ]
    trim_expr = repairs.drop_trailing_blanks("'x/RCPT_CD.TSV'", "fields")
    for repair_expr in (
        trim_expr,
        repairs.realign_surname_fields("fields", "63", "array(7, 24, 62)"),
    ):
        results = evaluate(repair_expr, "fields array<string>", records)
        assert results != records
        for before, after in zip(records, results):
            assert list(filter(None, after)) == list(filter(None, before))
            assert min(len(before), 63) <= len(after) <= len(before)


@pytest.mark.parametrize(
    ("kind", "free_length", "loaded", "rejected"),
    [
        (
            ColumnKind.INTEGER,
            0,
            {" 7\xa0": 7, "-007": -7, "-": None, " ": None, "2147483648": None},
            ["12a", "+1", "1.0", "٣"],
        ),
        (
            ColumnKind.MONEY,
            0,
            {
                ".5": Decimal("0.5"),
                "+5.": 5,
                "-1.005": Decimal("-1.01"),
                "9999999999.994": Decimal("9999999999.99"),
            },
            ["9999999999.995", ".", " ", "1e3", "1,000", "$5", "1" * 50],
        ),
        (
            ColumnKind.DATE,
            0,
            {
                "2/23/2000 12:00:00 AM": date(2000, 2, 23),
                " 2000-02-23 ": date(2000, 2, 23),
                "2000-13-45": None,
            },
            ["x", " 2/23/2000", "2000-2-23", "2/23/00", " "],
        ),
        (
            ColumnKind.TEXT,
            3,
            {"abc": "abc", " abc  ": " abc  ", "𠮷𠮷𠮷": "𠮷𠮷𠮷", "": None},
            ["abcd", "a  b"],
        ),
        (
            ColumnKind.DATE,
            UNCHECKED_LENGTH,
            {"soon": None, "1/1/0000": None, "1/2/2020 5:00 PM": date(2020, 1, 2)},
            [],
        ),
    ],
)
def test_validates_and_parses_fields(evaluate, kind, free_length, loaded, rejected):
    violation_expr = values.violates_type("f", str(kind.value), str(free_length))
    assert evaluate(violation_expr, "f string", [*loaded, *rejected]) == [False] * len(
        loaded
    ) + [True] * len(rejected)
    assert evaluate(values.parse_field("f", kind), "f string", list(loaded)) == list(
        loaded.values()
    )


@pytest.mark.parametrize(
    ("kind", "free_length"),
    [
        (ColumnKind.INTEGER, 0),
        (ColumnKind.MONEY, 0),
        (ColumnKind.DATE, 0),
        (ColumnKind.TEXT, 4),
    ],
)
def test_fast_path_pattern_never_accepts_invalid_field(evaluate, kind, free_length):
    rng = Random(5)
    parts = ["1", "99999", "1/2/2020", "/", ".", "-", " ", "x", "𠮷", "\r"]
    fields = ["".join(rng.choices(parts, k=rng.randrange(6))) for _ in range(5000)]
    fast_path_expr = rf"f RLIKE r'^{values.valid_field_pattern(kind, free_length)}\z'"
    outcomes = set(
        evaluate(
            f"struct({fast_path_expr}, {values.violates_type('f', kind.value, free_length)})",
            "f string",
            fields,
        )
    )
    assert (True, False) in outcomes and (True, True) not in outcomes


def test_normalise_date_is_idempotent(evaluate):
    fields = ["3/9/2018 1:00 AM", "13/1/2020", " 1/1/2020", "n/a"]
    normalised = evaluate(values.normalise_date("f"), "f string", fields)
    assert normalised == ["2018-03-09", "2020-13-01", " 1/1/2020", "n/a"]
    assert evaluate(values.normalise_date("f"), "f string", normalised) == normalised


def test_labels(evaluate):
    names = [
        ("A", "B", None, None),
        ("A", None, "Dr", None),
        ("A", "B", "Dr", "Jr"),
        (None,) * 4,
    ]
    schema = "naml string, namf string, namt string, nams string"
    assert evaluate(labels.full_name(), schema, names) == [
        " B A",
        "Dr  A",
        "Dr  B A Jr",
        "",
    ]

    day = date(2022, 1, 1)
    periods = [
        (day, "Quarter 1"),
        (day, None),
        (day, ""),
        (None, "Quarter 3"),
        (None, None),
    ]
    period_labels = evaluate(
        labels.format_period(), "start_date date, period_desc string", periods
    )
    assert period_labels == ["2022 Q1", "2022 Q?", "2022 Q?", "???? Q3", None]

    range_labels = evaluate(
        labels.format_date_range(),
        "rpt_start date, rpt_end date",
        [(day, day), (None, day), (None, None)],
    )
    assert range_labels == ["2022-01-01", "? to 2022-01-01", None]

    amounts = [Decimal("-1234.50"), Decimal("0.37"), Decimal("12345678901234567890.12")]
    amount_labels = evaluate(labels.format_money("a"), "a decimal(22,2)", amounts)
    assert amount_labels == ["$-1,234.50", "$0.37", "$12,345,678,901,234,567,890.12"]


def test_paths(evaluate):
    filenames = [
        "data/data_20221126/DATA_2/S496_CD.TSV",
        "data/data_20220230/DATA/x_cd.tsv",
        "data/data_20221126/a.zip",
    ]
    target = paths.get_target_table("f")
    assert evaluate(target, "f string", filenames) == ["s496", None, None]
    assert evaluate(paths.extract_snapshot_date("f"), "f string", filenames[:2]) == [
        date(2022, 11, 26),
        None,
    ]
    assert evaluate(paths.snapshot_relative_path("f"), "f string", filenames[::2]) == [
        "DATA_2/S496_CD.TSV",
        "a.zip",
    ]
    assert evaluate(
        paths.is_target_selected(target, include=["96_CD"], skip=["S"]),
        "f string",
        filenames,
    ) == [True, False, False]
    assert evaluate(
        paths.is_target_selected(target, skip=["496", "X|Y"]), "f string", filenames
    ) == [True, False, False]
    assert (
        evaluate(
            paths.is_target_selected(target, skip=["X|S[0-9]"]), "f string", filenames
        )
        == [False] * 3
    )
