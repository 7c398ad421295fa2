"""Validate raw fields against their column types and parse them into typed values.

These functions take and return SQL strings. The catalogue has hundreds of columns, and Spark parses one
string much faster than Python can build the same expression through the Column API.
"""

from __future__ import annotations

from enum import IntEnum


class ColumnKind(IntEnum):
    """A column type encoded as an integer, so that a single query plan can process the files of every table."""

    TEXT = 0
    INTEGER = 1
    DATE = 2
    MONEY = 3


UNCHECKED_LENGTH = 2**31 - 1
MONEY_TYPE = "decimal(12,2)"

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
# Date and number formats used in the export. An integer with no digits is valid and loads as null.
MONTH_DAY_YEAR_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER = r"^-?[0-9]*\z"
# A leading plus sign fails validation, but is still parsed in columns that are not validated.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)\z"
# Common formats for each column kind, including the empty string. Any field that matches passes validation.
COMMON_VALUE_PATTERNS = {
    ColumnKind.INTEGER: r"-?[0-9]*+",
    ColumnKind.DATE: r"(?:[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}[^\t]*+)?",
    ColumnKind.MONEY: r"(?:-?[0-9]{1,9}+(?:\.[0-9]{1,2}+)?)?",
}


def strip(field: str) -> str:
    trim_chars = "".join(f"\\u{code_point:04x}" for code_point in WHITE_SPACE)
    return f"btrim({field}, '{trim_chars}')"


def normalise_date(field: str) -> str:
    """Reformat a field that starts with month/day/year as YYYY-MM-DD, without checking that the date exists."""
    month, day, year = (
        f"regexp_extract({field}, r'{MONTH_DAY_YEAR_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    iso_date = f"concat_ws('-', {year}, lpad({month}, 2, '0'), lpad({day}, 2, '0'))"
    return f"if({field} RLIKE r'{MONTH_DAY_YEAR_PATTERN}', {iso_date}, {field})"


def date_value(field: str) -> str:
    """Parse a date in either accepted format. Invalid dates, including those in year 0, become null."""
    reordered = (
        f"regexp_replace({field}, r'(?s){MONTH_DAY_YEAR_PATTERN}.*', '$3-$1-$2')"
    )
    text = f"if({field} RLIKE r'{MONTH_DAY_YEAR_PATTERN}', {reordered}, regexp_extract({strip(field)}, r'{ISO_DATE_PATTERN}', 0))"
    return f"try_cast(replace({text}, '0000-', 'none') AS date)"


def integer_value(field: str) -> str:
    return f"try_cast(regexp_extract({strip(field)}, r'{INTEGER_PATTERN}', 0) AS int)"


def money_value(field: str) -> str:
    """Parse an amount to the nearest cent, rounding half away from zero. Return null if it is malformed or overflows."""
    return f"try_cast(regexp_extract({strip(field)}, r'{DECIMAL_PATTERN}', 0) AS {MONEY_TYPE})"


PARSERS = {
    ColumnKind.INTEGER: integer_value,
    ColumnKind.DATE: date_value,
    ColumnKind.MONEY: money_value,
}


def parse_field(field: str, kind: ColumnKind) -> str:
    """Parse a field into its typed value, or null if it is empty or unparseable. Text is returned unchanged."""
    return f"if({field} = '', null, {field if kind is ColumnKind.TEXT else PARSERS[kind](field)})"


def canonical_value_text(field: str, kind: str) -> str:
    """Return the typed value as a canonical string, e.g. ``12.50``, so that values can be compared as strings."""
    cases = " ".join(
        f"WHEN {kind} = {member.value} THEN string({parse(field)})"
        for member, parse in PARSERS.items()
    )
    return f"CASE WHEN {field} = '' THEN null WHEN {kind} = {ColumnKind.TEXT.value} THEN {field} {cases} END"


def violates_type(field: str, kind: str, length_threshold: str) -> str:
    """Check whether a field fails validation, which rejects its record. Most fields short-circuit on length."""
    return f"""CASE
        WHEN octet_length({field}) <= {length_threshold} THEN false
        WHEN {kind} = {ColumnKind.INTEGER.value} THEN {strip(field)} NOT RLIKE r'{INTEGER}'
        WHEN {kind} = {ColumnKind.MONEY.value} THEN {money_value(field)} IS NULL
        WHEN {kind} = {ColumnKind.DATE.value}
            THEN NOT ({field} RLIKE r'{MONTH_DAY_YEAR_PATTERN}' OR {strip(field)} RLIKE r'{ISO_DATE_PATTERN}')
        ELSE length({strip(field)}) > {length_threshold}
    END"""


def valid_field_pattern(kind: ColumnKind, length_threshold: int) -> str:
    """Return a regex for a column's common valid values. It never matches a field that ``violates_type`` rejects."""
    if length_threshold == UNCHECKED_LENGTH:
        return r"[^\t]*+"
    return COMMON_VALUE_PATTERNS.get(kind, rf"[^\t]{{0,{length_threshold}}}+")
