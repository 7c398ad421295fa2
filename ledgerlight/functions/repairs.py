"""SQL expressions that repair known export defects where a record has too many fields.

Each repair takes an array of fields and returns the repaired array, or the original array if its rule
does not apply. Positions are zero-based.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from ledgerlight.functions.binding import bind_variable


@dataclass(frozen=True)
class RepairRule:
    """Identifies malformed records by file name, expected field count, and full-match regexes keyed by position."""

    file: str
    width: int
    signs: Mapping[int, str]

    def is_too_wide(self, field_count: str) -> str:
        return f"{field_count} > {self.width}"

    def may_show(self, filename: str, field_count: str) -> str:
        return (
            f"{self.is_too_wide(field_count)} AND endswith({filename}, '/{self.file}')"
        )

    def shows(self, filename: str, fields: str) -> str:
        conditions = (
            rf"get({fields}, {index}) RLIKE r'^(?:{pattern})\z'"
            for index, pattern in self.signs.items()
        )
        return " AND ".join(
            [self.may_show(filename, f"array_size({fields})"), *conditions]
        )


@dataclass(frozen=True)
class ExtraFieldRule(RepairRule):
    position: int
    rule: str

    def is_too_wide(self, field_count: str) -> str:
        return f"{field_count} = {self.width + 1}"


DIGITS = "[0-9]+"
YES_OR_NO = "Y|N"
SURNAME_SUFFIX = "_naml"

# Registration records with one extra field: those with an empty field before the entity id, and two known filings.
EXTRA_FIELD_RULES = (
    ExtraFieldRule(
        "CVR2_REGISTRATION_CD.TSV",
        12,
        {7: "", 8: "[CLE]?[0-9]+"},
        position=7,
        rule="pattern",
    ),
    ExtraFieldRule(
        "CVR_REGISTRATION_CD.TSV",
        71,
        {0: "1719434|2329423", 1: "0"},
        position=38,
        rule="listed",
    ),
)
# Files whose records may have extra trailing tabs, with patterns that confirm the other fields are aligned.
TRAILING_BLANK_RULES = (
    RepairRule("RCPT_CD.TSV", 63, dict.fromkeys((0, 5, 20, 21), DIGITS)),
    RepairRule(
        "CVR_CAMPAIGN_DISCLOSURE_CD.TSV", 86, dict.fromkeys((37, 38, 39, 40), YES_OR_NO)
    ),
)


def _remove_fields(fields: str, position: int | str, count: int | str) -> str:
    return f"slice({fields}, 1, {position}) || slice({fields}, {position} + {count} + 1, size({fields}))"


def _count_leading_blanks(fields: str) -> str:
    """Count the empty fields before the first non-empty one, or return -1 if all are empty."""
    return f"int(array_position(transform({fields}, field -> field != ''), true) - 1)"


def is_repair_candidate(filename: str, field_count: str) -> str:
    """Check whether any file-specific rule could apply to a record with this field count."""
    return " OR ".join(
        rule.may_show(filename, field_count)
        for rule in (*EXTRA_FIELD_RULES, *TRAILING_BLANK_RULES)
    )


def drop_extra_field(filename: str, fields: str) -> str:
    """Remove the single extra field from registration records that match ``EXTRA_FIELD_RULES``."""
    cases = (
        f"WHEN {r.shows(filename, fields)} THEN {_remove_fields(fields, r.position, 1)}"
        for r in EXTRA_FIELD_RULES
    )
    return f"CASE {' '.join(cases)} ELSE {fields} END"


def drop_trailing_blanks(filename: str, fields: str) -> str:
    """Remove trailing empty fields from records matching ``TRAILING_BLANK_RULES``, never below the expected width."""
    trimmed_size = f"size({fields}) - {_count_leading_blanks(f'reverse({fields})')}"
    cases = (
        f"WHEN {rule.shows(filename, fields)} THEN slice({fields}, 1, greatest({rule.width}, {trimmed_size}))"
        for rule in TRAILING_BLANK_RULES
    )
    return f"CASE {' '.join(cases)} ELSE {fields} END"


def surname_positions(header_names: str) -> str:
    """Return the positions of the surname columns in an array of lowercase header names."""
    return f"array_compact(transform({header_names}, (name, place) -> if(endswith(name, '{SURNAME_SUFFIX}'), place, null)))"


def realign_surname_fields(fields: str, width: str, positions: str) -> str:
    """Remove runs of empty fields that shifted surnames to the right, unless the record would become too short."""
    gap = _count_leading_blanks("slice(record, place + 1, size(record))")
    without_gap = f"if(gap BETWEEN 1 AND size(record) - {width}, {_remove_fields('record', 'place', 'gap')}, record)"
    realigned = f"aggregate({positions}, {fields}, (record, place) -> {bind_variable('gap', gap, without_gap)})"
    return f"if(array_size({fields}) > {width}, {realigned}, {fields})"
