"""Parse landed lines into validated records and typed rows.

Records split across two lines are merged, records with extra fields are repaired, and each record is
validated against its header and the catalog. A single query plan handles the files of all tables, and only
fragments of split records are shuffled. Nearly all lines are well-formed: one regular expression matches
those as a fast path, and only the remaining lines are split into fields.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.binding import bind_variable, evaluate_once
from ledgerlight.functions.lines import join_fields, split_fields
from ledgerlight.functions.paths import is_data_file, get_target_table
from ledgerlight.functions.repairs import (
    realign_surname_fields,
    drop_extra_field,
    drop_trailing_blanks,
)
from ledgerlight.functions.values import (
    ColumnKind,
    violates_type,
    parse_field,
    canonical_value_text,
)
from ledgerlight.operators.frames import repartition_small_input
from ledgerlight.operators.joins import lookup_join, with_join_hint
from ledgerlight.plans.ingest.headers import match_catalog, read_headers
from ledgerlight.plans.ingest.knitting import (
    merge_split_records,
    may_have_split_records,
    record_numbering,
    get_unsplit_records,
)
from ledgerlight.session import run_concurrently
from ledgerlight.sources.catalog import Catalog, ColumnSpec
from ledgerlight.sources.landing import (
    LandedFiles,
    LineTableSource,
    open_landing_source,
)
from ledgerlight.sources.numbering import LineNumbering

REPARTITION_LINES = 512


@dataclass(frozen=True)
class Delivery:
    """A batch of complete data files to validate: one ``files`` row per header, plus the reassembled ``records``.

    Only records from files listed in ``files`` are processed, so filtering that DataFrame filters the batch.
    Records read from large physical files have gaps in their line numbers, which ``numbering`` removes.
    """

    files: DataFrame
    records: DataFrame
    numbering: LineNumbering

    @classmethod
    def of(cls, lines: DataFrame, catalog: Catalog | None = None) -> Delivery:
        """Create a batch from any DataFrame of lines."""
        return cls.landed(LineTableSource(lines), catalog)

    @classmethod
    def landed(cls, landing: LandedFiles, catalog: Catalog | None = None) -> Delivery:
        """Create a batch from landed files. Without a catalog, records can be repaired but not validated."""

        def read_file_metadata() -> DataFrame:
            headers = read_headers(landing.first_lines())
            return with_join_hint(
                match_catalog(headers, catalog) if catalog else headers
            )

        def read_split_records() -> DataFrame:
            lines, stride = landing.where(may_have_split_records()).lines_with_gaps()
            return merge_split_records(lines, stride=stride, keep_gaps=True)

        def read_unsplit_records() -> tuple[DataFrame, int | None]:
            lines, stride = landing.lines_with_gaps()
            return (
                get_unsplit_records(
                    repartition_small_input(
                        lines, "filename", F.expr(f"line_no div {REPARTITION_LINES}")
                    )
                ),
                stride,
            )

        merged_df, files, (unsplit_df, stride) = run_concurrently(
            landing.spark, read_split_records, read_file_metadata, read_unsplit_records
        )
        return cls(files, unsplit_df.unionByName(merged_df), record_numbering(stride))

    def repaired(self, skip_well_formed: bool = False) -> DataFrame:
        """Return each record joined to its file's metadata, with all repairs applied to its ``text``.

        ``fields`` is null for well-formed and undecodable records. ``gaps_closed`` is the number of fields removed
        by the final repair, surname realignment. ``skip_well_formed`` filters out well-formed records.
        """
        is_well_formed = "coalesce(regexp_instr(text, sound_line) = 1, false)"
        records = lookup_join(self.records, self.files, ["filename"])
        records = records.selectExpr(
            "* EXCEPT (sound_line)", f"{evaluate_once(is_well_formed)} AS is_sound"
        )
        return (
            (records.where("NOT is_sound") if skip_well_formed else records)
            .selectExpr(
                "*",
                f"{evaluate_once(f'if(is_sound OR text IS NULL, null, {_apply_repairs_sql()})')} AS repair",
            )
            .selectExpr(
                "* EXCEPT (repair, text)",
                "repair.*",
                f"coalesce({join_fields('repair.fields')}, text) AS text",
            )
        )

    def checked(self, skip_well_formed: bool = False) -> DataFrame:
        """Repair and validate the records of the importable files."""
        return validate_records(
            replace(self, files=self.files.where("importable")).repaired(
                skip_well_formed
            )
        )

    def suspects(
        self, get_records: Callable[[bool], DataFrame], condition: str
    ) -> DataFrame:
        """Return the records from ``repaired`` or ``checked`` that match ``condition``, with exact line numbers.

        ``condition`` must never match a well-formed record. Those are filtered out early, unless their positions
        are needed to remove line number gaps.
        """
        return self.numbering.pick(get_records(not self.numbering.stride), condition)

    def rejected(self) -> DataFrame:
        return self.suspects(self.checked, "reason IS NOT NULL")

    def loadable(self) -> DataFrame:
        return self.checked().where("reason IS NULL")


def _apply_repairs_sql() -> str:
    """Build SQL that applies each repair to a record's ``text`` in order."""
    steps = {
        "raw": split_fields("text"),
        "narrowed": drop_extra_field("filename", "raw"),
        "trimmed": drop_trailing_blanks("filename", "narrowed"),
        "closed": realign_surname_fields("trimmed", "width", "surnames"),
    }
    result_sql = "struct(closed AS fields, size(trimmed) - size(closed) AS gaps_closed)"
    for name, step_sql in reversed(steps.items()):
        result_sql = bind_variable(name, step_sql, result_sql)
    return result_sql


def validate_records(records: DataFrame) -> DataFrame:
    """Add each record's rejection ``reason`` (null if valid) and the positions of its ``failing`` fields."""
    violates_type_sql = violates_type("fields[i]", "kinds[i]", "free_lengths[i]")
    failing_positions_sql = f"if(array_size(fields) = width, filter(sequence(0, width - 1), i -> {violates_type_sql}), null)"
    return records.selectExpr(
        "*", f"{evaluate_once(failing_positions_sql)} AS failing"
    ).selectExpr(
        "*",
        """CASE
            WHEN text IS NULL THEN 'encoding'
            WHEN array_size(fields) != width THEN 'width'
            WHEN array_size(failing) > 0 THEN 'type'
        END AS reason""",
    )


def read_ingest_batch(
    spark: SparkSession,
    data_dir: str,
    catalog: Catalog,
    snapshot: str | None = None,
    targets: Sequence[str] = (),
) -> Delivery:
    """Read the landed data files as a batch, optionally filtered by ``snapshot`` and ``targets``."""
    landing = open_landing_source(spark, data_dir)
    source_files = (
        landing.data_files(landing.resolve(snapshot))
        if snapshot
        else landing.where(is_data_file("filename"))
    )
    selected_files = (
        source_files.where(get_target_table("filename").isin(*targets))
        if targets
        else source_files
    )
    return Delivery.landed(selected_files, catalog)


def with_fields(records: DataFrame) -> DataFrame:
    """Populate ``fields`` for all records, including well-formed ones."""
    return records.withColumn("fields", F.expr(evaluate_once(split_fields("text"))))


def explode_non_empty_fields(records: DataFrame) -> DataFrame:
    """Explode valid records into ``target``, catalog ``position``, ``field`` and ``kind`` rows for non-empty fields.

    Most fields are empty, so they are omitted. Each record instead emits a sentinel row at position -1, from
    which the number of empty fields can be derived.
    """
    return (
        with_fields(records)
        .selectExpr(
            "target",
            "fields",
            "kinds",
            "posexplode(array_prepend(field_order, -1)) AS (place, i)",
        )
        .selectExpr(
            "target",
            "place - 1 AS position",
            "get(fields, i) AS field",
            "get(kinds, i) AS kind",
        )
        .where("position = -1 OR field != ''")
    )


def column_value_sql(name: str) -> str:
    """Build SQL for a column's canonical text in a ``with_fields`` record; null if its file lacks the column."""
    return bind_variable(
        "i",
        f"int(array_position(names, {name})) - 1",
        canonical_value_text("get(fields, i)", "get(kinds, i)"),
    )


def row_text_sql() -> str:
    """Build SQL for a valid record's text with its fields in catalog order and missing fields left empty."""
    reordered_sql = bind_variable(
        "given", split_fields("text"), "transform(field_order, i -> get(given, i))"
    )
    return f"if(verdict = 'ok', text, {join_fields(reordered_sql)})"


def parse_typed_rows(
    df: DataFrame,
    columns: Sequence[ColumnSpec],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse ``row_text`` into a table's typed columns, preceded by the ``passthrough_columns`` of ``df``."""

    def parse_column_sql(position: int, column: ColumnSpec) -> str:
        field_sql = f"get(_fields, {position})"
        if column.kind is ColumnKind.TEXT:
            return parse_field(field_sql, column.kind)
        # The SQL lambda also prevents a wide table's casts from generating a single method too large to JIT-compile.
        return f"cast({bind_variable('field', field_sql, parse_field('field', column.kind))} AS {column.data_type})"

    split_df = df.selectExpr(
        *passthrough_columns, f"{split_fields('row_text')} AS _fields"
    )
    return split_df.selectExpr(
        *passthrough_columns,
        *(
            f"{parse_column_sql(i, column)} AS `{column.name}`"
            for i, column in enumerate(columns)
        ),
    )


def stored_row_text_sql(columns: Sequence[ColumnSpec]) -> str:
    """Build SQL that serializes a stored row to canonical ``row_text``. Timestamps are loaded at day precision."""
    values = (
        f"date(`{c.name}`)" if c.data_type == "timestamp_ntz" else f"`{c.name}`"
        for c in columns
    )
    return join_fields(f"array({', '.join(f'string({value})' for value in values)})")
