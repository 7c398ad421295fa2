"""Merge name records that were split across two lines by an embedded line break."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ledgerlight.functions.binding import evaluate_once
from ledgerlight.functions.lines import TAB, count_fields, line_text
from ledgerlight.functions.paths import matches_file_name
from ledgerlight.operators.ranking import BLOCK_ROWS, apply_bounded_window, running_max
from ledgerlight.sources.numbering import LineNumbering
from ledgerlight.sources.scratch import ScratchDirectory


@dataclass(frozen=True)
class SplitRecordRule:
    """A file's split pattern: the field counts of the head and tail fragments, and whether the tail may come first."""

    file: str
    head: int
    tail: int
    reversible: bool


SPLIT_RECORD_RULES = (
    SplitRecordRule("FILERNAME_CD.TSV", head=6, tail=12, reversible=False),
    SplitRecordRule("NAMES_CD.TSV", head=2, tail=9, reversible=True),
)


def may_have_split_records(filename: str = "filename") -> Column:
    return matches_file_name(filename, *(rule.file for rule in SPLIT_RECORD_RULES))


def _classify_data_lines(lines: DataFrame) -> DataFrame:
    """Return the non-header lines with their decoded ``text`` and a ``piece`` struct marking candidate fragments."""
    when_clauses = (
        f"""WHEN endswith(filename, '/{rule.file}') THEN CASE {count_fields('text')}
            WHEN {rule.head} THEN struct(true AS is_head, true AS may_lead)
            WHEN {rule.tail} THEN struct(false AS is_head, {rule.reversible} AS may_lead)
        END""" for rule in SPLIT_RECORD_RULES
    )
    decoded_lines = lines.where("line_no > 1").selectExpr(
        "filename",
        "line_no",
        "line_bytes",
        f"{evaluate_once(line_text('line_bytes'))} AS text",
    )
    return decoded_lines.selectExpr("*", f"CASE {' '.join(when_clauses)} END AS piece")


def get_unsplit_records(lines: DataFrame) -> DataFrame:
    """Return the lines that cannot be fragments of a split record. ``text`` is null for invalid UTF-8."""
    return (
        _classify_data_lines(lines)
        .where("piece IS NULL")
        .selectExpr("* EXCEPT (piece)", "false AS knit")
    )


def record_numbering(stride: int | None) -> LineNumbering:
    """Return the line numbering for records: they start after the header, and a merged record spans two lines."""
    return LineNumbering(stride, first=2, span="if(knit, 2, 1)")


def _get_fragments(lines: DataFrame, stride: int | None) -> DataFrame:
    """Return the candidate fragments, with their input line numbers in ``given_no``.

    ``line_no`` becomes the actual line number, so adjacent lines can be paired across a numbering gap.
    """
    classified_lines = _classify_data_lines(
        lines.where(may_have_split_records())
    ).withColumn("given_no", F.col("line_no"))
    fragments = LineNumbering(stride, first=2).pick(
        classified_lines, "piece IS NOT NULL"
    )
    return fragments.withColumn(
        "piece", F.col("piece").withField("line_no", F.col("line_no"))
    )


def _group_fragment_runs(fragments: DataFrame, block_rows: int) -> DataFrame:
    """Materialize the fragments, each with the ``run_start`` of its run of alternating heads and tails.

    ``next`` is the following line if the two can be paired. Windows are partitioned into blocks of lines, so no task
    has to hold a whole file. Run starts are propagated across blocks only if a run crosses a block boundary.
    """

    def can_pair_sql(first: str, second: str) -> str:
        is_adjacent = f"{second}.line_no = {first}.line_no + 1"
        return f"{is_adjacent} AND {first}.may_lead AND {first}.is_head != {second}.is_head"

    def build_neighbor_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "before": F.lag("piece").over(window),
            "after": F.expr("lead(struct(piece, text, line_bytes))").over(window),
        }

    def forward_fill_run_start(window: WindowSpec) -> dict[str, Column]:
        return {"run_start": F.max(run_start_marker).over(window)}

    run_start_marker = F.expr(f"if({can_pair_sql('before', 'piece')}, null, line_no)")
    runs, cross_block_count = ScratchDirectory(fragments.sparkSession).pin_measured(
        apply_bounded_window(
            fragments,
            ["filename"],
            "line_no",
            1,
            [build_neighbor_columns, forward_fill_run_start],
            block_rows,
        ),
        F.expr(f"count_if(run_start div {block_rows} < line_no div {block_rows})"),
    )
    if cross_block_count:
        block_id = F.expr(f"line_no div {block_rows}")
        runs = running_max(
            runs.drop("run_start"),
            ["filename"],
            block_id,
            ["line_no"],
            run_start_marker,
            "run_start",
        )
    return runs.selectExpr(
        "*", f"if({can_pair_sql('piece', 'after.piece')}, after, null) AS next"
    )


def merge_split_records(
    lines: DataFrame,
    block_rows: int = BLOCK_ROWS,
    *,
    stride: int | None = None,
    keep_gaps: bool = False,
) -> DataFrame:
    """Return the records built from fragment lines: merged pairs, with ``knit`` true, and unpaired fragments unchanged.

    A merged record is the head followed by the tail without its first field. It has the earlier line's number
    and the bytes of both lines. Fragments are paired greedily from the top of the file, so those at even
    offsets from the start of their run begin a record, and those at odd offsets complete one.

    Line number gaps from the given ``stride`` are removed unless ``keep_gaps`` is set.
    """
    leading_fragments = _group_fragment_runs(
        _get_fragments(lines, stride), block_rows
    ).where("(line_no - run_start) % 2 = 0")
    return leading_fragments.selectExpr(
        "filename",
        "given_no AS line_no" if keep_gaps else "line_no",
        "coalesce(line_bytes || next.line_bytes, line_bytes) AS line_bytes",
        f"""CASE
            WHEN next IS NULL THEN text
            WHEN piece.is_head THEN text || substring(next.text, instr(next.text, {TAB}))
            ELSE next.text || substring(text, instr(text, {TAB}))
        END AS text""",
        "next IS NOT NULL AS knit",
    )
