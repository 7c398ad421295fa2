"""Recover exact line numbers for rows read from large files in a single pass.

Tasks that read byte ranges leave a gap in the line numbers after each range. The line count of each range is derived
from the rows a job already stores, or else from a narrow projection of their positions. A running sum over a file's
ranges then gives each range's shift, so no file is reread and the window processes only one row per range.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.operators.joins import lookup_join, with_join_hint
from ledgerlight.sources.scratch import pin


@dataclass(frozen=True)
class LineNumbering:
    """Convert line numbers with gaps into exact line numbers.

    If ``stride`` is set, ``line_no`` may jump to one past any multiple of it; otherwise it is already exact. The rows
    cover each file from line ``first`` onward, and ``span`` is a SQL expression for the number of lines in each row.
    """

    stride: int | None = None
    first: int = 1
    span: str = "1"

    def close_gaps(self, subset_df: DataFrame, full_df: DataFrame) -> DataFrame:
        """Correct the line numbers in ``subset_df`` using ``full_df``, which must hold all rows of the same files."""
        if not self.stride:
            return subset_df
        range_index = F.expr(f"(line_no - 1) div {self.stride} AS _range")
        ranges = full_df.groupBy("filename", range_index).agg(
            F.min("line_no").alias("given"), F.expr(f"sum({self.span}) AS lines")
        )
        lines_before = F.sum("lines").over(
            Window.partitionBy("filename").orderBy("_range")
        ) - F.col("lines")
        shift = (self.first + lines_before - F.col("given")).alias("_shift")
        shifts = with_join_hint(ranges.select("filename", "_range", shift))
        joined = lookup_join(
            subset_df.select("*", range_index), shifts, ["filename", "_range"], "left"
        )
        return joined.withColumn("line_no", F.col("line_no") + F.col("_shift")).select(
            *subset_df.columns
        )

    def pick(self, full_df: DataFrame, condition: str = "true") -> DataFrame:
        """Return the rows matching ``condition``, with exact line numbers.

        ``full_df`` must hold all rows of its files. Only the positions of non-matching rows are materialized.
        """
        if not self.stride:
            return full_df.where(condition)
        matched_row_expr = f"if({condition}, struct(*), null) AS picked"
        positions = pin(
            full_df.selectExpr(
                "filename", "line_no", f"{self.span} AS span", matched_row_expr
            )
        )
        return replace(self, span="span").close_gaps(
            positions.where("picked IS NOT NULL").select("picked.*"), positions
        )
