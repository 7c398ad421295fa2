"""Read the exact bytes of each line of a file in a single pass of Spark's text reader.

The text reader supports every Hadoop file system, but it provides no line numbers and strips line terminators and
the byte order mark (BOM). The scan is materialized so that its byte ranges stay stable after executor loss. Line
numbers are then derived from per-range line counts, and stripped bytes are inferred by comparing the file size
with the total line length.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.operators.frames import create_literal_df
from ledgerlight.operators.joins import lookup_join, with_join_hint
from ledgerlight.sources.scratch import pin

SCAN_SCHEMA = "filename string, range_start bigint, place bigint, body binary"
BYTE_ORDER_MARK = "X'EFBBBF'"
# File names that Spark skips even when they are passed explicitly.
UNREADABLE_NAME_PATTERN = re.compile(r"/[._][^/]*\Z|\._COPYING_\Z")
GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")
SCHEME_PATTERN = "^[^/]*/+"


def scan_lines(root: str, files_df: DataFrame) -> DataFrame:
    """Return ``filename``, ``line_no`` and ``line_bytes`` for each line of the given files under ``root``.

    ``files_df`` must have ``filename`` and ``size`` columns. An empty file yields one zero-byte line. The scan fails
    if Spark would skip a file, or if a file's lines do not add up to its size because it changed or is compressed.
    """
    filenames = [
        row.filename for row in files_df.where("size > 0").select("filename").collect()
    ]
    if hidden_files := sorted(filter(UNREADABLE_NAME_PATTERN.search, filenames)):
        raise ValueError(
            f"Spark's text reader passes over hidden files. Rename these: {', '.join(hidden_files)}"
        )
    scanned_df = pin(_scan_text_files(files_df.sparkSession, root, filenames))
    ranges_df = with_join_hint(_ranges(scanned_df, files_df))
    lines_df = lookup_join(
        scanned_df, ranges_df, ["filename", "range_start"]
    ).selectExpr(
        "filename",
        "place + shift AS line_no",
        f"""concat(
            if(place + shift = 1 AND has_mark, {BYTE_ORDER_MARK}, X''),
            body,
            if(place + shift = last_line AND NOT ends_in_feed, X'', X'0A')
        ) AS line_bytes""",
    )
    empty_files_df = ranges_df.where("range_start IS NULL")
    return lines_df.union(
        empty_files_df.selectExpr(
            "filename", "1L", f"if(has_mark, {BYTE_ORDER_MARK}, X'')"
        )
    )


def _scan_text_files(
    spark: SparkSession, root: str, filenames: Sequence[str]
) -> DataFrame:
    """Read each line into ``body``, with a ``place`` index that is consecutive within each byte range."""
    if not filenames:
        return create_literal_df(spark, [], SCAN_SCHEMA)
    paths = [GLOB_CHAR_PATTERN.sub(r"\\\g<0>", f"{root}/{name}") for name in filenames]
    # Spark reports the path as an encoded URI.
    path = F.url_decode(
        F.replace(
            F.regexp_replace("_metadata.file_path", SCHEME_PATTERN, ""),
            F.lit("+"),
            F.lit("%2B"),
        )
    )
    return spark.read.text(paths, lineSep="\n").select(
        F.substr(path, F.lit(len(re.sub(SCHEME_PATTERN, "", f"{root}/")) + 1)).alias(
            "filename"
        ),
        F.col("_metadata.file_block_start").alias("range_start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").cast("binary").alias("body"),
    )


def _ranges(scanned_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return each byte range's line number offset (``shift``) and its file's BOM and trailing newline flags.

    A file in which the reader found no lines gets a single row with a null ``range_start``.
    """
    range_stats_df = scanned_df.groupBy("filename", "range_start").agg(
        F.expr("count(*) AS lines"),
        F.expr("min(place) AS first_place"),
        F.expr("sum(octet_length(body) + 1) AS bytes"),
    )
    file_window = Window.partitionBy("filename")
    lines_before = F.sum("lines").over(file_window.orderBy("range_start")) - F.col(
        "lines"
    )
    ranges_df = files_df.join(range_stats_df, "filename", "left").withColumns(
        {
            "shift": lines_before + 1 - F.col("first_place"),
            "last_line": F.sum("lines").over(file_window),
            "gap": F.col("size")
            - F.coalesce(F.sum("bytes").over(file_window), F.lit(0)),
        }
    )
    # Every line is counted with a newline, so a BOM adds 3 to the gap and a missing trailing newline subtracts 1.
    gap = "if(gap IN (-1, 0, 2, 3), gap, raise_error(filename || ' is compressed, or changed after it was listed.'))"
    flag_exprs = f"{gap} >= 2 AS has_mark", "gap IN (0, 3) AS ends_in_feed"
    return ranges_df.selectExpr(
        "filename", "range_start", "shift", "last_line", *flag_exprs
    )
