"""Pre-import checks on landed files: catalog queries, file selection and header validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.functions.lines import count_fields, line_text, split_fields
from ledgerlight.functions.paths import (
    is_data_file,
    is_target_selected,
    get_target_table,
)
from ledgerlight.functions.repairs import is_repair_candidate, surname_positions
from ledgerlight.plans.ingest.lookups import LOOKUP_COLUMNS
from ledgerlight.sources.catalog import (
    Catalog,
    parse_catalog,
    read_catalog,
    read_catalog_lines,
)
from ledgerlight.sources.landing import open_landing_source

KEY_COLUMNS = (*LOOKUP_COLUMNS, "memo_refno")
HEADER_COLUMNS = (
    "filename",
    "target",
    "is_empty",
    "names",
    "width",
    "surnames",
    "sound_line",
)
# Java's regex engine is recursive, so a pattern with more fields than this could overflow the stack.
MAX_PATTERN_COLUMNS = 500

HEADER_STATUS_SQL = """
    CASE
        WHEN is_empty THEN 'empty'
        WHEN names IS NULL THEN 'undecodable'
        WHEN table_names IS NULL THEN 'unknown_table'
        WHEN size(unknown) > 0 THEN 'unknown_column'
        WHEN size(array_distinct(names)) < width THEN 'repeated_column'
        WHEN size(missing) > 0 THEN 'missing_column'
        WHEN names != table_names THEN 'reordered'
        ELSE 'ok'
    END"""


def read_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``target`` and lowercase header ``names`` (null if undecodable).

    ``sound_line`` is a regex matching lines that need no repair. It is null if any line could need repair.
    """
    field_count_regex_sql = r"r'^[^\t]*+' || repeat(r'\t[^\t]*+', width - 1) || r'\z'"
    skip_fast_path_sql = (
        f"width > {MAX_PATTERN_COLUMNS} OR {is_repair_candidate('filename', 'width')}"
    )
    return (
        lines.where("line_no = 1")
        .select(
            "filename",
            get_target_table("filename").alias("target"),
            F.expr("octet_length(line_bytes) = 0 AS is_empty"),
            F.expr(
                f"transform({split_fields(line_text('line_bytes'))}, name -> lower(name)) AS names"
            ),
        )
        .selectExpr(
            "*",
            "array_size(names) AS width",
            f"{surname_positions('names')} AS surnames",
        )
        .selectExpr(
            "*",
            f"if({skip_fast_path_sql}, null, {field_count_regex_sql}) AS sound_line",
        )
    )


def match_catalog(headers: DataFrame, catalog: Catalog) -> DataFrame:
    """Validate each header against the catalog and derive the metadata needed to parse the file's records.

    ``declared_types``, ``kinds`` and ``free_lengths`` describe the file's columns in header order.
    ``field_order`` gives each table column's position in the file, or -1 if it is missing.
    ``sound_line`` is restricted to lines that also pass all type checks.
    """
    typed_line_regex_sql = r"'^' || array_join(transform(column_order, i -> get(patterns, i)), r'\t') || r'\z'"
    return (
        headers.join(catalog.table_frame(headers.sparkSession), "target", "left")
        .selectExpr(
            "*",
            "filter(names, name -> NOT array_contains(table_names, name)) AS unknown",
            "array_except(table_names, names) AS missing",
            "transform(names, name -> int(array_position(table_names, name)) - 1) AS column_order",
        )
        .withColumn("verdict", F.expr(HEADER_STATUS_SQL))
        .selectExpr(
            *HEADER_COLUMNS[:-1],
            f"if(sound_line IS NULL, null, {typed_line_regex_sql}) AS sound_line",
            "verdict",
            "unknown",
            "missing",
            "table_names IS NOT NULL AS catalogued",
            "verdict IN ('missing_column', 'reordered', 'ok') AS importable",
            "transform(column_order, i -> get(declared_types, i)) AS declared_types",
            "transform(column_order, i -> get(kinds, i)) AS kinds",
            "transform(column_order, i -> get(free_lengths, i)) AS free_lengths",
            "transform(table_names, name -> int(array_position(names, name)) - 1) AS field_order",
        )
    )


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog's columns with their storage types."""
    return parse_catalog(read_catalog_lines(spark, data_dir))


def tables_with_column(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """List the catalog tables that contain each of the given columns."""
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy("table_name"))
    matching_columns = catalog_columns(spark, data_dir).where(
        F.col("column_name").isin(*columns)
    )
    return matching_columns.select(
        "column_name", "table_name", "declared_type", rank.alias("table_rank")
    )


def file_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    include: Sequence[str] = ("RCPT", "CVR2", "S49"),
    skip: Sequence[str] = ("CVR", "S[0-9]+_", "NAME"),
) -> DataFrame:
    """Preview which landed files an import would select by default, with ``include``, with ``skip`` and with both."""
    target = F.col("target")
    files = (
        open_landing_source(spark, data_dir)
        .files()
        .withColumn("target", get_target_table("filename"))
    )
    return files.withColumns(
        {
            "by_default": is_target_selected(target),
            "by_include": is_target_selected(target, include=include),
            "by_skip": is_target_selected(target, skip=skip),
            "by_both": is_target_selected(target, include, skip),
        }
    )


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every data file's header with the catalog to catch schema drift before an import."""
    header_lines = (
        open_landing_source(spark, data_dir)
        .where(is_data_file("filename"))
        .first_lines()
    )
    return match_catalog(
        read_headers(header_lines), read_catalog(spark, data_dir)
    ).selectExpr(
        "filename",
        "target",
        "verdict",
        "if(catalogued AND NOT is_empty, array_join(unknown, ','), null) AS unknown_columns",
        "if(catalogued AND NOT is_empty, array_join(missing, ','), null) AS missing_columns",
        "importable",
    )


def count_lines_by_field_count(lines: DataFrame, stride: int | None) -> DataFrame:
    """Return ``line_count`` (excluding the header) and the actual ``first_line_no`` per file and ``field_count``.

    With a ``stride``, each byte range is counted separately, and the counts are used to remove line number gaps.
    """
    records = lines.where("line_no > 1").withColumn(
        "field_count", F.expr(count_fields(line_text("line_bytes")))
    )
    aggregations = F.count("*").alias("line_count"), F.min("line_no").alias(
        "first_line_no"
    )
    if not stride:
        return records.groupBy("filename", "field_count").agg(*aggregations)
    range_start = F.expr(f"(line_no - 1) div {stride} * {stride} AS start")
    preceding_window = (
        Window.partitionBy("filename")
        .orderBy("start")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    header_offset = F.expr("int(start > 0)")
    line_offset = header_offset + F.coalesce(
        F.sum("line_count").over(preceding_window), F.lit(0)
    )
    return (
        records.groupBy("filename", "field_count", range_start)
        .agg(*aggregations)
        .withColumn("line_no", F.col("first_line_no") - F.col("start") + line_offset)
        .groupBy("filename", "field_count")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.min("line_no").alias("first_line_no"),
        )
    )


def line_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each data file's lines by their number of fields, before any repair."""
    data_files = open_landing_source(spark, data_dir).where(is_data_file("filename"))
    line_counts = count_lines_by_field_count(*data_files.lines_with_gaps())
    return line_counts.join(
        read_headers(data_files.first_lines()), "filename", "left"
    ).selectExpr(
        "filename",
        "field_count",
        "width AS header_count",
        "line_count",
        "first_line_no",
    )
