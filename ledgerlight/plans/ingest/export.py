"""Export a repaired and validated snapshot as CSV files for downstream tools.

Files are written to ``<export_dir>/current/<target>/`` as UTF-8 with RFC 4180 quoting and a header row.
The first two fields of each record are its source file and line number. An empty field represents null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.plans.ingest.loader import load_typed_tables
from ledgerlight.session import parallel_map
from ledgerlight.sources.files import HadoopFileSystem
from ledgerlight.sources.landing import LATEST
from ledgerlight.sources.scratch import ScratchDirectory, scratch_scope

CURRENT_EXPORT_DIR = "current"
# By default, Spark escapes quotes with a backslash and trims values.
RFC_4180_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\r\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Matches a comma followed by a quoted or unquoted field.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,\r]*+)'


def write_export(
    spark: SparkSession, tables: Mapping[str, DataFrame], export_dir: str
) -> None:
    """Write all tables to a staging directory, then promote it to the current export.

    The previous export is moved to ``_replaced`` and is restored if the promotion fails.
    """
    fs = HadoopFileSystem(spark, export_dir)
    current_path = f"{export_dir}/{CURRENT_EXPORT_DIR}"
    staging_dir = fs.new_folder(f"{export_dir}/_drafts")
    backup_path = fs.new_folder(f"{export_dir}/_replaced").path

    def write_table(table: str) -> None:
        string_df = tables[table].selectExpr(
            *(f"string(`{name}`) AS `{name}`" for name in tables[table].columns)
        )
        string_df.write.options(**RFC_4180_OPTIONS).csv(f"{staging_dir.path}/{table}")

    try:
        fs.make_folder(staging_dir.path)
        parallel_map(spark, write_table, tables)
        if fs.exists(current_path):
            fs.rename(current_path, backup_path)
        fs.rename(staging_dir.path, current_path)
    finally:
        if fs.exists(backup_path) and not fs.exists(current_path):
            fs.rename(backup_path, current_path)
        staging_dir.remove()


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return ``target``, ``source_file``, ``source_line`` and the remaining ``cell_values`` of each exported record.

    Loaded values never contain a line feed, so each line is one record and all targets can be read in a single scan.
    """
    lines = spark.read.text(
        f"{export_dir}/{CURRENT_EXPORT_DIR}", lineSep="\n", recursiveFileLookup=True
    )
    unquote_sql = """CASE WHEN field = '' THEN null
        WHEN startswith(field, '"') THEN replace(substring(field, 2, length(field) - 2), '""', '"') ELSE field END"""
    records = lines.where(
        "NOT startswith(value, 'source_file,source_line,')"
    ).selectExpr(
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1) AS target",
        f"transform(regexp_extract_all(',' || value, r'{CSV_FIELD_PATTERN}'), field -> {unquote_sql}) AS fields",
    )
    return records.selectExpr(
        "target",
        "fields[0] AS source_file",
        "bigint(fields[1]) AS source_line",
        "slice(fields, 3, size(fields)) AS cell_values",
    )


def export_clean_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    export_dir: str | None = None,
    snapshot: str = LATEST,
) -> DataFrame:
    """Export every loadable record of a snapshot as CSV, and return the records read back from the files.

    If ``export_dir`` is not given, the export is written to a new scratch directory.
    """
    export_dir = (export_dir or ScratchDirectory(spark).new_path()).rstrip("/")
    with scratch_scope(spark):
        tables = load_typed_tables(
            spark, data_dir, snapshot, extra=["filename", "line_no"]
        )
        with_lineage = {
            name: df.toDF("source_file", "source_line", *df.columns[2:])
            for name, df in tables.items()
        }
        write_export(spark, with_lineage, export_dir)
    return read_export(spark, export_dir)
