"""Reports on the landed file inventory and the import audit log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerlight.functions.paths import (
    get_inventory_target,
    is_data_file,
    snapshot_relative_path,
    extract_snapshot_date,
    extract_snapshot,
)
from ledgerlight.operators.joins import lookup_join
from ledgerlight.operators.ranking import (
    first_per_key,
    apply_bounded_window,
    add_row_numbers,
)
from ledgerlight.sources.tables import TableReader

BASELINE_IMPORTS = 10
SPIKE_FACTOR = 3
SPIKE_MIN_ERRORS = 10


def get_current_inventory(inventory: DataFrame) -> DataFrame:
    """Return the latest inventory record for each file."""
    return first_per_key(inventory, ["filename"], [F.desc("pk")])


def get_latest_imports(inventory: DataFrame, imports: DataFrame) -> DataFrame:
    """Return the latest import of an inventoried file for each target.

    ``diff`` is the fraction of lines not read, truncated to 3 decimal places.
    """
    latest_attempts = first_per_key(
        imports, ["filename"], [F.desc("import_dt"), F.desc("pk")]
    )
    imported_files = lookup_join(
        inventory,
        latest_attempts.select("filename", "num_read", "error_count", "import_dt"),
        ["filename"],
    )
    return first_per_key(
        imported_files,
        ["target"],
        [F.desc("import_dt"), F.desc("filename"), F.desc("pk")],
    ).select(
        "target",
        "filename",
        extract_snapshot_date("filename").alias("data_date"),
        "last_mod",
        "num_lines",
        "num_read",
        F.expr(
            "if(num_lines = 0, 0, bigint((num_lines - num_read) / num_lines * 1000) / 1000) AS diff"
        ),
        "error_count",
        "import_dt",
    )


def find_incomplete_imports(inventory: DataFrame, imports: DataFrame) -> DataFrame:
    """Return the inventoried data files that are not fully imported.

    ``state`` is ``never`` if no import was attempted, ``stopped`` if the latest attempt read no lines,
    and ``short`` if it read only some of them.
    """
    attempt_stats = imports.groupBy("filename").agg(
        F.count("*").alias("attempts"),
        F.max(F.struct("import_dt", "pk", "num_read")).alias("last"),
    )
    state_expr = """
        CASE
            WHEN attempts IS NULL THEN 'never'
            WHEN last.num_read = 0 AND num_lines > 0 THEN 'stopped'
            WHEN last.num_read < num_lines THEN 'short'
        END AS state"""
    return (
        get_current_inventory(inventory.where(is_data_file("filename")))
        .join(attempt_stats, "filename", "left")
        .selectExpr(
            "filename",
            state_expr,
            "coalesce(attempts, 0) AS attempts",
            "num_lines",
            "last.num_read",
            "last.import_dt",
        )
        .where("state IS NOT NULL")
    )


def detect_file_changes(inventory: DataFrame) -> DataFrame:
    """Compare each file with the file at the same relative path in the previous inventoried snapshot."""
    snapshot_col = extract_snapshot("filename").alias("snapshot")
    files = get_current_inventory(inventory).select(
        snapshot_col,
        snapshot_relative_path("filename").alias("path"),
        F.struct("sha1_digest", "num_lines", "num_bytes"),
    )
    # There is at most one snapshot per calendar day, so this unpartitioned window stays small.
    previous_snapshot = F.lag("snapshot").over(Window.orderBy("snapshot"))
    snapshot_pairs = (
        inventory.select(snapshot_col)
        .distinct()
        .withColumn("previous_snapshot", previous_snapshot)
        .dropna()
    )
    current_files = lookup_join(
        files.toDF("snapshot", "path", "new"), snapshot_pairs, ["snapshot"]
    )
    previous_files = lookup_join(
        files.toDF("previous_snapshot", "path", "old"),
        snapshot_pairs,
        ["previous_snapshot"],
    )
    return current_files.join(
        previous_files, ["snapshot", "path", "previous_snapshot"], "full"
    ).selectExpr(
        "snapshot",
        "path",
        "previous_snapshot",
        """CASE
            WHEN old IS NULL THEN 'new'
            WHEN new IS NULL THEN 'missing'
            WHEN new.sha1_digest = old.sha1_digest THEN 'unchanged'
            ELSE 'changed'
        END AS change""",
        "new.num_lines - old.num_lines AS line_delta",
        "new.num_bytes - old.num_bytes AS byte_delta",
    )


def compute_error_trend(imports: DataFrame) -> DataFrame:
    """Compare each import's error rate with a rolling baseline of the preceding imports for the same target."""

    def build_baseline_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(-BASELINE_IMPORTS, -1)
        return {
            "earlier_errors": F.sum("error_count").over(trailing_window),
            "earlier_lines": F.sum("lines").over(trailing_window),
        }

    non_empty_imports = imports.where("num_read > 1").select(
        "pk",
        get_inventory_target("filename").alias("target"),
        "import_dt",
        "error_count",
        F.expr("num_read - 1 AS lines"),
    )
    numbered_imports = add_row_numbers(
        non_empty_imports, ["target"], ["import_dt", "pk"], "number"
    )
    # Compare the rates by cross-multiplying as decimals to avoid losing precision in a division.
    exceeds_threshold = (
        f"1BD * error_count * earlier_lines > {SPIKE_FACTOR}BD * earlier_errors * lines"
    )
    return apply_bounded_window(
        numbered_imports,
        ["target"],
        "number",
        BASELINE_IMPORTS,
        [build_baseline_columns],
    ).selectExpr(
        "pk",
        "target",
        "import_dt",
        "error_count / lines AS error_rate",
        "earlier_errors / earlier_lines AS baseline_rate",
        f"coalesce(error_count >= {SPIKE_MIN_ERRORS} AND {exceeds_threshold}, false) AS spike",
    )


def import_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each target's latest import, with its error count and the fraction of lines not read."""
    return get_latest_imports(
        *TableReader(spark, data_dir).read("recorded_files", "file_imports")
    ).orderBy("target")


def snapshot_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshots in the inventory, newest first, with their TSV file counts."""
    tsv_files = TableReader(spark, data_dir)["recorded_files"].where(
        "endswith(filename, 'TSV')"
    )
    snapshot_col = extract_snapshot("filename").alias("snapshot")
    file_counts = tsv_files.groupBy(snapshot_col).agg(
        F.count_distinct("filename").alias("files")
    )
    # There is at most one snapshot per calendar day, so this unpartitioned window stays small.
    position = F.row_number().over(Window.orderBy(F.desc("snapshot")))
    return file_counts.select("snapshot", position.alias("position"), "files").orderBy(
        "position"
    )


def pending_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inventoried data files that still need to be imported."""
    return find_incomplete_imports(
        *TableReader(spark, data_dir).read("recorded_files", "file_imports")
    )


def inventory_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files are new, missing, changed or unchanged between consecutive snapshots."""
    return detect_file_changes(TableReader(spark, data_dir)["recorded_files"])


def import_error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each target's error rate across imports and flag spikes."""
    return compute_error_trend(TableReader(spark, data_dir)["file_imports"])
