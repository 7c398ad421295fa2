"""Line-level diffs of the raw files in consecutive daily snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.lines import strip_line_ending
from ledgerlight.functions.paths import (
    is_data_file,
    snapshot_relative_path,
    extract_snapshot,
    get_target_table,
)
from ledgerlight.operators.joins import lookup_join
from ledgerlight.operators.ranking import first_per_key
from ledgerlight.sources.landing import open_landing_source
from ledgerlight.sources.numbering import LineNumbering
from ledgerlight.sources.scratch import ScratchDirectory
from ledgerlight.sources.warehouse import Warehouse

LINE_CHANGES = "line_changes"
CONTENT_KEY = ["target", "line_sha1"]


def extract_line_contents(lines: DataFrame) -> DataFrame:
    """Return the undecoded ``content`` and SHA-1 hash of every non-header line in the data files."""
    contents = lines.where(is_data_file("filename") & (F.col("line_no") > 1)).select(
        extract_snapshot("filename").alias("snapshot"),
        get_target_table("filename").alias("target"),
        F.expr(strip_line_ending("line_bytes")).alias("content"),
    )
    return contents.withColumn("line_sha1", F.sha1("content"))


def get_next_snapshot(snapshots: Sequence[str]) -> Column:
    """Return a column that maps each row's ``snapshot`` to the next snapshot, or to null for the last one."""
    if len(snapshots) < 2:
        return F.lit(None).cast("string")
    return F.create_map(
        *(F.lit(name) for pair in pairwise(snapshots) for name in pair)
    )[F.col("snapshot")]


def find_changed_lines(contents: DataFrame, snapshots: Sequence[str]) -> DataFrame:
    """Return the line hashes whose count differs from the previous snapshot, without shuffling line contents."""
    as_new = F.struct(F.col("snapshot"), F.lit(True).alias("is_new"))
    as_old = F.struct(
        get_next_snapshot(snapshots).alias("snapshot"), F.lit(False).alias("is_new")
    )
    return (
        contents.select(*CONTENT_KEY, F.inline(F.array(as_new, as_old)))
        .where(F.col("snapshot").isin(list(snapshots[1:])))
        .groupBy("snapshot", *CONTENT_KEY)
        .agg(
            F.expr("count_if(NOT is_new) AS old_count"),
            F.expr("count_if(is_new) AS new_count"),
        )
        .where("old_count != new_count")
    )


def classify_file_growth(
    lines: DataFrame,
    snapshots: Sequence[str],
    numbering: LineNumbering = LineNumbering(),
) -> DataFrame:
    """Compare each file, line by line, with the file at the same path in the previous snapshot."""
    hash_expr = f"if(line_bytes = X'', null, unhex(sha1({strip_line_ending('line_bytes')}))) AS new"
    line_hashes = numbering.pick(
        lines.selectExpr("filename", "line_no", hash_expr)
    ).withColumns(
        {
            "snapshot": extract_snapshot("filename"),
            "path": snapshot_relative_path("filename"),
        }
    )
    join_keys = ["snapshot", "path", "line_no"]
    current_lines = line_hashes.where(F.col("snapshot").isin(list(snapshots[1:])))
    previous_lines = line_hashes.withColumn(
        "snapshot", get_next_snapshot(snapshots)
    ).where("snapshot IS NOT NULL")
    return (
        current_lines.join(
            previous_lines.selectExpr(*join_keys, "new AS old", "true AS existed"),
            join_keys,
            "full",
        )
        .groupBy("snapshot", "path")
        .agg(
            F.expr("count(filename) > 0 AS exists"),
            F.expr("if(count(existed) > 0, count(old), null) AS old_lines"),
            F.expr("count(new) AS new_lines"),
            F.expr("min(if(new != old, line_no, null)) AS first_changed_line"),
        )
        .where("exists")
        .selectExpr(
            "concat_ws('/', 'data', snapshot, path) AS filename",
            """CASE
                WHEN old_lines IS NULL THEN 'new'
                WHEN first_changed_line IS NOT NULL THEN 'rewritten'
                WHEN new_lines > old_lines THEN 'appended'
                WHEN new_lines < old_lines THEN 'truncated'
                ELSE 'unchanged'
            END AS verdict""",
            "old_lines",
            "new_lines",
            "first_changed_line",
        )
    )


def snapshot_line_diff(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Find the raw lines that each snapshot adds or removes per target, and write them partitioned by snapshot."""
    landing = open_landing_source(spark, data_dir)
    store = Warehouse(spark, warehouse)
    contents = extract_line_contents(
        landing.where(is_data_file("filename")).ordered_lines()
    )
    with ScratchDirectory(spark) as scratch:
        changes = scratch.pin(find_changed_lines(contents, landing.snapshots))
        changed_contents = lookup_join(
            contents, changes.select(*CONTENT_KEY), CONTENT_KEY, "semi"
        )
        deduplicated_contents = first_per_key(
            changed_contents, CONTENT_KEY, ["snapshot"]
        ).drop("snapshot")
        store.publish(
            store.write(
                LINE_CHANGES,
                changes.join(deduplicated_contents, CONTENT_KEY),
                partition_by=["snapshot"],
            )
        )
    return store.read(LINE_CHANGES).select(*changes.columns)


def append_only_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the daily files are append-only, and report where they are not."""
    landing = open_landing_source(spark, data_dir)
    lines, stride = landing.where(is_data_file("filename")).lines_with_gaps()
    return classify_file_growth(lines, landing.snapshots, LineNumbering(stride))
