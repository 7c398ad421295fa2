"""Validate each daily import before publishing it to readers.

A table is overwritten only if the day's files pass the data quality checks. Otherwise it keeps its last
good version, and the attempt's rejects and audit rows are retained for troubleshooting.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.operators.frames import create_literal_df
from ledgerlight.plans.ingest import audit
from ledgerlight.plans.ingest.loader import SnapshotLoader
from ledgerlight.sources.scratch import pin, scratch_scope

VALIDATION_RESULTS_TABLE = "import_verdicts"
VALIDATION_RESULTS_SCHEMA = """snapshot string, target string, rows_loaded bigint, error_count bigint, verdict string,
    served_snapshot string, served_rows bigint"""


class QualityThresholds(NamedTuple):
    """Per-target limits, in percent: the maximum reject rate and the minimum row count versus the published table."""

    most_errors: float
    least_rows: float


def validate_targets(
    audit_df: DataFrame, published_counts: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Compute each target's ``verdict`` from its files' audit rows and its currently published row count."""
    totals_df = audit_df.groupBy("target").agg(
        F.sum("rows_loaded").alias("rows_loaded"),
        F.sum("error_count").alias("error_count"),
        F.expr("bool_or(status = 'failed') AS any_failed"),
    )
    verdict_sql = f"""CASE
        WHEN any_failed THEN 'failed'
        WHEN 100 * error_count > {thresholds.most_errors} * (rows_loaded + error_count) THEN 'errors'
        WHEN 100 * rows_loaded < {thresholds.least_rows} * row_count THEN 'shrunk'
        ELSE 'published'
    END AS verdict"""
    return totals_df.join(published_counts, "target", "left").selectExpr(
        "target", "rows_loaded", "error_count", verdict_sql
    )


def validate_and_publish(
    loader: SnapshotLoader, snapshot: str, thresholds: QualityThresholds
) -> None:
    """Import one snapshot, publish the tables that pass validation, and write the results as the final step."""
    store, spark = loader.store, loader.store.spark
    published_counts = loader.row_counts()
    validation_df = validate_targets(
        create_literal_df(spark, [], audit.AUDIT_SCHEMA), published_counts, thresholds
    )

    def approve_targets(audit_df: DataFrame) -> list[str]:
        nonlocal validation_df
        validation_df = pin(validate_targets(audit_df, published_counts, thresholds))
        passed_df = validation_df.where("verdict = 'published'").where(
            F.col("target").isin(list(loader.catalog.tables))
        )
        return [row.target for row in passed_df.collect()]

    loader.load(snapshot, approve=approve_targets)
    last_validated = max(store.version(VALIDATION_RESULTS_TABLE).parts, default="")
    previous_df = store.read_or_empty(
        VALIDATION_RESULTS_TABLE, VALIDATION_RESULTS_SCHEMA, [last_validated]
    ).select("target", "served_snapshot")
    results_df = (
        validation_df.join(previous_df, "target", "full")
        .join(loader.row_counts(), "target", "left")
        .fillna(0)
    )
    results_df = results_df.select(
        F.lit(snapshot).alias("snapshot"),
        "target",
        "rows_loaded",
        "error_count",
        F.coalesce("verdict", F.lit("missing")).alias("verdict"),
        F.when(F.col("verdict") == "published", snapshot)
        .otherwise(F.col("served_snapshot"))
        .alias("served_snapshot"),
        F.col("row_count").alias("served_rows"),
    )
    store.put(VALIDATION_RESULTS_TABLE, snapshot, results_df)


def publish_checked_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    snapshot: str | None = None,
    most_errors_percent: float = 20,
    least_rows_percent: float = 90,
) -> DataFrame:
    """Import one snapshot, or all new snapshots in order, overwriting only the tables that pass validation.

    A table is left unchanged if its files are missing or failed, its reject rate is too high, or its row
    count would drop too far. Snapshots that are not newer than the last validated one are skipped.
    Returns the full history of validation results.
    """
    loader = SnapshotLoader.open(spark, data_dir, warehouse)
    last_validated = max(
        loader.store.version(VALIDATION_RESULTS_TABLE).parts, default=""
    )
    for snapshot_name in (
        [loader.landing.resolve(snapshot)]
        if snapshot
        else loader.landing.snapshots_after(last_validated)
    ):
        if snapshot_name > last_validated:
            with scratch_scope(spark):
                validate_and_publish(
                    loader,
                    snapshot_name,
                    QualityThresholds(most_errors_percent, least_rows_percent),
                )
    return loader.store.read_or_empty(
        VALIDATION_RESULTS_TABLE, VALIDATION_RESULTS_SCHEMA
    )
