"""Recover records that were rejected only because a value exceeds a text column's declared length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.operators.joins import with_join_hint
from ledgerlight.plans.ingest.diagnostics import find_invalid_fields
from ledgerlight.plans.ingest.headers import HEADER_COLUMNS, match_catalog
from ledgerlight.plans.ingest.loader import SnapshotLoader
from ledgerlight.plans.ingest.quarantine import read_rejects
from ledgerlight.plans.ingest.rescue import (
    revalidate_rejects,
    load_recovered_records,
    release_from_quarantine,
)
from ledgerlight.session import run_concurrently
from ledgerlight.sources.catalog import CATALOG_TABLE, Catalog
from ledgerlight.sources.landing import LATEST
from ledgerlight.sources.scratch import ScratchDirectory, scratch_scope

COLUMN_KEY = ["target", "column_name"]
QUARANTINE_BATCH_SOURCE = "widening"
WIDENED_COLUMNS_TABLE = "widened_columns"
WIDENED_COLUMNS_SCHEMA = (
    "target string, column_name string, declared_length int, needed_length int, "
    "too_long bigint, rescued bigint, rows_after bigint"
)


def find_length_overflows(rejects: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per over-length text field in the quarantined records, with its trimmed ``length``."""
    too_long = find_invalid_fields(revalidate_rejects(rejects, files)).where(
        "startswith(declared_type, 'varchar')"
    )
    return too_long.selectExpr(
        *COLUMN_KEY, "filename", "line_no", "length(field_value) AS length"
    )


def build_widening_report(
    loader: SnapshotLoader, overflows: DataFrame, staged: DataFrame
) -> DataFrame:
    return (
        overflows.join(
            staged.select("filename", "line_no", "loaded_into"), ["filename", "line_no"]
        )
        .groupBy(*COLUMN_KEY)
        .agg(
            F.max("length").alias("needed_length"),
            F.count("*").alias("too_long"),
            F.count("loaded_into").alias("rescued"),
        )
        .join(loader.catalog.column_frame(loader.store.spark), COLUMN_KEY)
        .join(loader.row_counts(), "target", "left")
        .selectExpr(
            *COLUMN_KEY,
            "max_length AS declared_length",
            "needed_length",
            "too_long",
            "rescued",
            "coalesce(row_count, 0) AS rows_after",
        )
    )


def widen_and_reprocess(
    loader: SnapshotLoader, files: DataFrame, snapshot: str, scratch: ScratchDirectory
) -> None:
    """Widen the columns that a loaded snapshot's rejects overflow, then load the records that now pass validation.

    The quarantine is rewritten last, so a rerun repeats every step after an interruption and is a no-op after success.
    """
    spark, store = loader.store.spark, loader.store
    rejects = read_rejects(store, snapshot).where(
        ~F.col("lot").startswith(QUARANTINE_BATCH_SOURCE)
    )
    overflows = scratch.pin(find_length_overflows(rejects, files))
    required_lengths = {
        (target, name): length
        for target, name, length in overflows.groupBy(*COLUMN_KEY)
        .max("length")
        .collect()
    }
    if not required_lengths:
        return

    stored_lengths = (
        Catalog.from_lines(store.read(CATALOG_TABLE)).lengths()
        if CATALOG_TABLE in store
        else {}
    )
    catalog = loader.catalog.widened(stored_lengths).widened(required_lengths)
    widened_files = with_join_hint(
        match_catalog(files.select(*HEADER_COLUMNS), catalog)
    )
    staged, _ = run_concurrently(
        spark,
        lambda: load_recovered_records(store, catalog, widened_files, rejects, scratch),
        lambda: store.replace(CATALOG_TABLE, catalog.to_lines(spark).coalesce(1)),
    )
    store.put(
        WIDENED_COLUMNS_TABLE,
        snapshot,
        build_widening_report(loader, overflows, staged),
    )
    release_from_quarantine(store, staged, QUARANTINE_BATCH_SOURCE)


def widen_and_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    snapshot: str = LATEST,
) -> DataFrame:
    """Widen text columns whose declared length is too short, and load the recovered records.

    The snapshot is imported first unless it is already in the warehouse. The widened catalogue is
    stored in the warehouse; the source catalogue is not modified.
    """
    loader = SnapshotLoader.open(spark, data_dir, warehouse)
    snapshot = loader.landing.resolve(snapshot)
    with scratch_scope(spark):
        widen_and_reprocess(
            loader,
            loader.load(snapshot, resume=True),
            snapshot,
            ScratchDirectory(spark),
        )
    return loader.store.read_or_empty(
        WIDENED_COLUMNS_TABLE, WIDENED_COLUMNS_SCHEMA, [snapshot]
    )
