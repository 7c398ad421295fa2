"""Daily reloads that keep the filer index and the stored table versions in sync."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.functions.paths import extract_snapshot
from ledgerlight.operators.ranking import first_per_key
from ledgerlight.plans.ingest.loader import RELOAD_TARGETS, SnapshotLoader
from ledgerlight.plans.ingest.lookups import prepare_lookups, refresh_index
from ledgerlight.plans.ingest.retention import (
    DROPPED_VERSIONS_TABLE,
    DROPPED_VERSIONS_SCHEMA,
    expire_old_versions,
    count_stored_rows,
)
from ledgerlight.sources.landing import LATEST, PREVIOUS
from ledgerlight.sources.scratch import scratch_scope
from ledgerlight.sources.tables import TableReader


def filer_key_index(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    base_snapshot: str = PREVIOUS,
    snapshot: str = LATEST,
    include: Sequence[str] = RELOAD_TARGETS,
    skip: Sequence[str] = (),
) -> DataFrame:
    """Reload the selected tables and refresh the index that maps each filer to its tables and filings.

    A warehouse with no previous import is first bootstrapped from ``base_snapshot`` and indexed. Returns the index.
    """
    loader = SnapshotLoader.open(spark, data_dir, warehouse)
    with scratch_scope(spark):
        if not loader.audit.last_run:
            loader.load(base_snapshot)
            refresh_index(loader.store)
        loader.load(snapshot, include, skip)
    return refresh_index(loader.store)


def drop_replaced_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    keep: int = 1,
    with_lookups: bool = False,
) -> DataFrame:
    """Import new snapshots in order, dropping superseded table versions after each import.

    Returns one row per target and snapshot with the number of rows loaded, the snapshot after which they were
    dropped (if any), and the number of data rows and audit rows still physically in storage.
    """
    loader = SnapshotLoader.open(spark, data_dir, warehouse)
    store = loader.store
    version_key = ["target", "snapshot"]
    for snapshot in loader.landing.snapshots_after(
        store.note(DROPPED_VERSIONS_TABLE, "imported_up_to", "")
    ):
        with scratch_scope(spark):
            loader.load(snapshot, resume=True)
        if with_lookups:
            prepare_lookups(TableReader(spark, store.root), store)
        expire_old_versions(store, keep)
        store.annotate(
            DROPPED_VERSIONS_TABLE, DROPPED_VERSIONS_SCHEMA, imported_up_to=snapshot
        )

    attempts = loader.audit.attempts().withColumn(
        "snapshot", extract_snapshot("filename")
    )
    latest_attempts = first_per_key(attempts, ["filename"], [F.desc("pk")])
    dropped = (
        store.read_or_empty(DROPPED_VERSIONS_TABLE, DROPPED_VERSIONS_SCHEMA)
        .where("snapshot != dropped_after")
        .groupBy(*version_key)
    )
    # Targets missing from the catalogue have no table. Their versions exist only in the audit log and expire implicitly.
    expired_after = F.lead("snapshot", keep).over(
        Window.partitionBy("target").orderBy("snapshot")
    )
    is_stored = F.col("target").isin(list(loader.catalog.tables))
    return (
        latest_attempts.groupBy(*version_key)
        .agg(F.sum("rows_loaded").alias("rows_loaded"))
        .join(
            dropped.agg(F.max("dropped_after").alias("dropped_after")),
            version_key,
            "left",
        )
        .withColumn(
            "dropped_after",
            F.when(is_stored, F.col("dropped_after")).otherwise(expired_after),
        )
        .join(count_stored_rows(store, store.imported_tables()), version_key, "left")
        .join(
            attempts.groupBy(*version_key).agg(F.count("*").alias("audit_rows")),
            version_key,
        )
        .fillna(0, ["stored_rows"])
    )
