"""Expire table versions that later imports have superseded.

Each drop is logged before anything is deleted, and the folders to delete are always derived from the retained versions.
An interrupted run therefore leaves retained versions intact, and the next call completes the cleanup. The audit log is
never modified.

The library only deletes folders it wrote during the current run. Folders from earlier runs are reported instead, so
they can be deleted with the storage system's own tools.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlight.operators.frames import create_literal_df
from ledgerlight.plans.ingest.filer_index import FILER_INDEX_TABLE, drop_entries
from ledgerlight.plans.ingest.lookups import lookup_table_name
from ledgerlight.sources.warehouse import (
    DATA_FOLDER_PATTERN,
    StagedWrite,
    TableVersion,
    Warehouse,
    open_existing_warehouse,
)

DROPPED_VERSIONS_TABLE = "dropped_versions"
DROPPED_VERSIONS_SCHEMA = (
    "target string, version int, snapshot string, dropped_after string"
)
FOLDERS_SCHEMA = "table_name string, folder string, removed boolean"


def expire_old_versions(store: Warehouse, keep: int = 1) -> DataFrame:
    """Drop all but the latest ``keep`` versions of each imported table, with their lookup copies and index entries.

    Returns each unreferenced ``folder`` and whether it was ``removed`` or remains from an earlier run.
    This counts as a table write, so it must not run concurrently with an import. Reads of a dropped version fail.
    """
    if keep < 1:
        raise ValueError("The current version of a table is always kept.")
    dropped_up_to, log_entries, retained = (
        dict(store.note(DROPPED_VERSIONS_TABLE, "up_to", {})),
        [],
        {},
    )
    for table in store.imported_tables():
        live_versions = list(
            takewhile(
                lambda version: version.number > dropped_up_to.get(table, 0),
                store.history(table),
            )
        )
        # Versions that differ only in their metadata (notes) count as one.
        retained_contents = list(
            dict.fromkeys(version.content for version in live_versions)
        )[:keep]
        retained[table] = list(
            takewhile(
                lambda version: version.content in retained_contents, live_versions
            )
        )
        if expired := live_versions[len(retained[table]) :]:
            dropped_up_to[table], latest_snapshot = (
                expired[0].number,
                live_versions[0].notes["snapshot"],
            )
            log_entries += [
                (table, version.number, version.notes.get("snapshot"), latest_snapshot)
                for version in expired
            ]
    if log_entries:
        log_df = create_literal_df(
            store.spark, log_entries, DROPPED_VERSIONS_SCHEMA
        ).coalesce(1)
        store.put(
            DROPPED_VERSIONS_TABLE,
            str(store.version(DROPPED_VERSIONS_TABLE).number + 1),
            log_df,
            up_to=dropped_up_to,
        )

    retained |= _drop_expired_lookups(store, retained) | {
        FILER_INDEX_TABLE: [store.version(FILER_INDEX_TABLE)]
    }
    unused = (
        (table, folder)
        for table, versions in retained.items()
        for folder in store.unused_folders(table, versions)
    )
    folders = [(table, folder, store.discard(folder)) for table, folder in unused]
    if num_remaining := sum(not removed for *_, removed in folders):
        logging.getLogger(__name__).warning(
            "%d folders of earlier runs can go; expire_versions lists them.",
            num_remaining,
        )
    return create_literal_df(store.spark, folders, FOLDERS_SCHEMA)


def _drop_expired_lookups(
    store: Warehouse, retained: dict[str, list[TableVersion]]
) -> dict[str, list[TableVersion]]:
    """Invalidate lookup copies built from dropped versions, and return the lookup table versions to retain."""
    retained_lookups, invalidated_tables = {}, []
    for table, versions in retained.items():
        lookup_table, valid_sources = lookup_table_name(table), {
            None,
            *(version.content for version in versions),
        }
        if store.note(lookup_table, "made_from") not in valid_sources:
            store.publish(StagedWrite(lookup_table, store.version(lookup_table).schema))
        if lookup_table in store:
            current, *earlier = takewhile(
                lambda version: version.notes.get("made_from") in valid_sources,
                store.history(lookup_table),
            )
            retained_lookups[lookup_table] = [
                current,
                *(version for version in earlier if version.notes.get("made_from")),
            ]
            invalidated_tables += [] if current.notes else [table]
    drop_entries(store, invalidated_tables)
    return retained_lookups


def count_stored_rows(store: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Count ``stored_rows`` per ``target`` and ``snapshot`` across all existing files, including unreferenced ones."""
    snapshot_by_folder = {
        (table, folder): version.notes.get("snapshot")
        for table in tables
        for version in store.history(table)
        for folder in version.folders
    }
    folder_rows = [(*key, snapshot) for key, snapshot in snapshot_by_folder.items()]
    folders_df = create_literal_df(
        store.spark, folder_rows, "target string, folder string, snapshot string"
    )
    existing_folders = [
        folder for table in tables for folder in store.unused_folders(table, kept=[])
    ]
    if not existing_folders:
        return folders_df.limit(0).selectExpr("target", "snapshot", "0L AS stored_rows")
    rows = (
        store.spark.read.schema(StructType())
        .option("recursiveFileLookup", True)
        .parquet(*existing_folders)
    )
    file_counts = rows.groupBy(F.col("_metadata.file_path").alias("path")).count()
    folder = F.regexp_extract("path", f".*/({DATA_FOLDER_PATTERN.pattern})/", 1)
    counts_with_snapshot = file_counts.withColumn("folder", folder).join(
        folders_df, "folder"
    )
    return counts_with_snapshot.groupBy("target", "snapshot").agg(
        F.sum("count").alias("stored_rows")
    )


def expire_versions(spark: SparkSession, data_dir: str, *, keep: int = 1) -> DataFrame:
    """Drop a warehouse's superseded table versions and list the folders that can now be deleted."""
    return (
        expire_old_versions(open_existing_warehouse(spark, data_dir), keep)
        .where("NOT removed")
        .select("folder")
    )
