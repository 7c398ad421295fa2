"""Inventory of landed files, with the size, modification date, line count and digest of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.paths import get_inventory_target
from ledgerlight.operators.ranking import assign_surrogate_keys
from ledgerlight.sources.landing import LandedFiles, open_landing_source
from ledgerlight.sources.scratch import ScratchDirectory, scratch_scope
from ledgerlight.sources.tables import TableReader
from ledgerlight.sources.warehouse import Warehouse

INVENTORY_TABLE = "recorded_files"
INVENTORY_SCHEMA = "pk bigint, filename string, num_bytes bigint, last_mod string, num_lines bigint, sha1_digest string, target string"


def describe_landed_files(landing: LandedFiles) -> DataFrame:
    """Return all inventory columns except ``pk`` for every file. Line count and target are null for archives."""
    is_tsv = F.endswith("filename", F.lit("TSV"))
    return landing.describe().select(
        "filename",
        F.col("size").alias("num_bytes"),
        F.col("modified_at").cast("date").cast("string").alias("last_mod"),
        F.when(is_tsv, F.col("line_feeds")).alias("num_lines"),
        "sha1_digest",
        F.when(is_tsv, get_inventory_target("filename")).alias("target"),
    )


def read_inventory(store: Warehouse) -> DataFrame:
    return store.read_or_empty(INVENTORY_TABLE, INVENTORY_SCHEMA)


def register_landed_files(
    landing: LandedFiles,
    store: Warehouse,
    tables: TableReader,
    open_snapshots: int | None = None,
) -> DataFrame:
    """Append unregistered archives and TSV files to the stored inventory, and return the new rows.

    If the warehouse has no inventory, it is seeded from the one in ``tables``, if present. Directories that have
    not changed since the last call are not listed again. For ``open_snapshots``, see the landing source's ``unseen``.
    """
    if INVENTORY_TABLE not in store and INVENTORY_TABLE in tables:
        store.put(INVENTORY_TABLE, "initial", tables[INVENTORY_TABLE])
    inventory = read_inventory(store)
    max_pk = inventory.agg(F.max("pk")).first()[0] or 0
    partition = f"after-{max_pk}"
    with scratch_scope(store.spark), landing.unseen(
        store, INVENTORY_TABLE, open_snapshots
    ) as unseen_files:
        candidate_files = unseen_files.files().where(
            "endswith(filename, 'zip') OR endswith(filename, 'TSV')"
        )
        new_files = candidate_files.join(
            inventory.select("filename").distinct(), "filename", "anti"
        )
        new_entries, new_count = ScratchDirectory(store.spark).pin_counted(
            describe_landed_files(unseen_files.among(new_files))
        )
        if not new_count:
            return inventory.limit(0)
        store.put(
            INVENTORY_TABLE,
            partition,
            assign_surrogate_keys(new_entries, "filename", max_pk, "pk"),
        )
    return store.read(INVENTORY_TABLE, [partition])


def inventory_landed_files(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    open_snapshots: int | None = None,
) -> DataFrame:
    """Record the size, date, line count, digest and target of every landed file not yet in the inventory."""
    store = Warehouse(spark, warehouse)
    tables = TableReader(spark, data_dir)
    return register_landed_files(
        open_landing_source(spark, data_dir), store, tables, open_snapshots
    )
