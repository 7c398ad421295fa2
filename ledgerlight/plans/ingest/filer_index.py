"""Secondary index that maps each filer to the filings and data files containing its rows.

A lookup copy is bucketed by a single ID (the filing ID if the table has both), so a filer's rows can be in any of its
files. The index lists those files and is itself hash-bucketed by filer ID, with the same bucket count per table as the
lookup copy. A single-filer lookup reads one index bucket per table and then only the files listed there. Entries are
valid only for the content version of the lookup copy they were built from.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlight.operators.frames import to_struct_type, create_literal_df, union_all
from ledgerlight.plans.ingest.requests import IdRequest
from ledgerlight.sources.warehouse import StagedWrite, Warehouse, hash_bucket

FILER_INDEX_TABLE = "filer_index"
FILER_INDEX_SCHEMA = "table_name string, filer_id string, filing_id bigint, snapshot string, file string, row_count bigint"


def update_index(store: Warehouse, lookup_tables: Mapping[str, str]) -> None:
    """Rebuild index entries only for tables whose lookup copy, named in ``lookup_tables``, has changed."""
    indexable = {
        table: lookup
        for table, lookup in lookup_tables.items()
        if "filer_id" in store.version(lookup).schema.names
    }
    stale = {
        table: lookup
        for table, lookup in indexable.items()
        if not _is_indexed(store, table, lookup)
    }
    if not stale:
        return
    entry_dfs = (
        _build_index_entries(store, table, lookup)
        for table, lookup in stale.items()
        if store.version(lookup).parts
    )
    raw_entries = union_all(
        [
            create_literal_df(store.spark, [], FILER_INDEX_SCHEMA).drop("row_count"),
            *entry_dfs,
        ]
    )
    entries = raw_entries.groupBy(*raw_entries.columns).agg(
        F.count("*").alias("row_count")
    )
    bucket_counts = {
        table: store.note(lookup, "buckets") for table, lookup in stale.items()
    }
    num_buckets = F.create_map(
        *(F.lit(item) for pair in bucket_counts.items() for item in pair)
    )[F.col("table_name")]
    partition_key = F.concat_ws(
        "-", "table_name", hash_bucket(["filer_id"], num_buckets)
    )
    rebalanced = (
        entries.withColumn("_bucket", partition_key)
        .hint("rebalance", max(bucket_counts.values()), "_bucket")
        .drop("_bucket")
    )
    indexed_versions = store.note(FILER_INDEX_TABLE, "indexed", {}) | {
        table: store.version(lookup).content for table, lookup in stale.items()
    }
    staged_write = store.write_parts(
        FILER_INDEX_TABLE, rebalanced, partition_key, sort_by=["filer_id"]
    )
    store.publish_parts(
        staged_write, dropping=_get_index_parts(store, stale), indexed=indexed_versions
    )


def drop_entries(store: Warehouse, tables: Collection[str]) -> None:
    indexed_versions = store.note(FILER_INDEX_TABLE, "indexed", {})
    if indexed_versions.keys() & tables:
        remaining = {
            table: content
            for table, content in indexed_versions.items()
            if table not in tables
        }
        store.publish_parts(
            StagedWrite(FILER_INDEX_TABLE, to_struct_type(FILER_INDEX_SCHEMA)),
            dropping=_get_index_parts(store, tables),
            indexed=remaining,
        )


def find_files_for_filers(
    store: Warehouse, table: str, lookup_table: str, request: IdRequest
) -> list[str] | None:
    """Return the files of ``lookup_table`` containing any requested filer, or ``None`` if its index is missing or stale."""
    if not _is_indexed(store, table, lookup_table):
        return None
    version = store.version(lookup_table)

    def normalize_id(value: Column) -> Column:
        # If the table stores the ID as a number, the index holds that number's canonical string form.
        is_string = version.schema["filer_id"].dataType == StringType()
        return (value if is_string else value.try_cast("bigint")).cast("string")

    entries = store.read(
        FILER_INDEX_TABLE,
        {
            f"{table}-{bucket}"
            for bucket in request.buckets(normalize_id, version.notes["buckets"])
        },
    )
    return [
        row.file
        for row in request.matching(entries, "filer_id", normalize_id)
        .select("file")
        .distinct()
        .collect()
    ]


def read_index(store: Warehouse) -> DataFrame:
    """Return the ``row_count`` per filer, table and filing, with the ``snapshot`` the table was loaded from."""
    grouped = store.read_or_empty(FILER_INDEX_TABLE, FILER_INDEX_SCHEMA).groupBy(
        "filer_id", "table_name", "filing_id"
    )
    return grouped.agg(
        F.sum("row_count").alias("row_count"), F.max("snapshot").alias("snapshot")
    )


def _build_index_entries(store: Warehouse, table: str, lookup_table: str) -> DataFrame:
    df = store.read(lookup_table)
    return df.where("filer_id IS NOT NULL").select(
        F.lit(table).alias("table_name"),
        F.col("filer_id").cast("string"),
        (F.col("filing_id") if "filing_id" in df.columns else F.lit(None))
        .try_cast("bigint")
        .alias("filing_id"),
        F.lit(store.note(lookup_table, "loaded_from")).cast("string").alias("snapshot"),
        F.substring_index("_metadata.file_path", "/", -3).alias("file"),
    )


def _is_indexed(store: Warehouse, table: str, lookup_table: str) -> bool:
    return (
        store.note(FILER_INDEX_TABLE, "indexed", {}).get(table)
        == store.version(lookup_table).content
    )


def _get_index_parts(store: Warehouse, tables: Collection[str]) -> set[str]:
    return {
        partition
        for partition in store.version(FILER_INDEX_TABLE).parts
        if partition.rpartition("-")[0] in tables
    }
