"""Build and query lookup tables: copies of the loaded tables optimized for lookups by key.

Parquet has no indexes, so each lookup table is hash-bucketed on its first ID column and a lookup by that
ID reads a single bucket. Larger tables get more buckets rather than larger ones. Within a bucket, rows are
sorted so that page statistics can prune on dates and line keys. Other IDs get Bloom filters, and
low-cardinality columns rely on dictionary filtering. Lookups by filer use the filer index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.paths import is_target_selected
from ledgerlight.operators.frames import (
    create_literal_df,
    get_shuffle_partitions,
    union_all,
)
from ledgerlight.plans.ingest.filer_index import (
    find_files_for_filers,
    read_index,
    update_index,
)
from ledgerlight.plans.ingest.requests import (
    IdList,
    IdRequest,
    build_id_request,
    make_id_converter,
)
from ledgerlight.session import parallel_map
from ledgerlight.sources.code_lists import FORMS_TABLE
from ledgerlight.sources.tables import TableReader
from ledgerlight.sources.warehouse import (
    StagedWrite,
    Warehouse,
    hash_bucket,
    open_existing_warehouse,
)

LOOKUP_COLUMNS = (
    "filing_id",
    "amend_id",
    "line_item",
    "filer_id",
    "rec_type",
    "form_type",
    "form_id",
    "filing_date",
)
SORT_ORDER = ("filing_date", "filing_id", "filer_id", "amend_id", "line_item")
ID_COLUMNS = ("filing_id", "filer_id")
BUCKET_BYTES_KEY = "spark.ledgerlight.bucketBytes"
DEFAULT_BUCKET_BYTES = 1 << 30
# Each version's metadata lists every bucket, so cap the count. Beyond this limit, buckets grow in size instead.
MAX_BUCKETS = 1 << 17


def lookup_table_name(table: str) -> str:
    return f"{table}_by_key"


def _hash_input_files(df: DataFrame) -> str:
    return hashlib.sha256("\n".join(sorted(df.inputFiles())).encode()).hexdigest()


def _compute_num_buckets(df: DataFrame) -> int:
    """Return the bucket count from the input file size and target bucket size, with a floor to preserve parallelism."""
    size_bytes = (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        if df.inputFiles()
        else 0
    )
    bucket_bytes = int(
        df.sparkSession.conf.get(BUCKET_BYTES_KEY, str(DEFAULT_BUCKET_BYTES))
    )
    return max(
        get_shuffle_partitions(df), min(-(-size_bytes // bucket_bytes), MAX_BUCKETS)
    )


def write_lookup_table(store: Warehouse, table: str, df: DataFrame) -> DataFrame:
    """Write and return the lookup table for ``table``, skipping the write if its source files are unchanged."""
    lookup_name = lookup_table_name(table)
    source_hash = _hash_input_files(df)
    if store.note(lookup_name, "source") != source_hash:
        sort_columns = [
            column
            for column in dict.fromkeys((*SORT_ORDER, *LOOKUP_COLUMNS))
            if column in df.columns
        ]
        options = {
            f"parquet.bloom.filter.enabled#{column}": "true"
            for column in sort_columns[1:]
            if column in ID_COLUMNS
        }
        bucket_key = next(
            column for column in (*ID_COLUMNS, *sort_columns) if column in df.columns
        )
        num_buckets = _compute_num_buckets(df)
        bucket = hash_bucket([bucket_key], num_buckets)
        rebalanced_df = (
            df.withColumn("_bucket", bucket)
            .hint("rebalance", num_buckets, "_bucket")
            .drop("_bucket")
        )
        staged_write = store.write_parts(
            lookup_name, rebalanced_df, bucket, sort_columns, options
        )
        source_version = (
            store.version(table)
            if table in store and source_hash == _hash_input_files(store.read(table))
            else None
        )
        lineage = (
            {
                "made_from": source_version.content,
                "loaded_from": source_version.notes.get("snapshot"),
            }
            if source_version
            else {}
        )
        store.publish(
            staged_write,
            source=source_hash,
            key=bucket_key,
            buckets=num_buckets,
            **lineage,
        )
    return store.read(lookup_name)


def prepare_tables(
    store: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Refresh the lookup tables and filer index entries for ``tables``, and return the lookup tables."""
    lookup_dfs = parallel_map(
        store.spark, lambda name: write_lookup_table(store, name, tables[name]), tables
    )
    update_index(store, {name: lookup_table_name(name) for name in tables})
    return dict(zip(tables, lookup_dfs))


def _read_pruned_lookup(
    store: Warehouse, table: str, column: str, request: IdRequest
) -> DataFrame:
    """Read a lookup table, pruned by filer index or bucket to the files that may contain a requested ID."""
    lookup_name = lookup_table_name(table)
    version = store.version(lookup_name)
    if (
        column == "filer_id"
        and (files := find_files_for_filers(store, table, lookup_name, request))
        is not None
    ):
        return store.read_draft(
            StagedWrite(lookup_name, version.schema, {file: file for file in files})
        )
    if version.notes.get("key") != column:
        return store.read(lookup_name)
    return store.read(
        lookup_name,
        set(
            map(
                str,
                request.buckets(
                    make_id_converter(version.schema[column]), version.notes["buckets"]
                ),
            )
        ),
    )


def look_up(store: Warehouse, table: str, **filters: object) -> DataFrame:
    """Return the rows of a prepared table that match all the given column equality filters."""
    if not (key := store.note(lookup_table_name(table), "key")):
        raise LookupError(f"Table '{table}' is not prepared for lookups.")
    key = next((column for column in (key, "filer_id") if column in filters), None)
    df = (
        _read_pruned_lookup(store, table, key, IdList(store.spark, [filters[key]]))
        if key
        else store.read(lookup_table_name(table))
    )
    for column, value in filters.items():
        df = df.where(F.col(column) == value)
    return df


def filter_tables_by_ids(
    store: Warehouse,
    tables: Mapping[str, DataFrame],
    column: str,
    ids: Sequence | DataFrame,
) -> dict[str, DataFrame]:
    """Filter each of ``tables`` to the given IDs, using its lookup table if that was built from the same files."""
    source_hashes = {
        table: store.note(lookup_table_name(table), "source") for table in tables
    }
    fresh_lookups = [
        table
        for table, source_hash in source_hashes.items()
        if source_hash and source_hash == _hash_input_files(tables[table])
    ]
    return _fetch_requested_rows(
        store,
        {name: None if name in fresh_lookups else df for name, df in tables.items()},
        column,
        ids,
    )


def read_rows_by_ids(
    store: Warehouse,
    column: str,
    ids: Sequence | DataFrame,
    snapshot: str | None = None,
) -> dict[str, DataFrame]:
    """Read the rows matching ``ids`` from every imported table that has ``column``, optionally for one ``snapshot``.

    ``ids`` is a list or, for arbitrarily many IDs, a single-column DataFrame. Only the warehouse is required.
    Falls back to scanning any table that was re-imported after its lookup table was built.
    """
    tables_with_column = (
        table
        for table in store.imported_tables()
        if column in store.version(table).schema.names
    )
    tables = [
        table
        for table in tables_with_column
        if snapshot in (None, store.note(table, "snapshot"))
    ]
    fresh_lookups = [
        table
        for table in tables
        if store.note(lookup_table_name(table), "made_from")
        == store.version(table).content
    ]
    return _fetch_requested_rows(
        store,
        {
            table: None if table in fresh_lookups else store.read(table)
            for table in tables
        },
        column,
        ids,
    )


def _fetch_requested_rows(
    store: Warehouse,
    tables: Mapping[str, DataFrame | None],
    column: str,
    ids: Sequence | DataFrame,
) -> dict[str, DataFrame]:
    """Return each table's rows matching ``ids``. Tables mapped to ``None`` are read from their lookup table."""
    request = build_id_request(store.spark, ids)

    def fetch_rows(table: str) -> DataFrame:
        df = (
            _read_pruned_lookup(store, table, column, request)
            if tables[table] is None
            else tables[table]
        )
        return request.matching(df, column, make_id_converter(df.schema[column]))

    return dict(zip(tables, parallel_map(store.spark, fetch_rows, tables)))


def select_table_names(
    spark: SparkSession,
    tables: Iterable[str],
    include: Sequence[str],
    skip: Sequence[str],
) -> list[str]:
    candidates = create_literal_df(spark, zip(tables), "target string")
    return [
        row.target
        for row in candidates.where(
            is_target_selected(F.col("target"), include, skip)
        ).collect()
    ]


def prepare_lookups(
    reader: TableReader,
    store: Warehouse,
    include: Sequence[str] = (),
    skip: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Return a lookup table for each selected table with a lookup column, building any that are missing or stale."""
    keyed_tables = reader.with_column(*LOOKUP_COLUMNS)
    selected_names = select_table_names(
        store.spark,
        (name for name in keyed_tables if name != FORMS_TABLE),
        include,
        skip,
    )
    return prepare_tables(store, {name: keyed_tables[name] for name in selected_names})


def profile_keys(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts for each table and lookup column."""
    key_columns = [
        (name, column)
        for name, df in tables.items()
        for column in LOOKUP_COLUMNS
        if column in df.columns
    ]

    def unpivot_keys(name: str) -> DataFrame:
        stack_args = [
            f"{index}, string(`{column}`)"
            for index, (table, column) in enumerate(key_columns)
            if table == name
        ]
        return tables[name].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (number, value)"
        )

    values_df = union_all(
        [
            create_literal_df(spark, [], "number int, value string"),
            *map(unpivot_keys, tables),
        ]
    )
    counts_df = (
        values_df.groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            F.expr("count(value) AS distinct_count"),
        )
    )
    label_rows = [(index, *pair) for index, pair in enumerate(key_columns)]
    labels_df = create_literal_df(
        spark, label_rows, "number int, table_name string, column_name string"
    )
    return labels_df.join(counts_df, "number", "left").drop("number").fillna(0)


def prepare_lookup_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    include: Sequence[str] = (),
    skip: Sequence[str] = (),
) -> DataFrame:
    """Build lookup tables for the loaded tables, and return a profile of their key columns."""
    return profile_keys(
        spark,
        prepare_lookups(
            TableReader(spark, data_dir), Warehouse(spark, warehouse), include, skip
        ),
    )


def refresh_index(
    store: Warehouse, include: Sequence[str] = (), skip: Sequence[str] = ()
) -> DataFrame:
    """Prepare the selected imported tables whose catalog schema has a ``filer_id``, and return the filer index."""
    filer_tables = (
        table
        for table in store.imported_tables()
        if "filer_id" in store.version(table).schema.names
    )
    prepare_tables(
        store,
        {
            table: store.read(table)
            for table in select_table_names(store.spark, filer_tables, include, skip)
        },
    )
    return read_index(store)


def index_filers(
    spark: SparkSession,
    data_dir: str,
    *,
    include: Sequence[str] = (),
    skip: Sequence[str] = (),
) -> DataFrame:
    """Refresh a warehouse's filer index for the selected tables, and return all index entries."""
    return refresh_index(open_existing_warehouse(spark, data_dir), include, skip)
