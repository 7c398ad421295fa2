"""Serve filing and filer lookups from imported and prepared tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.operators.frames import create_literal_df, union_all
from ledgerlight.plans.filings.dossiers import (
    DEFAULT_REQUEST_DATE,
    to_numbered_rows,
    get_requested_rows,
    with_column_names,
)
from ledgerlight.plans.ingest.loader import SnapshotLoader
from ledgerlight.plans.ingest.lookups import (
    ID_COLUMNS,
    prepare_tables,
    read_rows_by_ids,
)
from ledgerlight.session import parallel_map
from ledgerlight.sources.landing import LATEST
from ledgerlight.sources.scratch import scratch_scope
from ledgerlight.sources.warehouse import Warehouse, open_existing_warehouse

RESPONSE_SCHEMA = """key_column string, key_value string, table_name string, row_no bigint, position int,
    column_name string, cell_value string"""


def import_and_prepare(loader: SnapshotLoader, snapshot: str) -> dict[str, DataFrame]:
    """Import a snapshot and return lookup copies of its tables that have an id column, skipping completed work."""
    store = loader.store
    with scratch_scope(store.spark):
        loader.load(snapshot, resume=True)
    keyed_tables = {
        table for column in ID_COLUMNS for table in loader.catalog.tables_with(column)
    }
    loaded_tables = sorted(
        table for table in keyed_tables if store.note(table, "snapshot") == snapshot
    )
    return prepare_tables(store, {table: store.read(table) for table in loaded_tables})


def build_response_cells(tables: Mapping[str, DataFrame], key_column: str) -> DataFrame:
    """Unpivot ``tables`` to one row per cell, keyed by the source row's ``key_column`` value."""
    cells = to_numbered_rows(tables, key_column).selectExpr(
        "*", "posexplode(cells) AS (position, cell_value)"
    )
    key_exprs = (f"'{key_column}' AS key_column", f"string({key_column}) AS key_value")
    named_cells = with_column_names(cells, tables)
    return named_cells.selectExpr(
        *key_exprs, "table_name", "row_no", "position", "column_name", "cell_value"
    )


def requests_from_lists(
    filing_ids: Sequence[int], filer_ids: Sequence[str]
) -> dict[str, Sequence]:
    return {key: ids for key, ids in zip(ID_COLUMNS, (filing_ids, filer_ids)) if ids}


def requests_from_table(requests: DataFrame) -> dict[str, DataFrame]:
    if not (keys := [key for key in ID_COLUMNS if key in requests.columns]):
        raise ValueError(
            f"A table of requests needs a column {' or '.join(ID_COLUMNS)}."
        )
    return {key: requests.select(key) for key in keys}


def serve_requests(
    store: Warehouse,
    ids_by_key: Mapping[str, Sequence | DataFrame],
    snapshot: str | None,
) -> DataFrame:
    empty_df = create_literal_df(store.spark, [], RESPONSE_SCHEMA)

    def build_response(key: str) -> DataFrame:
        tables = read_rows_by_ids(store, key, ids_by_key[key], snapshot)
        return build_response_cells(tables, key) if tables else empty_df

    return union_all([empty_df, *parallel_map(store.spark, build_response, ids_by_key)])


def serve_dossiers(
    spark: SparkSession,
    data_dir: str,
    *,
    filing_ids: Sequence[int] = (),
    filer_ids: Sequence[str] = (),
    requests: str | None = None,
    only_snapshot: str | None = None,
) -> DataFrame:
    """Return all warehouse data for the given filings and filers. No landed files are required.

    Prepared tables are pruned to the files that may contain a requested id. ``only_snapshot`` restricts the lookup
    to that snapshot's tables. For many ids, set ``requests`` to the path of a Parquet table instead, such as a stored
    report: each distinct value in its ``filing_id`` and ``filer_id`` columns is looked up.
    """
    store = open_existing_warehouse(spark, data_dir)
    ids_by_key = requests_from_lists(filing_ids, filer_ids)
    if ids_by_key and requests:
        raise ValueError("Give either ids or a table of requests, not both.")
    return serve_requests(
        store,
        requests_from_table(spark.read.parquet(requests)) if requests else ids_by_key,
        only_snapshot,
    )


def import_then_serve_dossiers(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    snapshot: str = LATEST,
    filing_ids: Sequence[int] = (),
    filer_ids: Sequence[str] = (),
    filed_on: date = DEFAULT_REQUEST_DATE,
) -> DataFrame:
    """Import a snapshot, prepare it for lookups, and return its data for the given ids or for one filing date.

    Tables left over from other snapshots are ignored. ``serve_dossiers`` is faster for subsequent requests.
    """
    loader = SnapshotLoader.open(spark, data_dir, warehouse)
    store = loader.store
    snapshot = loader.landing.resolve(snapshot)
    lookup_tables = import_and_prepare(loader, snapshot)
    if ids_by_key := requests_from_lists(filing_ids, filer_ids):
        return serve_requests(store, ids_by_key, snapshot)

    def build_response(key: str) -> DataFrame:
        tables = {
            name: lookup_tables[name]
            for name in loader.catalog.tables_with(key)
            if name in lookup_tables
        }
        if "filer_filings" not in tables:
            return create_literal_df(spark, [], RESPONSE_SCHEMA)
        return build_response_cells(
            get_requested_rows(tables, store, key, (), filed_on), key
        )

    return union_all(parallel_map(spark, build_response, ID_COLUMNS))
