"""Dossiers: all records for a filing or filer across all tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.labels import build_document_url
from ledgerlight.operators.frames import create_literal_df, union_all
from ledgerlight.operators.joins import lookup_join, with_join_hint
from ledgerlight.operators.ranking import add_row_numbers
from ledgerlight.plans.ingest.lookups import filter_tables_by_ids
from ledgerlight.session import run_concurrently
from ledgerlight.sources.tables import TableReader
from ledgerlight.sources.warehouse import Warehouse

DEFAULT_REQUEST_DATE = date(2022, 10, 31)
# List size is estimated as string bytes plus this per-value overhead. The default limit suits 1 GB of heap per core.
BYTES_PER_VALUE = 64
MAX_LIST_SIZE_MB = 150


def get_requested_rows(
    tables: Mapping[str, DataFrame],
    lookup_store: Warehouse,
    key: str,
    ids: Sequence,
    filed_on: date,
) -> dict[str, DataFrame]:
    """Filter each table to the given ``ids`` or, if there are none, to the ids with a filing dated ``filed_on``.

    Explicit ids are read from a table's lookup copy in ``lookup_store`` if that copy is up to date.
    """
    if ids:
        return filter_tables_by_ids(lookup_store, tables, key, ids)
    filed_ids = with_join_hint(
        tables["filer_filings"]
        .where(F.col("filing_date") == filed_on)
        .select(key)
        .distinct()
    )
    return {
        name: lookup_join(df, filed_ids, [key], "semi") for name, df in tables.items()
    }


def amend_id_sql(df: DataFrame) -> str:
    return "amend_id" if "amend_id" in df.columns else "int(null) AS amend_id"


def to_numbered_rows(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Union the rows of all tables as string arrays (``cells``), with a ``row_no`` per key and table.

    Rows are ordered by their typed values from left to right. All tables share one distributed sort, in
    which each table has its own struct column for those values.
    """
    # If some tables have a numeric key, the union would coerce the other tables' string keys to numbers too.
    has_string_key = any(dict(df.dtypes)[key] == "string" for df in tables.values())

    def to_common_schema(name: str, df: DataFrame) -> DataFrame:
        cells_sql = ", ".join(f"string(`{column}`)" for column in df.columns)
        return df.selectExpr(
            f"string({key}) AS {key}" if has_string_key else key,
            f"'{name}' AS table_name",
            amend_id_sql(df),
            f"array({cells_sql}) AS cells",
            f"struct(*) AS `typed_{name}`",
        )

    # The sort samples its input first. Shuffling beforehand avoids scanning all the tables a second time.
    unioned = union_all(to_common_schema(name, df) for name, df in tables.items()).hint(
        "rebalance"
    )
    group_keys = [key, "table_name"]
    return add_row_numbers(
        unioned,
        group_keys,
        [f"typed_{name}" for name in tables],
        "row_no",
        [*group_keys, "amend_id", "cells"],
    )


def with_column_names(cells: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    column_rows = [
        (table, position, name)
        for table, df in tables.items()
        for position, name in enumerate(df.columns)
    ]
    column_lookup = create_literal_df(
        cells.sparkSession,
        column_rows,
        "table_name string, position int, column_name string",
    )
    return cells.join(column_lookup, ["table_name", "position"], "left")


def unpivot_filing_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot ``tables`` to one row per cell, with the latest amendment id for the filing's document link."""
    numbered = to_numbered_rows(tables, "filing_id")
    latest_amendments = numbered.groupBy("filing_id").agg(
        F.expr("coalesce(max(amend_id), 0) AS link_amend_id")
    )
    cells = lookup_join(numbered, latest_amendments, ["filing_id"], "left").selectExpr(
        "*", "posexplode(cells) AS (position, cell_value)"
    )
    return with_column_names(cells, tables).select(
        "filing_id",
        "table_name",
        "row_no",
        "position",
        "column_name",
        "cell_value",
        "link_amend_id",
    )


def check_list_sizes(tables: Mapping[str, DataFrame], max_mb: float) -> None:
    """Raise ``ValueError`` if a filer's list of values for any column would exceed ``max_mb``.

    Only aggregates are shuffled.
    """

    def estimate_sizes(name: str, df: DataFrame) -> DataFrame:
        column_bytes_sql = ", ".join(
            f"sum(octet_length(string(`{column}`)))" for column in df.columns
        )
        size_mb = F.expr(
            f"(greatest(0, {column_bytes_sql}) + {BYTES_PER_VALUE} * count(*)) / 1e6 AS megabytes"
        )
        return df.groupBy("filer_id").agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count"), size_mb
        )

    oversized = union_all(
        estimate_sizes(name, df) for name, df in tables.items()
    ).where(F.col("megabytes") > max_mb)
    if largest := oversized.orderBy(F.desc("megabytes")).first():
        max_page_rows = max(1, int(largest.row_count * max_mb / largest.megabytes))
        raise ValueError(
            f"Filer '{largest.filer_id}' has {largest.row_count:,} rows in {largest.table_name}, which make a list of "
            f"{largest.megabytes:.3g} MB; the limit is {max_mb:g} MB. Pass page_rows={max_page_rows} or fewer."
        )


def collect_column_values_by_filer(
    tables: Mapping[str, DataFrame],
    page_rows: int | None = None,
    largest_list_mb: float = MAX_LIST_SIZE_MB,
) -> DataFrame:
    """Transpose ``tables`` into one list of values per filer, table and column.

    Rows are numbered with a distributed sort and each column is collected separately, so a task holds one
    result list at a time. With ``page_rows``, lists are split into numbered pages of that length. Otherwise,
    a list larger than ``largest_list_mb`` raises ``ValueError`` before any list is built.
    """
    checks = [] if page_rows else [lambda: check_list_sizes(tables, largest_list_mb)]
    spark = next(iter(tables.values())).sparkSession
    *_, numbered = run_concurrently(
        spark, *checks, lambda: to_numbered_rows(tables, "filer_id")
    )
    cells = numbered.selectExpr("*", "posexplode(cells) AS (position, cell)")
    page_cols = []
    if page_rows:
        cells = cells.withColumn("page", F.expr(f"(row_no - 1) div {page_rows} + 1"))
        page_cols = ["page"]
    value_lists = cells.groupBy("filer_id", "table_name", "position", *page_cols).agg(
        F.count("*").alias("row_count"),
        F.expr("sort_array(collect_list(struct(row_no, cell))).cell AS cell_values"),
    )
    return with_column_names(value_lists, tables).select(
        "filer_id",
        "table_name",
        "position",
        "column_name",
        *page_cols,
        "row_count",
        "cell_values",
    )


def build_document_links(tables: Mapping[str, DataFrame], base_url: str) -> DataFrame:
    references = union_all(
        df.selectExpr("filing_id", amend_id_sql(df), f"'{name}' AS table_name")
        for name, df in tables.items()
    )
    table_names_sql = ", ".join(
        f"if(bool_or(table_name = '{name}'), '{name}', null)" for name in sorted(tables)
    )
    filings = (
        references.where("filing_id IS NOT NULL")
        .groupBy("filing_id")
        .agg(
            F.expr("coalesce(max(amend_id), 0) AS amend_id"),
            F.expr(f"concat_ws(',', {table_names_sql}) AS table_names"),
            F.count("*").alias("row_count"),
        )
    )
    return filings.select(
        "filing_id",
        "amend_id",
        build_document_url(base_url).alias("link"),
        "table_names",
        "row_count",
    )


def filing_dossier(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    filing_ids: Sequence[int] = (),
    filed_on: date = DEFAULT_REQUEST_DATE,
) -> DataFrame:
    """Return all records for the given filings, or those filed on one day, from every table with a filing id.

    Uses the lookup copies in ``warehouse`` (default: the data directory) where they are up to date.
    """
    tables = TableReader(spark, data_dir).with_column("filing_id")
    lookup_store = Warehouse(spark, warehouse or data_dir)
    return unpivot_filing_tables(
        get_requested_rows(tables, lookup_store, "filing_id", filing_ids, filed_on)
    )


def filer_dossier(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    filer_ids: Sequence[str] = (),
    filed_on: date = DEFAULT_REQUEST_DATE,
    page_rows: int | None = None,
    largest_list_mb: float = MAX_LIST_SIZE_MB,
) -> DataFrame:
    """Return all records for the given filers, or those who filed on one day, as one list of values per column."""
    tables = TableReader(spark, data_dir).with_column("filer_id")
    lookup_store = Warehouse(spark, warehouse or data_dir)
    requested = get_requested_rows(
        tables, lookup_store, "filer_id", filer_ids, filed_on
    )
    return collect_column_values_by_filer(requested, page_rows, largest_list_mb)


def document_links(
    spark: SparkSession,
    data_dir: str,
    *,
    base_address: str = "https://filings.example/pdf",
) -> DataFrame:
    """Return the document URL of each filing's latest amendment, and the tables that reference the filing."""
    return build_document_links(
        TableReader(spark, data_dir).with_column("filing_id"), base_address
    )
