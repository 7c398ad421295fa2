"""An inverted index from name tokens to the filings and filers that mention them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.operators.frames import create_literal_df, union_all
from ledgerlight.sources.tables import TableReader
from ledgerlight.sources.warehouse import Warehouse

NAME_INDEX_TABLE = "name_index"
NAME_SOURCE_TABLES = ("rcpt", "expn", "filername")
MENTION_KEY = ["table_name", "column_name", "key_value"]


def normalize_name_sql(text_expr: str) -> str:
    """Return a SQL expression that normalizes text to lowercase, space-separated tokens of letters, marks and digits."""
    return (
        rf"lower(trim(regexp_replace({text_expr}, r'[^\p{{L}}\p{{M}}\p{{Nd}}]+', ' ')))"
    )


def extract_raw_names(table_name: str, df: DataFrame) -> DataFrame:
    """Extract raw names into ``written`` by concatenating each ``*namf`` column, if present, with its ``*naml`` column."""

    def build_name_struct_sql(surname_column: str) -> str:
        parts = [
            f"`{part}`"
            for part in (f"{surname_column[:-1]}f", surname_column)
            if part in df.columns
        ]
        return f"struct('{surname_column}' AS column_name, concat_ws(' ', {', '.join(parts)}) AS written)"

    name_structs_sql = ", ".join(
        build_name_struct_sql(column)
        for column in df.columns
        if column.endswith("naml")
    )
    key_column = "filing_id" if "filing_id" in df.columns else "filer_id"
    inline_sql = f"inline(cast(array({name_structs_sql}) AS array<struct<column_name string, written string>>))"
    return df.dropna(subset=key_column).selectExpr(
        f"'{table_name}' AS table_name",
        f"string({key_column}) AS key_value",
        inline_sql,
    )


def build_name_index(raw_names: DataFrame) -> DataFrame:
    """Return one row per token, name and ``MENTION_KEY``. Mentions are aggregated before the tokens are exploded."""
    mention_counts = (
        raw_names.where("written != ''")
        .groupBy(F.expr(normalize_name_sql("written")).alias("name"), *MENTION_KEY)
        .count()
    )
    tokens_sql = "explode(array_remove(array_distinct(split(name, ' ')), '')) AS word"
    return mention_counts.selectExpr(
        tokens_sql, "name", *MENTION_KEY, "count AS mentions"
    )


def search_names(store: Warehouse, query: str) -> DataFrame:
    """Return indexed names containing every token in ``query``, with their mentions. An empty query matches nothing.

    Each entry stores the full name, so only one token is looked up: the longest, as it is likely the most selective.
    """
    query_df = create_literal_df(store.spark, [(query,)], "text string")
    tokens = query_df.selectExpr(normalize_name_sql("text")).first()[0].split(" ")
    entries = store.read(NAME_INDEX_TABLE).where(F.col("word") == max(tokens, key=len))
    return entries.where(
        F.size(F.array_except(F.lit(tokens), F.split("name", " "))) == 0
    ).drop("word")


def name_search_index(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    tables: Sequence[str] = NAME_SOURCE_TABLES,
    search: str | None = None,
) -> DataFrame:
    """Build and return an inverted index of the person and organisation names in the given tables.

    If ``search`` is set, return the names containing all of its tokens instead, reusing any existing index as is.
    """
    store = Warehouse(spark, warehouse)
    if search is None or NAME_INDEX_TABLE not in store:
        raw_names = union_all(
            extract_raw_names(*table)
            for table in TableReader(spark, data_dir).by_name(*tables).items()
        )
        # Sort by word to enable data skipping. The other sort keys spread very common words across partitions.
        store.replace(
            NAME_INDEX_TABLE,
            build_name_index(raw_names).orderBy("word", "name", *MENTION_KEY),
        )
    return (
        store.read(NAME_INDEX_TABLE) if search is None else search_names(store, search)
    )
