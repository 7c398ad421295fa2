"""Checks and joins between free-text memos and the line items that reference them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.functions.binding import evaluate_once
from ledgerlight.functions.labels import normalise_text
from ledgerlight.operators.frames import union_tables
from ledgerlight.operators.joins import lookup_join
from ledgerlight.plans.ingest.records import (
    read_ingest_batch,
    column_value_sql,
    with_fields,
)
from ledgerlight.plans.money.amendments import VERSION_KEY, get_current_rows
from ledgerlight.plans.money.columns import get_money_tables
from ledgerlight.sources.catalog import read_catalog
from ledgerlight.sources.landing import LATEST
from ledgerlight.sources.scratch import pin
from ledgerlight.sources.tables import TableReader
from ledgerlight.sources.warehouse import Warehouse

MEMO_TABLE = "text_memo"
MEMO_REFS = "memo_refs"


def get_referencing_tables(reader: TableReader) -> dict[str, DataFrame]:
    return {
        name: df
        for name, df in get_money_tables(reader).items()
        if "memo_refno" in df.columns
    }


def extract_memo_references(
    referencing_tables: Mapping[str, DataFrame], memos: DataFrame
) -> DataFrame:
    """Return the ``table_name``, version key and ``ref_no`` of every line item or memo with a memo number."""
    tables_with_ref_no = {
        name: df.withColumn("ref_no", F.col("memo_refno"))
        for name, df in referencing_tables.items()
    }
    return union_tables(
        {**tables_with_ref_no, MEMO_TABLE: memos}, *VERSION_KEY, "ref_no"
    ).where("ref_no IS NOT NULL")


def check_memo_numbers(
    store: Warehouse, references: DataFrame, source_tables: Sequence[str]
) -> DataFrame:
    """Write the distinct referenced memo numbers, and reconcile them with the memos per source table and for ``all``.

    ``target`` counts the referenced numbers, ``without_memo`` counts those with no matching memo, and
    ``missing`` counts the memo rows that the source table does not reference.
    """
    ref_stats = pin(
        references.groupBy("ref_no").agg(
            F.expr(f"count_if(table_name = '{MEMO_TABLE}') AS memo_rows"),
            F.expr(f"bool_or(table_name != '{MEMO_TABLE}') AS `all`"),
            *(
                F.expr(f"bool_or(table_name = '{source}') AS `{source}`")
                for source in source_tables
            ),
        )
    )
    store.replace(MEMO_REFS, ref_stats.where("`all`").select("ref_no"))
    count_exprs = (f"""struct(
            '{source}' AS source,
            count_if(`{source}`) AS target,
            coalesce(sum(if(`{source}`, 0, memo_rows)), 0) AS missing,
            count_if(`{source}` AND memo_rows = 0) AS without_memo
        )""" for source in (*source_tables, "all"))
    return ref_stats.agg(F.expr(f"array({', '.join(count_exprs)}) AS counts")).select(
        F.inline("counts")
    )


def find_broken_memo_links(references: DataFrame) -> DataFrame:
    """Return the memo numbers in each filing version that have a reference but no memo, or vice versa."""
    ref_stats = (
        references.where("filing_id IS NOT NULL")
        .groupBy(*VERSION_KEY, "ref_no")
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"count_if(table_name = '{MEMO_TABLE}') AS memos"),
        )
        .selectExpr("*", "memos > 0 AS has_memo", "memos < row_count AS is_cited")
    )
    near_match_window = Window.partitionBy(*VERSION_KEY, normalise_text("ref_no"))
    return (
        ref_stats.withColumn(
            "near_match",
            F.max("has_memo").over(near_match_window)
            & F.max("is_cited").over(near_match_window),
        )
        .where("has_memo != is_cited")
        .selectExpr(
            *VERSION_KEY,
            "ref_no",
            "if(is_cited, 'no_memo', 'not_cited') AS problem",
            "row_count",
            "near_match",
        )
    )


def attach_memos(receipts: DataFrame, memos: DataFrame) -> DataFrame:
    """Join the full memo text to current receipts that reference a memo. Only referenced memos are concatenated."""
    join_keys = [*VERSION_KEY, "memo_refno"]
    line_items = receipts.select(*VERSION_KEY, "line_item", "memo_refno", "amount")
    referencing_receipts = get_current_rows(line_items).where("memo_refno IS NOT NULL")
    memo_fragments = memos.where("text4000 IS NOT NULL").selectExpr(
        *VERSION_KEY, "ref_no AS memo_refno", "line_item", "text4000"
    )
    sorted_text_expr = "sort_array(collect_list(struct(line_item IS NULL, line_item, text4000))).text4000"
    memo_texts = (
        lookup_join(
            memo_fragments,
            referencing_receipts.select(*join_keys).distinct(),
            join_keys,
            "semi",
            nulls_match=True,
        )
        .distinct()
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("memo_rows"),
            F.expr(f"array_join({sorted_text_expr}, ' ') AS memo_text"),
        )
    )
    return lookup_join(
        referencing_receipts, memo_texts, join_keys, "left", nulls_match=True
    ).fillna(0, ["memo_rows"])


def memo_ref_check(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Count the unreferenced memo rows and the distinct memo numbers that line items reference."""
    reader = TableReader(spark, data_dir)
    references = extract_memo_references(
        get_referencing_tables(reader), reader[MEMO_TABLE]
    )
    return check_memo_numbers(Warehouse(spark, warehouse), references, []).select(
        "missing", "target"
    )


def import_then_check_memos(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    snapshot: str = LATEST,
) -> DataFrame:
    """Check the memo references in a landed snapshot for every catalog table with a ``memo_refno`` column."""
    catalog = read_catalog(spark, data_dir)
    source_tables = catalog.tables_with("memo_refno")
    loadable_records = read_ingest_batch(
        spark, data_dir, catalog, snapshot, [*source_tables, MEMO_TABLE]
    ).loadable()
    ref_no_expr = column_value_sql(
        f"if(target = '{MEMO_TABLE}', 'ref_no', 'memo_refno')"
    )
    references = (
        with_fields(loadable_records)
        .selectExpr("target AS table_name", f"{evaluate_once(ref_no_expr)} AS ref_no")
        .dropna()
    )
    return check_memo_numbers(Warehouse(spark, warehouse), references, source_tables)


def broken_memo_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unreferenced memos and dangling memo references within each filing version."""
    reader = TableReader(spark, data_dir)
    return find_broken_memo_links(
        extract_memo_references(get_referencing_tables(reader), reader[MEMO_TABLE])
    )


def receipts_with_memos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the full memo text to each current receipt that references a memo."""
    return attach_memos(*TableReader(spark, data_dir).read("rcpt", MEMO_TABLE))
