"""Referential integrity and uniqueness checks for keys that the loaded tables do not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.labels import TOTAL_TYPE
from ledgerlight.operators.frames import union_tables, union_all
from ledgerlight.operators.joins import lookup_join
from ledgerlight.sources.code_lists import (
    FORMS_TABLE,
    PERIODS_TABLE,
    read_forms,
    read_periods,
)
from ledgerlight.sources.tables import TableReader

LINE_KEY = ["filing_id", "amend_id", "line_item"]


class ForeignKey(NamedTuple):
    children: Sequence[str]
    column: str
    parent: str
    parent_column: str


FOREIGN_KEYS = (
    ForeignKey(
        ("rcpt", "expn", "smry", "text_memo"), "filing_id", "filer_filings", "filing_id"
    ),
    ForeignKey(("filer_filings",), "filer_id", "filername", "filer_id"),
    ForeignKey(("filer_filings",), "period_id", PERIODS_TABLE, "period_id"),
    ForeignKey(("filer_filings",), "form_id", FORMS_TABLE, "form_type"),
)


def count_orphans(
    tables: Mapping[str, DataFrame], foreign_key: ForeignKey
) -> DataFrame:
    """Count null and orphaned foreign keys, returning one row per child table, even if it is empty.

    Parent and child rows are aggregated by key value, which avoids a row-level join.
    """
    child_keys = union_tables(
        {name: tables[name] for name in foreign_key.children},
        F.col(foreign_key.column).alias("value"),
    )
    key_counts = (
        union_all(
            [
                child_keys,
                tables[foreign_key.parent].selectExpr(
                    f"{foreign_key.parent_column} AS value"
                ),
            ]
        )
        .groupBy("value")
        .agg(
            F.expr("value IS NOT NULL AND count(table_name) = count(*) AS orphaned"),
            *(
                F.expr(f"count_if(table_name = '{name}') AS {name}")
                for name in foreign_key.children
            ),
        )
    )
    count_exprs = (f"""struct(
            '{name}' AS table_name,
            '{foreign_key.column}' AS column_name,
            coalesce(sum({name}), 0) AS row_count,
            coalesce(sum(if(value IS NULL, {name}, 0)), 0) AS null_rows,
            coalesce(sum(if(orphaned, {name}, 0)), 0) AS orphan_rows,
            count_if(orphaned AND {name} > 0) AS orphan_keys
        )""" for name in foreign_key.children)
    return key_counts.agg(F.expr(f"array({', '.join(count_exprs)}) AS counts")).select(
        F.inline("counts")
    )


def find_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return duplicate line keys. Keys are counted first, so only their rows are compared on all columns."""
    duplicate_keys = df.groupBy(*LINE_KEY).count().where("count > 1").drop("count")
    variants = (
        lookup_join(df, duplicate_keys, LINE_KEY, "semi")
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
    )
    return variants.groupBy(*LINE_KEY).agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("count(*) AS variants"),
        F.expr("if(count(*) = 1, 'copy', 'conflict') AS kind"),
        F.expr(f"cast(sum(amount * copies) AS {TOTAL_TYPE}) AS amount_sum"),
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and orphaned foreign keys in the loaded tables."""
    reader = TableReader(spark, data_dir)
    table_names = {
        name for fk in FOREIGN_KEYS for name in (*fk.children, fk.parent)
    } - {PERIODS_TABLE, FORMS_TABLE}
    tables = {
        **reader.by_name(*table_names),
        PERIODS_TABLE: read_periods(reader),
        FORMS_TABLE: read_forms(reader),
    }
    return union_all(count_orphans(tables, fk) for fk in FOREIGN_KEYS)


def repeated_line_keys(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = ("rcpt", "expn")
) -> DataFrame:
    """Find line items with duplicate keys, and classify them as exact duplicates or conflicts."""
    detail_tables = TableReader(spark, data_dir).by_name(*tables)
    return union_tables(
        {name: find_duplicate_keys(df) for name, df in detail_tables.items()}, "*"
    )
