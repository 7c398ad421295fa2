"""Separate the current version of each filing from its superseded versions.

Each amendment restates all of a filing's line items. Within each table, a filing's current rows are
those with its highest ``amend_id``; if that is 0 or null, all of its rows are current. Rows
with a null ``filing_id`` are never current.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.functions.labels import TOTAL_TYPE, sum_or_zero
from ledgerlight.operators.frames import union_tables
from ledgerlight.operators.joins import lookup_join, with_join_hint
from ledgerlight.operators.ranking import first_per_key, nulls_last
from ledgerlight.plans.money.columns import get_money_tables
from ledgerlight.session import parallel_map
from ledgerlight.sources.tables import TableReader
from ledgerlight.sources.warehouse import Warehouse

VERSION_KEY = ["filing_id", "amend_id"]
TIE_BREAKERS = ("period_id", "form_id", "rpt_start", "rpt_end")


def sum_current_versions(column: str) -> Column:
    """Return an aggregate that sums ``column`` over a filing's current versions. Expects one row per version."""
    return F.expr(
        f"if(coalesce(max(amend_id), 0) = 0, sum({column}), max_by({column}, amend_id))"
    )


def filter_current_summaries(
    summaries: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Keep the current rows per filing and ``group_columns``. Expects input pre-aggregated to a few rows per version."""
    max_amend_id = F.max("amend_id").over(
        Window.partitionBy("filing_id", *group_columns)
    )
    with_latest = summaries.where("filing_id IS NOT NULL").withColumn(
        "_latest", max_amend_id
    )
    return with_latest.where("coalesce(_latest, 0) = 0 OR amend_id = _latest").drop(
        "_latest"
    )


def get_current_versions(df: DataFrame) -> DataFrame:
    return filter_current_summaries(df.select(*VERSION_KEY).distinct())


def get_current_rows(df: DataFrame) -> DataFrame:
    """Return a detail table's current rows. Apply filters afterwards, as any row can determine the current version."""
    return lookup_join(
        df, get_current_versions(df), VERSION_KEY, "semi", nulls_match=True
    )


def get_filing_filer_pairs(filings: DataFrame) -> DataFrame:
    """Return the distinct ``filing_id`` and ``filer_id`` pairs. A joint filing has multiple filers."""
    return filings.select("filing_id", "filer_id").dropna().distinct()


def get_latest_versions(filings: DataFrame) -> DataFrame:
    """Return the latest ``filer_filings`` row per filer and filing, ordered by sequence number and then date."""
    key_columns = ["filer_id", "filing_id"]
    order_by = [
        F.desc("filing_sequence"),
        F.desc("filing_date"),
        *nulls_last(*TIE_BREAKERS),
    ]
    return first_per_key(filings.dropna(subset=key_columns), key_columns, order_by)


def get_current_rows_by_filer(df: DataFrame, filings: DataFrame) -> DataFrame:
    """Return a detail table's current rows, once per ``filer_id`` of their filing, joining the detail rows only once."""
    # Both sides scale with the filing count and compress so well that Spark would otherwise broadcast millions of rows.
    filer_versions = with_join_hint(
        lookup_join(
            get_filing_filer_pairs(filings),
            get_current_versions(df).hint("merge"),
            ["filing_id"],
        )
    )
    return lookup_join(df, filer_versions, VERSION_KEY, nulls_match=True)


def diff_versions(receipts: DataFrame) -> DataFrame:
    """Compare the transactions in each filing version with those in the previous version."""
    transaction_window = Window.partitionBy("filing_id", "tran_id").orderBy("amend_id")
    filing_window = Window.partitionBy("filing_id").orderBy("amend_id")
    transactions = (
        receipts.dropna(subset=[*VERSION_KEY, "tran_id"])
        .groupBy(*VERSION_KEY, "tran_id")
        .agg(sum_or_zero("amount").alias("value"))
        .withColumns(
            {
                "last_seen": F.lag("amend_id").over(transaction_window),
                "last_value": F.lag("value").over(transaction_window),
            }
        )
    )
    # Aggregate to one row per version pair, so later steps do not scale with a filing's transaction count.
    version_pairs = (
        transactions.groupBy(*VERSION_KEY, "last_seen")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("count_if(value = last_value) AS same"),
            F.expr("sum(value) AS total"),
        )
        .withColumn(
            "previous_amend_id",
            F.max("amend_id").over(
                filing_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    version_stats = version_pairs.groupBy(*VERSION_KEY, "previous_amend_id").agg(
        F.expr("sum(size) AS size"),
        F.expr("sum(total) AS total"),
        F.expr("sum(if(last_seen = previous_amend_id, size, 0)) AS kept"),
        F.expr("sum(if(last_seen = previous_amend_id, same, 0)) AS unchanged"),
    )
    return (
        version_stats.withColumn(
            "previous", F.lag(F.struct("size", "total")).over(filing_window)
        )
        .where("previous IS NOT NULL")
        .selectExpr(
            *VERSION_KEY,
            "previous_amend_id",
            "size - kept AS added",
            "previous.size - kept AS removed",
            "kept - unchanged AS changed",
            "unchanged",
            f"cast(total - previous.total AS {TOTAL_TYPE}) AS amount_delta",
        )
    )


def current_amendments(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Write the current rows of each money table, and count current and superseded rows per filing."""
    tables = get_money_tables(TableReader(spark, data_dir))
    store = Warehouse(spark, warehouse)
    parallel_map(
        spark,
        lambda name: store.replace(f"current_{name}", get_current_rows(tables[name])),
        tables,
    )
    version_counts = (
        union_tables(tables, *VERSION_KEY)
        .where("filing_id IS NOT NULL")
        .groupBy("table_name", *VERSION_KEY)
        .count()
    )
    return version_counts.groupBy("table_name", "filing_id").agg(
        F.max("amend_id").alias("max_amend_id"),
        sum_current_versions("count").alias("current_rows"),
        (F.sum("count") - sum_current_versions("count")).alias("superseded_rows"),
    )


def amendment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the receipt transactions added, removed or changed by each amendment."""
    return diff_versions(TableReader(spark, data_dir)["rcpt"])
