"""Incrementally update the daily form counts and the latest filer names.

Neither stream uses a watermark: filings can arrive years late, and one invalid future date would cause all valid
rows to be dropped as late. State holds one row per output row, and each batch is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.labels import form_category, is_plausible_date
from ledgerlight.plans.identity.names import NAME_ADDRESS_COLUMNS, format_display_names
from ledgerlight.sources.code_lists import read_forms
from ledgerlight.sources.tables import TableReader
from ledgerlight.sources.warehouse import Warehouse
from ledgerlight.streaming.runner import upsert_stream


def aggregate_form_counts(filings_df: DataFrame, forms_df: DataFrame) -> DataFrame:
    counts_df = (
        filings_df.where(is_plausible_date())
        .groupBy("filing_date", "form_id")
        .agg(F.count("*").alias("filings"))
    )
    enriched_df = counts_df.join(
        forms_df, counts_df["form_id"] == forms_df["form_type"], "left"
    )
    return enriched_df.select(
        "filing_date",
        "form_id",
        form_category().alias("category"),
        "form_name",
        "filings",
    )


def aggregate_latest_names(names_df: DataFrame) -> DataFrame:
    """Return each filer's latest name by taking the minimum of a struct that sorts newest first, nulls last."""
    tiebreakers = ", ".join(
        f"{column} IS NULL, {column}" for column in NAME_ADDRESS_COLUMNS
    )
    latest_name = F.expr(
        f"min(struct(effect_dt IS NULL, -unix_date(effect_dt), {tiebreakers}, effect_dt)) AS newest"
    )
    return format_display_names(
        names_df.where("filer_id IS NOT NULL")
        .groupBy("filer_id")
        .agg(latest_name)
        .select("filer_id", "newest.*")
    )


def stream_daily_form_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the filing counts by day and form as filings arrive."""
    tables = TableReader(spark, data_dir)
    counts_df = aggregate_form_counts(
        tables.stream("filer_filings", files_per_batch), read_forms(tables)
    )
    return upsert_stream(
        counts_df,
        Warehouse(spark, warehouse),
        "daily_form_counts",
        ["filing_date", "form_id"],
        every,
    )


def stream_latest_filer_names(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of each filer's latest name as name records arrive out of order."""
    names_df = aggregate_latest_names(
        TableReader(spark, data_dir).stream("filername", files_per_batch)
    )
    return upsert_stream(
        names_df, Warehouse(spark, warehouse), "latest_filer_names", ["filer_id"], every
    )
