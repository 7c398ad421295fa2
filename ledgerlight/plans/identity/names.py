"""Current, point-in-time and historical filer names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.functions.labels import full_name
from ledgerlight.operators.joins import as_of_join, lookup_join
from ledgerlight.operators.ranking import first_per_key, nulls_last
from ledgerlight.sources.tables import TableReader
from ledgerlight.sources.warehouse import Warehouse

# A filer's name and address columns, in tie-breaking order for rows with the same effective date.
NAME_ADDRESS_COLUMNS = (
    "naml",
    "namf",
    "namt",
    "nams",
    "filer_type",
    "city",
    "st",
    "zip4",
)
NAME_HISTORY_TABLE = "filer_name_history"


def format_display_names(names: DataFrame) -> DataFrame:
    """Format name records for display in listings."""
    return names.select(
        "filer_id",
        "effect_dt",
        "filer_type",
        full_name().alias("full_name"),
        "city",
        "st",
        "zip4",
    )


def get_latest_names(names: DataFrame) -> DataFrame:
    """Return each filer's latest name and address. An undated row is used only if the filer has no dated rows."""
    sort_order = [F.desc_nulls_last("effect_dt"), *nulls_last(*NAME_ADDRESS_COLUMNS)]
    return format_display_names(
        first_per_key(names.where("filer_id IS NOT NULL"), ["filer_id"], sort_order)
    )


def deduplicate_names_by_day(names: DataFrame) -> DataFrame:
    """Keep one name row per filer and day, which bounds downstream per-filer window partitions by the number of days."""
    dedup_keys = ["filer_id", "effect_dt"]
    return first_per_key(
        names.dropna(subset=dedup_keys), dedup_keys, nulls_last(*NAME_ADDRESS_COLUMNS)
    )


def build_name_history(names: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per name or address change. ``valid_to`` is exclusive."""
    filer_window = Window.partitionBy("filer_id").orderBy("effect_dt")
    tracked_attrs = F.struct(*NAME_ADDRESS_COLUMNS)
    changes = (
        deduplicate_names_by_day(names)
        .withColumn(
            "same", tracked_attrs.eqNullSafe(F.lag(tracked_attrs).over(filer_window))
        )
        .where("NOT same")
    )
    return changes.select(
        "filer_id",
        F.row_number().over(filer_window).alias("version"),
        F.col("effect_dt").alias("valid_from"),
        F.lead("effect_dt").over(filer_window).alias("valid_to"),
        *NAME_ADDRESS_COLUMNS,
    )


def join_names_as_of_filing_date(filings: DataFrame, names: DataFrame) -> DataFrame:
    """Join each filing to its filer's name as of the filing date and to the current name.

    The as-of join runs on distinct filer and date pairs, and the result is then joined back to the filings.
    """
    join_keys = ["filer_id", "filing_date"]
    distinct_filings = (
        filings.select("filer_id", "filing_id", "filing_date").dropna().distinct()
    )
    history = deduplicate_names_by_day(names).select(
        "filer_id",
        F.col("effect_dt").alias("filing_date"),
        F.struct("effect_dt", full_name().alias("name")).alias("then"),
    )
    as_of_names = as_of_join(
        distinct_filings.select(*join_keys).distinct(),
        history,
        ["filer_id"],
        "filing_date",
        "then",
    )
    current_names = get_latest_names(names).selectExpr(
        "filer_id", "full_name AS name_now"
    )
    return lookup_join(
        distinct_filings,
        as_of_names.join(current_names, "filer_id", "left"),
        join_keys,
        "left",
    ).selectExpr(
        *distinct_filings.columns,
        "`then`.effect_dt",
        "`then`.name AS name_then",
        "name_now",
        "coalesce(`then`.name != name_now, false) AS renamed",
    )


def latest_filer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filer's latest name and address, with the name formatted for display in listings."""
    return get_latest_names(TableReader(spark, data_dir)["filername"])


def filer_name_history(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Build and store the filer name history, with one validity interval per name or address change."""
    return Warehouse(spark, warehouse).replace(
        NAME_HISTORY_TABLE,
        build_name_history(TableReader(spark, data_dir)["filername"]),
    )


def filer_name_at_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing with its filer's name as of the filing date and the filer's current name."""
    return join_names_as_of_filing_date(
        *TableReader(spark, data_dir).read("filer_filings", "filername")
    )
