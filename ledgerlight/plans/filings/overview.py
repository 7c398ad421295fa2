"""Filing counts by day, form and year. Amendments and duplicate rows are counted separately."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.functions.labels import (
    FORM_CATEGORIES,
    form_category,
    is_plausible_date,
)
from ledgerlight.session import parallel_map
from ledgerlight.sources.code_lists import read_forms
from ledgerlight.sources.scratch import pin
from ledgerlight.sources.tables import TableReader
from ledgerlight.sources.warehouse import Warehouse

PAGE_DAYS = 20
FORM_COUNTS_TABLE = "form_year_counts"


def get_page_day_counts(
    filings: DataFrame, lowest: date | None = None, highest: date | None = None
) -> dict[date, int]:
    """Return the filing count for each day in a page's date range, omitting days without filings.

    A missing bound defaults to ``PAGE_DAYS`` from the other. If both are missing, use the latest days with filings.
    """
    daily_counts = filings.groupBy("filing_date").count()
    if lowest is None and highest is None:
        daily_counts = (
            daily_counts.where(is_plausible_date())
            .orderBy(F.desc("filing_date"))
            .limit(PAGE_DAYS)
        )
    else:
        span = timedelta(PAGE_DAYS)
        daily_counts = daily_counts.where(
            F.col("filing_date").between(
                lowest or highest - span, highest or lowest + span
            )
        )
    return dict(sorted(daily_counts.collect()))


def build_page_matrix(filings: DataFrame, day_counts: dict[date, int]) -> DataFrame:
    """Return a page's filing counts by day and form, including zeros, with the previous and next page bounds.

    The last day in ``day_counts`` is excluded because it starts the next page, so pages never overlap.
    """
    start_date, end_date = (
        F.lit(bound_fn(day_counts, default=None)).cast("date")
        for bound_fn in (min, max)
    )
    day_structs_sql = ", ".join(
        f"struct(date'{day}', {total})" for day, total in list(day_counts.items())[:-1]
    )
    form_counts = (
        filings.where(
            (F.col("filing_date") >= start_date) & (F.col("filing_date") < end_date)
        )
        .groupBy("form_id", "filing_date")
        .count()
        .groupBy("form_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(filing_date, count))) AS by_day"
            )
        )
    )
    cells = form_counts.selectExpr(
        "*",
        f"inline(cast(array({day_structs_sql}) AS array<struct<filing_date date, day_total bigint>>))",
    )
    return cells.select(
        "filing_date",
        "form_id",
        form_category().alias("category"),
        F.expr("coalesce(by_day[filing_date], 0) AS filings"),
        "day_total",
        F.date_sub(start_date, PAGE_DAYS).alias("prev_start"),
        start_date.alias("prev_end"),
        end_date.alias("next_start"),
        F.date_add(end_date, PAGE_DAYS).alias("next_end"),
    )


def split_by_category(matrix: DataFrame) -> dict[str, DataFrame]:
    """Split a page into one DataFrame per category, with a row per day and form, sorted by date descending, then form."""
    sorted_df = matrix.orderBy(F.desc("filing_date"), F.asc_nulls_last("form_id"))
    columns = ("filing_date", "form_id", "filings", "day_total")
    return {
        category: sorted_df.where(F.col("category") == category).select(*columns)
        for category in FORM_CATEGORIES
    }


def pivot_by_form(category_df: DataFrame, forms: Sequence[str | None]) -> DataFrame:
    """Pivot a stored category table for display, with one row per day and one column per given form."""
    count_exprs = (
        F.sum(F.when(F.equal_null("form_id", F.lit(form)), F.col("filings")))
        for form in forms
    )
    pivoted_df = category_df.groupBy("filing_date").agg(
        F.max("day_total"), *count_exprs
    )
    return pivoted_df.toDF(
        *_disambiguate_column_names(["filing_date", "day_total", *forms])
    ).orderBy(F.desc("filing_date"))


def _disambiguate_column_names(names: Sequence[str | None]) -> list[str]:
    """Add a suffix to names that collide under Spark's case-insensitive resolution, such as ``E530`` and ``e530``."""
    seen: Counter[str] = Counter()
    labels = []
    for name in names:
        label = name or "(no form)"
        seen[label.lower()] += 1
        labels.append(
            label if seen[label.lower()] == 1 else f"{label} ({seen[label.lower()]})"
        )
    return labels


def publish_page(
    store: Warehouse, filings: DataFrame, lowest: date | None, highest: date | None
) -> DataFrame:
    """Write a page to the ``overview_<category>`` tables and return it with one row per day and form."""
    matrix = pin(
        build_page_matrix(filings, get_page_day_counts(filings, lowest, highest))
    )
    tables = split_by_category(matrix)
    parallel_map(
        store.spark,
        lambda category: store.replace(f"overview_{category}", tables[category]),
        tables,
    )
    return matrix


def count_by_day(filings: DataFrame) -> DataFrame:
    category_counts = (
        F.count_if(F.col("category") == category).alias(category)
        for category in FORM_CATEGORIES
    )
    grouped_by_day = (
        filings.where(is_plausible_date())
        .withColumn("category", form_category())
        .groupBy("filing_date")
    )
    # The aggregation leaves one row per calendar day, so this unpartitioned window stays small.
    recency = F.row_number().over(Window.orderBy(F.desc("filing_date")))
    return grouped_by_day.agg(
        F.count("*").alias("filings"), *category_counts
    ).withColumn("recency", recency)


def count_by_form_and_year(
    filings: DataFrame, forms: DataFrame, years: Sequence[int]
) -> DataFrame:
    counts = filings.groupBy(F.col("form_id").alias("form_type")).agg(
        *(
            F.expr(f"count_if(year(filing_date) = {year}) AS count_{year}")
            for year in years
        ),
        F.count("*").alias("count_all"),
    )
    return (
        forms.select("form_type", "form_name")
        .join(counts, "form_type", "left")
        .fillna(0)
    )


def front_page_latest(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Build the overview of the latest filing days: counts by day and form, daily totals and pagination dates."""
    return publish_page(
        Warehouse(spark, warehouse),
        TableReader(spark, data_dir)["filer_filings"],
        None,
        None,
    )


def front_page_range(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    lowest: date | None = None,
    highest: date | None = None,
) -> DataFrame:
    """Build the overview for a date range, starting on 20 October 2022 by default.

    Pass ``lowest``, ``highest`` or both. A missing bound defaults to 20 days from the other.
    """
    if lowest is None and highest is None:
        lowest = date(2022, 10, 20)
    return publish_page(
        Warehouse(spark, warehouse),
        TableReader(spark, data_dir)["filer_filings"],
        lowest,
        highest,
    )


def daily_filing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings per day over the whole history, split into campaign, lobbyist and other forms."""
    return count_by_day(TableReader(spark, data_dir)["filer_filings"])


def form_year_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    first_year: int = 2015,
    last_year: int = 2022,
) -> DataFrame:
    """Build and store yearly and total filing counts for each form in the code list."""
    tables = TableReader(spark, data_dir)
    counts = count_by_form_and_year(
        tables["filer_filings"], read_forms(tables), range(first_year, last_year + 1)
    )
    return Warehouse(spark, warehouse).replace(
        FORM_COUNTS_TABLE, counts.orderBy("form_type")
    )
