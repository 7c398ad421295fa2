"""Filing listings enriched with filer names, periods, form names and amount totals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.labels import format_period, format_date_range
from ledgerlight.operators.joins import lookup_join, materialize_and_check_size
from ledgerlight.operators.ranking import first_per_key, nulls_last, add_row_numbers
from ledgerlight.plans.identity.names import get_latest_names
from ledgerlight.plans.money.amendments import TIE_BREAKERS, get_latest_versions
from ledgerlight.plans.money.amounts import (
    get_nonzero_current_sums,
    compute_filing_totals,
    unpivot_amounts,
)
from ledgerlight.plans.money.columns import get_money_tables
from ledgerlight.session import run_concurrently
from ledgerlight.sources.code_lists import read_forms, read_periods
from ledgerlight.sources.tables import TableReader
from ledgerlight.sources.warehouse import Warehouse

LISTING_COLUMNS = (
    "filer_id",
    "filing_id",
    "filing_sequence",
    "period_id",
    "form_id",
    "form_name",
    "filer_type",
    "full_name",
    "city",
    "st",
    "zip4",
    "effect_dt",
    "period",
    "rpt_covers",
    "amounts",
    "amounts_sum",
)
DEFAULT_START_DATE = date(2022, 1, 1)
DEFAULT_END_DATE = date(2022, 12, 31)
LISTING_PAGES_TABLE = "listing_pages"


@dataclass(frozen=True)
class ListingBuilder:
    """Builds listings from ``filings``. ``money`` is the output of ``unpivot_amounts``.

    The output rows are selected first, and every lookup is reduced to one row per key before it is
    joined. Name history and duplicate rows therefore never cause join fan-out or inflate amounts.
    """

    filings: DataFrame
    names: DataFrame
    periods: DataFrame
    forms: DataFrame
    money: DataFrame

    @classmethod
    def read(cls, tables: TableReader) -> ListingBuilder:
        inputs = run_concurrently(
            tables.spark,
            lambda: tables["filer_filings"],
            lambda: tables["filername"],
            lambda: read_periods(tables),
            lambda: read_forms(tables),
            lambda: unpivot_amounts(tables.spark, get_money_tables(tables)),
        )
        return cls(*inputs)

    def between(
        self, first_day: date, last_day: date | None = None, form: str | None = None
    ) -> DataFrame:
        """Return each filer's first filing on a day or in a date range, optionally filtered to one known ``form``."""
        df = self.filings.where(
            F.col("filing_date").between(first_day, last_day or first_day)
        )
        if form is not None:
            df = self._of_listed_forms(df.where(F.col("form_id") == form))
        first_filings, is_small = materialize_and_check_size(
            self._first_filing(df, ["filer_id"])
        )
        if not is_small:
            return self._describe(first_filings)
        # For a small listing, broadcast semi joins drop unrelated amounts and names right at the scan.
        money = self.money.join(F.broadcast(first_filings), "filing_id", "semi")
        names = self.names.join(F.broadcast(first_filings), "filer_id", "semi")
        return replace(self, money=money, names=names)._describe(first_filings)

    def pages(self) -> DataFrame:
        """Return the listings for every filing date and known form."""
        df = self._of_listed_forms(self.filings.where("filing_date IS NOT NULL"))
        first_filings = self._first_filing(df, ["filing_date", "form_id", "filer_id"])
        return self._describe(first_filings, ["filing_date", *LISTING_COLUMNS])

    def register(self) -> DataFrame:
        """Return the latest version of each filing per filer, with its number of ``versions``."""
        keys = ["filer_id", "filing_id"]
        df = self.filings.dropna(subset=keys)
        version_counts = df.groupBy(*keys).agg(
            F.count_distinct("filing_sequence").alias("versions")
        )
        return self._describe(
            get_latest_versions(df).join(version_counts, keys),
            [*LISTING_COLUMNS, "filing_date", "versions"],
        )

    @staticmethod
    def _first_filing(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        order = ["filing_id", "filing_sequence", *TIE_BREAKERS]
        return first_per_key(
            df.select(*dict.fromkeys([*keys, *order])), keys, nulls_last(*order)
        )

    def _of_listed_forms(self, df: DataFrame) -> DataFrame:
        return lookup_join(
            df, self.forms.selectExpr("form_type AS form_id"), ["form_id"], "semi"
        )

    def _describe(
        self, df: DataFrame, columns: Sequence[str] = LISTING_COLUMNS
    ) -> DataFrame:
        lookups = {
            "filer_id": get_latest_names(self.names),
            "period_id": self.periods.select(
                "period_id", format_period().alias("period")
            ),
            "form_id": self.forms.selectExpr("form_type AS form_id", "form_name"),
            "filing_id": compute_filing_totals(get_nonzero_current_sums(self.money)),
        }
        df = df.withColumns(
            {name: F.col(name).cast("bigint") for name in ("filing_id", "period_id")}
        )
        for key, lookup in lookups.items():
            df = lookup_join(df, lookup, [key], "left")
        enriched = df.withColumn("rpt_covers", format_date_range()).select(*columns)
        return enriched.fillna({"full_name": "", "amounts": "", "amounts_sum": 0})


def sort_listing(listing: DataFrame, by_amount: bool = False) -> DataFrame:
    amount_order = [F.desc("amounts_sum")] if by_amount else []
    return listing.orderBy(*amount_order, *nulls_last("filing_id", "filer_id"))


def write_pages(
    store: Warehouse, pages: DataFrame, folder_per_day: bool = False
) -> None:
    """Write the pages partitioned by month, or by day, and sorted by date and form.

    Reading one day scans only its partition, where Parquet statistics skip any other days. Daily
    partitions pay off once a day fills a file; below that they create thousands of small files.
    """
    partition_date = (
        F.col("filing_date") if folder_per_day else F.trunc("filing_date", "month")
    )
    rebalanced = pages.withColumn("days_from", partition_date).hint(
        "rebalance", "days_from"
    )
    ordered = rebalanced.sortWithinPartitions(
        "days_from", "filing_date", "form_id", "filing_id"
    )
    store.publish(
        store.write(LISTING_PAGES_TABLE, ordered, partition_by=["days_from"]),
        folder_per_day=folder_per_day,
    )


def read_page(store: Warehouse, day: date, form: str | None = None) -> DataFrame:
    """Read the stored listings for one day, optionally filtered to one form."""
    partition_date = (
        day if store.note(LISTING_PAGES_TABLE, "folder_per_day") else day.replace(day=1)
    )
    page = store.read(LISTING_PAGES_TABLE).where(
        (F.col("days_from") == partition_date) & (F.col("filing_date") == day)
    )
    return (page if form is None else page.where(F.col("form_id") == form)).select(
        *LISTING_COLUMNS
    )


def filing_listing_range(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    form: str | None = None,
    by_amount: bool = False,
) -> DataFrame:
    """List who filed in a date range, with latest name, period, form name and current amount totals.

    Pass both dates for a range, or one for a single day. Defaults to the year 2022. Rows are ordered by
    filing id, or by total amount descending if ``by_amount`` is set.
    """
    date_range = (
        first_day or last_day or DEFAULT_START_DATE,
        last_day or first_day or DEFAULT_END_DATE,
    )
    return sort_listing(
        ListingBuilder.read(TableReader(spark, data_dir)).between(*date_range, form),
        by_amount,
    )


def filing_listing_day(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = date(2022, 8, 1),
    form: str | None = None,
) -> DataFrame:
    """List who filed on one day, numbered in filing id order."""
    listing = ListingBuilder.read(TableReader(spark, data_dir)).between(day, form=form)
    return add_row_numbers(listing, [], nulls_last("filing_id", "filer_id"), "position")


def filing_listing_form(
    spark: SparkSession,
    data_dir: str,
    *,
    form: str = "F460",
    first_day: date = DEFAULT_START_DATE,
    last_day: date = DEFAULT_END_DATE,
) -> DataFrame:
    """List who filed one form in a date range, as a drill-down from the form-by-year table."""
    return filing_listing_range(
        spark, data_dir, first_day=first_day, last_day=last_day, form=form
    )


def filing_listing_all_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    folder_per_day: bool = False,
) -> DataFrame:
    """Precompute and store the listing for every day and form in one run, so serving a page only needs a read."""
    store = Warehouse(spark, warehouse)
    write_pages(
        store, ListingBuilder.read(TableReader(spark, data_dir)).pages(), folder_per_day
    )
    return store.read(LISTING_PAGES_TABLE).drop("days_from")


def filing_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the latest version of each filing per filer, with name, period and amount totals."""
    return ListingBuilder.read(TableReader(spark, data_dir)).register()
