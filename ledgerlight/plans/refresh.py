"""End-to-end daily pipeline, from landed files to the published filing listing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.plans.filings.listing import (
    DEFAULT_START_DATE,
    DEFAULT_END_DATE,
    ListingBuilder,
    sort_listing,
)
from ledgerlight.plans.ingest.inventory import read_inventory, register_landed_files
from ledgerlight.plans.ingest.loader import SnapshotLoader
from ledgerlight.plans.ingest.retention import expire_old_versions
from ledgerlight.plans.money.amounts import unpivot_amounts
from ledgerlight.plans.money.columns import get_money_tables
from ledgerlight.plans.monitoring.imports import get_latest_imports
from ledgerlight.plans.quality.memos import (
    MEMO_TABLE,
    check_memo_numbers,
    extract_memo_references,
)
from ledgerlight.session import parallel_map, run_concurrently
from ledgerlight.sources.code_lists import (
    FORMS_TABLE,
    PERIODS_TABLE,
    read_forms,
    read_periods,
)
from ledgerlight.sources.landing import LATEST
from ledgerlight.sources.scratch import scratch_scope
from ledgerlight.sources.tables import TableReader

__all__ = ["daily_refresh"]

LISTING_TABLE = "filing_listing"


def build_memo_report(loader: SnapshotLoader, snapshot: str) -> DataFrame:
    referencing_tables = {
        name: loader.table(name, snapshot)
        for name in loader.catalog.tables_with("memo_refno")
    }
    return check_memo_numbers(
        loader.store,
        extract_memo_references(referencing_tables, loader.table(MEMO_TABLE, snapshot)),
        list(referencing_tables),
    )


def build_status_report(loader: SnapshotLoader) -> DataFrame:
    return get_latest_imports(
        read_inventory(loader.store), loader.audit.attempts()
    ).orderBy("target")


def build_listing_report(
    loader: SnapshotLoader,
    snapshot: str,
    input_reader: TableReader,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Build the filing listing from the loaded tables, preferring periods and form names from ``input_reader``."""
    warehouse_reader = TableReader(input_reader.spark, loader.store.root, snapshot)
    periods = read_periods(
        input_reader if PERIODS_TABLE in input_reader else warehouse_reader
    )
    forms = read_forms(
        input_reader if FORMS_TABLE in input_reader else warehouse_reader
    )
    amounts = unpivot_amounts(input_reader.spark, get_money_tables(warehouse_reader))
    filings, names = (
        loader.table(name, snapshot) for name in ("filer_filings", "filername")
    )
    builder = ListingBuilder(filings, names, periods, forms, amounts)
    return sort_listing(builder.between(first_day, last_day))


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    snapshot: str = LATEST,
    first_day: date = DEFAULT_START_DATE,
    last_day: date = DEFAULT_END_DATE,
    open_snapshots: int | None = None,
    keep: int | None = None,
) -> DataFrame:
    """Run the daily pipeline: inventory and import, then the memo check, import status and listing reports.

    Rerunning on the same warehouse resumes unfinished work: the inventory skips registered files, the
    import skips loaded tables, and a report is reused if it was built from the latest import.
    A table with no file in the snapshot is treated as empty, even if an earlier snapshot populated it.
    If ``keep`` is set, only that many versions of each imported table are retained at the end of the run.
    """
    input_reader = TableReader(spark, data_dir)
    loader = SnapshotLoader.open(spark, data_dir, warehouse)
    store, snapshot = loader.store, loader.landing.resolve(snapshot)
    report_builders = {
        LISTING_TABLE: lambda: build_listing_report(
            loader, snapshot, input_reader, first_day, last_day
        ),
        "memo_check": lambda: build_memo_report(loader, snapshot),
        "import_status": lambda: build_status_report(loader),
    }
    with scratch_scope(spark):
        run_concurrently(
            spark,
            lambda: register_landed_files(
                loader.landing, store, input_reader, open_snapshots
            ),
            lambda: loader.load(snapshot, resume=True),
        )
        run_key = (
            f"{snapshot}, import {loader.audit.last_run}, {first_day} to {last_day}"
        )
        stale_reports = [
            name for name in report_builders if store.note(name, "made_for") != run_key
        ]
        parallel_map(
            spark,
            lambda name: store.replace(name, report_builders[name](), made_for=run_key),
            stale_reports,
        )
    if keep is not None:
        expire_old_versions(store, keep)
    return sort_listing(store.read(LISTING_TABLE))
