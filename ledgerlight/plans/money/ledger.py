"""Build a single denormalised ledger from the itemised lines of all money tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.values import ColumnKind
from ledgerlight.operators.frames import create_literal_df
from ledgerlight.operators.joins import lookup_join
from ledgerlight.plans.identity.names import NAME_ADDRESS_COLUMNS, get_latest_names
from ledgerlight.plans.ingest.records import (
    read_ingest_batch,
    column_value_sql,
    with_fields,
)
from ledgerlight.plans.money.amendments import (
    VERSION_KEY,
    get_filing_filer_pairs,
    filter_current_summaries,
)
from ledgerlight.plans.money.amounts import unpivot_record_amounts, format_source_label
from ledgerlight.plans.money.columns import MONEY_COLUMNS
from ledgerlight.session import parallel_map
from ledgerlight.sources.catalog import Catalog, read_catalog
from ledgerlight.sources.landing import LATEST
from ledgerlight.sources.scratch import pin, scratch_scope
from ledgerlight.sources.warehouse import Warehouse

LEDGER_TABLE = "money_ledger"
PASSTHROUGH_COLUMNS = ("form_type", "tran_id", "memo_code")
STANDARD_COLUMNS = ("tran_date", "party_naml", "party_namf")
# Overrides for tables where the first matching column is not the transaction date or the counterparty name.
COLUMN_OVERRIDES = {
    "s401": {"party_naml": "payee_naml", "party_namf": "payee_namf"},
    "s497": {"tran_date": "ctrib_date"},
}


def resolve_column_mapping(catalog: Catalog, table: str) -> dict[str, str | None]:
    """Map each of the ``STANDARD_COLUMNS`` to its source column in ``table``, or to ``None`` if there is no match."""
    columns = catalog.tables[table]
    return {
        "tran_date": next(
            (column.name for column in columns if column.kind is ColumnKind.DATE), None
        ),
        "party_naml": next(
            (column.name for column in columns if column.name.endswith("_naml")), None
        ),
        "party_namf": next(
            (column.name for column in columns if column.name.endswith("_namf")), None
        ),
        **COLUMN_OVERRIDES.get(table, {}),
    }


def extract_ledger_entries(
    records: DataFrame, catalog: Catalog, tables: Sequence[str]
) -> DataFrame:
    """Return one row per record and money column of ``tables``, without filtering on version or amount."""
    column_mappings = [
        (table, list(resolve_column_mapping(catalog, table).values()))
        for table in tables
    ]
    mapped_records = records.join(
        create_literal_df(
            records.sparkSession, column_mappings, "target string, roles array<string>"
        ),
        "target",
    )
    return unpivot_record_amounts(
        mapped_records,
        filename="filename",
        line_no="line_no",
        table_name="target",
        **{name: column_value_sql(f"'{name}'") for name in PASSTHROUGH_COLUMNS},
        **{
            name: column_value_sql(f"roles[{index}]")
            for index, name in enumerate(STANDARD_COLUMNS)
        },
    )


def build_ledger(entries: DataFrame, filings: DataFrame, names: DataFrame) -> DataFrame:
    """Join current, non-zero ``entries`` to their filer. A joint filing appears once, under its lowest filer ID."""
    filers = get_filing_filer_pairs(filings).groupBy("filing_id")
    filers = filers.agg(
        F.count("*").alias("filers"), F.min("filer_id").alias("filer_id")
    )
    named_filers = lookup_join(
        filers,
        get_latest_names(names).select("filer_id", "full_name"),
        ["filer_id"],
        "left",
    )
    # Join filers to versions first, so the ledger entries go through only one join.
    join_keys = ["table_name", *VERSION_KEY]
    current_versions = filter_current_summaries(
        entries.select(*join_keys).distinct(), ["table_name"]
    ).join(named_filers, "filing_id", "left")
    return lookup_join(
        entries.where("amount != 0"), current_versions, join_keys, nulls_match=True
    ).select(
        "filename",
        "line_no",
        "table_name",
        format_source_label("{column}").alias("column_name"),
        *VERSION_KEY,
        *PASSTHROUGH_COLUMNS,
        F.col("tran_date").cast("date"),
        "party_naml",
        "party_namf",
        "amount",
        F.coalesce("filers", F.lit(0)).alias("filers"),
        "filer_id",
        F.coalesce("full_name", F.lit("")).alias("full_name"),
    )


def _values(records: DataFrame, *columns: str) -> DataFrame:
    return with_fields(records).selectExpr(
        *(f"{column_value_sql(repr(name))} AS {name}" for name in columns)
    )


def money_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    snapshot: str = LATEST,
) -> DataFrame:
    """Write the current itemised lines of a snapshot's money tables to one table, with filer, counterparty and date."""
    catalog = read_catalog(spark, data_dir)
    store = Warehouse(spark, warehouse)
    itemised_tables = [
        table for table in catalog.tables_with("tran_id") if table in MONEY_COLUMNS
    ]

    def read_loadable_records(target_tables: Sequence[str]) -> DataFrame:
        return read_ingest_batch(
            spark, data_dir, catalog, snapshot, target_tables
        ).loadable()

    with scratch_scope(spark):
        line_items, filings, names = parallel_map(
            spark,
            read_loadable_records,
            [itemised_tables, ["filer_filings"], ["filername"]],
        )
        filings = _values(filings, "filing_id", "filer_id").withColumn(
            "filing_id", F.col("filing_id").cast("long")
        )
        names = _values(names, "filer_id", "effect_dt", *NAME_ADDRESS_COLUMNS)
        return store.replace(
            LEDGER_TABLE,
            build_ledger(
                pin(extract_ledger_entries(line_items, catalog, itemised_tables)),
                filings,
                names,
            ),
        )
