"""The two small lookup tables used by reports. Either may be missing from a newly imported warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlight.operators.frames import create_literal_df
from ledgerlight.operators.ranking import first_per_key, nulls_last
from ledgerlight.sources.tables import TableReader

FORMS_TABLE = "form_type_names"
PERIODS_TABLE = "filing_period"
PERIOD_SCHEMA = "period_id bigint, start_date date, period_type int, period_desc string, deadline date"


def read_periods(tables: TableReader) -> DataFrame:
    """Return one row per reporting period. Imports do not enforce uniqueness, so imported rows are deduplicated."""
    if PERIODS_TABLE not in tables:
        return create_literal_df(tables.spark, [], PERIOD_SCHEMA)
    periods = tables[PERIODS_TABLE]
    if tables.is_imported(PERIODS_TABLE):
        return first_per_key(periods, ["period_id"], nulls_last(*periods.columns))
    return periods


def read_forms(tables: TableReader) -> DataFrame:
    """Return the ``form_type`` to ``form_name`` lookup table.

    The export does not include this table. If it is missing, return every filed form type with a null name.
    """
    if FORMS_TABLE in tables:
        return tables[FORMS_TABLE]
    if "filer_filings" not in tables:
        return create_literal_df(tables.spark, [], "form_type string, form_name string")
    filings = tables["filer_filings"].where("form_id IS NOT NULL")
    return filings.selectExpr(
        "form_id AS form_type", "string(null) AS form_name"
    ).distinct()
