"""Aggregate the amounts in each filing's current rows, per money column and in total."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.labels import TOTAL_TYPE, is_plausible_date, format_money
from ledgerlight.functions.values import MONEY_TYPE
from ledgerlight.operators.frames import create_literal_df, union_all
from ledgerlight.operators.ranking import top_n_per_key
from ledgerlight.plans.ingest.records import (
    read_ingest_batch,
    column_value_sql,
    with_fields,
)
from ledgerlight.plans.money.amendments import VERSION_KEY, sum_current_versions
from ledgerlight.plans.money.columns import (
    MONEY_COLUMNS,
    AMOUNT_SOURCES,
    get_money_tables,
)
from ledgerlight.sources.catalog import read_catalog
from ledgerlight.sources.landing import LATEST
from ledgerlight.sources.tables import TableReader

CELL_SCHEMA = f"filing_id bigint, amend_id int, source int, amount {MONEY_TYPE}"
# Maps each schedule to the detail table whose total is declared on the schedule's line 1.
SCHEDULES = {"A": "rcpt", "E": "expn"}


def unpivot_amounts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the money columns of ``tables``. Null amounts are kept, as they may determine the current version."""

    def unpivot_table(table: str) -> DataFrame:
        stack_args = [
            f"{AMOUNT_SOURCES.index((table, column))}, {column}"
            for column in MONEY_COLUMNS[table]
        ]
        return tables[table].selectExpr(
            *VERSION_KEY,
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (source, amount)",
        )

    return union_all(
        [create_literal_df(spark, [], CELL_SCHEMA), *map(unpivot_table, tables)]
    )


def unpivot_record_amounts(records: DataFrame, **extra: str) -> DataFrame:
    """Unpivot loadable ingest records like ``unpivot_amounts``. ``extra`` maps additional columns to SQL expressions."""
    money_column_lookup = create_literal_df(
        records.sparkSession,
        [
            (table, AMOUNT_SOURCES.index((table, columns[0])), columns)
            for table, columns in MONEY_COLUMNS.items()
        ],
        "target string, first_source int, money_columns array<string>",
    )
    return (
        with_fields(records.join(money_column_lookup, "target"))
        .selectExpr(
            f"""bigint({column_value_sql("'filing_id'")}) AS filing_id""",
            f"""int({column_value_sql("'amend_id'")}) AS amend_id""",
            *(f"{expression} AS {name}" for name, expression in extra.items()),
            "first_source",
            f"transform(money_columns, name -> {column_value_sql('name')}) AS amounts",
        )
        .selectExpr("*", "posexplode_outer(amounts) AS (place, amount)")
        .selectExpr(
            *VERSION_KEY,
            "first_source + place AS source",
            f"cast(amount AS {MONEY_TYPE}) AS amount",
            *extra,
        )
    )


def sum_current_amounts(amounts: DataFrame) -> DataFrame:
    """Sum the amounts in each filing's current rows per ``source``.

    Amounts are pre-aggregated per version before the shuffle, so large filings do not cause skew. The sums are
    then repartitioned by filing once, and downstream per-filing aggregations reuse that partitioning.
    """
    version_sums = (
        amounts.where("filing_id IS NOT NULL")
        .groupBy(*VERSION_KEY, "source")
        .agg(F.sum("amount").alias("amount"))
    )
    by_source = version_sums.repartition("filing_id").groupBy("filing_id", "source")
    return by_source.agg(
        sum_current_versions("amount").cast(TOTAL_TYPE).alias("amount")
    )


def get_nonzero_current_sums(amounts: DataFrame) -> DataFrame:
    """Return the current sums shown in reports, excluding nulls and zeros."""
    return sum_current_amounts(amounts).where("amount != 0")


def format_source_label(template: str) -> Column:
    """Format the row's ``source`` as a label, using a template with ``table`` and ``column`` placeholders."""
    labels_sql = ", ".join(
        f"'{template.format(table=table, column=column)}'"
        for table, column in AMOUNT_SOURCES
    )
    return F.expr(f"array({labels_sql})[source]")


def with_source_labels(sums: DataFrame) -> DataFrame:
    return sums.select(
        "filing_id",
        format_source_label("{table}").alias("table_name"),
        format_source_label("{column}").alias("column_name"),
        "amount",
    )


def compute_filing_totals(sums: DataFrame) -> DataFrame:
    """Return each filing's sums as one string, plus a total that includes both declared summaries and their line items."""
    labelled_amount = F.struct(
        "source",
        F.concat(
            format_source_label("{table}-{column}: "), format_money("amount")
        ).alias("text"),
    )
    return sums.groupBy("filing_id").agg(
        F.array_join(F.sort_array(F.collect_list(labelled_amount))["text"], "; ").alias(
            "amounts"
        ),
        F.sum("amount").cast(TOTAL_TYPE).alias("amounts_sum"),
    )


def read_sums(tables: TableReader) -> DataFrame:
    return get_nonzero_current_sums(
        unpivot_amounts(tables.spark, get_money_tables(tables))
    )


def get_largest_filings(filings: DataFrame, totals: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` filings by total for each form and year of first filing."""
    candidates = (
        filings.dropna(subset=["form_id", "filing_id"])
        .where(is_plausible_date())
        .groupBy("form_id", "filing_id")
        .agg(F.year(F.min("filing_date")).alias("filing_year"))
        .join(totals, "filing_id", "left")
        .fillna(0, ["amounts_sum"])
    )
    ranked = top_n_per_key(
        candidates,
        ["form_id", "filing_year"],
        [F.desc("amounts_sum"), "filing_id"],
        limit,
    )
    return ranked.select(
        "form_id", "filing_year", "position", "filing_id", "amounts_sum"
    )


def reconcile_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile the totals declared in ``smry`` with the itemised lines, excluding memo entries."""

    def select_amounts(
        table: str, schedule: str, condition: str, amount_column: str
    ) -> DataFrame:
        # Keep excluded rows with a null amount, because they still determine which version is current.
        amount_sql = f"if(form_type = '{schedule}' AND {condition}, coalesce({amount_column}, 0), null) AS amount"
        return tables[table].selectExpr(
            *VERSION_KEY, f"'{schedule} {table}' AS source", amount_sql
        )

    declared = (
        select_amounts("smry", schedule, "line_item = '1'", "amount_a")
        for schedule in SCHEDULES
    )
    itemised = (
        select_amounts(table, schedule, "memo_code IS NULL", "amount")
        for schedule, table in SCHEDULES.items()
    )
    return (
        sum_current_amounts(union_all([*declared, *itemised]))
        .where("amount IS NOT NULL")
        .groupBy("filing_id", F.substring_index("source", " ", 1).alias("schedule"))
        .agg(
            F.expr("max(amount) FILTER (WHERE source LIKE '% smry') AS declared"),
            F.expr("max(amount) FILTER (WHERE source NOT LIKE '% smry') AS itemised"),
        )
        .withColumn(
            "difference",
            F.expr("coalesce(declared, 0) - coalesce(itemised, 0)").cast(TOTAL_TYPE),
        )
        .selectExpr(
            "*",
            """CASE
                WHEN difference = 0 THEN 'match'
                WHEN declared IS NULL THEN 'no_summary'
                WHEN itemised IS NULL THEN 'no_lines'
                ELSE 'mismatch'
            END AS status""",
        )
    )


def filing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each money column per filing over its current amendment."""
    return with_source_labels(read_sums(TableReader(spark, data_dir))).withColumn(
        "amount_text", format_money("amount")
    )


def filing_amount_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's labelled amounts and grand total, as shown in listings."""
    return compute_filing_totals(read_sums(TableReader(spark, data_dir)))


def snapshot_filing_amounts(
    spark: SparkSession, data_dir: str, *, snapshot: str = LATEST
) -> DataFrame:
    """Sum every money column of every money table per filing, reading directly from a landed snapshot."""
    catalog = read_catalog(spark, data_dir)
    records = read_ingest_batch(
        spark, data_dir, catalog, snapshot, list(MONEY_COLUMNS)
    ).loadable()
    return with_source_labels(get_nonzero_current_sums(unpivot_record_amounts(records)))


def top_filings_by_amount(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Find the filings with the largest total amount for each form and year."""
    tables = TableReader(spark, data_dir)
    return get_largest_filings(
        tables["filer_filings"], compute_filing_totals(read_sums(tables)), limit
    )


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the itemised totals that filers declare with the sums of their receipt and payment lines."""
    return reconcile_totals(
        TableReader(spark, data_dir).by_name("smry", *SCHEDULES.values())
    )
