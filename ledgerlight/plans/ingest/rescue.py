"""Reprocess quarantined records after the catalogue or the records themselves have been corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators.joins import lookup_join
from ledgerlight.plans.ingest.loader import stage_records
from ledgerlight.plans.ingest.quarantine import (
    LINEAGE_COLUMNS,
    extract_rejects,
    replace_rejects,
)
from ledgerlight.plans.ingest.records import (
    validate_records,
    parse_typed_rows,
    with_fields,
)
from ledgerlight.session import parallel_map, run_concurrently
from ledgerlight.sources.catalog import Catalog
from ledgerlight.sources.scratch import ScratchDirectory
from ledgerlight.sources.warehouse import Warehouse


def revalidate_rejects(rejects: DataFrame, files: DataFrame) -> DataFrame:
    """Validate the ``record_text`` of quarantined records against the metadata in ``files``, without further repairs."""
    records = with_fields(
        rejects.selectExpr(*LINEAGE_COLUMNS, "line_bytes", "record_text AS text")
    )
    return validate_records(lookup_join(records, files, ["filename"]))


def load_recovered_records(
    store: Warehouse,
    catalog: Catalog,
    files: DataFrame,
    rejects: DataFrame,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Append the ``rejects`` that now pass validation to their tables, and return all rejects as staged records.

    The rows are written to a part named after their quarantine batch (``lot``). Until ``release_from_quarantine``
    replaces that batch, a rerun overwrites the part instead of duplicating the rows.
    """
    staged, latest_batches = run_concurrently(
        store.spark,
        lambda: stage_records(revalidate_rejects(rejects, files), scratch),
        rejects.groupBy("target").agg(F.max("lot")).collect,
    )
    recovered_tables = {
        row.loaded_into for row in staged.select("loaded_into").distinct().collect()
    }

    def write_recovered_rows(table_and_batch: tuple[str, str]) -> None:
        table, batch = table_and_batch
        part = f"rescued-from-{batch}"
        if table in recovered_tables or part in store.version(table).parts:
            store.put(
                table,
                part,
                parse_typed_rows(
                    staged.where(F.col("loaded_into") == table), catalog.tables[table]
                ),
            )

    parallel_map(store.spark, write_recovered_rows, latest_batches)
    return staged


def release_from_quarantine(store: Warehouse, staged: DataFrame, source: str) -> None:
    """Remove recovered records from the quarantine. ``staged`` must include every reject from the files it covers."""
    replace_rejects(
        store, staged.select("filename").distinct(), extract_rejects(staged), source
    )


def apply_corrections(
    rejects: DataFrame, corrections: DataFrame, files: DataFrame
) -> DataFrame:
    """Update the ``record_text`` of ``rejects`` from ``corrections``, joining on ``filename`` and ``line_no``.

    A record keeps its original text if its correction also fails validation, or if it has multiple distinct
    corrections. In the latter case it is flagged as ``conflicting``.
    """
    record_key = ["filename", "line_no"]
    candidates = corrections.groupBy(*record_key).agg(
        F.max("record_text").alias("record_text"),
        F.expr("min(record_text) != max(record_text) AS conflicting"),
    )
    validated = revalidate_rejects(
        rejects.drop("record_text").join(
            candidates.where("NOT conflicting"), record_key
        ),
        files,
    )
    valid_corrections = validated.where("reason IS NULL").select(
        *record_key, F.col("text").alias("corrected")
    )
    corrected = rejects.join(candidates.drop("record_text"), record_key, "left").join(
        valid_corrections, record_key, "left"
    )
    return corrected.withColumn(
        "record_text", F.coalesce("corrected", "record_text")
    ).drop("corrected")
