"""Quarantine records that cannot be loaded, along with their lineage, raw bytes and rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.lines import count_fields
from ledgerlight.functions.paths import in_snapshot
from ledgerlight.operators.joins import lookup_join
from ledgerlight.plans.ingest.records import read_ingest_batch
from ledgerlight.sources.catalog import read_catalog
from ledgerlight.sources.warehouse import Warehouse

REJECTS_TABLE = "rejects"
LINEAGE_SCHEMA = "filename string, line_no bigint, knit boolean"
REJECTS_SCHEMA = f"""{LINEAGE_SCHEMA}, target string, reason string,
    field_count int, failed_fields int, record_text string, line_bytes binary, lot string"""
LINEAGE_COLUMNS = ("filename", "line_no", "knit")
# Rejection details stored alongside a record's lineage columns; null if the record passed validation.
REJECTION_SQL = f"""if(reason IS NULL, null, struct(
    target,
    reason,
    {count_fields("text")} AS field_count,
    array_size(failing) AS failed_fields,
    text AS record_text,
    line_bytes
)) AS rejection"""


def extract_rejects(records: DataFrame) -> DataFrame:
    """Filter to rejected records and flatten their ``rejection`` struct into quarantine rows."""
    return records.where("rejection.reason IS NOT NULL").select(
        *LINEAGE_COLUMNS, "rejection.*"
    )


def read_rejects(store: Warehouse, snapshot: str) -> DataFrame:
    return store.read_or_empty(REJECTS_TABLE, REJECTS_SCHEMA).where(
        in_snapshot("filename", snapshot)
    )


def replace_rejects(
    store: Warehouse, files: DataFrame, rejects: DataFrame, source: str = "import"
) -> None:
    """Replace all existing rejects for ``files`` with ``rejects``.

    Each call adds one ``lot`` partition, named after its ``source``. Only partitions that contain rejects
    from these files are rewritten.
    """
    version = store.version(REJECTS_TABLE)
    output_df = rejects.withColumn("lot", F.lit(f"{source}-{version.number + 1}"))
    stale_partitions: set[str] = set()
    if version.parts:
        filenames_df = files.select("filename")
        partitions_df = (
            lookup_join(store.read(REJECTS_TABLE), filenames_df, ["filename"], "semi")
            .select("lot")
            .distinct()
        )
        stale_partitions = {row.lot for row in partitions_df.collect()}
        output_df = output_df.unionByName(
            lookup_join(
                store.read(REJECTS_TABLE, stale_partitions),
                filenames_df,
                ["filename"],
                "anti",
            )
        )
    store.publish_parts(
        store.write_parts(REJECTS_TABLE, output_df, F.col("lot")),
        dropping=stale_partitions,
    )


def import_rejects(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Quarantine every landed record that cannot be loaded, with its lineage and rejection reason."""
    store = Warehouse(spark, warehouse)
    batch = read_ingest_batch(spark, data_dir, read_catalog(spark, data_dir))
    replace_rejects(
        store,
        batch.files,
        extract_rejects(batch.rejected().selectExpr(*LINEAGE_COLUMNS, REJECTION_SQL)),
    )
    return store.read(REJECTS_TABLE).select(
        "filename", "line_no", "reason", "field_count", "failed_fields", "record_text"
    )


def reject_field_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each rejected record's fields with its header columns by position, to show where they are misaligned."""
    return (
        read_ingest_batch(spark, data_dir, read_catalog(spark, data_dir))
        .rejected()
        .where("reason != 'encoding'")
        .selectExpr(
            "filename",
            "line_no",
            "posexplode(arrays_zip(names, fields)) AS (position, pair)",
        )
        .selectExpr(
            "filename",
            "line_no",
            "position",
            "coalesce(pair.names, 'MISSING') AS column_name",
            "coalesce(pair.fields, 'MISSING') AS field_value",
            """CASE
                WHEN pair.names IS NULL THEN 'record_only'
                WHEN pair.fields IS NULL THEN 'header_only'
                ELSE 'both'
            END AS side""",
        )
    )
