"""Upsert the daily receipt files into one table, soft-deleting withdrawn line items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.paths import extract_snapshot, get_target_table
from ledgerlight.operators.ranking import first_per_key
from ledgerlight.plans.ingest.loader import SnapshotLoader
from ledgerlight.plans.ingest.quarantine import LINEAGE_COLUMNS
from ledgerlight.plans.ingest.records import Delivery, row_text_sql, parse_typed_rows
from ledgerlight.session import run_concurrently
from ledgerlight.sources.catalog import ColumnSpec
from ledgerlight.sources.numbering import LineNumbering
from ledgerlight.sources.scratch import ScratchDirectory

MERGED_RECEIPTS_TABLE = "merged_receipts"
KEYLESS_RECEIPTS_TABLE = "keyless_receipts"
LINE_KEY = ["filing_id", "amend_id", "line_item"]
HAS_KEY_SQL = " AND ".join(f"{column} IS NOT NULL" for column in LINE_KEY)
HISTORY_COLUMN_TYPES = {
    "first_snapshot": "string",
    "last_snapshot": "string",
    "withdrawn": "boolean",
}


def extract_keyed_receipts(batch: Delivery, columns: Sequence[ColumnSpec]) -> DataFrame:
    """Return the batch's receipts as ``row_text``, with only the line key parsed. Rejects keep only their lineage."""
    valid_row_text = F.expr(f"if(reason IS NULL, {row_text_sql()}, null)")
    records_df = batch.checked().withColumns(
        {"snapshot": extract_snapshot("filename"), "row_text": valid_row_text}
    )
    passthrough_columns = ["snapshot", *LINEAGE_COLUMNS, "row_text"]
    return parse_typed_rows(records_df, columns, passthrough_columns).select(
        *passthrough_columns, *LINE_KEY
    )


def merge_receipts(
    existing_df: DataFrame, receipts_df: DataFrame, columns: Sequence[ColumnSpec]
) -> DataFrame:
    """Merge one snapshot into the existing table, keeping the last receipt per key by filename and line number."""
    deduplicated_df = first_per_key(
        receipts_df, LINE_KEY, [F.desc("filename"), F.desc("line_no")]
    )
    upserts_df = deduplicated_df.join(
        existing_df.select(*LINE_KEY, "first_snapshot"), LINE_KEY, "left"
    ).selectExpr(
        "row_text",
        "coalesce(first_snapshot, snapshot) AS first_snapshot",
        "snapshot AS last_snapshot",
        "false AS withdrawn",
    )
    withdrawn_df = existing_df.join(
        receipts_df.select(*LINE_KEY).distinct(), LINE_KEY, "anti"
    )
    return withdrawn_df.withColumn("withdrawn", F.lit(True)).unionByName(
        parse_typed_rows(upserts_df, columns, list(HISTORY_COLUMN_TYPES))
    )


def upsert_receipts(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Upsert each new snapshot's receipts by line key, flagging rows missing from the snapshot as withdrawn.

    Receipts with an incomplete key are stored in a separate table. Each merge is published atomically.
    """
    loader = SnapshotLoader.open(spark, data_dir, warehouse)
    store = loader.store
    columns = loader.catalog.tables["rcpt"]
    schema = loader.catalog.schema("rcpt")
    for name, data_type in HISTORY_COLUMN_TYPES.items():
        schema.add(name, data_type)

    def merge_snapshot(
        staged_df: DataFrame, numbering: LineNumbering, snapshot: str
    ) -> None:
        receipts_df = staged_df.where(F.col("snapshot") == snapshot)
        keyless_df = receipts_df.where(
            f"row_text IS NOT NULL AND NOT ({HAS_KEY_SQL})"
        ).drop("knit")
        existing_df = store.read_or_empty(MERGED_RECEIPTS_TABLE, schema)
        staged_write, _ = run_concurrently(
            spark,
            lambda: store.write(
                MERGED_RECEIPTS_TABLE,
                merge_receipts(existing_df, receipts_df.where(HAS_KEY_SQL), columns),
            ),
            lambda: store.put(
                KEYLESS_RECEIPTS_TABLE,
                snapshot,
                numbering.close_gaps(keyless_df, receipts_df),
            ),
        )
        store.publish(staged_write, merged_up_to=snapshot)

    pending_snapshots = loader.landing.snapshots_after(
        store.note(MERGED_RECEIPTS_TABLE, "merged_up_to", "")
    )
    if pending_snapshots:
        source_files = loader.landing.data_files(*pending_snapshots).where(
            get_target_table("filename") == "rcpt"
        )
        batch = Delivery.landed(source_files, loader.catalog)
        with ScratchDirectory(spark) as scratch:
            staged_df = scratch.pin(
                extract_keyed_receipts(batch, columns), partition_by=["snapshot"]
            )
            for snapshot in pending_snapshots:
                merge_snapshot(staged_df, batch.numbering, snapshot)
    detail_columns = ["tran_id", "ctrib_naml", "rcpt_date", "amount"]
    return store.read_or_empty(MERGED_RECEIPTS_TABLE, schema).select(
        *LINE_KEY, *detail_columns, *HISTORY_COLUMN_TYPES
    )
