"""Import audit log, with one row per file import attempt.

A run first inserts its files with zero counts and the status ``started``. After the records are
validated it stages the same rows with their actual counts, and after the tables are published it
commits those rows. A file whose table was never published keeps its zero counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators.frames import to_struct_type
from ledgerlight.operators.ranking import assign_surrogate_keys
from ledgerlight.sources.warehouse import StagedWrite, Warehouse

AUDIT_TABLE = "file_imports"
COUNT_COLUMNS = ("num_read", "error_count", "rows_loaded", "knit_count")
AUDIT_SCHEMA = (
    "pk bigint, filename string, target string, run int, import_dt timestamp_ntz, status string, "
    + ", ".join(f"{column} bigint" for column in COUNT_COLUMNS)
)


class AuditLog:
    def __init__(self, store: Warehouse):
        self._store = store

    @property
    def last_run(self) -> int:
        return self._store.note(AUDIT_TABLE, "opened", 0)

    def attempts(self) -> DataFrame:
        return self._store.read_or_empty(AUDIT_TABLE, AUDIT_SCHEMA)

    def completed(self) -> DataFrame:
        return self.attempts().where("status != 'started'")

    def open(self, run_id: int, files: DataFrame) -> None:
        """Insert a row per file using the next available ``pk`` values. Reopening a run overwrites its rows."""
        other_parts = [
            part
            for part in self._store.version(AUDIT_TABLE).parts
            if part != str(run_id)
        ]
        last_pk = (
            other_parts
            and self._store.read(AUDIT_TABLE, other_parts).agg(F.max("pk")).first()[0]
        )
        started_df = assign_surrogate_keys(
            files.select("filename", "target"), "filename", last_pk or 0, "pk"
        ).selectExpr(
            "*",
            f"{run_id} AS run",
            f"timestamp_ntz'{datetime.now(UTC):%Y-%m-%d %H:%M:%S}' AS import_dt",
            "'started' AS status",
            *(f"0L AS {column}" for column in COUNT_COLUMNS),
        )
        self._store.put(
            AUDIT_TABLE, str(run_id), started_df, opened=run_id, outcomes=None
        )

    def draft_outcomes(
        self, run_id: int, files: DataFrame, staged_records: DataFrame
    ) -> StagedWrite:
        counts = staged_records.groupBy("filename").agg(
            F.count("*").alias("records"),
            F.count("loaded_into").alias("loaded"),
            F.count_if("knit").alias("knit"),
        )
        outcomes = (
            self._store.read(AUDIT_TABLE, [str(run_id)])
            .join(files.select("filename", "is_empty", "importable"), "filename")
            .join(counts, "filename", "left")
            .fillna(0, ["records", "loaded", "knit"])
            .selectExpr(
                "pk",
                "filename",
                "target",
                "run",
                "import_dt",
                "CASE WHEN is_empty THEN 'empty' WHEN importable THEN 'loaded' ELSE 'failed' END AS status",
                "if(is_empty, 0, 1) + records + knit AS num_read",
                "records - loaded AS error_count",
                "loaded AS rows_loaded",
                "knit AS knit_count",
            )
        )
        return self._store.write(AUDIT_TABLE, outcomes, str(run_id))

    def expect(self, outcomes: StagedWrite, tables: Sequence[str]) -> None:
        """Record the staged ``outcomes`` as pending. Rows targeting one of ``tables`` apply only once it is published."""
        self._store.annotate(
            AUDIT_TABLE,
            AUDIT_SCHEMA,
            outcomes={"parts": outcomes.parts, "tables": list(tables)},
        )

    def close(self) -> None:
        """Commit the last run's pending outcomes, except those for tables that were never published.

        This relies only on warehouse state, so it also works for crash recovery.
        """
        run_id = self.last_run
        pending = self._store.note(AUDIT_TABLE, "outcomes")
        if not pending:
            return
        staged_write = StagedWrite(
            AUDIT_TABLE, to_struct_type(AUDIT_SCHEMA), pending["parts"]
        )
        unpublished_tables = [
            table
            for table in pending["tables"]
            if self._store.note(table, "run") != run_id
        ]
        if unpublished_tables:
            is_unpublished = F.col("target").isin(unpublished_tables)
            started_df = self._store.read(AUDIT_TABLE, [str(run_id)])
            audit_df = (
                self._store.read_draft(staged_write)
                .where(~is_unpublished)
                .unionByName(started_df.where(is_unpublished))
            )
            staged_write = self._store.write(AUDIT_TABLE, audit_df, str(run_id))
        self._store.publish_parts(staged_write, outcomes=None)
