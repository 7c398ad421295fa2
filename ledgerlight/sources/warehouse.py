"""Versioned Parquet tables that store job output.

Spark's overwrite mode deletes a table before writing its replacement, so an interrupted job leaves
nothing to read. Here every write goes to a new directory and is then committed with a small numbered
JSON manifest that lists the table's directories::

    <root>/<table>/<random name>/part-*.parquet
    <root>/<table>/_versions/00000007.json

Commits are atomic, so readers never see a partially written version. A table consists of named *parts*;
rewriting a part replaces it, which makes appends idempotent. Each table supports one writer at a time.
Only ``discard`` deletes data.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlight.operators.frames import to_struct_type, create_literal_df, union_all
from ledgerlight.operators.joins import lookup_join
from ledgerlight.operators.ranking import first_per_key
from ledgerlight.sources.files import HadoopFileSystem, ManagedDirectory
from ledgerlight.sources.scratch import ScratchDirectory

MOST_UNFOLDED = 12
DATA_FOLDER_PATTERN = re.compile("[0-9a-f]{32}")

_written_in_this_run: dict[str, ManagedDirectory] = {}


@dataclass(frozen=True)
class TableVersion:
    """A table version: its schema, the path of each part, and writer-supplied metadata (``notes``)."""

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    parts: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def folders(self) -> set[str]:
        return {path.split("/")[0] for path in self.parts.values()}

    @property
    def content(self) -> str:
        """A hash of the part paths, equal for versions that consist of the same files."""
        return hashlib.sha256(
            "\n".join(sorted(self.parts.values())).encode()
        ).hexdigest()


@dataclass(frozen=True)
class StagedWrite:
    """Data files that have been written but not yet committed to their table."""

    table: str
    schema: StructType
    parts: Mapping[str, str] = field(default_factory=dict)


def hash_bucket(keys: Sequence[str | Column], buckets: int | Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


def relative_file_path() -> Column:
    """Return each row's source file path relative to the table directory. The table must be unpartitioned."""
    return F.substring_index("_metadata.file_path", "/", -2)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the warehouse at ``root``, or create one in scratch space if ``root`` is omitted."""
        root = root or ScratchDirectory(spark).new_path()
        self.spark = spark
        self._fs = HadoopFileSystem(spark, root)
        self.root = self._fs.absolute(root)
        self._last_seen: dict[str, TableVersion] = {}

    def __contains__(self, table: str) -> bool:
        return self._fs.exists(self._version_file(table, 1))

    def tables(self) -> list[str]:
        return [
            name
            for name in self._fs.names(self.root)
            if "." not in name and name in self
        ]

    def imported_tables(self) -> list[str]:
        """List the tables loaded from a snapshot, excluding reports, copies and logs."""
        return [table for table in self.tables() if self.note(table, "snapshot")]

    def version(self, table: str) -> TableVersion:
        """Return the table's current version, or version 0 if it has never been written."""
        latest = self._last_seen.get(table, TableVersion())
        if self._fs.exists(self._version_file(table, latest.number + 1)):
            files = self._fs.names(f"{self.root}/{table}/_versions")
            number = max(
                int(name.removesuffix(".json"))
                for name in files
                if name.endswith(".json")
            )
            latest = self._last_seen[table] = self._read_version(table, number)
        return latest

    def history(self, table: str) -> Iterator[TableVersion]:
        """Iterate over the table's versions, newest first."""
        return (
            self._read_version(table, number)
            for number in range(self.version(table).number, 0, -1)
        )

    def note(self, table: str, name: str, default: Any = None) -> Any:
        return self.version(table).notes.get(name, default)

    def read(self, table: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current version of the table, or only the given parts. Later writes do not affect the result."""
        version = self.version(table)
        if not version.number:
            raise LookupError(f"No table '{table}' in {self.root}")
        selected_parts = {
            part: folder
            for part, folder in version.parts.items()
            if parts is None or part in parts
        }
        staged = StagedWrite(table, version.schema, selected_parts)
        keys = version.notes.get("keys")
        return (
            self._newest_rows(staged, keys)
            if keys and len(selected_parts) > 1
            else self.read_draft(staged)
        )

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        if not staged.parts:
            return create_literal_df(self.spark, [], staged.schema)
        folders = (
            f"{self.root}/{staged.table}/{folder}" for folder in staged.parts.values()
        )
        df = self.spark.read.schema(staged.schema).parquet(*folders)
        return (
            df if df.columns == staged.schema.names else df.select(*staged.schema.names)
        )

    def read_or_empty(
        self, table: str, schema: str | StructType, parts: Collection[str] | None = None
    ) -> DataFrame:
        return (
            self.read(table, parts)
            if table in self
            else create_literal_df(self.spark, [], schema)
        )

    def row_counts(self, tables: Iterable[str]) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each non-empty table, in one pass over the Parquet footers."""
        folders = [
            f"{self.root}/{table}/{name}"
            for table in tables
            for name in self.version(table).parts.values()
        ]
        if not folders:
            return create_literal_df(
                self.spark, [], "table_name string, row_count bigint"
            )
        df = (
            self.spark.read.schema(StructType())
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )
        file_counts_df = df.groupBy(F.col("_metadata.file_path").alias("path")).count()
        table_name = F.regexp_extract(
            "path", f".*/([^/]+)/{DATA_FOLDER_PATTERN.pattern}/", 1
        )
        return file_counts_df.groupBy(table_name.alias("table_name")).agg(
            F.sum("count").alias("row_count")
        )

    def unused_folders(
        self, table: str, kept: Iterable[TableVersion] | None = None
    ) -> list[str]:
        """List directories, including uncommitted writes, that no ``kept`` version (default: current) references."""
        referenced = set().union(
            *(
                version.folders
                for version in ([self.version(table)] if kept is None else kept)
            )
        )
        data_folders = filter(
            DATA_FOLDER_PATTERN.fullmatch, self._fs.names(f"{self.root}/{table}")
        )
        return [
            f"{self.root}/{table}/{name}"
            for name in data_folders
            if name not in referenced
        ]

    @staticmethod
    def discard(folder: str) -> bool:
        """Delete an unreferenced directory if this run wrote it, and return whether it was deleted."""
        managed_dir = _written_in_this_run.get(folder)
        if removed := bool(managed_dir and managed_dir.remove()):
            del _written_in_this_run[folder]
        return removed

    def write(
        self,
        table: str,
        rows: DataFrame,
        part: str = "all",
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> StagedWrite:
        """Stage ``rows`` as a single part. Readers do not see it until the staged write is published."""
        folder = self._fs.new_folder(f"{self.root}/{table}")
        _written_in_this_run[folder.path] = folder
        rows.write.options(**(options or {})).partitionBy(*partition_by).parquet(
            folder.path
        )
        return StagedWrite(table, rows.schema, {part: folder.path.rpartition("/")[2]})

    def write_parts(
        self,
        table: str,
        rows: DataFrame,
        part_col: Column,
        sort_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> StagedWrite:
        """Stage one part per distinct value of ``part_col``.

        Rows are rebalanced by part, with large parts split across tasks. If ``sort_by`` is given, rows are
        sorted within their existing partitions instead, without a shuffle.
        """
        df = rows.withColumn("_part", part_col)
        df = (
            df.sortWithinPartitions("_part", *sort_by)
            if sort_by
            else df.hint("rebalance", "_part")
        )
        (folder,) = self.write(
            table, df, partition_by=["_part"], options=options
        ).parts.values()
        subdirs = [
            name
            for name in self._fs.names(f"{self.root}/{table}/{folder}")
            if name.startswith("_part=")
        ]
        return StagedWrite(
            table,
            rows.schema,
            {unquote(name.partition("=")[2]): f"{folder}/{name}" for name in subdirs},
        )

    def publish(self, staged: StagedWrite, **notes: Any) -> None:
        """Commit the staged write, replacing the entire table."""
        self._commit(
            staged.table,
            TableVersion(
                self.version(staged.table).number + 1,
                staged.schema,
                staged.parts,
                notes,
            ),
        )

    def publish_parts(
        self, staged: StagedWrite, dropping: Collection[str] = (), **notes: Any
    ) -> None:
        """Add or replace the staged parts and drop those in ``dropping``, preserving all other parts and metadata."""
        current = self.version(staged.table)
        retained = {
            part: folder
            for part, folder in current.parts.items()
            if part not in {*dropping, *staged.parts}
        }
        if retained and current.schema.simpleString() != staged.schema.simpleString():
            raise ValueError(
                f"The new rows do not have the columns of table '{staged.table}'."
            )
        parts = {**retained, **staged.parts}
        self._commit(
            staged.table,
            TableVersion(
                current.number + 1, staged.schema, parts, {**current.notes, **notes}
            ),
        )

    def drop_parts(self, table: str, parts: Collection[str]) -> None:
        self.publish_parts(
            StagedWrite(table, self.version(table).schema), dropping=parts
        )

    def annotate(self, table: str, schema: str | StructType, **notes: Any) -> None:
        """Update a table's metadata without changing its rows. A missing table is created empty with ``schema``."""
        self.publish_parts(StagedWrite(table, to_struct_type(schema)), **notes)

    def replace(self, table: str, rows: DataFrame, **notes: Any) -> DataFrame:
        """Replace the table with ``rows`` and return the stored copy."""
        self.publish(self.write(table, rows), **notes)
        return self.read(table)

    def put(self, table: str, part: str, rows: DataFrame, **notes: Any) -> None:
        """Append ``rows`` as the named part, replacing any existing part with that name."""
        self.publish_parts(self.write(table, rows, part), **notes)

    def rewrite_files(
        self,
        table: str,
        files: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Rewrite ``files``, given as ``relative_file_path`` values, by applying ``transform`` to their rows.

        Other files in the same directories stay in place, and each becomes a separate part.
        """
        current = self.version(table)
        affected_folders = {file.partition("/")[0] for file in files}
        existing_parts = {
            part: path
            for part, path in current.parts.items()
            if path not in affected_folders
        }
        for folder in affected_folders & set(current.parts.values()):
            paths = (
                f"{folder}/{name}"
                for name in self._fs.names(f"{self.root}/{table}/{folder}")
            )
            existing_parts |= {
                path: path for path in paths if path.endswith(".parquet")
            }
        transformed_df = transform(
            self.read_draft(
                StagedWrite(table, current.schema, {file: file for file in files})
            )
        )
        staged = self.write(table, transformed_df, f"edited-{current.number + 1}")
        unchanged_parts = {
            part: path for part, path in existing_parts.items() if path not in files
        }
        self.publish(
            StagedWrite(table, staged.schema, {**unchanged_parts, **staged.parts}),
            **notes,
        )

    def upsert(self, table: str, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates_df`` into the table by ``keys``.

        Updates are appended as a new part and merged on read, with the newest part winning for each key.
        Parts of similar size are compacted, which limits both the number of parts and write amplification.
        """
        current = self.version(table)
        staged = self.write(table, updates_df, str(current.number + 1))
        parts = [*current.parts.items(), *staged.parts.items()]
        if len(parts) > MOST_UNFOLDED:
            sizes = [
                self._fs.size(f"{self.root}/{table}/{folder}") for _, folder in parts
            ]
            start = len(parts) - 2
            while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
                start -= 1
            compacted_df = self._newest_rows(
                StagedWrite(table, staged.schema, dict(parts[start:])), keys
            )
            parts[start:] = self.write(
                table, compacted_df, str(current.number + 1)
            ).parts.items()
        self.publish(StagedWrite(table, staged.schema, dict(parts)), keys=list(keys))

    def _newest_rows(self, staged: StagedWrite, keys: Sequence[str]) -> DataFrame:
        """Return the latest row per key across parts. The first and largest part is only anti-joined, not ranked."""
        base_df, *delta_dfs = (
            self.read_draft(replace(staged, parts=dict([part])))
            for part in staged.parts.items()
        )
        updates_df = union_all(
            df.withColumn("_age", F.lit(-index)) for index, df in enumerate(delta_dfs)
        )
        latest_df = first_per_key(updates_df, keys, ["_age"]).drop("_age")
        return lookup_join(
            base_df, updates_df.select(*keys), keys, "anti", nulls_match=True
        ).unionByName(latest_df)

    def _version_file(self, table: str, number: int) -> str:
        return f"{self.root}/{table}/_versions/{number:08d}.json"

    def _read_version(self, table: str, number: int) -> TableVersion:
        manifest = json.loads(self._fs.read_text(self._version_file(table, number)))
        return TableVersion(
            number,
            StructType.fromJson(manifest["schema"]),
            manifest["parts"],
            manifest["notes"],
        )

    def _commit(self, table: str, version: TableVersion) -> None:
        manifest = json.dumps(
            {
                "schema": version.schema.jsonValue(),
                "parts": version.parts,
                "notes": version.notes,
            }
        )
        self._fs.create_text(self._version_file(table, version.number), manifest)
        self._last_seen[table] = version


def open_existing_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open a warehouse, raising if it has no imported tables so that a mistyped path is not treated as empty."""
    store = Warehouse(spark, root)
    if not store.imported_tables():
        raise LookupError(f"No table has been imported into {store.root}.")
    return store
