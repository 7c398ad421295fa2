"""Read a job's input tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.session import parallel_map
from ledgerlight.sources.files import HadoopFileSystem
from ledgerlight.sources.warehouse import Warehouse

PARQUET_SUFFIX = ".parquet"


def get_file_stream_options(files_per_batch: int | None) -> dict[str, str | int]:
    """Return file source options. The age limit is very high because copied or extracted files keep old mtimes."""
    return {
        "maxFileAge": "36500d",
        **({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}),
    }


class TableReader:
    """Reader for the tables in a data directory: ``<name>.parquet`` files or directories, or warehouse tables.

    This lets reports run the same way on external exports and on imported tables.
    If ``snapshot`` is set, membership checks match only the warehouse tables loaded from that snapshot.
    """

    def __init__(self, spark: SparkSession, data_dir: str, snapshot: str | None = None):
        self.spark = spark
        self._snapshot = snapshot
        self._folder = data_dir.rstrip("/")
        self._entries = HadoopFileSystem(spark, data_dir).names(data_dir)
        if not self._entries:
            raise FileNotFoundError(f"The data folder {data_dir} is missing or empty.")
        self._plain = [
            name.removesuffix(PARQUET_SUFFIX)
            for name in self._entries
            if name.endswith(PARQUET_SUFFIX)
        ]

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self._folder)

    def __contains__(self, name: str) -> bool:
        if name in self._plain:
            return True
        in_warehouse = name in self._entries and name in self._warehouse
        return in_warehouse and self._snapshot in (
            None,
            self._warehouse.note(name, "snapshot"),
        )

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self.spark.read.parquet(self._path(name))
            if name in self._plain
            else self._warehouse.read(name)
        )

    def is_imported(self, name: str) -> bool:
        """Return whether ``name`` is a warehouse table loaded from a snapshot."""
        return (
            name not in self._plain
            and self._warehouse.note(name, "snapshot") is not None
        )

    def read_as(self, name: str, schema: str) -> DataFrame:
        """Read a table with a known schema, skipping schema inference."""
        return (
            self.spark.read.schema(schema).parquet(self._path(name))
            if name in self._plain
            else self[name]
        )

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}{PARQUET_SUFFIX}"

    def read(self, *names: str) -> list[DataFrame]:
        """Open several tables in parallel, since each requires a file listing and a Parquet footer read."""
        return parallel_map(self.spark, self.__getitem__, names)

    def by_name(self, *names: str) -> dict[str, DataFrame]:
        return dict(zip(names, self.read(*names)))

    def with_column(self, *columns: str) -> dict[str, DataFrame]:
        """Return the tables that have any of ``columns``. In a warehouse, search only imported tables, not reports."""
        tables = self.by_name(
            *sorted([*self._plain, *filter(self.is_imported, self._warehouse.tables())])
        )
        matching_tables = {
            name: df for name, df in tables.items() if set(columns) & set(df.columns)
        }
        if not matching_tables:
            raise LookupError(
                f"No table in {self._folder} has a column {' or '.join(columns)}"
            )
        return matching_tables

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet table as a stream of its existing and newly added files."""
        if name not in self._plain:
            # Imports overwrite the whole table, so streaming its files would reprocess every row each day.
            raise LookupError(
                f"A stream needs {self._path(name)}; the tables of a warehouse cannot be followed."
            )
        reader = self.spark.readStream.schema(self[name].schema).options(
            **get_file_stream_options(files_per_batch)
        )
        # Use a glob so that the path can be either a single file or a directory.
        return reader.parquet(f"{self._folder}/{{{name}{PARQUET_SUFFIX}}}")
