"""Arrow and Hadoop backends for listing and reading the physical files under a directory. Both return the same rows.

With Arrow, executors do all the work and the driver holds no per-file state. Hadoop supports every file system
configured on the cluster and uses the cluster's credentials, but lists files on the driver, as any Spark scan does.

A ``listing`` DataFrame holds each file's ``filename`` (relative to the directory), ``size`` and ``modified_at``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlight.operators.frames import create_literal_df
from ledgerlight.operators.joins import lookup_join, with_join_hint
from ledgerlight.session import parallel_map
from ledgerlight.sources.byte_ranges import ByteRanges
from ledgerlight.sources.digests import (
    compute_file_stats,
    compute_file_stats_from_lines,
)
from ledgerlight.sources.files import HadoopFileSystem
from ledgerlight.sources.listing import (
    FOLDER_SCHEMA,
    DirectoryListing,
    list_directory,
    list_files,
)
from ledgerlight.sources.raw import (
    resolve_uri,
    open_with_size_check,
    read_distributed,
    read_line,
    estimate_num_tasks,
)
from ledgerlight.sources.scratch import ScratchDirectory
from ledgerlight.sources.text_scan import scan_lines

FILE_ACCESS_CONF_KEY = "spark.ledgerlight.fileAccess"
LINE_SCHEMA = "filename string, line_no bigint, line_bytes binary"
EPOCH = datetime(1970, 1, 1)


class ArrowFileAccess:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.root = resolve_uri(spark, folder)

    def names(self, folder: str) -> list[str]:
        return sorted(
            entry.base_name for entry in list_directory(f"{self.root}/{folder}")
        )

    def list_files(
        self,
        paths: DataFrame,
        scratch: ScratchDirectory,
        known_folders: DataFrame | None = None,
    ) -> DirectoryListing:
        return list_files(self.root, paths, scratch, known_folders)

    def lines(self, listing: DataFrame, counted: bool) -> tuple[DataFrame, int | None]:
        """Return all lines and the stride of the gaps in their line numbers.

        If ``counted`` is true, lines are counted first so that their numbers are contiguous.
        """
        reader = ByteRanges(self.root, listing)
        return reader.lines(counted).drop("offset"), (
            reader.stride if reader.splits_a_file else None
        )

    def first_lines(self, listing: DataFrame) -> DataFrame:
        root = self.root

        def read_first_line(filename: str, size: int) -> Iterator[pa.RecordBatch]:
            with open_with_size_check(f"{root}/{filename}", size) as file:
                yield pa.record_batch(
                    {
                        "filename": [filename],
                        "line_no": [1],
                        "line_bytes": [read_line(file, 0)],
                    }
                )

        files = listing.select("filename", "size")
        return read_distributed(
            files,
            estimate_num_tasks(self.spark, files.count()),
            read_first_line,
            LINE_SCHEMA,
        )

    def describe(self, listing: DataFrame) -> DataFrame:
        return compute_file_stats(self.root, listing)


class HadoopFileAccess:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark, folder)
        self.root = self._files.absolute(folder).rstrip("/")

    def names(self, folder: str) -> list[str]:
        return self._files.names(f"{self.root}/{folder}")

    def list_files(
        self,
        paths: DataFrame,
        scratch: ScratchDirectory,
        known_folders: DataFrame | None = None,
    ) -> DirectoryListing:
        """List the files under ``paths`` recursively.

        Directory modification times are unreliable on an arbitrary file system, so ``known_folders`` is
        ignored and no directories are recorded for later listings.
        """
        entries = (
            file
            for (path,) in paths.collect()
            for file in self._files.walk(self.root, path)
        )
        rows = [
            (path, size, EPOCH + timedelta(milliseconds=mtime_ms))
            for path, size, mtime_ms in entries
        ]
        files = create_literal_df(
            self.spark, rows, "path string, size bigint, modified_at timestamp_ntz"
        )
        return DirectoryListing(
            scratch.pin(files),
            create_literal_df(self.spark, [], FOLDER_SCHEMA),
            has_news=False,
        )

    def lines(self, listing: DataFrame, counted: bool) -> tuple[DataFrame, None]:
        """Return all lines. Line numbers are always contiguous, so the stride is ``None``."""
        return scan_lines(self.root, listing), None

    def first_lines(self, listing: DataFrame) -> DataFrame:
        def read_first_line(filename: str) -> tuple[str, int, bytes]:
            return filename, 1, self._files.first_line(f"{self.root}/{filename}")

        filenames = [row.filename for row in listing.select("filename").collect()]
        return create_literal_df(
            self.spark,
            parallel_map(self.spark, read_first_line, filenames),
            LINE_SCHEMA,
        )

    def describe(self, listing: DataFrame) -> DataFrame:
        modification_times = with_join_hint(listing.select("filename", "modified_at"))
        return compute_file_stats_from_lines(
            lookup_join(
                scan_lines(self.root, listing), modification_times, ["filename"]
            )
        )


FileAccess = ArrowFileAccess | HadoopFileAccess


def create_file_access(spark: SparkSession, folder: str) -> FileAccess:
    """Return the Arrow backend if it can list ``folder``, otherwise fall back to Hadoop.

    Set ``spark.ledgerlight.fileAccess`` to force either backend.
    """
    backend = spark.conf.get(FILE_ACCESS_CONF_KEY, "auto")
    if backend not in ("auto", "arrow", "hadoop"):
        raise ValueError(
            f"{FILE_ACCESS_CONF_KEY} is '{backend}', but must be auto, arrow or hadoop."
        )
    if backend != "hadoop":
        try:
            access = ArrowFileAccess(spark, folder)
            access.names("")
            return access
        except (pa.ArrowException, OSError) as error:
            if backend == "arrow":
                raise
            logging.getLogger(__name__).warning(
                "%s is read through Hadoop, as Arrow cannot list it: %s", folder, error
            )
    return HadoopFileAccess(spark, folder)
