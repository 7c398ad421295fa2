"""Read landed files as one row per physical line.

Files are stored in ``data/data_YYYYMMDD/<volume>/``. Jobs get the same columns whether the source
is raw files or a ``dump_lines`` table they were already loaded into:

- ``filename``: the path, starting at ``data/``
- ``line_no``: the 1-based line number within the file
- ``line_bytes``: the undecoded line, including its terminator; an empty file yields one empty line
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.paths import (
    in_snapshot,
    is_data_file,
    extract_snapshot,
    get_target_table,
)
from ledgerlight.operators.frames import create_literal_df, union_all
from ledgerlight.operators.joins import lookup_join, with_join_hint
from ledgerlight.sources.access import LINE_SCHEMA, FileAccess, create_file_access
from ledgerlight.sources.digests import compute_file_stats_from_lines
from ledgerlight.sources.files import HadoopFileSystem
from ledgerlight.sources.listing import FOLDER_SCHEMA, DirectoryListing
from ledgerlight.sources.scratch import ScratchDirectory, scratch_scope
from ledgerlight.sources.tables import TableReader, get_file_stream_options
from ledgerlight.sources.warehouse import Warehouse

LINE_TABLE = "dump_lines"
LISTING_SCHEMA = "filename string, size bigint, modified_at timestamp_ntz"

# Aliases for the latest snapshot and the one before it. With only one snapshot, both resolve to it.
LATEST, PREVIOUS = "latest", "previous"
# Matches marker and checksum files such as _SUCCESS: hidden files without an export file extension.
MARKER_FILE_PATTERN = r"/[._][^/]*(?<!TSV|zip)\z"


class ArrivalStream(NamedTuple):
    """A ``stream`` of newly landed data.

    ``unpack`` converts a micro-batch to its files. ``look``, if set, polls for new files and adds them to the stream.
    """

    stream: DataFrame
    unpack: Callable[[DataFrame], LandedFiles]
    look: Callable[[], None] | None = None


class LandedFiles(ABC):
    """A filterable collection of landed files."""

    spark: SparkSession

    @abstractmethod
    def where(self, condition: Column) -> LandedFiles:
        """Filter to the files whose ``filename`` satisfies ``condition``."""

    @abstractmethod
    def among(self, files: DataFrame) -> LandedFiles:
        """Filter to the files listed in ``files.filename``."""

    @abstractmethod
    def files(self) -> DataFrame:
        """Return the ``filename`` of every file."""

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return all lines with exact line numbers. Large raw files need an extra pass to count their lines."""

    @abstractmethod
    def first_lines(self) -> DataFrame:
        """Return the first line of every file without reading the rest."""

    @abstractmethod
    def describe(self) -> DataFrame:
        """Return each file's ``filename``, ``size``, ``line_feeds``, ``sha1_digest`` and ``modified_at``."""

    def lines_with_gaps(self) -> tuple[DataFrame, int | None]:
        """Read all lines in a single pass and return them with the stride of any gaps in their line numbers.

        Use a ``LineNumbering`` with that stride to recover exact line numbers for the rows a job keeps.
        """
        return self.lines(), None

    def ordered_lines(self) -> DataFrame:
        """Read all lines in a single pass, for jobs that do not report line numbers.

        ``line_no`` starts at 1 and increases, but may have gaps.
        """
        return self.lines_with_gaps()[0]

    def within(self, *snapshots: str) -> LandedFiles:
        """Filter to the given snapshots without scanning the others."""
        return self.where(in_snapshot("filename", *snapshots))

    def data_files(self, *snapshots: str) -> LandedFiles:
        return self.within(*snapshots).where(is_data_file("filename"))

    def targets(self, *snapshots: str) -> DataFrame:
        """Return each distinct ``target`` that has a data file in any of the given snapshots."""
        return (
            self.data_files(*snapshots)
            .files()
            .select(get_target_table("filename").alias("target"))
            .distinct()
        )

    @contextmanager
    def unseen(
        self, warehouse: Warehouse, consumer: str, open_snapshots: int | None = None
    ) -> Iterator[LandedFiles]:
        """Yield the files landed since ``consumer`` last exited this context successfully, and possibly older ones.

        By setting ``open_snapshots``, the caller guarantees that, of the snapshots the consumer has already seen,
        only that many of the latest can still receive files.
        """
        yield self

    @cached_property
    def snapshots(self) -> list[str]:
        """The landed snapshots, oldest first. There is at most one per calendar day."""
        return sorted(
            row[0]
            for row in self.files()
            .select(extract_snapshot("filename"))
            .distinct()
            .collect()
        )

    def snapshots_after(self, last_seen: str) -> list[str]:
        return [snapshot for snapshot in self.snapshots if snapshot > last_seen]

    def resolve(self, snapshot: str) -> str:
        """Resolve a snapshot name or alias. Raise if it has not landed, rather than treating it as an empty export."""
        if recent_snapshots := self._newest({LATEST: 1, PREVIOUS: 2}.get(snapshot, 0)):
            return recent_snapshots[-1]
        if not self._has_landed(snapshot):
            raise LookupError(
                f"No snapshot '{snapshot}' has landed. The newest is {[*self._newest(1), 'none'][0]}."
            )
        return snapshot

    def _newest(self, count: int) -> list[str]:
        return self.snapshots[::-1][:count]

    def _has_landed(self, snapshot: str) -> bool:
        return snapshot in self.snapshots


class LineTableSource(LandedFiles):
    """Files stored as one row per line, with ``modified_at``. New files arrive in the line table of ``tables``."""

    def __init__(self, lines: DataFrame, tables: TableReader | None = None):
        self.spark = lines.sparkSession
        self._lines, self._tables = lines, tables

    def where(self, condition: Column) -> LandedFiles:
        return LineTableSource(self._lines.where(condition))

    def among(self, files: DataFrame) -> LandedFiles:
        return LineTableSource(
            lookup_join(
                self._lines,
                with_join_hint(files.select("filename")),
                ["filename"],
                "semi",
            )
        )

    def files(self) -> DataFrame:
        return self.first_lines().select("filename")

    def lines(self) -> DataFrame:
        return self._lines.drop("modified_at")

    def first_lines(self) -> DataFrame:
        return self.lines().where("line_no = 1")

    def describe(self) -> DataFrame:
        return compute_file_stats_from_lines(self._lines)

    def arrivals(
        self,
        warehouse: Warehouse,
        consumer: str,
        files_per_batch: int | None,
        open_snapshots: int | None,
    ) -> ArrivalStream:
        return ArrivalStream(
            self._tables.stream(LINE_TABLE, files_per_batch), LineTableSource
        )


class ListedFileSource(LandedFiles):
    """Raw files listed in the ``listing`` DataFrame and read through ``access``."""

    def __init__(self, access: FileAccess, listing: DataFrame):
        self.spark = listing.sparkSession
        self.access = access
        self.listing = listing

    def where(self, condition: Column) -> LandedFiles:
        return ListedFileSource(self.access, self.listing.where(condition))

    def among(self, files: DataFrame) -> LandedFiles:
        return ListedFileSource(
            self.access, self.listing.join(files, "filename", "semi")
        )

    def files(self) -> DataFrame:
        return self.listing.select("filename")

    def lines(self) -> DataFrame:
        return self.access.lines(self.listing, counted=True)[0]

    def lines_with_gaps(self) -> tuple[DataFrame, int | None]:
        return self.access.lines(self.listing, counted=False)

    def first_lines(self) -> DataFrame:
        return self.access.first_lines(self.listing)

    def describe(self) -> DataFrame:
        return self.access.describe(self.listing)


class LandingFolderSource(ListedFileSource):
    """All raw files under ``<root>/data``.

    Each snapshot is listed on first access and then cached, so that every step of a job sees the same files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.access = create_file_access(spark, root)
        if not HadoopFileSystem(spark, root).exists(f"{root}/data"):
            raise FileNotFoundError(
                f"{root} has neither a table {LINE_TABLE} nor a folder data."
            )
        self._names = self.access.names("data")
        self._scratch = ScratchDirectory(spark)
        self._listing_lock = Lock()
        self._listed: list[tuple[set[str], DataFrame]] = []

    @property
    def listing(self) -> DataFrame:
        return self.within(*self._names).listing

    def within(self, *snapshots: str) -> ListedFileSource:
        requested = set(snapshots) & set(self._names)
        with self._listing_lock:
            if uncached := requested.difference(*(names for names, _ in self._listed)):
                dir_listing = self.access.list_files(
                    self._paths(sorted(uncached)), self._scratch
                )
                self._listed.append((uncached, self._landed(dir_listing).listing))
            cached_listings = [
                files for names, files in self._listed if names & requested
            ]
        listing = union_all(
            cached_listings or [create_literal_df(self.spark, [], LISTING_SCHEMA)]
        )
        return ListedFileSource(
            self.access,
            listing.where(extract_snapshot("filename").isin(sorted(requested))),
        )

    def snapshots_after(self, last_seen: str) -> list[str]:
        return self.within(
            *(name for name in self._names if name > last_seen)
        ).snapshots

    @contextmanager
    def unseen(
        self, warehouse: Warehouse, consumer: str, open_snapshots: int | None = None
    ) -> Iterator[LandedFiles]:
        """List only new or changed directories, using the modification times in the consumer's state table."""
        state_table, names, snapshot = (
            f"{consumer}_folders",
            self.access.names("data"),
            extract_snapshot("path"),
        )
        known_dirs = warehouse.read_or_empty(state_table, FOLDER_SCHEMA)
        last_seen = warehouse.note(state_table, "newest", "")
        if open_snapshots is not None:
            names = names[
                max(sum(name <= last_seen for name in names) - open_snapshots, 0) :
            ]
        dir_listing = self.access.list_files(
            self._paths(names),
            ScratchDirectory(self.spark),
            known_dirs.where(snapshot.isin(names)),
        )
        yield self._landed(dir_listing)
        if (latest := max([last_seen, *names])) > last_seen or dir_listing.has_news:
            warehouse.replace(
                state_table,
                dir_listing.folders.union(
                    known_dirs.where(~snapshot.isin(names))
                ).coalesce(1),
                newest=latest,
            )

    def arrivals(
        self,
        warehouse: Warehouse,
        consumer: str,
        files_per_batch: int | None,
        open_snapshots: int | None,
    ) -> ArrivalStream:
        """Stream from a log of new filenames, since Spark's file source would relist the whole directory per batch."""
        log_path = f"{warehouse.root}/_streams/{consumer}_arrivals"
        schema = "filename string"

        def poll_new_files() -> None:
            with scratch_scope(self.spark), self.unseen(
                warehouse, consumer, open_snapshots
            ) as landed:
                unlogged_files = landed.files().join(
                    self.spark.read.schema(schema).parquet(log_path), "filename", "anti"
                )
                new_files, num_files = ScratchDirectory(self.spark).pin_counted(
                    unlogged_files
                )
                if num_files:
                    new_files.orderBy("filename").write.save(
                        log_path,
                        "parquet",
                        "append",
                        maxRecordsPerFile=files_per_batch or 0,
                    )

        def list_batch_files(batch_df: DataFrame) -> LandedFiles:
            return self._landed(
                self.access.list_files(
                    batch_df.toDF("path"), ScratchDirectory(self.spark)
                )
            )

        HadoopFileSystem(self.spark, log_path).make_folder(log_path)
        options = get_file_stream_options(1 if files_per_batch else None)
        return ArrivalStream(
            self.spark.readStream.schema(schema).options(**options).parquet(log_path),
            list_batch_files,
            poll_new_files,
        )

    def _landed(self, dir_listing: DirectoryListing) -> ListedFileSource:
        export_files = dir_listing.files.where(
            ~F.col("path").rlike(MARKER_FILE_PATTERN)
        )
        return ListedFileSource(
            self.access, export_files.withColumnRenamed("path", "filename")
        )

    def _paths(self, snapshots: Sequence[str]) -> DataFrame:
        return create_literal_df(
            self.spark, [(f"data/{name}",) for name in snapshots], "path string"
        )

    def _newest(self, count: int) -> list[str]:
        return [
            name
            for _, name in zip(
                range(count), filter(self._has_landed, reversed(self._names))
            )
        ]

    def _has_landed(self, snapshot: str) -> bool:
        return not self.within(snapshot).files().isEmpty()


def open_landing_source(
    spark: SparkSession, data_dir: str
) -> LineTableSource | LandingFolderSource:
    """Open the ``dump_lines`` table in a data directory, falling back to the raw files under ``data/``."""
    tables = TableReader(spark, data_dir)
    if LINE_TABLE not in tables:
        return LandingFolderSource(spark, data_dir)
    return LineTableSource(
        tables.read_as(LINE_TABLE, f"{LINE_SCHEMA}, modified_at timestamp_ntz"), tables
    )
