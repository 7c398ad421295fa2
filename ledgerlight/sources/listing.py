"""List a directory tree in parallel on the executors.

The traversal is breadth-first. Each pass distributes the pending directories across tasks and materializes the
results; subdirectories not yet listed become the next pass's input. The driver only receives directory counts, so it
holds no per-file state.

Adding, renaming or removing an entry updates its parent directory's modification time. Given the times from a previous
listing, an incremental listing therefore scans only the directories that have changed. Object stores do not track
directory modification times, so every directory there is treated as changed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlight.operators.frames import union_all
from ledgerlight.sources.raw import (
    BLOCK_BYTES,
    resolve_filesystem,
    read_distributed,
    estimate_num_tasks,
)
from ledgerlight.sources.scratch import ScratchDirectory

FOLDER_SCHEMA = "path string, modified_at timestamp_ntz"
# More recent mtimes are not trusted: clocks can be skewed, and the directory could change again within the same tick.
SETTLING_TIME = timedelta(seconds=5)
# Subdirectories a task lists before deferring the rest to the next pass, so a small tree needs only one pass.
MAX_FOLDERS_PER_WALK = 4

ENTRY_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "path": pa.string(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)


class DirectoryListing(NamedTuple):
    """The result of a listing.

    ``files`` has the ``path``, ``size`` and ``modified_at`` of each file in the scanned directories. ``folders`` can
    be passed to a later listing as ``known``, and ``has_news`` is true if it has new mtimes that would save work.
    """

    files: DataFrame
    folders: DataFrame
    has_news: bool


def list_files(
    root: str,
    paths: DataFrame,
    scratch: ScratchDirectory,
    known: DataFrame | None = None,
) -> DirectoryListing:
    """List every file at or under each ``path``, relative to ``root``, including hidden and empty files.

    Nonexistent paths are ignored. Directories in ``known`` are rescanned only if they have changed.
    """
    spark = paths.sparkSession
    max_subdirs = MAX_FOLDERS_PER_WALK if known is None else 0

    def list_path(path: str, modified_at: datetime | None) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)
            for rows in _walk_directory(root, path, modified_at, max_subdirs)
        )

    def exclude_known(df: DataFrame) -> DataFrame:
        new_paths = df if known is None else df.join(known, "path", "anti")
        return new_paths.selectExpr(
            "path", "cast(null AS timestamp_ntz) AS modified_at"
        )

    pending = (
        exclude_known(paths)
        if known is None
        else exclude_known(paths).unionByName(known)
    )
    pass_results = []
    num_pending = pending.count()
    has_updates = False
    counts_expr = F.expr(
        "array(count_if(kind = 'waiting'), count_if(kind = 'opened' AND modified_at IS NOT NULL))"
    )
    while num_pending or not pass_results:
        num_tasks = estimate_num_tasks(spark, num_pending, num_pending * BLOCK_BYTES)
        listed = read_distributed(
            pending,
            num_tasks,
            list_path,
            from_arrow_schema(ENTRY_SCHEMA, prefer_timestamp_ntz=True),
        )
        pass_entries, (num_pending, num_stable) = scratch.pin_measured(
            listed, counts_expr
        )
        pass_results.append(pass_entries)
        pending = exclude_known(pass_entries.where("kind = 'waiting'"))
        has_updates |= num_stable > 0
    entries = union_all(pass_results)
    directories = entries.where("kind IN ('opened', 'unchanged')").select(
        "path", "modified_at"
    )
    return DirectoryListing(
        entries.where("kind = 'file'").drop("kind"), directories, has_updates
    )


def list_directory(uri: str) -> list[FileInfo]:
    """Return the direct children of a directory, or an empty list if it does not exist."""
    fs, path = resolve_filesystem(uri)
    return fs.get_file_info(FileSelector(path, allow_not_found=True))


def _walk_directory(
    root: str, start_path: str, known_mtime: datetime | None, max_subdirs: int
) -> Iterator[list[dict]]:
    """Yield entries one directory at a time. Subdirectories beyond ``max_subdirs`` are marked ``waiting``."""
    fs, fs_path = resolve_filesystem(f"{root}/{start_path}".rstrip("/"))
    start_info = fs.get_file_info(fs_path)
    if start_info.type != FileType.Directory or (
        known_mtime and known_mtime == _get_mtime_utc(start_info)
    ):
        yield (
            []
            if start_info.type == FileType.NotFound
            else [
                _make_entry(
                    "file" if start_info.is_file else "unchanged",
                    start_path,
                    start_info,
                )
            ]
        )
        return
    mtime_cutoff = datetime.now(UTC) - SETTLING_TIME
    queue = deque([(start_path, start_info)])
    while queue and max_subdirs >= 0:
        # The mtime was read before the entries, so files that land in between show up as a change next time.
        path, dir_info = queue.popleft()
        is_stable = dir_info.mtime is not None and dir_info.mtime < mtime_cutoff
        children = [
            (f"{path}/{entry.base_name}".lstrip("/"), entry)
            for entry in list_directory(f"{root}/{path}")
        ]
        files = (_make_entry("file", *child) for child in children if child[1].is_file)
        yield [_make_entry("opened", path, dir_info if is_stable else None), *files]
        queue += (child for child in children if child[1].type == FileType.Directory)
        max_subdirs -= 1
    yield [_make_entry("waiting", path, None) for path, _ in queue]


def _make_entry(kind: str, path: str, info: FileInfo | None) -> dict:
    return {
        "kind": kind,
        "path": path,
        "size": info and info.size,
        "modified_at": info and _get_mtime_utc(info),
    }


def _get_mtime_utc(info: FileInfo) -> datetime | None:
    return info.mtime and info.mtime.astimezone(UTC).replace(tzinfo=None)
