"""Compute the size, line count and SHA-1 digest of files.

Partial SHA-1 digests cannot be merged, so each file's bytes must go through a single hasher in
order. They are streamed in constant memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.sources.raw import (
    open_with_size_check,
    read_blocks,
    read_distributed,
    estimate_num_tasks,
)
from ledgerlight.sources.shipping import ship_library

FILE_STATS_SCHEMA = "filename string, size bigint, line_feeds bigint, sha1_digest string, modified_at timestamp_ntz"
CHUNK_LINES = 256


class FileStatsAccumulator:
    """Incrementally compute a file's size, line feed count and SHA-1 digest."""

    def __init__(self, filename: str, modified_at: datetime = datetime.min):
        self.filename = filename
        self.modified_at = modified_at
        self._hasher = hashlib.sha1(usedforsecurity=False)
        self._size = 0
        self._line_feeds = 0

    def add(self, content: bytes) -> None:
        self._hasher.update(content)
        self._size += len(content)
        self._line_feeds += content.count(b"\n")

    def as_row(self) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "filename": [self.filename],
                "size": [self._size],
                "line_feeds": [self._line_feeds],
                "sha1_digest": [self._hasher.hexdigest()],
                "modified_at": [self.modified_at],
            }
        )


def compute_file_stats(root: str, files: DataFrame) -> DataFrame:
    """Compute stats for raw files listed by ``filename``, ``size`` and ``modified_at``.

    Each file is read once, and its contents are never shuffled.
    """

    def compute_stats(
        filename: str, size: int, modified_at: datetime
    ) -> Iterator[pa.RecordBatch]:
        stats = FileStatsAccumulator(filename, modified_at)
        with open_with_size_check(f"{root}/{filename}", size) as file:
            for block in read_blocks(file, 0, size):
                stats.add(block)
        yield stats.as_row()

    num_tasks = estimate_num_tasks(
        files.sparkSession,
        *files.selectExpr("count(*)", "coalesce(sum(size), 0)").first(),
    )
    return read_distributed(files, num_tasks, compute_stats, FILE_STATS_SCHEMA)


def compute_file_stats_from_lines(
    lines: DataFrame, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """Compute file stats from unordered, numbered lines, first sorting and concatenating them into chunks in parallel."""
    ship_library(lines.sparkSession)

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for filename, file_chunks in groupby(
            chunks, key=lambda chunk: chunk["filename"]
        ):
            stats = FileStatsAccumulator(filename)
            for chunk in file_chunks:
                stats.add(chunk["content"])
                stats.modified_at = max(stats.modified_at, chunk["modified_at"])
            yield stats.as_row()

    # Casting between binary and string preserves the bytes, even if they are not valid UTF-8.
    concat_expr = "binary(array_join(sort_array(collect_list(struct(line_no, string(line_bytes) AS text))).text, ''))"
    return (
        lines.groupBy("filename", F.expr(f"line_no div {chunk_lines} AS chunk"))
        .agg(
            F.expr(concat_expr).alias("content"),
            F.max("modified_at").alias("modified_at"),
        )
        .repartition("filename")
        .sortWithinPartitions("filename", "chunk")
        .mapInArrow(compute_partition_stats, FILE_STATS_SCHEMA)
    )
