"""Read raw files in parallel as lines, preserving their exact bytes.

Each file is split into fixed-size byte ranges, and a line belongs to the range in which it starts. Split boundaries
depend only on the range size and the file size, so a retried task returns the same rows.

A task knows the byte offset of each of its lines, but not how many lines precede them. Since a file cannot have more
lines than bytes, each task numbers its lines from its range's start offset. Line numbers therefore increase through
the file, with a gap after each range. ``numbering`` closes the gaps afterwards; alternatively, a preliminary pass
that counts line feeds avoids them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.sources.raw import (
    open_with_size_check,
    read_blocks,
    read_distributed,
    read_line,
    task_bytes,
    estimate_num_tasks,
)
from ledgerlight.sources.scratch import pin

LINE_FEED = b"\n"
RANGE_LINE_SCHEMA = "filename string, line_no bigint, offset bigint, line_bytes binary"


class ByteRanges:
    """Read ``files`` (``filename`` and ``size``) under ``root`` in ranges of ``stride`` bytes."""

    def __init__(self, root: str, files: DataFrame):
        self.stride = task_bytes(files.sparkSession)
        self._root = root
        starts_expr = (
            f"explode(sequence(0L, greatest(size - 1, 0L), {self.stride}L)) AS start"
        )
        self._ranges = files.selectExpr("filename", "size", starts_expr)
        num_ranges, total_bytes, num_splits = self._ranges.selectExpr(
            "count(*)",
            "coalesce(sum(if(start = 0, size, 0)), 0)",
            "count_if(start > 0)",
        ).first()
        self.splits_a_file = num_splits > 0
        self._tasks = estimate_num_tasks(files.sparkSession, num_ranges, total_bytes)

    def lines(self, counted: bool = False) -> DataFrame:
        """Return ``filename``, ``line_no``, ``offset`` and ``line_bytes``. An empty file yields one empty line.

        By default, files are read in a single pass and line numbers may have gaps. With ``counted``, line numbers
        are consecutive, at the cost of an extra pass over all but the last range of each file.
        """
        root, stride = self._root, self.stride

        def read_range(
            filename: str, size: int, start: int, lines_before: int
        ) -> Iterator[pa.RecordBatch]:
            with open_with_size_check(f"{root}/{filename}", size) as file:
                for offset, chunk in _read_line_chunks(
                    file, start, min(start + stride, size)
                ):
                    batch = _to_record_batch(filename, lines_before, offset, chunk)
                    lines_before += len(batch)
                    yield batch

        ranges = self._ranges.withColumn("lines_before", F.col("start"))
        if counted and self.splits_a_file:
            ranges_with_counts = ranges.join(
                self._count(), ["filename", "start"], "left"
            )
            ranges = ranges_with_counts.withColumn(
                "lines_before", F.coalesce("count", "start")
            ).drop("count")
        return read_distributed(ranges, self._tasks, read_range, RANGE_LINE_SCHEMA)

    def _count(self) -> DataFrame:
        """Return the ``count`` of lines that start before each range, omitting the first range of each file."""
        root, stride = self._root, self.stride

        def count_lines(
            filename: str, size: int, start: int
        ) -> Iterator[pa.RecordBatch]:
            with open_with_size_check(f"{root}/{filename}", size) as file:
                blocks = read_blocks(file, max(start - 1, 0), start + stride - 1)
                line_feeds = sum(block.count(LINE_FEED) for block in blocks)
            yield pa.record_batch(
                {
                    "filename": [filename],
                    "start": [start + stride],
                    "count": [line_feeds + (start == 0)],
                }
            )

        non_final_ranges = self._ranges.where(F.col("start") + stride < F.col("size"))
        counts = read_distributed(
            non_final_ranges,
            self._tasks,
            count_lines,
            "filename string, start bigint, count bigint",
        )
        return pin(
            counts.withColumn(
                "count",
                F.sum("count").over(Window.partitionBy("filename").orderBy("start")),
            )
        )


def _read_line_chunks(
    file: pa.NativeFile, start: int, stop: int
) -> Iterator[tuple[int, bytes]]:
    """Yield the lines that start in a byte range as ``(offset, chunk)`` pairs, each chunk holding whole lines."""
    # Read from one byte before the range to detect whether it starts on a line boundary.
    offset = max(start - 1, 0)
    found_boundary = start == 0
    partial_line = bytearray()
    for block in read_blocks(file, offset, stop):
        if not found_boundary:
            skipped, found_boundary, block = block.partition(LINE_FEED)
            offset += len(skipped) + len(found_boundary)
        if end := block.rfind(LINE_FEED) + 1:
            yield offset, bytes(partial_line) + block[:end]
            offset = offset + len(partial_line) + end
            partial_line = bytearray()
        partial_line += block[end:]
    if partial_line or not stop:
        yield offset, bytes(partial_line) + read_line(file, stop)


def _to_record_batch(
    filename: str, lines_before: int, offset: int, run: bytes
) -> pa.RecordBatch:
    split_offsets = (
        np.flatnonzero(np.frombuffer(run, np.uint8)[:-1] == ord(LINE_FEED)) + 1
    )
    bounds = np.concatenate([[0], split_offsets, [len(run)]])
    num_lines = len(split_offsets) + 1
    lines = pa.Array.from_buffers(
        pa.large_binary(), num_lines, [None, pa.py_buffer(bounds), pa.py_buffer(run)]
    )
    return pa.record_batch(
        {
            "filename": pa.repeat(filename, num_lines),
            "line_no": lines_before + 1 + np.arange(num_lines),
            "offset": offset + bounds[:-1],
            "line_bytes": lines.cast(pa.binary()),
        }
    )
