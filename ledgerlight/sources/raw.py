"""Read files as raw byte streams on the executors.

Spark's built-in readers list every file on the driver, skip empty files and names that start with ``_`` or ``.``,
and either alter the bytes, as the text reader does, or load a whole file into memory. This module instead distributes
a DataFrame of paths across tasks, which open the files through Arrow on a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlight.sources.files import LINE_READ_BYTES, HadoopFileSystem
from ledgerlight.sources.shipping import ship_library

BLOCK_BYTES = 1 << 20
# Estimated cost of opening a file, expressed in bytes read.
OPEN_COST_BYTES = 1 << 17
URI_PATTERN = re.compile(
    r"(?P<scheme>[^:]+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_uri(spark: SparkSession, folder: str) -> str:
    """Resolve an existing directory to a fully qualified URI that tasks can open, following Hadoop mount points."""
    uri = HadoopFileSystem(spark, folder).resolved(folder).rstrip("/")
    try:
        resolve_filesystem(uri)
    except (pa.ArrowException, OSError) as error:
        error.add_note(
            f"Real files are opened through Arrow, which cannot reach {uri}."
        )
        raise
    return uri


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system for a URI and the path within it. As in Hadoop, the URI is not percent-encoded."""
    scheme, authority, path = URI_PATTERN.fullmatch(uri).groups("")
    fs, base_path = _store(f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}/")
    return fs, base_path.rstrip("/") + path


@cache
def _store(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri)


def open_with_size_check(uri: str, size: int) -> pa.NativeFile:
    """Open a file, raising ``OSError`` if it no longer has the ``size`` it was listed with."""
    fs, path = resolve_filesystem(uri)
    file = fs.open_input_file(path)
    if (actual_size := file.size()) != size:
        file.close()
        raise OSError(
            f"{uri} has changed since it was listed, from {size} to {actual_size} bytes."
        )
    return file


def read_blocks(
    file: pa.NativeFile, start: int, stop: int, block_size: int = BLOCK_BYTES
) -> Iterator[bytes]:
    """Yield the bytes from ``start`` up to ``stop`` in blocks of at most ``block_size`` bytes."""
    for offset in range(start, stop, block_size):
        num_bytes = min(block_size, stop - offset)
        if len(block := file.read_at(num_bytes, offset)) < num_bytes:
            raise OSError("A file was cut short while it was being read.")
        yield block


def read_line(file: pa.NativeFile, start: int) -> bytes:
    """Read from ``start`` up to and including the next line feed, or to the end of the file."""
    line = bytearray()
    for block in read_blocks(file, start, file.size(), LINE_READ_BYTES):
        line += b"".join(block.partition(b"\n")[:2])
        if line.endswith(b"\n"):
            break
    return bytes(line)


def task_bytes(spark: SparkSession) -> int:
    """How much of a file one task should read: the session's ``spark.sql.files.maxPartitionBytes``."""
    number, unit = re.match(
        r"(\d+)([kmgtp]?)", spark.conf.get("spark.sql.files.maxPartitionBytes").lower()
    ).groups()
    return int(number) << 10 * ["", *"kmgtp"].index(unit)


def estimate_num_tasks(spark: SparkSession, items: int, total_bytes: int = 0) -> int:
    """Estimate a task count that keeps tasks short and uses all cores, provided each task gets at least one block."""
    total_cost = total_bytes + items * OPEN_COST_BYTES
    bytes_per_task = min(
        task_bytes(spark), total_cost // spark.sparkContext.defaultParallelism + 1
    )
    return max(1, min(items, -(-total_cost // max(bytes_per_task, BLOCK_BYTES))))


def read_distributed(
    items: DataFrame,
    num_tasks: int,
    read_fn: Callable[..., Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Repartition ``items`` into ``num_tasks`` partitions and flat-map ``read_fn`` over the rows.

    Each row's columns are passed as keyword arguments, so the parameter names of ``read_fn`` must match them.
    """
    spark = items.sparkSession
    ship_library(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item in batch.to_pylist():
                yield from read_fn(**item)

    return _drop_size_estimate(items.repartition(num_tasks)).mapInArrow(
        read_partition, schema
    )


def _drop_size_estimate(rows: DataFrame) -> DataFrame:
    """Rebuild a DataFrame from its JVM RDD, so that it has no size estimate and the optimizer treats it as large.

    Otherwise Spark would assume the data read is as small as the list of paths, and might broadcast it.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.rdd(), rows._jdf.schema()), spark
    )
