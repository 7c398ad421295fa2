"""Write and read WARC archives (ISO 28500), uncompressed or with one gzip member per record.

Archives are listed and opened on the executors and streamed through a small buffer, so they can be of any size.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlight.operators.frames import create_literal_df
from ledgerlight.sources import raw
from ledgerlight.sources.files import HadoopFileSystem
from ledgerlight.sources.listing import list_files
from ledgerlight.sources.scratch import ScratchDirectory, pin
from ledgerlight.sources.shipping import ship_library

PAGES_PER_ARCHIVE = 20_000
# A header that is not terminated within this many bytes is treated as corrupt and reported as unreadable.
MAX_HEADER_BYTES = 1 << 24
READ_CHUNK_BYTES = 1 << 12
BLANK_LINE = b"\r\n\r\n"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
GZIP_MAGIC, GZIP_FORMAT = b"\x1f\x8b\x08", 31
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START = re.compile(VERSION_LINE.pattern + b"|" + GZIP_MAGIC)
HEADER_END = re.compile(rb"\r\n(?:\r\n|" + VERSION_LINE.pattern + b")")
HEADER_FIELD = re.compile(rb"\r\n([\w-]+):[ \t]*([^\r\n]*)")


class WarcRecord(NamedTuple):
    """A byte range of a stored archive. ``fields`` maps lowercased header names to values, and is empty if unreadable."""

    offset: int
    length: int
    fields: dict[str, str]


def build_response_record(
    page_id: Column, url: Column, html: Column, fetched_at: datetime
) -> Column:
    """Serialize a page as a WARC response record. ``fetched_at`` is in UTC.

    Null HTML is stored as an empty page, and a null URL as ``about:blank``. Line breaks in the URL are
    percent-encoded. The record id is derived from the page id and URL, so reruns write identical bytes.
    """
    content_block = F.concat(F.lit(HTTP_HEADER), F.coalesce(html, F.lit("")))
    uri = F.regexp_replace(
        F.regexp_replace(F.coalesce(url, F.lit("about:blank")), "\r", "%0D"),
        "\n",
        "%0A",
    )
    digest = F.md5(F.concat_ws(" ", page_id, uri))
    return F.concat(
        F.lit(
            f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Date: {fetched_at:%Y-%m-%dT%H:%M:%SZ}"
        ),
        F.lit("\r\nWARC-Record-ID: <urn:uuid:"),
        F.regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
        ),
        F.lit(">\r\nWARC-Target-URI: "),
        uri,
        F.lit(
            "\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "
        ),
        F.octet_length(content_block).cast("string"),
        F.lit(BLANK_LINE.decode()),
        content_block,
        F.lit(BLANK_LINE.decode()),
    ).cast("binary")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime,
    pages_per_archive: int = PAGES_PER_ARCHIVE,
    compress: bool = True,
) -> DataFrame:
    """Write each row's ``page_id``, ``url`` and ``html`` to a new ``output_dir``, and return a listing like ``list_archives``.

    Pages are assigned to archives and sorted by id, with null ids in the first archive, so the output does not depend
    on the input partitioning. Each archive is written to a sibling staging directory and then moved, so a failed task
    leaves no partial archive in the output.
    """
    spark = pages.sparkSession
    fs = HadoopFileSystem(spark, output_dir)
    if fs.names(output_dir):
        raise FileExistsError(output_dir)
    fs.make_folder(output_dir)
    staging_dir = fs.new_folder(fs.absolute(output_dir).rpartition("/")[0])
    fs.make_folder(staging_dir.path)
    ship_library(spark)
    root = raw.resolve_uri(spark, output_dir)
    staging_root = raw.resolve_uri(spark, staging_dir.path)

    def gzip_records(records: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.compress(record, 1, GZIP_FORMAT) for record in records.to_pylist()],
            pa.binary(),
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["archive"].to_pylist(), batch["record"])
        )
        for name, archive_rows in groupby(rows, key=lambda row: row[0]):
            arrow_fs, staging_path = raw.resolve_filesystem(
                f"{staging_root}/{uuid.uuid4().hex}"
            )
            with arrow_fs.open_output_stream(
                staging_path, compression=None, buffer_size=raw.BLOCK_BYTES
            ) as stream:
                size = sum(
                    stream.write(record.as_buffer()) for _, record in archive_rows
                )
            arrow_fs.move(staging_path, raw.resolve_filesystem(f"{root}/{name}")[1])
            yield pa.record_batch(
                {"archive": [name], "uri": [f"{root}/{name}"], "n_bytes": [size]}
            )

    record = build_response_record(
        *(F.col(name).cast("string") for name in ("page_id", "url", "html")), fetched_at
    )
    archive_index = F.expr(f"coalesce(page_id, 0) div {pages_per_archive}")
    records = pages.select(
        F.format_string(f"pages-%06d.warc{'.gz' * compress}", archive_index).alias(
            "archive"
        ),
        "page_id",
        (F.arrow_udf(gzip_records, "binary")(record) if compress else record).alias(
            "record"
        ),
    )
    try:
        partitioned_records = records.repartition("archive").sortWithinPartitions(
            *records.columns
        )
        return pin(
            partitioned_records.mapInArrow(
                write_partition, "archive string, uri string, n_bytes long"
            )
        )
    finally:
        staging_dir.remove()


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """List all files under ``directory``, even hidden and empty ones, as ``archive`` (relative path), ``uri`` and ``n_bytes``."""
    root = raw.resolve_uri(spark, directory)
    files = list_files(
        root, create_literal_df(spark, [("",)], "path string"), ScratchDirectory(spark)
    ).files
    return files.select("path", F.concat(F.lit(f"{root}/"), "path"), "size").toDF(
        "archive", "uri", "n_bytes"
    )


def read_responses(archives: DataFrame) -> DataFrame:
    """Return the ``archive``, ``offset``, ``url`` and ``html`` (decoded as UTF-8) of every response record.

    Each unreadable byte range also produces a row, with null ``url`` and ``html``, so that data loss can be counted.
    """
    schema = pa.schema(
        {
            "archive": pa.string(),
            "offset": pa.int64(),
            "url": pa.string(),
            "html": pa.string(),
        }
    )

    def parse_response(name: str, reader: ArchiveReader, record: WarcRecord) -> dict:
        row = {
            "archive": name,
            "offset": record.offset,
            "url": record.fields.get("warc-target-uri"),
        }
        if not record.fields:
            return row
        raw_bytes = reader.read(record.offset, record.length)
        uncompressed = (
            zlib.decompress(raw_bytes, GZIP_FORMAT)
            if raw_bytes.startswith(GZIP_MAGIC)
            else raw_bytes
        )
        return {
            **row,
            "html": uncompressed.removesuffix(BLANK_LINE)
            .split(BLANK_LINE, 2)[-1]
            .decode(errors="replace"),
        }

    def parse_archive(archive: str, uri: str, n_bytes: int) -> Iterator[pa.RecordBatch]:
        with raw.open_with_size_check(uri, n_bytes) as file:
            reader = ArchiveReader(file)
            selected_records = (
                record
                for record in reader.records()
                if not record.fields or record.fields.get("warc-type") == "response"
            )
            for _, records in groupby(
                selected_records, key=lambda record: record.offset // raw.BLOCK_BYTES
            ):
                yield pa.RecordBatch.from_pylist(
                    [parse_response(archive, reader, record) for record in records],
                    schema,
                )

    files = archives.select("archive", "uri", "n_bytes").dropna(
        subset=["uri", "n_bytes"]
    )
    n_tasks = raw.estimate_num_tasks(
        files.sparkSession,
        *files.selectExpr("count(*)", "coalesce(sum(n_bytes), 0)").first(),
    )
    return raw.read_distributed(
        files, n_tasks, parse_archive, from_arrow_schema(schema)
    )


class ArchiveReader:
    """Reads an open archive through a buffer of about one block."""

    def __init__(self, file: pa.NativeFile):
        self._file, self.size = file, file.size()
        self._buffer, self._buffered_from = b"", 0

    def read(self, offset: int, count: int) -> bytes:
        """Read up to ``count`` bytes starting at ``offset``."""
        if (count := min(count, self.size - offset)) <= 0:
            return b""
        if not 0 <= offset - self._buffered_from <= len(self._buffer) - count:
            read_size = min(max(count, raw.BLOCK_BYTES), self.size - offset)
            self._buffer, self._buffered_from = (
                self._file.read_at(read_size, offset),
                offset,
            )
        return self._buffer[
            offset - self._buffered_from : offset - self._buffered_from + count
        ]

    def blocks(self, record: WarcRecord) -> Iterator[bytes]:
        """Iterate over a record's raw bytes in blocks of bounded size."""
        stop = record.offset + record.length
        return (
            self.read(offset, min(raw.BLOCK_BYTES, stop - offset))
            for offset in range(record.offset, stop, raw.BLOCK_BYTES)
        )

    def records(self, start: int = 0, stop: int | None = None) -> Iterator[WarcRecord]:
        """Yield the records from offset ``start`` through the last one that begins before ``stop``, covering every byte.

        An unreadable range is yielded as a record with no fields that extends to the next readable record.
        """
        while start < (self.size if stop is None else stop):
            record = self.first_readable(start, self.size) or WarcRecord(
                self.size, 0, {}
            )
            if record.offset > start:
                record = WarcRecord(start, record.offset - start, {})
            yield record
            start += record.length

    def first_readable(self, position: int, stop: int) -> WarcRecord | None:
        """Return the first readable record that starts at or after ``position`` and before ``stop``."""
        while position < stop:
            start_match = RECORD_START.search(
                self.read(position, READ_CHUNK_BYTES + len("WARC/1.1\r\n"))
            )
            position += start_match.start() if start_match else READ_CHUNK_BYTES
            if start_match and position < stop:
                if record := (
                    self._gzip_record
                    if start_match[0] == GZIP_MAGIC
                    else self._plain_record
                )(position):
                    return record
                position += 1
        return None

    def _plain_record(self, start: int) -> WarcRecord | None:
        read_size = READ_CHUNK_BYTES
        while (
            not HEADER_END.search(head := self.read(start, read_size))
            and len(head) == read_size < MAX_HEADER_BYTES
        ):
            read_size *= 4
        fields, header_length = _parse_header(head)
        if not re.fullmatch("[0-9]{1,15}", fields.get("content-length", "")):
            return None
        length = header_length + int(fields["content-length"])
        is_terminated = self.read(start + length, len(BLANK_LINE)) == BLANK_LINE
        return (
            WarcRecord(start, length + len(BLANK_LINE), fields)
            if is_terminated
            else None
        )

    def _gzip_record(self, start: int) -> WarcRecord | None:
        """Decompress a gzip member in small chunks to find its end, retaining little more than the WARC header."""
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        head = b""
        end = start
        has_header = False
        try:
            while not decompressor.eof and (chunk := self.read(end, READ_CHUNK_BYTES)):
                decompressed, end = decompressor.decompress(chunk), end + len(chunk)
                if not has_header:
                    head += decompressed
                    has_header = (
                        BLANK_LINE in head[-len(decompressed) - len(BLANK_LINE) :]
                        or len(head) >= MAX_HEADER_BYTES
                    )
        except zlib.error:
            return None
        return (
            WarcRecord(
                start,
                end - len(decompressor.unused_data) - start,
                _parse_header(head)[0],
            )
            if decompressor.eof
            else None
        )


def _parse_header(head: bytes) -> tuple[dict[str, str], int]:
    """Return the fields and length of the header at the start of ``head``, or ``({}, 0)`` if there is no valid header."""
    end_match = HEADER_END.search(head)
    if not (end_match and end_match[0] == BLANK_LINE and VERSION_LINE.match(head)):
        return {}, 0
    raw_fields = HEADER_FIELD.findall(head, 0, end_match.start())
    return {
        name.decode().lower(): value.decode(errors="replace").strip()
        for name, value in raw_fields
    }, end_match.end()
