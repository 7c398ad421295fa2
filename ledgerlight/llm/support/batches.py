"""Running vectorised Python on the executors, a bounded amount of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlight.llm.support.arrays import sizes_to_offsets
from ledgerlight.operators.frames import to_struct_type
from ledgerlight.sources.shipping import ship_library

Columns = Mapping[str, np.ndarray | pa.Array | list]

MEGABYTE = 1 << 20
CHUNK_ROWS = 1 << 14


def to_valid_utf8(column: str) -> Column:
    """The column as valid UTF-8; null is the empty text."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Consecutive runs of texts within ``chunk_bytes``. A longer text is a run of its own and stays whole."""
    bounds = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        fitting = int(np.searchsorted(bounds, bounds[start] + chunk_bytes, "right")) - 1
        stop = min(max(fitting, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def annotate(
    rows: DataFrame,
    column: str,
    describe: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = MEGABYTE,
) -> DataFrame:
    """Add the columns of ``schema``, which ``describe`` computes from chunks of a text column.

    They replace columns of the same names. All other columns stay in the JVM, and nothing is shuffled.
    """
    ship_library(rows.sparkSession)
    struct = to_struct_type(schema)
    fields = to_arrow_schema(struct)

    def describe_texts(texts: pa.Array) -> pa.Array:
        parts = [
            pa.record_batch(dict(describe(texts[chunk])), schema=fields)
            for chunk in chunks(texts, chunk_bytes)
        ]
        return pa.concat_batches(parts).to_struct_array()

    # Marked so that the optimizer does not evaluate it again for each field and filter.
    described = F.arrow_udf(describe_texts, struct).asNondeterministic()(
        to_valid_utf8(column)
    )
    holder = unique_column_name(rows, "described")
    added = {name: F.col(holder)[name] for name in struct.names}
    return (
        rows.withColumn(holder, described).drop(*added).withColumns(added).drop(holder)
    )


def unique_column_name(rows: DataFrame, wanted: str) -> str:
    """A name for a working column that clashes with none of the caller's."""
    taken = {name.lower() for name in rows.columns}
    while wanted in taken:
        wanted += "_"
    return wanted
