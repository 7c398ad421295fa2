"""Sequence packing: order documents along a space-filling curve so that similar ones are packed together.

Each document's token counts are feature-hashed, randomly projected to a few dimensions and mapped to
a Hilbert key. Documents are range-sorted by that key and concatenated, and the token stream is split
into fixed-length training sequences. Every sequence except the last is full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.hilbert import hilbert_keys
from ledgerlight.llm.support import arrays
from ledgerlight.llm.support.batches import MEGABYTE, annotate, ship_library
from ledgerlight.llm.support.rows import exclusive_prefix_sum
from ledgerlight.llm.support.words import to_binary_array, flatten_bytes
from ledgerlight.llm.tokens import TokenEncoder
from ledgerlight.operators.joins import with_join_hint
from ledgerlight.sources.scratch import pin

SEQUENCE_LENGTH = 2048
HASHED_BITS = 9
DIMENSIONS, BITS_PER_DIMENSION = 6, 10
TOKEN_ID_DTYPE = np.dtype("<u4")


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    *,
    length: int = SEQUENCE_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences of at most ``length`` tokens and return one row per document chunk.

    Each document is encoded as its token ids followed by ``eos_id``, for a total of ``doc_tokens``. A chunk
    holds as many tokens as its ``length`` column says, beginning at ``start``. They are stored in ``ids`` as
    little-endian 32-bit integers and placed at ``offset`` in sequence ``sequence_id``. A text longer than a
    sequence is split into as many chunks as needed.

    A null or empty text is encoded as ``eos_id`` alone. Duplicate rows and rows with a null id are all packed
    and can be distinguished by ``position``, the number of tokens packed before the document. Ties on the
    Hilbert key are broken by ascending ``doc_id``. Columns other than ``doc_id`` and ``text`` are ignored.
    Empty input returns no rows.
    """
    encoder = TokenEncoder(tokenizer_file, eos_id)
    # The encoder is about the size of one vocabulary file. Broadcasting it preserves its word cache across tasks.
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    encoder_dtype = encoder.dtype

    def tokenise(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        ids, counts = broadcast_encoder.value.encode(texts)
        return {
            "doc_tokens": counts,
            "curve_key": compute_hilbert_keys(ids, counts, seed),
            "ids": to_binary_array(ids, counts),
        }

    def upcast_ids(packed: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed)
        return to_binary_array(
            data.view(encoder_dtype).astype(TOKEN_ID_DTYPE),
            np.diff(offsets) // encoder_dtype.itemsize,
        ).cast(pa.binary())

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    encoded = annotate(
        texts,
        "text",
        tokenise,
        "doc_tokens long, curve_key long, ids binary",
        4 * MEGABYTE,
    )
    encoded = pin(
        encoded.drop("text").withColumns(
            {"row": F.monotonically_increasing_id(), "tie": F.crc32("ids")}
        )
    )

    # Sort only the narrow columns, then join the positions back to the token ids.
    positions = exclusive_prefix_sum(
        encoded.drop("ids"),
        [],
        ["curve_key", "doc_id", "tie"],
        "doc_tokens",
        "position",
    )
    positioned = encoded.join(
        with_join_hint(positions.select("row", "position")), "row"
    )
    sequence_ids = F.expr(
        f"sequence(position div {length}, (position + doc_tokens - 1) div {length})"
    )
    relative_start = F.col("sequence_id") * length - F.col("position")
    doc_chunks = (
        positioned.withColumn("sequence_id", F.explode(sequence_ids))
        .withColumns(
            {
                "start": F.greatest(relative_start, F.lit(0)),
                "offset": F.greatest(-relative_start, F.lit(0)),
            }
        )
        .withColumn(
            "length", F.least(relative_start + length, "doc_tokens") - F.col("start")
        )
    )
    ids = F.expr(
        f"substring(ids, int(start * {encoder_dtype.itemsize} + 1), int(length * {encoder_dtype.itemsize}))"
    )
    columns = (
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "position",
        "curve_key",
    )
    return doc_chunks.select(
        *columns, F.arrow_udf(upcast_ids, "binary")(ids).alias("ids")
    )


def assemble_sequences(
    doc_chunks: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence: ``input_ids`` padded to ``length``, and its chunks' ``doc_ids`` and ``offsets``."""
    ship_library(doc_chunks.sparkSession)

    def unpack_and_pad(packed: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed)
        padded = np.full((len(packed), length), pad_id, np.int32)
        padded[
            np.arange(length) * TOKEN_ID_DTYPE.itemsize < np.diff(offsets)[:, None]
        ] = data.view(TOKEN_ID_DTYPE)
        return pa.ListArray.from_arrays(
            np.arange(len(packed) + 1) * length, padded.ravel()
        )

    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        doc_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.arrow_udf(unpack_and_pad, "array<int>")(concatenated_ids).alias(
                "input_ids"
            ),
            "n_tokens",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def compute_hilbert_keys(ids: np.ndarray, counts: np.ndarray, seed: int) -> np.ndarray:
    """Compute each document's Hilbert key from the concatenated token ids and per-document token counts."""
    flat_indices = (arrays.segment_ids(counts) << HASHED_BITS) + arrays.hash_to_slots(
        ids.astype(np.uint64), HASHED_BITS
    )
    frequencies = (
        np.bincount(flat_indices, minlength=len(counts) << HASHED_BITS).reshape(
            len(counts), -1
        )
        / counts[:, None]
    )
    # The square roots of the frequencies form a unit vector, so each projection is approximately standard normal.
    projected = np.sqrt(frequencies) @ np.random.default_rng(seed).standard_normal(
        (1 << HASHED_BITS, DIMENSIONS)
    )
    coordinates = arrays.sigmoid(1.7 * projected) * ((1 << BITS_PER_DIMENSION) - 1)
    return hilbert_keys(coordinates.astype(np.int64), BITS_PER_DIMENSION)
