"""SimHash fingerprints: the bitwise majority of the hashes of a text's word shingles (Charikar, 2002)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from ledgerlight.llm.support import arrays
from ledgerlight.llm.support.words import Words

SEED = 42
SHINGLE_BATCH_SIZE = 1 << 16
# Mask for the lowest bit of each byte. Summing up to 255 masked values counts eight bit positions at once (SWAR).
BYTE_LANES = np.uint64(0x0101010101010101)
LANE_CAPACITY = 255


def compute_fingerprints(texts: pa.Array, width: int) -> np.ndarray:
    """Compute the 64-bit SimHash fingerprint of each text.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, including duplicates.
    A shingle is ``width`` consecutive words, ASCII-lowercased and joined by spaces. A text with fewer words
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    buffer, starts, stops, shingle_counts = _build_shingles(
        Words(pc.ascii_lower(texts)), width
    )
    text_ids = arrays.segment_ids(shingle_counts)
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(starts), SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + SHINGLE_BATCH_SIZE)
        shingles = map(
            buffer.__getitem__,
            map(slice, starts[batch].tolist(), stops[batch].tolist()),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        _accumulate_bit_counts(bit_counts, hashes, text_ids[batch])
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _build_shingles(
    words: Words, width: int
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of space-terminated words, the shingles' start and stop offsets, and shingle counts per text."""
    keep_mask = words.inside | np.roll(words.inside, 1)
    buffer = words.data[keep_mask]
    offsets = arrays.sizes_to_offsets(words.sizes + 1)
    buffer[offsets[1:] - 1] = ord(" ")
    shingle_counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    start_word = arrays.concat_ranges(
        arrays.sizes_to_offsets(words.per_text)[:-1], shingle_counts
    )
    stop_word = start_word + np.repeat(
        np.minimum(words.per_text, width), shingle_counts
    )
    return buffer.tobytes(), offsets[start_word], offsets[stop_word] - 1, shingle_counts


def _accumulate_bit_counts(
    bit_counts: np.ndarray, hashes: np.ndarray, text_ids: np.ndarray
) -> None:
    """Update ``bit_counts`` in place with the number of hashes that have each bit set, per text."""
    is_block_start = arrays.is_run_start(text_ids)
    is_block_start[::LANE_CAPACITY] = True
    block_starts = np.flatnonzero(is_block_start)
    lane_sums = np.stack(
        [
            np.add.reduceat(hashes >> np.uint64(bit) & BYTE_LANES, block_starts)
            for bit in range(8)
        ],
        axis=1,
    )
    block_counts = (
        lane_sums.astype("<u8").view(np.uint8).reshape(-1, 8, 8).transpose(0, 2, 1)
    )
    np.add.at(
        bit_counts,
        text_ids[block_starts],
        block_counts.reshape(-1, 64).astype(np.int64),
    )
