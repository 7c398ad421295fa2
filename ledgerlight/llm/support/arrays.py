"""NumPy helpers for ragged arrays: many short segments concatenated into one flat array."""

from __future__ import annotations

import numpy as np

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that start a run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of duplicate values, excluding the first occurrence of each."""
    mask = np.ones(len(values), bool)
    mask[np.unique(values, return_index=True)[1]] = False
    return mask


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def hash_to_slots(values: np.ndarray, bits: int) -> np.ndarray:
    """Map unsigned 64-bit values to slots in a table of ``2 ** bits`` entries using Fibonacci hashing."""
    return ((values * GOLDEN_RATIO_64) >> np.uint64(64 - bits)).view(np.int64)


def read_integers(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Read each span of up to eight bytes as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return sliding_view[starts] & _LOW_BYTE_MASKS[sizes]


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    block_counts = (sizes + 7) // 8
    block_offsets = 8 * concat_ranges(0, block_counts)
    blocks = read_integers(
        data,
        np.repeat(starts, block_counts) + block_offsets,
        np.minimum(np.repeat(sizes, block_counts) - block_offsets, 8),
    )
    block_hashes = splitmix64(blocks + block_offsets.view(np.uint64) * GOLDEN_RATIO_64)
    return splitmix64(
        np.add.reduceat(block_hashes, sizes_to_offsets(block_counts)[:-1])
        + sizes.view(np.uint64)
    )


def label_components(
    num_nodes: int, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(num_nodes)
    while (is_unmerged := labels[source] != labels[target]).any():
        source = source[is_unmerged]
        target = target[is_unmerged]
        endpoints = labels[source], labels[target]
        np.minimum.at(labels, np.maximum(*endpoints), np.minimum(*endpoints))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
