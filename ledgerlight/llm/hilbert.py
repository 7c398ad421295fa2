"""Hilbert curve indexing."""

from __future__ import annotations

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below ``2 ** bits``, for up to 63 bits in total.

    Consecutive indices map to adjacent cells (Skilling, "Programming the Hilbert curve", 2004).
    """
    axes = coords.T.astype(np.int64)
    # From the coarsest level down, rotate and reflect each sub-cube into the standard orientation.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = (axis >> level) & 1
            swap_bits = (axes[0] ^ axis) & (low_mask * (1 - level_bit))
            axes[0] ^= swap_bits | (low_mask * level_bit)
            axis ^= swap_bits

    # The interleaved bits are now the Gray code of the Hilbert index.
    keys = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((axis >> level) & 1)
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys
