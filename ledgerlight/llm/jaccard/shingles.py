"""Represent documents as sets of hashed word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlight.llm.support import arrays
from ledgerlight.llm.support.words import Words, to_binary_array, flatten_bytes


class ShingleSets:
    """A batch of sorted sets of 64-bit hashes, concatenated in the flat ``values`` array."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values, self.sizes = values, sizes

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build each text's set of ``width``-word shingles, after ASCII lowercasing.

        A text with fewer than ``width`` words yields one shingle, and a text with no words yields an empty set.
        """
        words = Words(pc.ascii_lower(texts))
        # Zero padding stops shingles from crossing text boundaries and completes the shingles of short texts.
        offsets = arrays.sizes_to_offsets(words.per_text + width - 1)
        padded_hashes = np.zeros(offsets[-1] + width, np.uint64)
        padded_hashes[arrays.concat_ranges(offsets[:-1], words.per_text)] = (
            words.hashes()
        )
        window_hashes = np.zeros(offsets[-1], np.uint64)
        for shift in range(width):
            window_hashes ^= window_hashes >> np.uint64(29)
            window_hashes = (
                window_hashes * arrays.GOLDEN_RATIO_64
                + padded_hashes[shift : shift + len(window_hashes)]
            )

        counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
        multisets = cls(
            arrays.splitmix64(
                window_hashes[arrays.concat_ranges(offsets[:-1], counts)]
            ),
            counts,
        )
        for shingles in multisets:
            shingles.sort()
        text_ids = arrays.segment_ids(counts)
        is_first = arrays.is_run_start(multisets.values) | arrays.is_run_start(text_ids)
        return cls(
            multisets.values[is_first],
            np.bincount(text_ids[is_first], minlength=len(texts)),
        )

    @classmethod
    def of_binaries(cls, binaries: pa.Array) -> ShingleSets:
        data, offsets = flatten_bytes(binaries)
        return cls(data.copy().view(np.uint64), np.diff(offsets) // 8)

    @classmethod
    def joined(cls, parts: list[ShingleSets]) -> ShingleSets:
        return cls(
            np.concatenate([part.values for part in parts]),
            np.concatenate([part.sizes for part in parts]),
        )

    @cached_property
    def bounds(self) -> np.ndarray:
        return arrays.sizes_to_offsets(self.sizes)

    def __len__(self) -> int:
        return len(self.sizes)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    def take(self, selection: np.ndarray) -> ShingleSets:
        return ShingleSets(
            self.values[
                arrays.concat_ranges(self.bounds[:-1][selection], self.sizes[selection])
            ],
            self.sizes[selection],
        )

    def to_binaries(self) -> pa.Array:
        return to_binary_array(self.values, self.sizes).cast(pa.binary())

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set, or null for an empty set."""
        return pa.array(
            [
                sha256(shingles).digest()[:16] if len(shingles) else None
                for shingles in self
            ],
            pa.binary(),
        )

    def distances(self, other: np.ndarray) -> np.ndarray:
        """Return the Jaccard distance from each set to ``other``. All sets, including ``other``, must be non-empty."""
        in_other = (
            other.take(np.searchsorted(other, self.values), mode="clip") == self.values
        )
        intersection = np.add.reduceat(in_other, self.bounds[:-1], dtype=np.int64)
        return 1 - intersection / (self.sizes + len(other) - intersection)
