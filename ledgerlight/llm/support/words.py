"""Vectorized word and line splitting for batches of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlight.llm.support.arrays import sizes_to_offsets, hash_spans, segment_ids

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NOT_WHITE_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
LINE_FEED = ord("\n")


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive segments of the given ``sizes``, one binary element per segment."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the dictionary index of each value, and the dictionary of distinct values."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


class Words:
    """The words in a batch of texts, in order. A word is a maximal run of bytes marked in ``word_byte_mask``.

    ``data`` holds the texts as UTF-8, each terminated by a line feed so that no word or line spans
    two texts. Null texts are treated as empty.
    """

    def __init__(self, texts: pa.Array, word_byte_mask: np.ndarray = NOT_WHITE_SPACE):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.text_bounds = flatten_bytes(terminated_texts)
        self.inside = word_byte_mask[self.data]
        boundaries = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts = boundaries[::2].copy()
        self.sizes = boundaries[1::2] - boundaries[::2]
        self.per_text = self.count_between(self.text_bounds)

    def cut_before(self, positions: np.ndarray) -> None:
        """Start a new word at each of the given byte positions, which must lie inside words."""
        ends = np.sort(
            np.concatenate([self.starts + self.sizes, positions]), kind="stable"
        )
        self.starts = np.sort(np.concatenate([self.starts, positions]), kind="stable")
        self.sizes, self.per_text = ends - self.starts, self.count_between(
            self.text_bounds
        )

    def count_between(self, offsets: np.ndarray) -> np.ndarray:
        """Count the words that start between each pair of consecutive byte offsets."""
        return np.diff(np.searchsorted(self.starts, offsets))

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return segment_ids(self.per_text)

    @cached_property
    def line_bounds(self) -> np.ndarray:
        return np.concatenate([[0], np.flatnonzero(self.data == LINE_FEED) + 1])

    @cached_property
    def text_of_line(self) -> np.ndarray:
        return np.searchsorted(self.text_bounds, self.line_bounds[1:]) - 1

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.sizes)

    def spellings(self) -> pa.Array:
        return to_binary_array(self.data[self.inside], self.sizes)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning an id for each word and the distinct words the ids refer to."""
        return dictionary_encode(self.spellings())

    def numbered_lines(self) -> np.ndarray:
        """Return an id for each line. Identical lines within the same text share an id."""
        line_ids, distinct_lines = dictionary_encode(
            to_binary_array(self.data, np.diff(self.line_bounds))
        )
        return self.text_of_line * len(distinct_lines) + line_ids
