"""Encode texts to token ids with a ``tokenizers`` vocabulary file, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Sequence
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerlight.llm.support.arrays import sizes_to_offsets
from ledgerlight.llm.support.batches import MEGABYTE
from ledgerlight.llm.support.words import Words, to_binary_array, flatten_bytes

REMEMBERED_BYTES = 24 * MEGABYTE
MAX_CACHED_WORD_LENGTH = 32
WORD_BATCH_SIZE = 256
ENCODED_WORDS_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})

# Tokenizer steps that never look across whitespace. Patterns are also checked against ``PROBE_TEXT``.
WORD_LOCAL_STEPS = {
    "BertNormalizer",
    "BertPreTokenizer",
    "ByteLevel",
    "Digits",
    "Lowercase",
    "NFC",
    "NFD",
    "NFKC",
    "NFKD",
    "Punctuation",
    "Split",
    "StripAccents",
    "Whitespace",
    "WhitespaceSplit",
}
COLLAPSE_WHITESPACE_STEP = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
PROBE_TEXT = " It 's 1 2,\t.  New York\r\n\n\v\f\N{COMBINING ACUTE ACCENT}e ΟΣ 漢 字\n a, b.c; D:e! f?'s"
# Words are also split between an ASCII letter and any of these punctuation marks.
TRAILING_PUNCTUATION = ".,;:!?"
IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
IS_TRAILING_PUNCTUATION = np.array(
    [chr(byte) in TRAILING_PUNCTUATION for byte in range(256)]
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(directory, name)


class TokenEncoder:
    """Encodes texts exactly as the tokenizer does, without adding special tokens.

    If the tokenizer drops whitespace and splits off punctuation, a text's ids are the concatenated ids
    of its words. In that case words are encoded individually and stored in a bounded cache, which is
    several times faster. Any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, path: str, eos_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._remembered = ENCODED_WORDS_SCHEMA.empty_table()
        self._end_id = eos_id
        tokenizer = _load_tokenizer(self._definition)
        self.dtype = np.dtype(
            np.uint16
            if max(eos_id, *tokenizer.get_vocab().values()) < 1 << 16
            else np.uint32
        )
        self.by_word = _supports_per_word_encoding(
            tokenizer, json.loads(self._definition)
        )
        self._ends_word = _build_word_end_mask(tokenizer)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _load_tokenizer(self._definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the EOS id after each text, and the token count per text."""
        if self.by_word:
            words = Words(texts)
            punctuation_positions = np.flatnonzero(IS_TRAILING_PUNCTUATION[words.data])
            words.cut_before(
                punctuation_positions[IS_LETTER[words.data[punctuation_positions - 1]]]
            )
            word_ids, distinct_words = words.numbered()
            ids, offsets = flatten_bytes(
                self._encode_words(distinct_words.cast(pa.binary())).take(word_ids)
            )
            offsets = offsets[sizes_to_offsets(words.per_text)]
            # Arrow would otherwise retain the memory of its hash tables, which is larger than the word cache.
            pa.default_memory_pool().release_unused()
        else:
            ids, offsets = flatten_bytes(
                pa.array(
                    [self._pack([text])[0] for text in texts.to_pylist()],
                    pa.large_binary(),
                )
            )
        offsets = offsets // self.dtype.itemsize
        return (
            np.insert(ids.view(self.dtype), offsets[1:], self._end_id),
            np.diff(offsets) + 1,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of distinct words. Cache entries are looked up in ``words``, so the cache needs no hash table."""
        matches = pc.index_in(self._remembered["word"], words)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        ids = [
            *self._remembered["ids"].filter(matches.is_valid()).chunks,
            self._learn(words.take(miss_indices)),
        ]
        return (
            pa.concat_arrays(ids)
            .take(np.argsort(np.concatenate([hit_indices, miss_indices])))
            .cast(pa.large_binary())
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        """Encode uncached words, and cache the short ones until the cache is full."""
        word_strings = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        is_alphabetic = np.fromiter(map(str.isalpha, word_strings), bool, len(words))
        packed_ids = np.empty(len(words), object)
        for mask, pack in (
            (is_alphabetic, self._pack_together),
            (~is_alphabetic, self._pack),
        ):
            batches = batched(word_strings[mask], WORD_BATCH_SIZE)
            packed_ids[mask] = np.fromiter(
                (ids for batch in batches for ids in pack(batch)), object
            )
        encoded = pa.record_batch([words, packed_ids], schema=ENCODED_WORDS_SCHEMA)
        cacheable = encoded.filter(
            pc.less_equal(pc.binary_length(words), MAX_CACHED_WORD_LENGTH)
        )
        if len(cacheable) and self._remembered.nbytes < REMEMBERED_BYTES:
            self._remembered = pa.concat_tables(
                [self._remembered, pa.table(cacheable)]
            ).combine_chunks()
        return encoded["ids"]

    def _pack_together(self, words: Sequence[str]) -> list[bytes]:
        """Encode words as a single text, which is twice as fast, if the vocabulary has end-of-word markers."""
        if self._ends_word is not None:
            ids = np.frombuffer(self._pack([" ".join(words)])[0], self.dtype)
            word_ends = np.flatnonzero(self._ends_word[ids])
            if len(word_ends) == len(words):
                return (
                    to_binary_array(ids, np.diff(word_ends, prepend=-1))
                    .to_numpy(zero_copy_only=False)
                    .tolist()
                )
        return self._pack(words)

    def _pack(self, texts: Sequence[str]) -> list[bytes]:
        typecode = self.dtype.char
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(typecode, encoding.ids).tobytes() for encoding in encodings]


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _supports_per_word_encoding(tokenizer: Tokenizer, definition: dict) -> bool:
    def split_words(text: str) -> list[str]:
        return re.sub(f"(?<=[A-Za-z])(?=[{TRAILING_PUNCTUATION}])", " ", text).split()

    def pre_tokenize(text: str) -> list[str]:
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    steps = [
        *_steps(definition.get("normalizer")),
        *_steps(definition.get("pre_tokenizer")),
    ]
    return (
        tokenizer.pre_tokenizer is not None
        and all(
            step["type"] in WORD_LOCAL_STEPS or step == COLLAPSE_WHITESPACE_STEP
            for step in steps
        )
        and all(
            split_words(token["content"]) == [token["content"]]
            for token in definition.get("added_tokens", [])
        )
        and pre_tokenize(PROBE_TEXT)
        == [piece for word in split_words(PROBE_TEXT) for piece in pre_tokenize(word)]
    )


def _build_word_end_mask(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return a mask of end-of-word tokens by id, or None unless every word is guaranteed to end in one."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    if not suffix or any(
        byte + suffix not in vocabulary for byte in ByteLevel.alphabet()
    ):
        return None
    word_end_ids = [
        token_id for token, token_id in vocabulary.items() if token.endswith(suffix)
    ]
    return np.isin(np.arange(max(vocabulary.values()) + 1), word_end_ids)


def _steps(step: dict | None) -> list[dict]:
    if step and step["type"] == "Sequence":
        return [
            leaf
            for child in step.get("normalizers", step.get("pretokenizers"))
            for leaf in _steps(child)
        ]
    return [step] if step else []
