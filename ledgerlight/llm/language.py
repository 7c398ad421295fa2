"""Span-level language identification for mixed-language text.

A word is a run of letters in a single script. The script restricts the candidates to the languages that
use it, and a character n-gram model scores the word for each candidate. Viterbi decoding then finds
the highest-scoring label sequence, with a penalty for each language switch.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerlight.llm.support import arrays
from ledgerlight.llm.support.batches import MEGABYTE, annotate, chunks
from ledgerlight.llm.support.training import (
    SAMPLE_BYTES,
    SAMPLE_ROWS,
    LabelledSample,
    collect_labelled_sample,
)

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
MAX_WORD_MARGIN = 8.0
MAX_NGRAM_LENGTH = 4
GRAM_BITS, MODEL_BITS = 18, 24
SMOOTHING = 0.01
MIN_SCRIPT_SHARE = 0.05
SCORING_BATCH_BYTES = MEGABYTE // 4
BLOCK_WORDS = 1024
PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"

# Unicode blocks per script, as inclusive code point ranges. All other letters map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": (
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F), (0xA640, 0xA69F)),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": (
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Oriya": ((0x0B00, 0x0B7F),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
NO_LETTER = 0
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
MARK = len(SCRIPT_RANGES) + 2
LETTER_PLANES_END = 0x40000


def fit_language_model(
    docs_df: DataFrame,
    label_col: str = "lang",
    *,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> LanguageModel:
    """Learn each language's scripts and n-grams from documents with a ``doc_id``, a ``text`` and a non-null label.

    The training sample is capped at ``sample_rows`` texts and ``sample_bytes`` in total, roughly balanced by language.
    """
    return train(
        collect_labelled_sample(docs_df, docs_df, label_col, sample_rows, sample_bytes)
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add the primary language and language ``spans`` of the full ``text``, as end-exclusive code point offsets.

    ``lang_pred`` is the language with the most letters, with ties broken alphabetically. ``score`` is the fraction
    of letters in that language's spans, multiplied by the model's confidence in them. Null texts and texts without
    letters get ``und`` with score 0, as do all texts if the model has no languages. Rows are labelled independently,
    including duplicates, and existing columns with the same names are overwritten. Empty input returns no rows.
    """
    # Safe to broadcast: the model has at most 2 ** MODEL_BITS weights, regardless of the number of languages.
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    chunk_bytes = 16 * MEGABYTE // max(len(model.languages), 4)
    return annotate(
        docs_df,
        "text",
        lambda texts: broadcast_model.value.describe(texts, switch_penalty),
        PREDICTION_SCHEMA,
        chunk_bytes,
    )


@cache
def _build_script_table() -> np.ndarray:
    scripts = np.full(LETTER_PLANES_END, OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            scripts[first : last + 1] = script_id
    category = np.array(
        [
            unicodedata.category(chr(code_point))[0]
            for code_point in range(LETTER_PLANES_END)
        ]
    )
    return np.select(
        [category == "L", category == "M"],
        [scripts, np.uint8(MARK)],
        np.uint8(NO_LETTER),
    )


class ScriptWords:
    """The words in a batch of texts, as parallel arrays of ``text`` index, ``start`` offset, ``size`` and ``script``."""

    def __init__(self, texts: pa.Array):
        lowercased = pc.utf8_lower(texts).to_pylist()
        code_points = np.frombuffer(
            "".join(f" {text} " for text in lowercased).encode("utf-32-le"), "<u4"
        )
        scripts = _build_script_table().take(code_points, mode="clip")
        if (is_mark := scripts == MARK).any():
            # Combining marks inherit the script of the preceding character.
            scripts = scripts[np.maximum.accumulate(np.arange(len(scripts)) * ~is_mark)]
        run_starts = np.flatnonzero(arrays.is_run_start(scripts))
        is_word = scripts[run_starts] != NO_LETTER
        starts = run_starts[is_word]
        self.size = np.diff(run_starts, append=len(code_points))[is_word]
        text_offsets = arrays.sizes_to_offsets([len(text) + 2 for text in lowercased])
        self.text = arrays.segment_ids(np.diff(np.searchsorted(starts, text_offsets)))
        self.start = starts - text_offsets[self.text] - 1
        self.script = scripts[starts]

        # Concatenate the words, each with a zero terminator.
        self.bounds = arrays.sizes_to_offsets(self.size + 1)
        self._letters = code_points[arrays.concat_ranges(starts, self.size + 1)].astype(
            np.uint64
        )
        self._letters[self.bounds[1:] - 1] = 0

    def gram_slots(self, bits: int) -> list[np.ndarray]:
        """Return, for each n-gram length, the hash bucket of the n-gram ending at each letter or word terminator.

        N-grams never cross word boundaries.
        """
        letter_hashes = arrays.splitmix64(self._letters)
        continues_word = np.roll(self._letters, 1) != 0
        ngram_hashes = [letter_hashes]
        for n in range(2, MAX_NGRAM_LENGTH + 1):
            ngram_hashes.append(
                (np.roll(ngram_hashes[-1], 1) * continues_word + np.uint64(n))
                * arrays.GOLDEN_RATIO_64
                + letter_hashes
            )
        return [arrays.hash_to_slots(hashes, bits) for hashes in ngram_hashes]


@dataclass
class LanguageModel:
    """Per-language script mask (``writes``) and log-probabilities of the hashed n-gram buckets."""

    languages: list[str]
    writes: np.ndarray
    log_probabilities: np.ndarray

    def word_scores(self, words: ScriptWords) -> np.ndarray:
        """Return (language, word) log-likelihoods relative to each word's best language, or -inf on a script mismatch."""
        ngram_buckets = words.gram_slots(
            self.log_probabilities.shape[1].bit_length() - 1
        )
        is_candidate = self.writes[:, words.script]
        scores = np.full(is_candidate.shape, -np.inf, np.float32)
        for language_id in np.flatnonzero(is_candidate.any(1)):
            letter_log_probs = sum(
                self.log_probabilities[language_id].take(buckets)
                for buckets in ngram_buckets
            )
            word_log_probs = (
                np.add.reduceat(letter_log_probs, words.bounds[:-1]) / MAX_NGRAM_LENGTH
            )
            np.copyto(
                scores[language_id], word_log_probs, where=is_candidate[language_id]
            )
        # Words in a script that no known language uses score equally for all languages.
        scores[:, ~is_candidate.any(0)] = 0
        scores -= scores.max(0)
        return np.maximum(scores, -MAX_WORD_MARGIN, out=scores, where=is_candidate)

    def describe(
        self, texts: pa.Array, switch_penalty: float = SWITCH_PENALTY
    ) -> dict[str, object]:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": [0.0] * len(texts),
                "spans": [[]] * len(texts),
            }
        chunk_results = []
        for chunk in chunks(texts, SCORING_BATCH_BYTES):
            words = ScriptWords(texts[chunk])
            chunk_results.append(
                (
                    words.text + chunk.start,
                    words.start,
                    words.size,
                    self.word_scores(words),
                )
            )
        text_ids, starts, sizes, scores = (
            np.concatenate(columns, axis=-1) for columns in zip(*chunk_results)
        )
        num_languages = len(self.languages)
        label_names = pa.array([*self.languages, UNDETERMINED])
        labels = viterbi(
            scores, np.bincount(text_ids, minlength=len(texts)), switch_penalty
        )

        letter_counts = np.bincount(
            text_ids * num_languages + labels, sizes, len(texts) * num_languages
        ).reshape(-1, num_languages)
        primary_label = letter_counts.argmax(1)
        total_letters = letter_counts.sum(1)
        is_primary = labels == primary_label[text_ids]
        likelihoods = np.array(
            [
                np.bincount(text_ids[is_primary], row[is_primary], len(texts))
                for row in scores
            ]
        )
        likelihoods = np.exp(likelihoods - likelihoods.max(0))
        confidence = likelihoods[
            primary_label, np.arange(len(texts))
        ] / likelihoods.sum(0)

        is_span_start = arrays.is_run_start(text_ids * num_languages + labels)
        span_bounds = [
            starts[is_span_start].astype(np.int32),
            (starts + sizes)[np.roll(is_span_start, -1)].astype(np.int32),
        ]
        spans = pa.StructArray.from_arrays(
            [*span_bounds, label_names.take(labels[is_span_start])],
            ["start", "end", "lang"],
        )
        return {
            "lang_pred": label_names.take(
                np.where(total_letters > 0, primary_label, num_languages)
            ),
            "score": confidence * letter_counts.max(1) / np.maximum(total_letters, 1),
            "spans": pa.ListArray.from_arrays(
                arrays.sizes_to_offsets(
                    np.bincount(text_ids[is_span_start], minlength=len(texts))
                ),
                spans,
            ),
        }


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, penalty: float, block: int = BLOCK_WORDS
) -> np.ndarray:
    """Decode the best label for each word, given (label, word) ``scores`` and the text ``lengths`` in words."""
    path_scores = _best_path_scores(scores, lengths, penalty, block)
    best_labels = path_scores.argmax(0)
    word_indices = np.arange(path_scores.shape[1], dtype=np.int32)
    # Backpointers: for each label and word, the latest word so far after which switching to that label beats staying on it.
    backpointers = np.maximum.accumulate(
        np.where(path_scores >= path_scores.max(0) - penalty, -1, word_indices), axis=1
    )
    offsets = np.unique(arrays.sizes_to_offsets(lengths))
    is_span_end = np.zeros(len(word_indices), bool)
    first, last = offsets[:-1], offsets[1:] - 1
    while len(last):
        is_span_end[last] = True
        last = np.minimum(backpointers[best_labels[last], last], last - 1)
        first, last = first[last >= first], last[last >= first]
    return np.repeat(
        best_labels[is_span_end], np.diff(word_indices[is_span_end], prepend=-1)
    )


def _best_path_scores(
    scores: np.ndarray, lengths: np.ndarray, penalty: float, block: int
) -> np.ndarray:
    """Return the best score of a path ending at each (label, word), relative to the best score at the previous word.

    Texts are split into blocks that are processed in lockstep. A block is recomputed whenever the state carried over
    from the previous block changes. No label trails the best by more than the penalty, so this usually converges in
    two passes.
    """
    blocks_per_text = -(-lengths // block)
    block_offsets = arrays.concat_ranges(0, blocks_per_text) * block
    block_starts = (
        np.repeat(arrays.sizes_to_offsets(lengths)[:-1], blocks_per_text)
        + block_offsets
    )
    block_sizes = np.minimum(np.repeat(lengths, blocks_per_text) - block_offsets, block)
    path_scores = np.empty_like(scores)
    initial_scores = np.zeros((len(scores), len(block_starts)), scores.dtype)
    pending = np.arange(len(block_starts))
    continuation_blocks = np.flatnonzero(block_offsets)
    while len(pending):
        # Sort blocks longest first and lay words out in time-major order, so each step works on a contiguous slice.
        pending = pending[np.argsort(-block_sizes[pending], kind="stable")]
        active_counts = np.bincount(arrays.concat_ranges(0, block_sizes[pending]))
        word_indices = block_starts[pending][
            arrays.concat_ranges(0, active_counts)
        ] + arrays.segment_ids(active_counts)
        totals = scores.take(word_indices, axis=1)
        carry = initial_scores[:, pending]
        for start, stop in pairwise(arrays.sizes_to_offsets(active_counts).tolist()):
            totals[:, start:stop] += carry[:, : stop - start]
            carry = _apply_switch_penalty(totals[:, start:stop], penalty)
        path_scores[:, word_indices] = totals
        carry = _apply_switch_penalty(
            path_scores[:, block_starts[continuation_blocks] - 1], penalty
        )
        pending = continuation_blocks[
            (carry != initial_scores[:, continuation_blocks]).any(0)
        ]
        initial_scores[:, continuation_blocks] = carry
    return path_scores


def _apply_switch_penalty(totals: np.ndarray, penalty: float) -> np.ndarray:
    """Return each label's starting score for the next word: its score relative to the best, floored at ``-penalty``."""
    return np.maximum(totals - totals.max(0), -penalty)


def train(sample: LabelledSample) -> LanguageModel:
    """Fit a language model on an in-memory sample."""
    languages = sorted(set(sample.labels.tolist()))
    bits = min(GRAM_BITS, MODEL_BITS - len(languages).bit_length())
    letter_counts = np.zeros((len(languages), MARK))
    ngram_counts = np.zeros((len(languages), 1 << bits), np.float32)
    for language_id, language in enumerate(languages):
        texts = sample.texts.filter(sample.labels == language)
        for chunk in chunks(texts, SCORING_BATCH_BYTES):
            words = ScriptWords(texts[chunk])
            letter_counts[language_id] += np.bincount(words.script, words.size, MARK)
            ngram_counts[language_id] += np.bincount(
                np.concatenate(words.gram_slots(bits)), minlength=1 << bits
            )
    # Interpolate with a uniform distribution: unlike additive smoothing, this does not favour languages with less data.
    probabilities = (1 - SMOOTHING) * ngram_counts / np.maximum(
        ngram_counts.sum(1, keepdims=True), 1
    ) + SMOOTHING / (1 << bits)
    uses_script = letter_counts > MIN_SCRIPT_SHARE * letter_counts.sum(1, keepdims=True)
    return LanguageModel(
        [str(language) for language in languages], uses_script, np.log(probabilities)
    )
