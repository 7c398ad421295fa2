"""Document quality scoring with a linear-chain conditional random field (CRF) that labels each line good or bad.

A line's label depends on its own features and on the features and labels of the adjacent lines. The
forward-backward algorithm gives each line's probability of being good. The document score is the
length-weighted mean of those probabilities, which is the expected fraction of the text that is good.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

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
    minimise_lbfgs,
)
from ledgerlight.llm.support.words import Words

GOOD_SCORE_THRESHOLD = 0.7
SAMPLE_LINES = 200_000
COMMON_WORDS, COMMON_WORD_BITS = 256, 16
SPLICED_SHARE = 0.05
REGULARISATION = 0.3
TRAINING_STEPS = 80
MAX_LOG_ODDS = 100

# Character classes whose proportions are line features. Two further classes cover other ASCII and non-ASCII.
CHARACTER_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b".?",
    b"!",
    b",;:",
    b"'\"()-",
    b"0123456789",
    b" \t\n\v\f\r",
)
CAPITAL, FULL_STOP = 1, 2
SYMBOL, NON_ASCII, CONTINUATION = range(
    len(CHARACTER_CLASSES), len(CHARACTER_CLASSES) + 3
)


def _classify_byte(byte: int) -> int:
    if byte > 127:
        return CONTINUATION if byte < 0xC0 else NON_ASCII
    return next(
        (
            class_id
            for class_id, members in enumerate(CHARACTER_CLASSES)
            if byte in members
        ),
        SYMBOL,
    )


BYTE_TO_CLASS = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)


def fit_line_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    sample_lines: int = SAMPLE_LINES,
    seed: int = 0,
) -> LineQualityModel:
    """Train a model on ``docs`` joined to ``labels`` on ``doc_id``, where label 1 means good.

    The training sample is capped at ``sample_rows`` texts, ``sample_bytes`` bytes and ``sample_lines``
    lines in total. With no training examples, the model labels every line good.
    """
    return train(
        collect_labelled_sample(docs, labels, label_col, sample_rows, sample_bytes),
        seed,
        sample_lines,
    )


def score_quality(docs: DataFrame, model: LineQualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) for the full ``text`` and ``bad_lines``, the zero-based numbers of its likely bad lines.

    Blank lines are skipped, and a null or blank text scores 0. Rows are scored independently, including
    duplicates. Existing columns with the same names are overwritten. An empty input returns no rows.
    """
    return annotate(docs, "text", model.describe, "score double, bad_lines array<int>")


class LineFeatures(NamedTuple):
    """The text index, line number, length and feature vector of each non-blank line in a batch of texts."""

    text: np.ndarray
    number: np.ndarray
    length: np.ndarray
    features: np.ndarray


@dataclass
class LineQualityModel:
    """A fitted CRF. ``weights`` has one column each for the previous, current and next line. Label 1 is good."""

    is_common: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def describe(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        lines = extract_line_features(texts, self.is_common)
        opens = arrays.is_run_start(lines.text)
        prob_good = ForwardBackward(
            _compute_emissions(lines.features, opens, self.weights),
            opens,
            self.transitions,
        ).marginals()

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(lines.text, values, len(texts))

        is_bad = prob_good < 0.5
        return {
            "score": sum_per_text(prob_good * lines.length)
            / np.maximum(sum_per_text(lines.length), 1),
            "bad_lines": pa.ListArray.from_arrays(
                arrays.sizes_to_offsets(sum_per_text(is_bad)),
                lines.number[is_bad].astype(np.int32),
            ),
        }


def extract_line_features(texts: pa.Array, is_common: np.ndarray) -> LineFeatures:
    """Compute character-class, length and repetition features per line. The first feature is the intercept."""
    words = Words(texts)
    line_sizes, word_counts = np.diff(words.line_bounds), words.count_between(
        words.line_bounds
    )
    non_blank = np.flatnonzero(word_counts)
    word_counts, text_ids = word_counts[non_blank], words.text_of_line[non_blank]

    byte_classes = BYTE_TO_CLASS[words.data]
    line_to_row = np.full(len(line_sizes), len(non_blank))
    line_to_row[non_blank] = np.arange(len(non_blank))
    n_classes = CONTINUATION + 1
    class_counts = np.bincount(
        np.repeat(line_to_row * n_classes, line_sizes) + byte_classes,
        minlength=(len(non_blank) + 1) * n_classes,
    )
    class_counts = class_counts.reshape(-1, n_classes)[:-1, :CONTINUATION]
    char_counts = class_counts.sum(1)

    line_ids = arrays.segment_ids(word_counts)
    hashes = words.hashes()
    word_offsets = arrays.sizes_to_offsets(word_counts)
    line_word_keys = hashes + line_ids.view(np.uint64)
    text_bigram_keys = hashes + np.roll(
        hashes, 1
    ) * arrays.GOLDEN_RATIO_64 * ~arrays.is_run_start(line_ids)
    text_bigram_keys += words.text_of_word.view(np.uint64)
    word_flags = (
        ~arrays.is_run_start(line_word_keys),
        arrays.duplicate_mask(line_word_keys),
        arrays.duplicate_mask(text_bigram_keys),
        is_common[arrays.hash_to_slots(hashes, COMMON_WORD_BITS)],
        words.sizes > 20,
    )
    base_features = np.column_stack(
        [
            np.ones(len(non_blank)),
            np.sqrt(class_counts / char_counts[:, None]),
            *(
                np.bincount(line_ids, flags, len(non_blank)) / word_counts
                for flags in word_flags
            ),
            np.log(np.minimum(char_counts / word_counts, 50)) / 4,
            byte_classes[words.starts[word_offsets[:-1]]] == CAPITAL,
            byte_classes[(words.starts + words.sizes - 1)[word_offsets[1:] - 1]]
            == FULL_STOP,
            arrays.duplicate_mask(words.numbered_lines()[non_blank]),
        ]
    ).astype(np.float32)
    # Ratios are noisy on very short lines, so each feature is also included scaled by the log word count.
    length_scale = (np.log1p(np.minimum(word_counts, 100)) / 3).astype(np.float32)
    line_numbers = non_blank - np.searchsorted(words.text_of_line, text_ids)
    return LineFeatures(
        text_ids,
        line_numbers,
        char_counts,
        np.hstack([base_features, base_features * length_scale[:, None]]),
    )


class ForwardBackward:
    """Forward-backward inference over concatenated sequences with binary labels.

    ``emissions`` holds each line's log-odds of label 1 from its features, and ``opens`` marks sequence starts.
    """

    def __init__(
        self, emissions: np.ndarray, opens: np.ndarray, transitions: np.ndarray
    ):
        self.emissions = np.clip(emissions, -MAX_LOG_ODDS, MAX_LOG_ODDS)
        self._opens = opens
        self._transitions = transitions
        self._forward = _forward_filter(self.emissions, opens, transitions)
        self._backward = _forward_filter(
            self.emissions[::-1], np.roll(opens, -1)[::-1], transitions.T
        )[::-1]

    def marginals(self) -> np.ndarray:
        return arrays.sigmoid(self._forward + self._backward - self.emissions)

    def expected_transitions(self) -> np.ndarray:
        joint = self._steps(self._backward)
        return (joint / joint.sum((0, 1))).sum(2)

    def log_partition(self) -> float:
        """Return the log partition function, summed over all sequences."""
        return (
            np.logaddexp(0, self.emissions).sum()
            + np.log(self._steps(self.emissions).sum((0, 1))).sum()
        )

    def _steps(self, next_log_odds: np.ndarray) -> np.ndarray:
        """Return unnormalised weights of the four label pairs on adjacent lines, given the later line's log-odds."""
        next_indices = np.flatnonzero(~self._opens)
        return (
            _label_probabilities(self._forward[next_indices - 1])[:, None]
            * np.exp(self._transitions)[..., None]
            * _label_probabilities(next_log_odds[next_indices])
        )


def _label_probabilities(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to the probabilities of labels 0 and 1."""
    return 1 / (1 + np.exp([log_odds, -log_odds]))


def _forward_filter(
    emissions: np.ndarray, opens: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each line's log-odds of label 1, given that line and the preceding ones.

    This is a prefix product of 2 x 2 matrices, computed by recursive doubling, so a million-line text needs
    twenty vectorised passes. The matrix at a sequence start has identical rows, which resets the state.
    """
    product = np.where(
        opens, 1.0, np.exp(transitions)[..., None]
    ) * _label_probabilities(emissions)
    max_length = np.diff(np.flatnonzero(opens), append=len(opens)).max(initial=0)
    stride = 1
    while stride < max_length:
        left = product[..., :-stride]
        right = product[..., stride:]
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        product[..., stride:] = combined / combined.sum((0, 1))
        stride *= 2
    return np.log(product[:, 1].sum(0) / product[:, 0].sum(0))


def _compute_emissions(
    features: np.ndarray, opens: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    prev_scores, current_scores, next_scores = (features @ weights).T
    return (
        current_scores
        + np.roll(prev_scores, 1) * ~opens
        + np.roll(next_scores * ~opens, -1)
    )


def negative_log_likelihood(
    parameters: np.ndarray, features: np.ndarray, opens: np.ndarray, good: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the L2-regularised loss and its gradient. ``parameters`` holds the four transitions, then the weights."""
    transitions = parameters[:4].reshape(2, 2)
    weights = parameters[4:].reshape(-1, 3)
    inference = ForwardBackward(
        _compute_emissions(features, opens, weights), opens, transitions
    )
    observed_transitions = np.bincount(
        (2 * np.roll(good, 1) + good)[~opens], minlength=4
    )
    loss = (
        inference.log_partition()
        - inference.emissions[good].sum()
        - observed_transitions @ parameters[:4]
    )
    residuals = inference.marginals() - good
    shifted_residuals = np.column_stack(
        [np.roll(residuals * ~opens, -1), residuals, np.roll(residuals, 1) * ~opens]
    )
    gradient = np.concatenate(
        [
            inference.expected_transitions().ravel() - observed_transitions,
            (features.T @ shifted_residuals).ravel(),
        ]
    )
    return (
        loss + REGULARISATION / 2 * (parameters @ parameters),
        gradient + REGULARISATION * parameters,
    )


def train(
    sample: LabelledSample, seed: int = 0, sample_lines: int = SAMPLE_LINES
) -> LineQualityModel:
    """Fit a model to an in-memory sample.

    Every line inherits the label of its text. On its own, that would teach the model that labels never change,
    so a random fraction of texts is concatenated to the preceding text to provide examples of label transitions.
    """
    line_counts = pc.count_substring(sample.texts, "\n").to_numpy() + 1
    shortest_first = np.argsort(line_counts, kind="stable")
    selected = np.sort(
        shortest_first[np.cumsum(line_counts[shortest_first]) <= sample_lines]
    )
    sample = LabelledSample(sample.texts.take(selected), sample.labels[selected])
    is_good = sample.labels == 1
    word_counts = np.zeros(1 << COMMON_WORD_BITS, np.int64)
    chunk_slices = list(chunks(sample.texts, MEGABYTE)) or [slice(0, 0)]
    for chunk in chunk_slices:
        np.add.at(
            word_counts,
            arrays.hash_to_slots(
                Words(sample.texts[chunk].filter(is_good[chunk])).hashes(),
                COMMON_WORD_BITS,
            ),
            1,
        )
    is_common = word_counts > np.sort(word_counts)[-COMMON_WORDS]

    lines_by_offset = {
        chunk.start: extract_line_features(sample.texts[chunk], is_common)
        for chunk in chunk_slices
    }
    text_ids = np.concatenate(
        [offset + lines.text for offset, lines in lines_by_offset.items()]
    )
    features = np.vstack(
        [lines.features for lines in lines_by_offset.values()], dtype=np.float64
    )
    model = LineQualityModel(
        is_common, np.zeros((features.shape[1], 3)), np.zeros((2, 2))
    )
    if not len(text_ids):
        model.weights[0, 1] = MAX_LOG_ODDS
        return model

    opens = arrays.is_run_start(text_ids) & (
        np.random.default_rng(seed).random(len(text_ids)) >= SPLICED_SHARE
    )
    opens[0] = True
    initial_params = np.zeros(4 + model.weights.size)
    objective = partial(
        negative_log_likelihood, features=features, opens=opens, good=is_good[text_ids]
    )
    fitted_params = minimise_lbfgs(objective, initial_params, TRAINING_STEPS)
    return LineQualityModel(
        is_common, fitted_params[4:].reshape(-1, 3), fitted_params[:4].reshape(2, 2)
    )
