"""Toxicity scoring with a bidirectional GRU with attention, run over sliding windows of each text.

Each word is represented by two learned embeddings: one for the word itself, and one max-pooled from its character
n-grams, which also covers unseen inflections. The most predictive n-grams have dedicated embeddings, and every
word's prefix and suffix n-grams are hashed to shared embeddings, so every word has character-level features.

A text's score is the probability that any of its top-scoring windows is toxic (noisy-OR), so a single toxic passage
is detected however much clean text surrounds it. Labels exist only for whole texts, so training alternates between
selecting the top-scoring windows and fitting the network to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerlight.llm import gru
from ledgerlight.llm.support import arrays
from ledgerlight.llm.support.batches import MEGABYTE, annotate, chunks
from ledgerlight.llm.support.training import (
    SAMPLE_BYTES,
    SAMPLE_ROWS,
    Adam,
    LabelledSample,
    collect_labelled_sample,
)
from ledgerlight.llm.support.words import Words, flatten_bytes

TOXICITY_THRESHOLD = 0.3
WINDOW, STRIDE = 64, 48
TOP_K_WINDOWS = 4
WINDOWS_AT_ONCE = 256
WORDS_AT_ONCE = 1 << 15
CHUNK_BYTES = 2 * MEGABYTE
IS_WORD_BYTE = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

NGRAM_SIZES = range(3, 9)
NGRAMS_PER_WORD = 4
KNOWN_WORDS, KNOWN_GRAMS = 1024, 2048
EDGE_BYTES, EDGE_BITS = 3, 9
PRIOR_TEXTS, STANDARD_ERRORS = 16, 1
FILTER_BITS = 18
MINHASH_BANDS = 4

EMBEDDING, HIDDEN = 6, 12
ROUNDS, STEPS_PER_ROUND, BATCH_TEXTS = 3, 120, 32
NETWORK_RATE, EMBEDDING_RATE = 0.02, 0.3


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks as toxic (1) or not, joined on ``doc_id``.

    Uses at most ``sample_rows`` texts totalling at most ``sample_bytes``. If the sample lacks one of the
    classes, the model scores every text that has words as the only class seen, or 0 if it saw neither.
    """
    return train_model(
        collect_labelled_sample(docs, labels, label_col, sample_rows, sample_bytes),
        seed,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) for the whole ``text``, and ``worst_word``, the word index where its most toxic window starts.

    A text that is null or has no words scores 0 and has a null ``worst_word``. Rows are scored independently,
    including duplicates, and the new columns overwrite existing columns of the same name. Ties between windows
    go to the first. An empty input returns no rows.
    """
    return annotate(
        docs, "text", model.describe, "score double, worst_word long", CHUNK_BYTES
    )


class Vocabulary:
    """Maps known 64-bit keys to ids starting at 1, in the order given. Unknown keys map to 0."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._sorted = keys[self._order]

    def __len__(self) -> int:
        return len(self._sorted)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        bloom_filter = np.zeros(1 << FILTER_BITS, bool)
        bloom_filter[arrays.hash_to_slots(self._sorted, FILTER_BITS)] = True
        candidates = np.flatnonzero(
            bloom_filter[arrays.hash_to_slots(keys, FILTER_BITS)]
        )
        positions = np.minimum(
            np.searchsorted(self._sorted, keys[candidates]), len(self) - 1
        )
        ids = np.zeros(len(keys), np.int32)
        ids[candidates] = (self._order[positions] + 1) * (
            self._sorted[positions] == keys[candidates]
        )
        return ids


class TextWindows:
    """The lowercased words in a batch of texts, split into overlapping windows that cover every word."""

    def __init__(self, texts: pa.Array):
        self.words_per_text, self.words, distinct_words = _dictionary_encode_words(
            texts
        )
        self._spellings, offsets = flatten_bytes(
            pc.binary_join_element_wise(
                b"<", distinct_words.cast(pa.binary()), b">", b""
            )
        )
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        self.word_keys = arrays.hash_spans(self._spellings, self._starts, self._sizes)

        last_window_start = np.maximum(self.words_per_text - WINDOW, 0)
        window_counts = (self.words_per_text > 0) + -(-last_window_start // STRIDE)
        self.text = arrays.segment_ids(window_counts)
        self.first_word = np.minimum(
            arrays.concat_ranges(0, window_counts) * STRIDE,
            last_window_start[self.text],
        )
        self._first = (
            arrays.sizes_to_offsets(self.words_per_text)[self.text] + self.first_word
        )

    def grams(
        self, sizes: Sequence[int] = NGRAM_SIZES
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of the n-grams of all distinct words, with the index of each n-gram's source word."""
        for size, batch_start in product(
            sizes, range(0, len(self._sizes) + 1, WORDS_AT_ONCE)
        ):
            counts = np.maximum(
                self._sizes[batch_start : batch_start + WORDS_AT_ONCE] - size + 1, 0
            )
            starts = arrays.concat_ranges(
                self._starts[batch_start : batch_start + WORDS_AT_ONCE], counts
            )
            yield arrays.read_integers(
                self._spellings, starts, size
            ), batch_start + arrays.segment_ids(counts)

    def edge_slots(self) -> np.ndarray:
        """Return the hash slots of the prefix and suffix n-grams of each distinct word."""
        starts = np.column_stack(
            [self._starts, self._starts + self._sizes - EDGE_BYTES]
        )
        return arrays.hash_to_slots(
            arrays.read_integers(self._spellings, starts, EDGE_BYTES), EDGE_BITS
        )

    def each(
        self, score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Score every window by applying ``score_fn`` to the ``contents`` of each batch of windows."""
        scores = np.empty(len(self.text), np.float32)
        for start in range(0, len(scores), WINDOWS_AT_ONCE):
            batch = slice(start, start + WINDOWS_AT_ONCE)
            scores[batch] = score_fn(*self.contents(batch))
        return scores

    def contents(
        self, window_indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word indices of the given windows, shaped (step, window), and a validity mask. Padding is -1."""
        steps = np.arange(WINDOW)[:, None]
        mask = steps < self.words_per_text[self.text[window_indices]]
        return (
            np.where(
                mask,
                self.words.take(self._first[window_indices] + steps, mode="clip"),
                -1,
            ),
            mask,
        )

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return one row per text with its top-scoring window indices, highest score first, padded with -1."""
        rank = arrays.concat_ranges(0, np.bincount(self.text))
        in_top_k = rank < TOP_K_WINDOWS
        top_windows = np.full((len(self.words_per_text), TOP_K_WINDOWS), -1)
        top_windows[self.text[in_top_k], rank[in_top_k]] = np.lexsort(
            (-scores, self.text)
        )[in_top_k]
        return top_windows


@dataclass
class ToxicityModel:
    words: Vocabulary
    grams: Vocabulary
    word_vectors: np.ndarray
    gram_vectors: np.ndarray
    network: gru.Weights

    def describe(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        windows = TextWindows(texts)
        logits = self.window_logits(windows, *self.look_up(windows))
        top_windows = windows.worst(logits)
        filled = top_windows >= 0
        worst_word = pa.array(
            np.append(windows.first_word, 0)[top_windows[:, 0]], mask=~filled[:, 0]
        )
        return {
            "score": _noisy_or_probability(logits[top_windows[filled]], filled),
            "worst_word": worst_word,
        }

    def look_up(self, windows: TextWindows) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's id and its vocabulary and hashed n-gram ids, plus a final entry for padding."""
        base, matches = len(self.grams) + 1, []
        for keys, word_indices in windows.grams():
            ids = self.grams.numbers(keys)
            in_vocab = np.flatnonzero(ids)
            matches.append(word_indices[in_vocab] * base + ids[in_vocab])
        word_indices, ids = np.divmod(np.sort(np.concatenate(matches)), base)
        rank = arrays.concat_ranges(0, np.bincount(word_indices))
        in_top_k = rank < NGRAMS_PER_WORD
        ngram_ids = np.zeros(
            (len(windows.word_keys) + 1, NGRAMS_PER_WORD + 2), np.int32
        )
        ngram_ids[:-1, NGRAMS_PER_WORD:] = base + windows.edge_slots()
        ngram_ids[word_indices[in_top_k], rank[in_top_k]] = ids[in_top_k]
        return np.append(self.words.numbers(windows.word_keys), 0), ngram_ids

    def embed(self, word_ids: np.ndarray, ngram_ids: np.ndarray) -> np.ndarray:
        pooled = self.gram_vectors.take(np.moveaxis(ngram_ids, -1, 0), axis=0).max(0)
        return np.concatenate(
            [self.word_vectors.take(word_ids, axis=0), pooled], axis=-1
        )

    def window_logits(
        self, windows: TextWindows, word_ids: np.ndarray, ngram_ids: np.ndarray
    ) -> np.ndarray:
        embeddings = self.embed(word_ids, ngram_ids)
        return windows.each(
            lambda words, mask: gru.compute_logits(
                self.network, embeddings.take(words, axis=0).mT, mask
            )
        )


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the word count per text, the dictionary index of each word, and the distinct words."""
    counts, encoded_chunks = [], []
    for chunk in list(chunks(texts, CHUNK_BYTES)) or [slice(0)]:
        words = Words(pc.utf8_lower(texts[chunk]), IS_WORD_BYTE)
        counts.append(words.per_text)
        encoded_chunks.append(words.spellings().dictionary_encode())
    unified = pa.concat_arrays(encoded_chunks)
    return np.concatenate(counts), unified.indices.to_numpy(), unified.dictionary


def train_model(sample: LabelledSample, seed: int = 0) -> ToxicityModel:
    """Fit a model to an in-memory sample."""
    rng = np.random.default_rng(seed)
    keep_mask = ~_flag_near_duplicates(sample)
    windows = TextWindows(sample.texts.filter(keep_mask))
    toxic = sample.labels[keep_mask] == 1
    model = _initialize_model(windows, toxic, rng)
    non_empty = np.flatnonzero(windows.words_per_text)
    if toxic[non_empty].all() or not toxic[non_empty].any():
        model.network["output"][:] = 0
        model.network["output_bias"][:] = np.inf if toxic[non_empty].any() else -np.inf
        return model

    word_ids, ngram_ids = model.look_up(windows)
    log_odds = model.embed(word_ids, ngram_ids)[:, [0, EMBEDDING]].max(1)
    top_windows = windows.worst(windows.each(lambda words, _: log_odds[words].max(0)))
    optimiser = Adam(model.network)
    for step, lr_scale in enumerate(
        np.linspace(1, 0.1, ROUNDS * STEPS_PER_ROUND).tolist()
    ):
        if step and step % STEPS_PER_ROUND == 0:
            top_windows = windows.worst(
                model.window_logits(windows, word_ids, ngram_ids)
            )
        batch = rng.choice(non_empty, BATCH_TEXTS)
        filled = top_windows[batch] >= 0
        words, mask = windows.contents(top_windows[batch][filled])
        inputs = model.embed(word_ids[words], ngram_ids[words])
        loss_grad_fn = partial(_loss_gradient, filled=filled, toxic=toxic[batch])
        weight_grads, input_grads = gru.compute_gradients(
            model.network, inputs.mT, mask, loss_grad_fn
        )
        optimiser.step(weight_grads, NETWORK_RATE * lr_scale)
        _update_embeddings(
            model,
            word_ids[words],
            ngram_ids[words],
            -EMBEDDING_RATE * lr_scale * input_grads.mT,
        )
    return model


def _noisy_or_probability(logits: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Return the probability that any window is toxic, per row of ``filled``. Expects one logit per true cell."""
    return 1 - np.exp(
        -np.bincount(np.nonzero(filled)[0], np.logaddexp(0, logits), len(filled))
    )


def _loss_gradient(
    logits: np.ndarray, filled: np.ndarray, toxic: np.ndarray
) -> np.ndarray:
    """Return the gradient of the texts' mean cross-entropy: each window's probability minus its posterior given the label."""
    text_indices = np.nonzero(filled)[0]
    probs = np.exp(-np.logaddexp(0, -logits))
    return (
        probs
        - toxic[text_indices]
        * probs
        / (_noisy_or_probability(logits, filled)[text_indices] + 1e-12)
    ) / len(filled)


def _update_embeddings(
    model: ToxicityModel, word_ids: np.ndarray, ngram_ids: np.ndarray, delta: np.ndarray
) -> None:
    """Add ``delta`` to the embeddings that produced the inputs. Out-of-vocabulary embeddings stay zero."""
    argmax_ids = np.take_along_axis(
        ngram_ids, model.gram_vectors[ngram_ids].argmax(-2), axis=-1
    )
    np.add.at(model.word_vectors, word_ids, delta[..., :EMBEDDING])
    np.add.at(
        model.gram_vectors, (argmax_ids, np.arange(EMBEDDING)), delta[..., EMBEDDING:]
    )
    model.word_vectors[0] = model.gram_vectors[0] = 0


def _flag_near_duplicates(sample: LabelledSample) -> np.ndarray:
    """Flag likely near-duplicates of an earlier text with the same label, using MinHash bands of two values.

    Without deduplication, thirty copies of one toxic text would make all of its harmless words look toxic.
    """
    bands = np.zeros((MINHASH_BANDS, len(sample.texts)), np.uint64)
    for chunk in chunks(sample.texts, CHUNK_BYTES):
        words = Words(sample.texts[chunk])
        hashes = words.hashes()
        non_empty = np.flatnonzero(words.per_text)
        bigram_hashes = hashes + np.roll(
            hashes, 1
        ) * arrays.GOLDEN_RATIO_64 * ~arrays.is_run_start(words.text_of_word)
        starts = arrays.sizes_to_offsets(words.per_text)[non_empty]
        for band in bands[:, chunk]:
            bigram_hashes = arrays.splitmix64(bigram_hashes)
            band[non_empty] = (
                np.minimum.reduceat(bigram_hashes, starts)
                + np.maximum.reduceat(bigram_hashes, starts) * arrays.GOLDEN_RATIO_64
            )
    return np.any(
        [arrays.duplicate_mask(band + (sample.labels == 1)) for band in bands], axis=0
    )


def _initialize_model(
    windows: TextWindows, toxic: np.ndarray, rng: np.random.Generator
) -> ToxicityModel:
    """Select the word and n-gram vocabularies, and initialize the first embedding component from the log-odds ratio.

    The ratio measures how much more likely a toxic text is to contain the word or n-gram, with shrinkage
    for rare ones. It guides window selection in long toxic texts during the first training round.
    """
    clean_doc_freq, toxic_doc_freq = doc_freq = np.zeros(
        (2, len(windows.word_keys)), np.int32
    )
    for is_toxic, words in zip(
        toxic, np.split(windows.words, np.cumsum(windows.words_per_text))
    ):
        # Fancy indexing increments a repeated index only once, so each word counts once per text.
        doc_freq[int(is_toxic), words] += 1
    toxic_rate = (toxic_doc_freq.sum() + 1) / (doc_freq.sum() + 2)

    def compute_log_odds(
        toxic_count: np.ndarray, clean_count: np.ndarray
    ) -> np.ndarray:
        toxic_count = toxic_count + PRIOR_TEXTS * toxic_rate
        clean_count = clean_count + PRIOR_TEXTS * (1 - toxic_rate)
        error_margin = STANDARD_ERRORS * np.sqrt(1 / toxic_count + 1 / clean_count)
        return (
            np.log(toxic_count / toxic_rate * (1 - toxic_rate) / clean_count)
            - error_margin
        )

    def init_embeddings(first_component: np.ndarray) -> np.ndarray:
        other_components = rng.normal(0, 0.01, (len(first_component), EMBEDDING - 1))
        return np.pad(
            np.column_stack([np.maximum(first_component, 0), other_components]),
            ((1, 0), (0, 0)),
        ).astype(np.float32)

    candidates = []
    for keys, *counts in _iter_ngram_totals(windows, toxic_doc_freq, clean_doc_freq):
        log_odds = compute_log_odds(*counts)
        top_indices = _top_k_indices(log_odds, KNOWN_GRAMS)
        candidates.append((keys[top_indices], log_odds[top_indices]))
    ngram_keys, ngram_log_odds = map(np.concatenate, zip(*candidates))
    ngrams = _top_k_indices(ngram_log_odds, KNOWN_GRAMS)
    word_log_odds = compute_log_odds(toxic_doc_freq, clean_doc_freq)
    words = np.union1d(
        _top_k_indices(word_log_odds, KNOWN_WORDS // 2),
        _top_k_indices(toxic_doc_freq + clean_doc_freq, KNOWN_WORDS // 2),
    )
    return ToxicityModel(
        Vocabulary(windows.word_keys[words]),
        Vocabulary(ngram_keys[ngrams]),
        init_embeddings(word_log_odds[words]),
        init_embeddings(np.pad(ngram_log_odds[ngrams], (0, 1 << EDGE_BITS))),
        gru.initialise_weights(2 * EMBEDDING, HIDDEN, rng),
    )


def _iter_ngram_totals(
    windows: TextWindows, *word_counts: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield distinct n-grams with each of ``word_counts`` summed over their words, in hash partitions to save memory."""
    for size in NGRAM_SIZES:
        batches = windows.grams([size])
        hashed_batches = [
            (
                keys,
                word_indices.astype(np.int32),
                arrays.hash_to_slots(keys, 3).astype(np.int8),
            )
            for keys, word_indices in batches
        ]
        for partition in range(8):
            keys, word_indices = (
                np.concatenate(
                    [batch[column][batch[2] == partition] for batch in hashed_batches]
                )
                for column in (0, 1)
            )
            keys, ngram_indices = np.unique(keys, return_inverse=True)
            yield keys, *(
                np.bincount(ngram_indices, counts[word_indices])
                for counts in word_counts
            )
        hashed_batches.clear()


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    return np.argsort(-values, kind="stable")[:k]
