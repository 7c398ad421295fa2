import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerlight.llm import gru, toxicity
from ledgerlight.llm.jobs import document_toxicity
from ledgerlight.llm.support.arrays import sigmoid
from ledgerlight.llm.support.training import LabelledSample
from ledgerlight.operators.frames import create_literal_df
from ledgerlight.sources.tables import TableReader
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


def abusive(seed, words):
    """Generate text containing synthetic toxic words: the stem "zorx" plus a random suffix."""
    rng = random.Random(seed)
    tokens = prose(seed, words).split(" ")
    for _ in range(2 + words // 60):
        tokens.insert(rng.randrange(len(tokens) + 1), "zorx" + rng.choice(SYLLABLES))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model():
    texts = [(prose, abusive)[seed % 2](seed, 10 + seed) for seed in range(300)]
    # Add near-duplicates of one toxic text. The model must not learn its benign word "quilt" as toxic.
    texts += [f"quilt {abusive(1001, 200)} quilt {i}" for i in range(60)]
    return toxicity.train_model(
        LabelledSample(pa.array(texts), np.array([0, 1] * 150 + [1] * 60))
    )


def reference_logit(weights, words):
    """Compute the logit of one unpadded window with a textbook, word-by-word bidirectional GRU."""

    def iter_hidden_states(direction, inputs):
        state = np.zeros(2)
        for word in inputs:
            update, reset, candidate = np.split(
                weights["input"][direction] @ word + weights["bias"][direction, :, 0], 3
            )
            recurrent = np.split(weights["state"][direction] @ state, 3)
            update = 1 / (1 + np.exp(-update - recurrent[0]))
            reset = 1 / (1 + np.exp(-reset - recurrent[1]))
            yield (
                state := update * state
                + (1 - update) * np.tanh(candidate + reset * recurrent[2])
            )

    hidden_states = np.hstack(
        [
            list(iter_hidden_states(0, words)),
            list(iter_hidden_states(1, words[::-1]))[::-1],
        ]
    )
    pooled = np.average(
        hidden_states, axis=0, weights=np.exp(hidden_states @ weights["attention"])
    )
    return weights["output"] @ pooled + weights["output_bias"][0]


def test_padded_window_logits_match_unpadded_reference():
    rng = np.random.default_rng(1)
    lengths = [5, 3, 1, 4]
    weights = {
        name: rng.normal(0, 1, array.shape)
        for name, array in gru.initialise_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    expected = [
        reference_logit(weights, inputs[:length, :, window])
        for window, length in enumerate(lengths)
    ]
    assert gru.compute_logits(
        weights, inputs, np.arange(5)[:, None] < lengths
    ) == pytest.approx(expected)


def test_out_of_vocabulary_words_have_distinct_character_features(model):
    inputs = model.embed(
        *model.look_up(toxicity.TextWindows(pa.array(["q jjj wwyy 漢字"])))
    )
    assert len(np.unique(inputs[:, toxicity.EMBEDDING :], axis=0)) == len(inputs) == 5


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, array.shape)
        for name, array in gru.initialise_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    targets = np.array([1, 0, 1, 0])

    def compute_loss():
        logits = gru.compute_logits(weights, inputs, mask)
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    weight_grads, input_grads = gru.compute_gradients(
        weights, inputs, mask, lambda logits: (sigmoid(logits) - targets) / 4
    )
    base_loss = compute_loss()
    for array, gradient in [
        *((weights[name], weight_grads[name]) for name in weights),
        (inputs, input_grads),
    ]:
        for index in np.ndindex(array.shape):
            array[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-5
            )
            array[index] -= 1e-6


@pytest.mark.parametrize("words", [1, 63, 64, 65, 112, 113, 1000])
def test_windows_overlap_and_cover_every_word(words):
    windows = toxicity.TextWindows(pa.array([" ".join(map(str, range(words)))]))
    contents, mask = windows.contents(slice(None))
    assert set(contents[mask].tolist()) == set(range(words))
    assert (
        np.diff(windows.first_word).max(initial=0) <= toxicity.STRIDE < toxicity.WINDOW
    )


def test_detects_unseen_toxic_variants_at_end_of_long_text(model):
    benign_text = prose(2000, 50_000)
    result = model.describe(
        pa.array(
            [
                benign_text,
                benign_text + " Zorxish ba ZORXING!",
                "quilt " + prose(2001, 40),
            ]
        )
    )
    assert (result["score"] >= toxicity.TOXICITY_THRESHOLD).tolist() == [
        False,
        True,
        False,
    ]
    assert result["worst_word"][1].as_py() > 50_000 - toxicity.WINDOW


def test_held_out_recall_and_false_positive_rate(spark, large_dir):
    scored_df = document_toxicity(spark, large_dir)
    assert (
        scored_df.schema[:4].simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    rows = (
        scored_df.where("held_out")
        .join(TableReader(spark, large_dir)["labels"], "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.02


def test_scores_all_edge_case_rows(spark, model):
    scored_rows = toxicity.score_toxicity(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert [row[:4] for row in scored_rows] == EDGE_CASE_ROWS
    assert all(0 <= row.score < toxicity.TOXICITY_THRESHOLD for row in scored_rows)
    assert [(row.score, row.worst_word) for row in scored_rows[:3]] == [(0, None)] * 3
    assert toxicity.score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(("label", "score"), [(None, 0), (0, 0), (1, 1)])
def test_score_is_constant_when_training_data_lacks_a_class(spark, label, score):
    docs_df = make_documents_df(spark, [(1, "some words"), (2, "?!")])
    model = toxicity.fit_toxicity(
        docs_df,
        create_literal_df(spark, [(1, label), (2, label)], "doc_id long, toxic int"),
    )
    assert model.describe(pa.array(["other words", ""]))["score"].tolist() == [score, 0]
