from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ledgerlight.llm import line_quality
from ledgerlight.llm.jobs import document_quality
from ledgerlight.llm.support.training import LabelledSample
from ledgerlight.operators.frames import create_literal_df
from ledgerlight.sources.tables import TableReader
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


def spam(seed, words):
    """Generate low-quality text by inserting symbols between the words of synthetic prose."""
    return prose(seed, words).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model():
    texts = [(spam, prose)[seed % 2](seed, 40 + seed) for seed in range(300)]
    return line_quality.train(LabelledSample(pa.array(texts), np.arange(300) % 2))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    emissions = rng.normal(0, 2, 11)
    transitions = rng.normal(0, 1, (2, 2))
    is_sequence_start = np.isin(np.arange(11), [0, 1, 8])
    labellings = np.array(list(product([0, 1], repeat=11)))
    transition_scores = transitions[np.roll(labellings, 1, axis=1), labellings][
        :, ~is_sequence_start
    ].sum(1)
    weights = np.exp(labellings @ emissions + transition_scores)
    forward_backward = line_quality.ForwardBackward(
        emissions, is_sequence_start, transitions
    )
    assert forward_backward.log_partition() == pytest.approx(np.log(weights.sum()))
    assert forward_backward.marginals() == pytest.approx(
        weights @ labellings / weights.sum()
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    data = rng.normal(size=(30, 4)), np.arange(30) % 7 == 0, rng.random(30) < 0.5
    params = rng.normal(0, 0.3, 16)
    loss, gradient = line_quality.negative_log_likelihood(params, *data)
    perturbed_losses = [
        line_quality.negative_log_likelihood(params + step, *data)[0]
        for step in 1e-6 * np.eye(16)
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-3
    )


def test_score_is_length_weighted_fraction_of_good_lines(model):
    good_lines, bad_lines = (
        [make_text(seed, 60).replace("\n", " ") for seed in range(1000, 1006)]
        for make_text in (prose, spam)
    )
    lines = [*good_lines[:3], "", *bad_lines[:4], *good_lines[3:]]
    predictions = model.describe(pa.array(["\n".join(lines)]))
    assert predictions["bad_lines"].to_pylist() == [[4, 5, 6, 7]]
    assert predictions["score"][0] == pytest.approx(
        len("".join(good_lines)) / len("".join(lines)), abs=0.05
    )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    scored_df = document_quality(spark, medium_dir)
    assert (
        scored_df.schema[:4].simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    rows = (
        scored_df.where("held_out")
        .join(TableReader(spark, medium_dir)["labels"], "doc_id")
        .collect()
    )
    assert (
        len(rows) > 50
        and np.mean([row.predicted == row.quality for row in rows]) >= 0.97
    )


def test_scores_all_edge_case_rows(spark, model):
    scored_rows = score_and_collect(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)), model
    )
    assert [row[:4] for row in scored_rows] == EDGE_CASE_ROWS and scored_rows[
        0
    ].described == {"described": 1}
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert [row.score for row in scored_rows[:3]] == [0, 0, 0]
    assert (
        scored_rows[5].score == pytest.approx(scored_rows[6].score)
        and scored_rows[9].score > 0.9
    )


def test_untrained_model_scores_all_lines_as_good_and_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [(1, "some words")])
    untrained_model = line_quality.fit_line_quality(
        docs_df, create_literal_df(spark, [(1, None)], "doc_id long, quality int")
    )
    assert [row.score for row in score_and_collect(docs_df, untrained_model)] == [1]
    assert score_and_collect(make_documents_df(spark, []), untrained_model) == []


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(label):
    single_class_model = line_quality.train(
        LabelledSample(
            pa.array([prose(seed, 90) for seed in range(9)]), np.full(9, label)
        )
    )
    assert single_class_model.describe(pa.array([prose(10, 90)]))["score"][
        0
    ] == pytest.approx(label, abs=0.1)


def score_and_collect(docs_df, model):
    return line_quality.score_quality(docs_df, model).collect()
