from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ledgerlight.llm import language
from ledgerlight.llm.jobs import document_languages
from ledgerlight.llm.support.training import LabelledSample
from ledgerlight.sources.tables import TableReader
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

# Synthetic languages, each defined by its syllables.
SYLLABLES_BY_LANGUAGE = {
    "plain": SYLLABLES,
    "rough": ("sch", "tz", "ung", "pf", "ach", "öß", "ei"),
    "north": ("до", "ра", "ми", "жу", "ще"),
    "south": ("कि", "ता", "बें", "रो"),
    "east": ("漢", "字", "山", "川"),
}


@pytest.fixture(scope="module")
def model():
    labels = np.array([*SYLLABLES_BY_LANGUAGE] * 10)
    texts = [
        prose(seed, 150, SYLLABLES_BY_LANGUAGE[lang])
        for seed, lang in enumerate(labels)
    ]
    return language.train(LabelledSample(pa.array(texts), labels))


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(3)
    lengths = np.array([4, 0, 7, 1, 6, 7])
    scores = rng.normal(0, 2, (3, lengths.sum()))
    scores[0, ::3] = -np.inf
    boundaries = np.cumsum(lengths)[:-1]
    for sequence_scores, labels in zip(
        np.split(scores, boundaries, axis=1),
        np.split(language.viterbi(scores, lengths, 1.5), boundaries),
    ):
        paths = np.array([labels, *product(range(3), repeat=len(labels))], int)
        path_scores = sequence_scores[paths, np.arange(len(labels))].sum(1) - 1.5 * (
            np.diff(paths) != 0
        ).sum(1)
        assert path_scores[0] == pytest.approx(path_scores.max())


@pytest.mark.parametrize("penalty", [0.5, 4.0, 1000.0])
def test_viterbi_block_size_does_not_affect_labels(penalty):
    lengths = np.array([300, 0, 8, 1, 77])
    scores = (
        np.random.default_rng(4).integers(-3, 1, (3, lengths.sum())).astype(np.float32)
    )
    assert (
        language.viterbi(scores, lengths, penalty, block=4)
        == language.viterbi(scores, lengths, penalty)
    ).all()


def test_segments_multilingual_text_into_language_spans(model):
    word_counts = {"plain": 20, "rough": 60, "north": 1, "south": 9, "east": 5}
    segments = [
        prose(70, n_words, SYLLABLES_BY_LANGUAGE[lang]).removesuffix(".")
        for lang, n_words in word_counts.items()
    ]
    text = "\N{GRINNING FACE} " + " ".join(segments)
    predictions = model.describe(pa.array([text]))
    spans = predictions["spans"][0].as_py()
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in spans
    ] == list(zip(word_counts, segments))
    assert (
        predictions["lang_pred"].to_pylist() == ["rough"]
        and 0.5 < predictions["score"][0] < 0.8
    )


def test_loanword_does_not_split_span_and_unknown_script_falls_back_to_known_language(
    model,
):
    predictions = model.describe(pa.array(["Bade figo schtzung hule mino", "αβγ δεζ"]))
    assert [len(spans) for spans in predictions["spans"].to_pylist()] == [1, 1]
    assert predictions["lang_pred"].to_pylist() == ["plain", "east"]
    assert predictions["score"][1] == pytest.approx(1 / len(SYLLABLES_BY_LANGUAGE))


def test_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = document_languages(spark, medium_dir)
    assert (
        predictions_df.schema[:4].simpleString()
        == "struct<doc_id:bigint,held_out:boolean,lang_pred:string,score:double>"
    )
    rows = (
        predictions_df.where("held_out")
        .join(TableReader(spark, medium_dir)["documents"].drop("text"), "doc_id")
        .collect()
    )
    assert (
        len(rows) > 200 and np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98
    )


def test_labels_all_edge_case_rows(spark, model):
    rows = language.identify_languages(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert [row[:4] for row in rows] == EDGE_CASE_ROWS
    for row in rows:
        has_letters = any(character.isalpha() for character in row.text or "")
        assert (
            row.lang_pred in SYLLABLES_BY_LANGUAGE and 0 < row.score <= 1
            if has_letters
            else row[-3:] == ("und", 0, [])
        )


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = make_documents_df(spark, [(1, "some words", None)])
    untrained_model = language.fit_language_model(docs_df)
    assert [
        row.lang_pred
        for row in language.identify_languages(docs_df, untrained_model).collect()
    ] == ["und"]
    assert (
        language.identify_languages(
            make_documents_df(spark, []), untrained_model
        ).collect()
        == []
    )
