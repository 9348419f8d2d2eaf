"""Tests for language identification on held-out documents and synthetic languages."""

import zlib
from itertools import product

import numpy as np
import pytest

from beatledger.llm import language, queries
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    read_rows,
    add_conflicting_columns,
)
from tests.samples import create_df

ALPHABETS = {"front": "abcdeio", "back": "rstuvio", "east": "абвгдео"}


@pytest.fixture
def model(spark, draw) -> language.LanguageModel:
    rows = [
        (lang, generate_text(draw, 80, letters))
        for lang, letters in [*ALPHABETS.items(), ("front", "abcdeio")] * 12
    ]
    rows += [(None, "no label"), ("mute", None), ("mute", "123")]
    return language.fit_languages(
        create_df(spark, "lang string, text string", rows), documents_per_language=15
    )


def test_predicts_language_of_held_out_documents(spark, corpus, sample):
    ground_truth = {
        doc_id: rest
        for doc_id, *rest in read_rows(corpus, "documents", "doc_id", "text", "lang")
    }
    rows = queries.document_languages(spark, str(corpus)).collect()

    assert sorted(row.doc_id for row in rows) == sorted(ground_truth)
    for row in rows:
        assert (
            row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
            and 0 <= row.score <= 1
        )
        assert (row.lang_pred != "und") == any(
            map(str.isalpha, ground_truth[row.doc_id][0] or "")
        )
    if corpus == sample:
        assert (
            np.mean(
                [
                    row.lang_pred == ground_truth[row.doc_id][1]
                    for row in rows
                    if row.held_out
                ]
            )
            >= 0.97
        )


@pytest.mark.parametrize("stretch", [1, 3, 1_000])
def test_viterbi_finds_optimal_path_for_each_sequence(monkeypatch, stretch):
    monkeypatch.setattr(language, "_WORDS_PER_STRETCH", stretch)

    def score_path(scores: np.ndarray, labels) -> float:
        return (
            initial_scores[labels[0]]
            + scores[range(len(labels)), labels].sum()
            - 1.5 * np.count_nonzero(np.diff(labels))
        )

    rng = np.random.default_rng(3)
    offsets = np.cumsum([0, *rng.integers(0, 7, 40)])
    scores = rng.normal(0, 2, (offsets[-1], 3))
    initial_scores = np.array([0, -1, -0.5])
    labels = language.viterbi(scores, offsets, initial_scores, penalty=1.5)
    for span in (
        slice(start, end) for start, end in zip(offsets, offsets[1:]) if end > start
    ):
        best_score = max(
            score_path(scores[span], list(path))
            for path in product(range(3), repeat=span.stop - span.start)
        )
        assert score_path(scores[span], labels[span]) == pytest.approx(best_score)


def test_spans_detect_language_switches_and_ignore_isolated_words(spark, draw, model):
    segments = [
        generate_text(draw, num_words, ALPHABETS[lang]) + ". "
        for lang, num_words in (("front", 30), ("back", 90), ("east", 20))
    ]
    segments[0] = f"1) {segments[0]}rust {segments[0]}"
    (row,) = language.identify_languages(
        documents(spark, ["".join(segments).upper()]), model
    ).collect()
    boundaries = np.cumsum([0, *map(len, segments)]).tolist()

    assert list(map(tuple, row.lang_spans)) == list(
        zip(boundaries, boundaries[1:], ALPHABETS)
    )
    assert row.lang_pred == "back" and 0.4 < row.lang_score < 0.6


def test_unseen_letters_fall_back_to_script_and_text_without_letters_is_undetermined(
    spark, model
):
    df = add_conflicting_columns(
        documents(spark, ["щюя", "λόγος", None, "", "12 \u0301!"]),
        "lang",
        "result",
        "lang_pred",
    )
    east_row, unknown_script_row, *no_letter_rows = (
        language.identify_languages(df, model).orderBy("doc_id").collect()
    )

    assert model.languages == ["front", "back", "east"]
    assert (east_row.lang_pred, east_row.lang, east_row.result) == (
        "east",
        "lang",
        "result",
    ) and east_row.lang_score > 0.99
    assert (unknown_script_row.lang_pred, unknown_script_row.lang_score) == ("front", 0)
    assert [
        (row.lang_pred, row.lang_score, row.lang_spans) for row in no_letter_rows
    ] == [("und", 0, [])] * 3


def test_empty_model_predicts_undetermined(spark):
    model = language.fit_languages(create_df(spark, "lang string, text string", []))
    assert collect_sorted_rows(
        language.identify_languages(documents(spark, ["words"]), model), "lang_pred"
    ) == [("und",)]
