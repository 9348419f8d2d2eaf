"""Tests for toxicity scoring on held-out documents and synthetic insults."""

import zlib

from beatledger.llm import queries, toxicity
from beatledger.llm.lexicon import ENGLISH_ABUSE, Lexicon, Matcher, normalise_words
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    read_rows,
    add_conflicting_columns,
)
from tests.samples import create_df


def severity(text: str, lexicon: Lexicon = ENGLISH_ABUSE) -> float:
    return Matcher(lexicon).severity(text)[0]


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(
    spark, corpus, sample
):
    labels = dict(read_rows(corpus, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, str(corpus)).collect()

    assert sorted((row.doc_id,) for row in rows) == sorted(
        read_rows(corpus, "documents", "doc_id")
    )
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    if corpus == sample:
        clean_preds, toxic_preds = (
            [
                row.predicted
                for row in rows
                if row.held_out and labels.get(row.doc_id) == label
            ]
            for label in (0, 1)
        )
        assert sum(toxic_preds) >= 0.8 * len(toxic_preds) and sum(
            clean_preds
        ) <= 0.02 * len(clean_preds)


def test_normalises_obfuscated_spellings():
    variants = [
        "IDIOT!",
        "1d10t",
        "іdіοt",
        "ｉｄｉｏｔ",
        "𝐢𝐝𝐢𝐨𝐭",
        "id\u200biot",
        "id!ot",
        "@idiot",
        "_idiot_",
    ]
    assert normalise_words(" ".join(variants)) == ["idiot"] * len(variants)


def test_numbers_and_accents_are_not_treated_as_obfuscation():
    assert normalise_words("455 $5 3.14 a55 $cum año cash$$$") == [
        "ass",
        "scum",
        "año",
        "cash",
    ]


def test_terms_match_whole_words_or_stems_and_not_within_exceptions():
    assert severity("an oxymoron, a scumble, and pond\nscum in the Trash-Can") == 0
    assert Matcher(ENGLISH_ABUSE).severity("trash can, trash; morons shut  up")[1] == [
        "morons",
        "shut up",
        "trash",
    ]
    assert severity("grr", Lexicon({"gr*": 1, "grr": 2})) == severity(
        "grr", Lexicon({"grr": 2})
    )
    assert severity("anything", Lexicon({})) == 0


def test_long_text_scores_low_for_single_insult_and_high_for_repeated_abuse():
    filler = " word" * 200
    assert severity("you idiot") > 1 > severity("you idiot" + filler * 10)
    assert severity(f"you idiot{filler} you moron{filler} " * 2_000) > 1


def test_learns_toxic_stems_without_overfitting_to_near_duplicates(spark, draw):
    def generate_toxic_text() -> str:
        return " ".join("zorx" + generate_text(draw, 1) for _ in range(9))

    duplicated_text = f"{generate_text(draw, 60)} {generate_toxic_text()}"
    texts = [
        f"{generate_text(draw, 60)} {generate_toxic_text()}" for _ in range(20)
    ] + [apply_random_edits(draw, duplicated_text, 1) for _ in range(30)]
    texts += [generate_text(draw, 60) for _ in range(100)] + [None]
    labels = [(doc_id, int(doc_id < 50)) for doc_id in range(len(texts))] + [
        (0, 0),
        (None, 1),
        (60, None),
    ]
    training_dfs = documents(spark, texts), create_df(
        spark, "doc_id long, toxic int", labels
    )
    lexicon = toxicity.fit_lexicon(*training_dfs, base=Lexicon({}))

    assert list(lexicon.weights) == ["zorx*"]
    df = add_conflicting_columns(
        documents(spark, ["Z0RXnew", duplicated_text[:200], None, ""]),
        "result",
        "toxicity",
    )
    scored_df = toxicity.score_toxicity(df, lexicon).selectExpr(
        "doc_id", "toxicity >= 0.5", "toxic_terms", "result"
    )
    assert collect_sorted_rows(scored_df) == [
        (0, True, ["zorxnew"], "result"),
        *[(n, False, [], "result") for n in (1, 2, 3)],
    ]
