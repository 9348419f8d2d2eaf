"""Tests for the pipeline stages from documents to packed sequences. The injected documents and insults are synthetic."""

import pytest

import corpus_pipeline
from beatledger.llm.corpus import read_table
from beatledger.sources.scratch import materialise
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    TABLE_SCHEMAS,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.samples import create_df


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, draw):
    passage = generate_text(draw, 51)
    texts = {doc_id: generate_text(draw, 150) for doc_id in range(20)} | {
        20: generate_text(draw, 20_000)
    }
    texts |= {30: None, 31: "", 32: "12 34", 33: "λόγος και κόσμος"}
    texts |= {40: f"{generate_text(draw, 50)} you 1d10t, you moron"}
    texts |= {50: texts[0], 51: apply_random_edits(draw, texts[1], 1)}
    texts |= {
        60: f"{generate_text(draw, 99)}<{passage}>",
        61: f"[{passage}]{generate_text(draw, 99)}",
        62: passage,
    }
    rows = [
        (doc_id, text, "xx" if doc_id < 30 else None, "web", len(text or ""))
        for doc_id, text in texts.items()
    ]
    corpus_dir = str(write_corpus(tmp_path, documents=[*rows, rows[2]]))
    docs_df = add_conflicting_columns(
        read_table(spark, corpus_dir, "documents"),
        "document",
        "toxicity",
        "kept",
        "lang_score",
        "doc",
    )
    expected_dtypes = docs_df.dtypes
    remaining_ids = set(texts)

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [{30, 31, 32, 33}, {40}, {50, 51}, {62}], strict=True
    ):
        docs_df, remaining_ids = (
            materialise(stage(spark, docs_df, corpus_dir)),
            remaining_ids - dropped_ids,
        )
        assert (
            docs_df.dtypes == expected_dtypes
            and {row.doc_id for row in docs_df.collect()} == remaining_ids
        )
    for row in docs_df.collect():
        assert (row.text, row.n_chars, row.kept) == (
            texts[row.doc_id].replace(passage, ""),
            len(row.text),
            "kept",
        )
    assert sorted(
        row.doc_id
        for row in pack(spark, docs_df, corpus_dir).filter("piece = 0").collect()
    ) == sorted(remaining_ids)


@pytest.mark.parametrize(
    "name, left",
    [
        ("language_id", [None, 3, 3]),
        ("toxicity", [None, 1, 2, 3, 3]),
        ("near_duplicates", [None, 1, 2, 3]),
        ("repeated_passages", [None, 1, 2]),
        ("packing", [None, 1, 2, 3, 3]),
    ],
)
def test_stage_handles_nulls_and_duplicate_rows_in_isolation(
    spark, built_corpora, draw, name, left
):
    rows = [(None, "no id"), (1, None), (2, ""), *[(3, generate_text(draw, 60))] * 2]
    docs_df = add_conflicting_columns(
        create_df(spark, TABLE_SCHEMAS["documents"], rows),
        "a.b",
        "length",
        "result",
        "removed",
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, str(built_corpora["odd"])
    )
    assert collect_sorted_rows(result_df, "doc_id") == list(zip(left))


def test_end_to_end_run_produces_sequences_within_capacity(
    spark, corpus, built_corpora
):
    loads = (
        corpus_pipeline.run(spark, str(corpus))
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    )
    assert bool(loads) == (corpus != built_corpora["empty"])
    assert all(load <= 1_024 for _, load in loads)
