"""Tests for BWT merging and repeat removal, checked against sorted suffixes and brute-force window counts."""

import hashlib
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest

from beatledger.llm import bwt, queries
from beatledger.llm.repeats import remove_repeats
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    read_rows,
    add_conflicting_columns,
    write_corpus,
)
from tests.samples import create_df


def brute_force_remove_repeats(
    texts: list[str | None], width: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(data[i : i + width]) for i in range(len(data) - width + 1)]
        for data in encoded
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    results = []
    for data, doc_hashes in zip(encoded, window_hashes):
        removed_mask = np.zeros(len(data), bool)
        for i in (
            i for i, window_hash in enumerate(doc_hashes) if counts[window_hash] > 1
        ):
            removed_mask[i : i + width] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                list(zip(boundaries[::2], boundaries[1::2])),
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


@pytest.mark.parametrize(
    "depth, passes",
    [(1, [0, 1]), (6, [0, 1, 2, 3, 6]), (25, [0, 1, 2, 3, 6, 12, 24, 25])],
)
def test_bwt_merge_sorts_suffixes_and_reports_common_prefix_lengths(
    draw, depth, passes
):
    def generate_strings() -> list[bytes]:
        return [
            bytes(draw.choices(b"\0\0\0\0\0a\xff", k=draw.randint(0, 60)))
            for _ in range(4)
        ] + [b"ab" * 20]

    batches = [generate_strings() for _ in range(3)]
    shards = [bwt.build_shard(batch) for batch in batches]
    suffixes_by_shard = [
        [string[i:] for string in batch for i in range(len(string) + 1)]
        for batch in batches
    ]
    rows = [
        suffixes[position][:depth]
        for suffixes, shard in zip(suffixes_by_shard, shards)
        for position in shard.suffixes
    ]
    merged = bwt.merge([shard.transform for shard in shards], depth)
    ordered = [rows[row] for row in merged.interleave]

    assert ordered == sorted(rows)
    lcp_lengths = [0] + [len(commonprefix(pair)) for pair in zip(ordered, ordered[1:])]
    assert merged.common.tolist() == [
        max(pass_depth for pass_depth in passes if pass_depth <= length)
        for length in lcp_lengths
    ]
    prefix_counts = [
        len(list(group)) for prefix, group in groupby(ordered) if len(prefix) == depth
    ]
    _, sizes = bwt.repeated_intervals(merged.common, depth)
    assert sizes[sizes > 1].tolist() == [size for size in prefix_counts if size > 1]


def test_query_matches_brute_force(spark, corpus):
    doc_ids, texts = (
        zip(*rows)
        if (rows := read_rows(corpus, "documents", "doc_id", "text"))
        else ([], [])
    )
    expected = []
    for doc_id, (removed_spans, remaining_bytes), (marked_spans, _) in zip(
        doc_ids,
        brute_force_remove_repeats(texts, 400),
        brute_force_remove_repeats(texts, 200),
    ):
        num_removed = sum(end - start for start, end in removed_spans)
        num_repeated = sum(end - start for start, end in marked_spans)
        expected.append(
            (
                doc_id,
                len(remaining_bytes) + num_removed,
                num_removed,
                len(removed_spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
                num_repeated,
            )
        )
    assert collect_sorted_rows(queries.repeated_passages(spark, str(corpus))) == sorted(
        expected
    )


def test_repeat_below_removal_threshold_is_reported_but_not_removed(
    spark, draw, tmp_path
):
    passages = [generate_text(draw, 150)[:length] for length in (199, 200, 399, 400)]
    texts = [
        f"{generate_text(draw, 40, alphabet)}{passage}{generate_text(draw, 40, alphabet)}"
        for passage in passages
        for alphabet in ("QRS", "TUV")
    ]
    result_df = queries.repeated_passages(
        spark, str(write_corpus(tmp_path, documents=list(enumerate(texts))))
    )
    expected = [(0, 0), (0, 200), (0, 399), (400, 400)]
    assert collect_sorted_rows(result_df, "doc_id", "n_removed", "n_repeated") == [
        (doc, *expected[doc // 2]) for doc in range(8)
    ]


@pytest.mark.parametrize("width, max_copies", [(1, 256), (33, 2), (64, 8), (400, 256)])
def test_mark_shorter_is_exact_and_does_not_affect_removed_spans(
    spark, draw, width, max_copies
):
    passages = [generate_text(draw, num_words) for num_words in (4, 9, 15, 55)]
    original = generate_text(draw, 1_500)
    affixes = [generate_text(draw, 3, "ab") for _ in range(90)]
    texts = [
        f"{draw.choice(affixes)}{draw.choice(passages)}{draw.choice(affixes)}"
        for _ in range(160)
    ]
    texts += [
        apply_random_edits(draw, original, num_edits)
        for num_edits in (5, 30, 30, 100, 300, 300)
    ]
    texts += [
        "z" * 150_000,
        "y" * width,
        "x" * (width + 1),
        "w" * (width // 2),
        "v" * (width // 2 + 1),
        "",
        None,
    ]
    rows = (
        remove_repeats(documents(spark, texts), width, max_copies, mark_shorter=True)
        .orderBy("doc_id")
        .collect()
    )
    marked_spans = [
        spans for spans, _ in brute_force_remove_repeats(texts, max(1, width // 2))
    ]

    assert [
        (list(map(tuple, row.removed)), row.kept) for row in rows
    ] == brute_force_remove_repeats(texts, width)
    assert [list(map(tuple, row.repeated)) for row in rows] == marked_spans


@pytest.mark.parametrize("width, max_copies", [(1, 256), (33, 2), (64, 8)])
def test_finds_all_repeats_when_frequent_passages_are_split_across_groups(
    spark, draw, width, max_copies
):
    passage = generate_text(draw, 15)
    original = generate_text(draw, 1_500)
    affixes = [generate_text(draw, 3, "ab") for _ in range(90)]
    texts = [
        f"{draw.choice(affixes)}{passage}{draw.choice(affixes)}" for _ in range(120)
    ]
    texts += [apply_random_edits(draw, original, 30) for _ in range(12)]
    texts += [
        "z" * 150_000,
        "y" * width,
        "x" * (width + 1),
        "wv" * 40,
        original[:40],
        original[40:80],
        "q",
    ]
    rows = (
        remove_repeats(documents(spark, texts), width, max_copies)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (list(map(tuple, row.removed)), row.kept) for row in rows
    ] == brute_force_remove_repeats(texts, width)


def test_treats_each_row_as_a_document_and_drops_partial_utf8_characters(spark):
    rows = [
        *[(1, "twice over")] * 2,
        (1, "only once"),
        (None, "aé-shared-èb"),
        (None, "cĩ-shared-êd"),
        (2, None),
    ]
    df = add_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows),
        "doc",
        "TAG",
        "spans",
        "result",
        "kept",
    )
    result_df = remove_repeats(df, 8)
    expected = [(None, "ab"), (None, "cd"), (1, ""), (1, ""), (1, "only once"), (2, "")]

    assert collect_sorted_rows(result_df, "doc_id", "kept_text") == expected
    assert set(collect_sorted_rows(result_df, "doc", "TAG", "spans", "result")) == {
        ("doc", "TAG", "spans", "result")
    }
    assert result_df.columns == [*df.columns, "n_bytes", "removed", "kept_text"]
