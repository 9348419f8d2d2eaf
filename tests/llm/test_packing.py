"""Tests for sequence packing, checked against a sequential best-fit-decreasing implementation."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from beatledger.llm import packing, queries
from beatledger.llm.corpus import BYTE_TOKENIZER, read_tokenizer
from beatledger.llm.tokens import load_tokenizer
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import documents, read_rows, add_conflicting_columns
from tests.samples import create_df

PIECES_SCHEMA = "doc_id long, piece int, length long"


def compute_best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted token counts of the sequences produced by best-fit-decreasing packing."""
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(loads) if load + length <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)


def assert_matches_best_fit(rows: list, capacity: int) -> None:
    loads = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length
    assert sorted(loads.values()) == compute_best_fit_loads(
        [row.length for row in rows], capacity
    )


def test_query_packs_all_document_tokens(spark, corpus):
    tokenizer = load_tokenizer(read_tokenizer(BYTE_TOKENIZER))
    expected = []
    for doc_id, text in read_rows(corpus, "documents", "doc_id", "text"):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = sorted({0, *range(len(token_ids), 0, -1_024)})
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(token_ids[start:end]))
            )
    rows = queries.packed_sequences(spark, str(corpus)).collect()

    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert_matches_best_fit(rows, 1_024)


def test_histogram_plan_matches_best_fit(draw):
    for capacity in (1, 7, 30, 100) * 25:
        lengths = draw.choices(
            draw.choices(range(1, capacity + 1), k=8), k=draw.randint(0, 150)
        )
        loads = Counter()
        for run in packing.plan_runs(Counter(lengths), capacity):
            for sequence_id in range(
                run.first_sequence, run.first_sequence + run.sequences
            ):
                assert loads[sequence_id] == run.offset
                loads[sequence_id] += run.repeats * run.length
        assert sorted(loads.values()) == compute_best_fit_loads(lengths, capacity)


def test_plan_stays_small_for_trillions_of_pieces(draw):
    histogram = {length: draw.randint(1, 10**10) for length in range(1, 1_025)}
    runs = packing.plan_runs(histogram, 1_024)
    assert len(runs) < 10_000 and sum(
        run.sequences * run.repeats for run in runs
    ) == sum(histogram.values())


def test_packs_skewed_lengths_and_duplicate_pieces_regardless_of_partitioning(spark):
    pieces = [(doc_id, 0, 3) for doc_id in range(1_500)] + [
        (7, 0, 4),
        (None, 0, 5),
        (None, None, 10),
    ] * 100
    df = add_conflicting_columns(
        create_df(spark, PIECES_SCHEMA, pieces), "rank", "row", "serial", "offset"
    )
    packed_df = packing.pack(df, 10)

    assert_matches_best_fit(packed_df.collect(), 10)
    assert collect_sorted_rows(
        packed_df.drop("sequence_id", "offset")
    ) == collect_sorted_rows(df.drop("offset"))
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        packing.pack(df.repartition(3), 10)
    )


def test_sequences_are_assembled_in_offset_order(spark):
    pieces_df = packing.split_documents(
        add_conflicting_columns(documents(spark, ["a b c d e", None]), "piece", "ids"),
        4,
        end_id=2,
    )
    sequences = collect_sorted_rows(
        packing.assemble_sequences(packing.pack(pieces_df, 4))
    )
    assert [
        (np.frombuffer(token_ids, "<u4").tolist(), *rest)
        for _, token_ids, *rest in sequences
    ] == [
        ([269, 288, 304, 2], [0], [0]),
        ([64, 275, 2], [0, 2], [0, 1]),
    ]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack(create_df(spark, PIECES_SCHEMA, [(1, 0, length)]), 10)
