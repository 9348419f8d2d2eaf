"""Best-fit packing of documents into fixed-length sequences, planned from a histogram of their lengths.

Pieces of equal length are interchangeable, so best-fit-decreasing only needs the count per length. The plan
allocates runs of slots, and its size depends on the sequence length rather than the corpus size. Each piece is
then assigned a slot by its rank among pieces of the same length. The result is equivalent to running
best-fit-decreasing globally rather than per partition.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatledger.llm.corpus import BYTE_TOKENIZER, read_tokenizer, to_valid_text, unwrap
from beatledger.llm.tasks import (
    Columns,
    buffer_to_binary_array,
    map_batches,
    lengths_to_offsets,
)
from beatledger.llm.tokens import build_batch_encoder
from beatledger.sources.scratch import materialise

_ROWS_PER_BUCKET = 256
_MAX_BUCKETS_PER_LENGTH = 65_536


class Run(NamedTuple):
    """Slots for pieces of one length from ``first_rank`` onwards, with ``repeats`` slots per consecutive sequence."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    repeats: int
    offset: int


def split_documents(
    documents: DataFrame, capacity: int, end_id: int, tokenizer: str = BYTE_TOKENIZER
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the document), ``length`` and ``ids``
    (little-endian uint32). Only a document's first piece can be shorter than the capacity.
    A null or empty text yields only the end token. Duplicate rows and rows with a null id are processed normally,
    and other columns are ignored.
    """
    tokenizer_definition = read_tokenizer(tokenizer)

    def tokenise_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = build_batch_encoder(tokenizer_definition)
        for batch in batches:
            encoded = encoder(batch["text"])
            ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
            ).astype("<u4")
            token_counts = np.diff(encoded.offsets.to_numpy()).astype(np.int64) + 1
            piece_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(piece_counts)[doc_indices]
            )
            lengths = np.where(
                piece_indices == 0,
                (token_counts[doc_indices] - 1) % capacity + 1,
                capacity,
            )
            offsets = lengths_to_offsets(lengths)
            starts = offsets[:-1] - lengths_to_offsets(token_counts)[doc_indices]
            yield batch["doc_id"].take(
                doc_indices
            ), piece_indices, starts, lengths, buffer_to_binary_array(
                ids, offsets * ids.itemsize
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), to_valid_text().alias("text")
    )
    return map_batches(
        texts,
        tokenise_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` (0-based) and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length`` columns.

    Every sequence is filled contiguously from offset 0. Pieces of equal length are ranked by their ids, and
    duplicates each get their own slot. Other columns pass through unless they collide with an output column.
    Empty input gives empty output. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    materialised = materialise(
        pieces.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("serial")
        )
    )
    with_length = materialised.withColumn("length", F.col("row.length").cast("long"))
    histogram = dict(with_length.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    runs = [
        {**run._asdict(), "pieces": histogram[run.length]}
        for run in plan_runs(histogram, capacity)
    ]
    plan_schema = pa.schema(dict.fromkeys([*Run._fields, "pieces"], pa.int64()))
    plan = pieces.sparkSession.createDataFrame(pa.Table.from_pylist(runs, plan_schema))

    ranked = _rank_within_length(
        with_length.join(
            F.broadcast(plan.select("length", "pieces").distinct()), "length"
        )
    )
    slots = (
        ranked.join(F.broadcast(plan), "length")
        .withColumn("slot", F.col("rank") - F.col("first_rank"))
        .filter("slot >= 0 AND slot < sequences * repeats")
    )
    sequence_id = F.expr("first_sequence + slot DIV repeats")
    offset = F.expr("offset + slot % repeats * length")
    return unwrap(slots, "row", {"sequence_id": sequence_id, "offset": offset})


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its pieces' ``offsets`` and ``doc_ids``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    sequences = packed.groupBy("sequence_id").agg(pieces).withColumn("ids", ids)
    return sequences.selectExpr(
        "sequence_id", "ids", "pieces.offset AS offsets", "pieces.doc_id AS doc_ids"
    )


def plan_runs(histogram: Mapping[int, int], capacity: int) -> list[Run]:
    """Build a best-fit-decreasing packing plan from a histogram of piece lengths.

    Sequences with the same layout are tracked as one group. Each length adds at most three groups, and a group
    holds fewer than sqrt(2 * capacity) distinct lengths, which bounds the size of the plan.
    """
    groups: list[tuple[int, int, int]] = (
        []
    )  # free tokens, first sequence, number of sequences
    runs = []
    next_sequence = 0
    for length, count in sorted(histogram.items(), reverse=True):
        remaining = count
        while remaining:
            best_fit_index = bisect_left(groups, (length,))
            if best_fit_index < len(groups):
                free_tokens, first_sequence, num_sequences = groups.pop(best_fit_index)
            else:
                free_tokens = capacity
                first_sequence = next_sequence
                num_sequences = -(-remaining // (capacity // length))
                next_sequence += num_sequences
            repeats = min(free_tokens // length, remaining)
            num_filled = min(num_sequences, remaining // repeats)
            runs.append(
                Run(
                    length,
                    count - remaining,
                    first_sequence,
                    num_filled,
                    repeats,
                    capacity - free_tokens,
                )
            )
            remaining -= num_filled * repeats
            insort(groups, (free_tokens - repeats * length, first_sequence, num_filled))
            if num_filled < num_sequences:
                insort(
                    groups,
                    (
                        free_tokens,
                        first_sequence + num_filled,
                        num_sequences - num_filled,
                    ),
                )
    return runs


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Assign a 0-based rank within each length. Frequent lengths are ranked per hash bucket, offset by prior buckets."""
    num_buckets = F.least(
        F.ceil(F.col("pieces") / _ROWS_PER_BUCKET), F.lit(_MAX_BUCKETS_PER_LENGTH)
    )
    df = df.withColumn(
        "bucket",
        F.pmod(
            F.xxhash64(F.coalesce("row.doc_id", "serial"), "row.piece"), num_buckets
        ),
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    bucket_offsets = (
        df.groupBy("length", "bucket")
        .count()
        .withColumn("base", running_total - F.col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy(
            "row.doc_id", "row.piece", "serial"
        )
    )
    return df.join(bucket_offsets, ["length", "bucket"]).select(
        "row", "length", (F.col("base") + row_number - 1).alias("rank")
    )
