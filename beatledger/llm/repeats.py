"""Exact substring deduplication of a corpus by merging Burrows-Wheeler transforms (BWTs).

A *window* is a substring of the minimum repeat length. A single task cannot merge the BWTs of a whole corpus,
so windows are first partitioned into groups such that identical windows are co-located:

1. A window's *anchor* (minimizer) is the smallest hash of its half-length substrings. Identical windows share
   an anchor, as do long runs of adjacent windows. A window with a unique anchor cannot be a duplicate.
2. All occurrences of an anchor are routed to the group of one of them, so copies of a passage stay contiguous.
3. Each task builds the BWTs of a few shards of its groups and merges them. Repeats are the intervals of the merged
   suffix order whose common prefix covers a whole window. Hashes are only used for routing; matching is byte-exact.

A skewed anchor is salted across several groups. Each group forwards one copy of every distinct window to the
next pass, which repeats these steps with longer anchors, eventually hashing the whole window.

Two window widths can share the first pass. Identical long windows start with identical short windows, so they
follow the same routes, and merging to the full depth also resolves matches at half that depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.llm import bwt
from beatledger.llm.corpus import to_utf8_bytes, unique_column_name
from beatledger.llm.staging import Store, broadcast_if_small, staging
from beatledger.llm.tasks import Columns, add_columns, map_rows, lengths_to_offsets
from beatledger.operators.joins import skew_aware_join
from beatledger.operators.ranking import top_per_key
from beatledger.operators.stacking import union_by_name
from beatledger.session import get_cluster_parallelism
from beatledger.sources.scratch import materialise

MAX_WINDOW_BYTES = 65_536

# Each group is keyed by a leader block of windows and holds at most MAX_COPIES copies of each of its anchors.
_BLOCK_WINDOWS = 4_096
MAX_COPIES = 256

_SEGMENT_WINDOWS = 16 * _BLOCK_WINDOWS
_MERGE_BYTES = 1 << 16
_SHARD_BYTES = 1 << 19
_MIN_SHARDS = 4
_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64((1 << 17) - 1)

# A text span is keyed by its document id, a hash of the document's text, and its start offset.
_SPAN_KEY = ["doc", "tag", "start"]


class _Segment(NamedTuple):
    """The bytes of a group's windows in ``[start, stop)``; ``split`` marks anchors salted across several groups."""

    group: int
    doc: int
    tag: int
    start: int
    stop: int
    data: bytes
    split: bool


def remove_repeats(
    documents: DataFrame,
    min_bytes: int,
    max_copies: int = MAX_COPIES,
    mark_shorter: bool = False,
) -> DataFrame:
    """Remove from ``text`` every byte covered by a ``min_bytes`` substring that occurs more than once in the corpus.

    All occurrences are removed, even overlapping ones or those in the same document; matches never cross documents.
    Adds ``n_bytes``, ``removed`` (maximal spans, each with a ``start`` and an exclusive ``end``), ``kept``
    (the remaining bytes) and ``kept_text`` (those bytes decoded, dropping characters split by a span boundary).
    ``mark_shorter`` also adds ``repeated``, the spans that half of ``min_bytes`` would remove. These cover the
    removed spans as well as duplicate passages too short to be removed.

    Null text is treated as empty, long text is never truncated, and empty input gives empty output. Every row is a
    document, even with a null or duplicate ``doc_id``, so duplicate rows match each other. Other columns are preserved
    unless they share a name with an output column. ``max_copies`` limits work per task and does not affect the result.
    """
    if not 1 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be from 1 to {MAX_WINDOW_BYTES}")
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    text_hash = F.xxhash64(to_utf8_bytes())
    texts = documents.select(doc_id, text_hash, F.lit(0), to_utf8_bytes()).toDF(
        *_SPAN_KEY, "data"
    )
    widths = [max(1, min_bytes // 2), min_bytes] if mark_shorter else [min_bytes]
    spans = _repeated_spans(
        texts.filter(F.length("data") >= widths[0]), sorted(set(widths)), max_copies
    )

    temp_cols = [
        unique_column_name(documents, name) for name in ("doc", "tag", "spans")
    ]
    spans_by_doc = (
        spans.groupBy("doc", "tag")
        .agg(F.collect_list(F.array("start", "end", "width")))
        .toDF(*temp_cols)
    )
    join_condition = (doc_id == F.col(temp_cols[0])) & (
        text_hash == F.col(temp_cols[1])
    )
    joined = documents.join(
        broadcast_if_small(spans_by_doc, spans.count()), join_condition, "left"
    )
    spans_type = "array<struct<start: long, end: long>>"
    schema = f"n_bytes long, removed {spans_type}, kept binary, kept_text string"
    if mark_shorter:
        schema += f", repeated {spans_type}"
    remove_spans = partial(_remove_spans, widths=widths)
    return add_columns(
        joined, F.struct(to_utf8_bytes(), temp_cols[2]), lambda: remove_spans, schema
    ).drop(*temp_cols)


def _repeated_spans(texts: DataFrame, widths: list[int], max_copies: int) -> DataFrame:
    """Return spans (``doc``, ``tag``, ``start``, ``end``) covering exactly the repeated windows of each ``width``."""
    with staging(texts.sparkSession) as store:
        return materialise(
            union_by_name(list(_run_passes(texts, widths, max_copies, store)))
        )


def _run_passes(
    text_spans: DataFrame,
    widths: list[int],
    max_copies: int,
    store: Store,
    pass_number: int = 1,
) -> Iterator[DataFrame]:
    """Yield the spans from one pass over all ``widths`` (ascending), then recurse on each width's unresolved spans."""
    spark = text_spans.sparkSession
    min_width = widths[0]
    anchor_widths = (
        min_width - min_width // 2,
        min_width - min_width // 16,
        min_width,
        min_width,
        min_width,
    )
    runs = store(_anchor_runs(text_spans, min_width, anchor_widths[pass_number - 1]))
    # Each pass reduces a window's copies by a factor of about max_copies, so the final pass needs no salting.
    routes = _route(
        runs, pass_number, max_copies if pass_number < len(anchor_widths) else None
    )
    # Staging the routes frees the anchor shuffle files before the text shuffle is written.
    segments = _extract_segments(text_spans, store(routes), widths[-1]).repartition(
        get_cluster_parallelism(spark), "group"
    )
    results = store(
        map_rows(
            segments.sortWithinPartitions("group", F.length("data"), *_SPAN_KEY),
            partial(_search_groups, widths=widths),
            "doc long, tag long, start int, end int, width int, data binary",
        )
    )
    yield results.filter("data IS NULL").drop("data")
    for width in widths:
        unresolved = results.filter(f"data IS NOT NULL AND width = {width}").select(
            *_SPAN_KEY, "data"
        )
        if not unresolved.isEmpty():
            yield from _run_passes(
                unresolved, [width], max_copies, store, pass_number + 1
            )


def _anchor_runs(text_spans: DataFrame, width: int, anchor_width: int) -> DataFrame:
    """Return each run of windows ``[first, stop)`` sharing an ``anchor``, with the anchor's count in that run."""

    def scan_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, start, data in rows:
            for offset in range(0, len(data) - width + 1, _BLOCK_WINDOWS):
                boundaries, anchors, hits = _anchors(
                    data[offset : offset + _BLOCK_WINDOWS + width - 1],
                    width,
                    anchor_width,
                )
                boundaries = (boundaries + start + offset).astype(np.int32)
                yield doc_id, text_hash, start, boundaries[:-1], boundaries[
                    1:
                ], anchors, hits

    schema = "doc long, tag long, start int, first array<int>, stop array<int>, anchor array<long>, hits array<int>"
    blocks = map_rows(text_spans, scan_blocks, schema)
    return blocks.select(
        *_SPAN_KEY, F.inline(F.arrays_zip("first", "stop", "anchor", "hits"))
    )


def _anchors(
    data: bytes, width: int, anchor_width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the boundaries of same-anchor window runs, their anchors, and how many positions each was selected at."""
    powers, inverse_powers, positions = _hash_tables()
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.frombuffer(data, np.uint8) * powers[: len(data)], out=prefix_sums[1:])
    hashes = prefix_sums[anchor_width:] - prefix_sums[:-anchor_width]
    hashes *= inverse_powers[: len(hashes)]

    minimizers = hashes & ~_POSITION_MASK | positions[: len(hashes)]
    covered = 1
    num_candidates = width - anchor_width + 1
    while covered < num_candidates:
        shift = min(covered, num_candidates - covered)
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        covered += shift
    minimizer_bounds = _run_boundaries(minimizers)
    anchors = hashes[minimizers[minimizer_bounds[:-1]] & _POSITION_MASK]
    run_bounds = _run_boundaries(anchors)
    return (
        minimizer_bounds[run_bounds],
        anchors[run_bounds[:-1]].view(np.int64),
        (run_bounds[1:] - run_bounds[:-1]).astype(np.int32),
    )


@lru_cache(maxsize=1)
def _hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Precompute the powers of the rolling hash base and its inverse modulo 2**64, plus zero-based positions."""
    size = _BLOCK_WINDOWS + MAX_WINDOW_BYTES
    powers = [
        np.cumprod(np.full(size, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    ]
    return *powers, np.arange(size, dtype=np.uint64)


def _run_boundaries(values: np.ndarray) -> np.ndarray:
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def _route(runs: DataFrame, seed: int, max_copies: int | None) -> DataFrame:
    """Assign each run with a non-unique anchor to a group and collect the ``routes`` per text span."""
    block_id = F.xxhash64("doc", "tag", F.expr(f"first DIV {_BLOCK_WINDOWS}"))
    anchors = runs.groupBy("anchor").agg(
        F.sum("hits").alias("copies"), F.min(block_id).alias("leader")
    )
    num_groups = (
        _next_power_of_two(F.col("copies") / max_copies) if max_copies else F.lit(1)
    )
    group_id = F.xxhash64(
        "leader", num_groups, F.pmod(F.xxhash64(block_id, F.lit(seed)), num_groups)
    )
    route = F.struct(
        "first", "stop", group_id.alias("group"), (num_groups > 1).alias("split")
    )
    candidate_runs = skew_aware_join(runs, anchors.filter("copies > 1"), ["anchor"])
    return candidate_runs.groupBy(*_SPAN_KEY).agg(
        F.sort_array(F.collect_set(route)).alias("routes")
    )


def _next_power_of_two(value: Column) -> Column:
    return F.pow(2, F.greatest(F.ceil(F.log2(value)), F.lit(0))).cast("long")


def _extract_segments(
    text_spans: DataFrame, routes: DataFrame, width: int
) -> DataFrame:
    """Extract the bytes of the routed runs, merging adjacent runs of the same group into one segment."""

    def build_segments(rows: Iterator[tuple]) -> Iterator[_Segment]:
        for doc_id, text_hash, start, data, runs in rows:
            merged_runs = runs[:1]
            for run in runs[1:]:
                previous = merged_runs[-1]
                is_contiguous = (previous["stop"], previous["group"]) == (
                    run["first"],
                    run["group"],
                )
                if (
                    is_contiguous
                    and run["stop"] - previous["first"] <= _SEGMENT_WINDOWS
                ):
                    previous["stop"] = run["stop"]
                else:
                    merged_runs.append(run)
            for run in merged_runs:
                segment_data = data[
                    run["first"] - start : run["stop"] - start + width - 1
                ]
                yield _Segment(
                    run["group"],
                    doc_id,
                    text_hash,
                    run["first"],
                    run["stop"],
                    segment_data,
                    run["split"],
                )

    # Two copies of a row are enough to detect a duplicate.
    routed = (
        top_per_key(text_spans, _SPAN_KEY, ["start"], 2)
        .join(routes, _SPAN_KEY)
        .select(*_SPAN_KEY, "data", "routes")
    )
    return map_rows(
        routed,
        build_segments,
        "group long, doc long, tag long, start int, stop int, data binary, split boolean",
    )


def _search_groups(rows: Iterator[tuple], widths: list[int]) -> Iterator[tuple]:
    """Search a partition's groups for repeats, batching small groups together."""
    buffer, buffer_bytes = [], 0
    for _, group in groupby(map(_Segment._make, rows), attrgetter("group")):
        for segment in group:
            buffer.append(segment)
            buffer_bytes += len(segment.data)
        if buffer_bytes >= _MERGE_BYTES:
            yield from _search(buffer, widths)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield from _search(buffer, widths)


def _search(segments: list[_Segment], widths: list[int]) -> Iterator[tuple]:
    """Yield the spans of repeated windows, plus the unresolved spans (with their bytes) for the next pass."""
    required_shards = (
        sum(len(segment.data) + 1 for segment in segments) // _SHARD_BYTES + 1
    )
    num_shards = min(len(segments), max(_MIN_SHARDS, required_shards))
    buckets = [segments[i::num_shards] for i in range(num_shards)]
    shards = [
        bwt.build_shard([segment.data for segment in bucket]) for bucket in buckets
    ]
    merged = bwt.merge([shard.transform for shard in shards], widths[-1])

    segments = [segment for bucket in buckets for segment in bucket]
    offsets = lengths_to_offsets([len(segment.data) + 1 for segment in segments])
    shard_offsets = lengths_to_offsets([len(shard.suffixes) for shard in shards])
    suffix_array = np.concatenate(
        [shard.suffixes + base for shard, base in zip(shards, shard_offsets)]
    )[merged.interleave]

    for width in widths:
        is_routed, is_repeated, is_first_copy, is_unresolved = np.zeros(
            (4, len(suffix_array)), bool
        )
        for segment, offset in zip(segments, offsets):
            window_slice = slice(
                offset,
                offset
                + max(
                    0, min(segment.stop - segment.start, len(segment.data) - width + 1)
                ),
            )
            is_routed[window_slice], is_unresolved[window_slice] = True, segment.split
        # Skip the short windows in a segment's tail: they belong to other segments and would match themselves.
        routed_ranks = np.flatnonzero(is_routed.take(suffix_array))
        if not len(routed_ranks):
            continue
        lcp = np.minimum.reduceat(
            merged.common[: routed_ranks[-1] + 1], np.append(0, routed_ranks[:-1] + 1)
        )
        interval_starts, interval_sizes = bwt.repeated_intervals(lcp, width)
        window_starts = suffix_array.take(routed_ranks)
        is_repeated[window_starts] = np.repeat(interval_sizes > 1, interval_sizes)
        if is_unresolved.any():
            is_first_copy[np.minimum.reduceat(window_starts, interval_starts)] = True

        for mask, include_data in (
            (is_repeated, False),
            (is_first_copy & is_unresolved, True),
        ):
            run_starts, run_stops = (
                np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
            )
            segment_ids = np.searchsorted(offsets, run_starts, "right") - 1
            runs = np.stack(
                [
                    segment_ids,
                    run_starts - offsets[segment_ids],
                    run_stops - offsets[segment_ids] + width - 1,
                ],
                axis=1,
            )
            for segment_id, begin, end in runs.tolist():
                _, doc_id, text_hash, start, _, data, _ = segments[segment_id]
                yield doc_id, text_hash, start + begin, start + end, width, (
                    data[begin:end] if include_data else None
                )


def _remove_spans(texts_and_spans: pa.StructArray, widths: list[int]) -> Columns:
    rows = []
    for data, spans in zip(*[field.to_pylist() for field in texts_and_spans.flatten()]):
        *shorter_spans, removed_spans = [
            _merge_spans(spans or [], width) for width in widths
        ]
        boundaries = [0, *chain.from_iterable(removed_spans), len(data)]
        retained_parts = [
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        text = "".join(part.decode(errors="ignore") for part in retained_parts)
        rows.append(
            (len(data), removed_spans, b"".join(retained_parts), text, *shorter_spans)
        )
    return zip(*rows)


def _merge_spans(spans: list[list[int]], width: int) -> list[tuple[int, int]]:
    """Sort the spans of the given width and merge those that are adjacent or overlapping."""
    merged = []
    for start, end in sorted(span[:2] for span in spans if span[2] == width):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
