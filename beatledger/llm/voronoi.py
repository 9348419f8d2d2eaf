"""Exact Jaccard similarity self-join using recursive Voronoi partitioning.

Based on Quickjoin (Jacox and Samet, 2008). Pivots partition a region into cells, with a final outlier cell for
sets that are far from every pivot. By the triangle inequality, a set can only match a set in an earlier cell if
it lies in that cell's boundary window, in which case it is replicated into that cell. Each cell is then joined
recursively as its own region: across tasks while it is large, and in memory once it fits in one task.

The ``guest`` bitmask records the levels at which a row was replicated. Two replicas from the same level are
compared elsewhere and are skipped, so each pair is evaluated exactly once. A large region that cannot be split,
or only with excessive replication, is treated as a dense region of near-duplicates. Its central members, those
within half the distance threshold of the pivot, all match by the triangle inequality and need no comparison with
each other. The remaining (outer) members are compared with the whole region in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress, count, groupby, zip_longest
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.llm.staging import Store, broadcast_if_small
from beatledger.llm.tasks import map_cogroups, map_rows, lengths_to_offsets, iter_rows
from beatledger.operators.ranking import top_per_key
from beatledger.operators.stacking import union_by_name
from beatledger.session import get_cluster_parallelism

MAX_TASK_SETS = 2_048

# Sets larger than this many bytes count as multiple sets towards the per-task limit.
_BYTES_PER_SET = 8_192
_PIVOT_CANDIDATES = 32
# Sample size used to evaluate the pivots before splitting a large region.
_SAMPLE_SETS = 128
_CELL_RADIUS = 0.5
_EPSILON = 1e-9
# A cell that retains more than this fraction of its parent region's load is not split again.
_MAX_SPLIT_COST_RATIO = 0.9
# A region's cost is its size to this power. Each split must reduce the total cost, which bounds overall replication.
_COST_EXPONENT = 1.5
_BRUTE_FORCE_THRESHOLD = 16
_MAX_LEVELS = 60
_MATRIX_CELLS = 1 << 22


class Member(NamedTuple):
    """A shingle set, or a replica of one, assigned to a region.

    Attributes:
        doc: ID of the set's representative document.
        copies: number of documents with this set.
        size: number of shingles in the set.
        guest: bitmask of the levels at which this member was replicated from a boundary window.
        shingles: sorted shingle hashes; initially the full set, later the symmetric difference with the cell's
            pivot. The lowest bit flags shingles missing from the set. This delta encoding preserves pairwise
            differences and keeps near-duplicates compact.
    """

    doc: int
    copies: int
    size: int
    guest: int
    shingles: np.ndarray


def join_regions(
    sets_df: DataFrame, percent: int, store: Store, max_task_sets: int = MAX_TASK_SETS
) -> DataFrame:
    """Self-join the distinct sets (``doc``, ``copies``, ``shingles``) within each ``region``.

    Returns match counts rather than pairs: one row per ``doc`` and subregion in which it has matches, with the
    number of matching documents (``links``) and the ``root`` of its connected component in that subregion.
    """
    defaults = {
        "size": "length(shingles) DIV 8",
        "guest": "0L",
        "parent_load": "bigint(NULL)",
        "central": "false",
    }
    members = store(
        sets_df.withColumns({name: F.expr(value) for name, value in defaults.items()})
    )
    leaves, central_links = [], []
    for level in count():
        large_regions = store(
            _summarise_regions(members).filter(F.col("load") > max_task_sets)
        )
        num_large_regions = large_regions.count()
        if not num_large_regions:
            leaves.append(members)
            break
        members = members.join(
            broadcast_if_small(large_regions, num_large_regions), "region", "left"
        )
        is_shrinking = F.coalesce(
            F.col("load") <= F.col("parent_load") * _MAX_SPLIT_COST_RATIO, F.lit(True)
        )
        should_split = is_shrinking & F.lit(level < _MAX_LEVELS)
        oversized_df = members.filter("load IS NOT NULL")
        dense_df = oversized_df.filter(~should_split)
        leaves += [
            members.filter("load IS NULL"),
            _split_into_tiles(dense_df, level, max_task_sets),
        ]
        central_links.append(
            dense_df.filter("central").selectExpr(
                "doc", "root", "central_copies - copies AS links"
            )
        )
        members = store(
            _split_across_tasks(
                oversized_df.filter(should_split), percent, level, max_task_sets
            )
        )

    rows = union_by_name(leaf.select("region", *Member._fields) for leaf in leaves)
    rows = rows.repartition(get_cluster_parallelism(sets_df.sparkSession), "region")
    join_fn = partial(_join_partition, percent=percent, level=level + 2)
    links = map_rows(
        rows.sortWithinPartitions("region", F.xxhash64("doc")),
        join_fn,
        "doc long, root long, links long",
    )
    return union_by_name([links, *central_links])


def choose_pivots(candidates: Sequence[Member], percent: int) -> list[Member]:
    """Greedily cluster candidates that one boundary window would span, and return a pivot per cluster.

    Sets are only replicated into earlier cells, so pivots are ordered by descending cluster size.
    """
    clusters = []
    while candidates:
        is_far = _jaccard_distances(candidates, candidates[:1])[:, 0] > min(
            3 * _max_jaccard_distance(percent), 0.9
        )
        clusters.append(list(compress(candidates, ~is_far)))
        candidates = list(compress(candidates, is_far))
    return [
        _majority_pivot(cluster) for cluster in sorted(clusters, key=len, reverse=True)
    ]


def split(
    members: Sequence[Member], pivots: Sequence[Member], percent: int, level: int
) -> list[list[Member]]:
    """Partition members into one cell per pivot, including replicas, followed by the outlier cell."""
    primary_cells, in_cell = _assign_cells(members, pivots, percent)

    def encode_for_cell(row: int, cell: int) -> Member:
        member = _encode_relative_to_pivot(members[row], pivots[cell])
        return member._replace(
            guest=member.guest | int(primary_cells[row] != cell) << level
        )

    cells = [
        [encode_for_cell(row, cell) for row in np.flatnonzero(in_cell[:, cell])]
        for cell in range(len(pivots))
    ]
    return [
        *cells,
        [members[row] for row in np.flatnonzero(primary_cells == len(pivots))],
    ]


def join_members(
    members: Sequence[Member], percent: int, level: int = 0
) -> Iterator[tuple[int, int, int]]:
    """Self-join a region in memory, yielding ``(doc, root, links)`` rows as in ``join_regions``."""
    pivots = (
        choose_pivots(members[:_PIVOT_CANDIDATES], percent)
        if len(members) > _BRUTE_FORCE_THRESHOLD
        else []
    )
    if not pivots or not _split_reduces_cost(members, pivots, percent):
        yield from _compare(members, percent)
        return
    for cell in split(members, pivots, percent, level):
        yield from join_members(cell, percent, level + 1)


def _assign_cells(
    members: Sequence[Member], pivots: Sequence[Member], percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's primary cell and a mask of the pivot cells or boundary windows that contain it.

    If x matches y, and y's pivot is p, then d(x, p) <= d(y, p) + max_distance. In turn, d(y, p) is bounded by the
    cell radius and by d(y, q) <= d(x, q) + max_distance, where q is the pivot nearest to x.
    """
    max_distance = _max_jaccard_distance(percent)
    distances = _jaccard_distances(members, pivots)
    min_distances = distances.min(axis=1)
    primary_cells = np.where(
        min_distances <= _CELL_RADIUS, distances.argmin(axis=1), len(pivots)
    )
    window_radii = np.minimum(min_distances + max_distance, _CELL_RADIUS) + max_distance
    return primary_cells, (distances <= window_radii[:, None]) & (
        np.arange(len(pivots)) <= primary_cells[:, None]
    )


def _split_reduces_cost(
    members: Sequence[Member], pivots: Sequence[Member], percent: int
) -> bool:
    """Return whether splitting on these pivots sufficiently reduces the estimated join cost, including replicas."""
    primary_cells, in_cell = _assign_cells(members, pivots, percent)
    size_ratios = np.append(
        in_cell.sum(axis=0), np.count_nonzero(primary_cells == len(pivots))
    ) / len(members)
    return (size_ratios**_COST_EXPONENT).sum() <= _MAX_SPLIT_COST_RATIO**_COST_EXPONENT


def _majority_pivot(cluster: Sequence[Member]) -> Member:
    """Build a pivot from the shingles present in more than half of the cluster's members."""
    shingles, counts = np.unique(
        np.concatenate([member.shingles for member in cluster]), return_counts=True
    )
    majority = shingles[2 * counts > len(cluster)]
    first = cluster[0]
    return first._replace(
        size=first.size - _size_delta(first.shingles) + _size_delta(majority),
        shingles=majority,
    )


def _encode_relative_to_pivot(member: Member, pivot: Member) -> Member:
    delta = np.setxor1d(member.shingles, pivot.shingles, assume_unique=True)
    return member._replace(
        shingles=delta ^ np.isin(delta, pivot.shingles, assume_unique=True)
    )


def _summarise_regions(members: DataFrame) -> DataFrame:
    """Aggregate each region's task ``load``, non-central load, central document count and central ``root``."""
    load = F.greatest(F.ceil(F.length("shingles") / _BYTES_PER_SET), F.lit(1))
    is_central = F.col("central")
    return members.groupBy("region").agg(
        F.sum(load).alias("load"),
        F.sum(F.when(is_central, 0).otherwise(load)).alias("outer_load"),
        F.sum(F.when(is_central, F.col("copies"))).alias("central_copies"),
        F.min(F.when(is_central, F.col("doc"))).alias("root"),
    )


def _split_across_tasks(
    members: DataFrame, percent: int, level: int, max_task_sets: int
) -> DataFrame:
    """Split large regions in parallel by hash bucket. A region's buckets share one sample, so their pivots agree."""

    def split_bucket(bucket: pa.Table, candidates: pa.Table) -> list[tuple]:
        ordered = candidates.sort_by("position").select(Member._fields)
        sample, batch = (
            [_row_to_member(row) for row in iter_rows(rows)]
            for rows in (ordered, bucket.select(Member._fields))
        )
        pivots = choose_pivots(sample[:_PIVOT_CANDIDATES], percent)
        if _split_reduces_cost(sample, pivots, percent):
            cells = split(batch, pivots, percent, level)
        else:
            pivots = [_majority_pivot(sample)]
            cells = [[_encode_relative_to_pivot(member, pivots[0]) for member in batch]]
        parent = bucket["region"][0].as_py(), bucket["load"][0].as_py()
        return [
            (
                *parent,
                cell_id,
                _is_central(member, pivot, percent),
                *member[:-1],
                member.shingles.tobytes(),
            )
            for cell_id, (cell, pivot) in enumerate(zip_longest(cells, pivots))
            for member in cell
        ]

    num_buckets = F.ceil(F.col("load") / max_task_sets)
    doc_hash = F.xxhash64("doc", "region")
    candidates = top_per_key(members, ["region"], [doc_hash, "shingles"], _SAMPLE_SETS)
    cells = map_cogroups(
        members.withColumn("portion", F.pmod(doc_hash, num_buckets)),
        candidates.toDF(*candidates.columns).withColumn(
            "portion", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        ),
        ["region", "portion"],
        split_bucket,
        "region long, parent_load long, cell int, central boolean, "
        "doc long, copies long, size long, guest long, shingles binary",
    )
    return cells.withColumn("region", F.xxhash64("region", "cell")).drop("cell")


def _split_into_tiles(members: DataFrame, level: int, max_task_sets: int) -> DataFrame:
    """Hash dense regions into outer and central blocks, and pair each outer block with itself and all others."""
    num_outer, num_central = (
        F.ceil(2 * F.expr(load) / max_task_sets)
        for load in ("outer_load", "load - outer_load")
    )
    is_central = F.col("central")
    row_hash = F.xxhash64("doc", "shingles")
    other_block = F.col("other")
    block = F.when(is_central, num_outer + F.pmod(row_hash, num_central)).otherwise(
        F.pmod(row_hash, num_outer)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_central, num_outer).otherwise(num_outer + num_central) - 1
    )
    replicas = members.filter("outer_load > 0").withColumn(
        "other", F.explode(paired_blocks)
    )
    # In a two-block tile, each block gets its own replica bit so that only cross-block pairs are evaluated.
    side_bit = (
        F.when(block < other_block, 1 << level)
        .when(block > other_block, 2 << level)
        .otherwise(0)
        .cast("long")
    )
    tile_id = F.xxhash64(
        "region", F.least(block, other_block), F.greatest(block, other_block)
    )
    return replicas.withColumns(
        {"region": tile_id, "guest": F.col("guest").bitwiseOR(side_bit)}
    )


def _join_partition(rows: Iterator[tuple], percent: int, level: int) -> Iterator[tuple]:
    for _, region_rows in groupby(rows, itemgetter(0)):
        yield from join_members(
            [_row_to_member(row[1:]) for row in region_rows], percent, level
        )


def _row_to_member(row: tuple) -> Member:
    return Member(*row[:-1], np.frombuffer(row[-1], np.uint64))


def _is_central(member: Member, pivot: Member | None, percent: int) -> bool:
    """Return whether a member is not a replica and lies within half the distance threshold of its pivot."""
    if pivot is None or member.guest:
        return False
    hamming = len(member.shingles)
    return 400 * hamming <= (100 - percent) * (member.size + pivot.size + hamming)


def _size_delta(delta: np.ndarray) -> int:
    """Return a set's size minus its pivot's size, given its delta-encoded shingles."""
    return len(delta) - 2 * int(np.count_nonzero(delta % 2))


def _max_jaccard_distance(percent: int) -> float:
    """Return the maximum Jaccard distance at which two sets match."""
    return 1 - percent / 100 + _EPSILON


def _jaccard_distances(
    members: Sequence[Member], pivots: Sequence[Member]
) -> np.ndarray:
    """Compute the Jaccard distance from each member to each pivot."""
    lengths = np.array([len(member.shingles) for member in members])
    sizes = np.array([member.size for member in members])
    shingles, inverse = np.unique(
        np.concatenate([member.shingles for member in members]), return_inverse=True
    )
    columns = []
    for pivot in pivots:
        cumulative_overlap = lengths_to_offsets(
            np.isin(shingles, pivot.shingles, assume_unique=True)[inverse]
        )
        hamming = (
            lengths
            + len(pivot.shingles)
            - 2 * np.diff(cumulative_overlap[lengths_to_offsets(lengths)])
        )
        columns.append(2 * hamming / (sizes + pivot.size + hamming))
    return np.stack(columns, axis=1)


def _compare(members: Sequence[Member], percent: int) -> Iterator[tuple[int, int, int]]:
    """Compare the pairs in a leaf region using integer arithmetic, and yield ``(doc, root, links)`` rows."""
    if len(members) < 2:
        return
    docs, copies, sizes, replica_masks, shingles = zip(*members)
    hamming = _pairwise_hamming_distances(shingles)
    size_sums = np.add.outer(sizes, sizes)
    unique_masks, mask_indices = np.unique(
        np.array(replica_masks, object), return_inverse=True
    )
    should_compare = (np.bitwise_and.outer(unique_masks, unique_masks) == 0)[
        np.ix_(mask_indices, mask_indices)
    ]
    adjacency = should_compare & (
        hamming * (100 + percent) <= size_sums * (100 - percent)
    )
    np.fill_diagonal(adjacency, False)

    link_counts = (adjacency @ np.array(copies)).tolist()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = [root := unvisited.argmax()]
        while len(frontier):
            unvisited[frontier] = False
            yield from ((docs[row], docs[root], link_counts[row]) for row in frontier)
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)


def _pairwise_hamming_distances(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise symmetric difference sizes by multiplying the incidence matrix in column chunks."""
    lengths = [len(values) for values in sets]
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    is_repeat = np.zeros(len(values) + 1, bool)
    is_repeat[1:-1] = np.diff(values[order]) == 0
    is_shared = is_repeat[:-1] | is_repeat[1:]
    rows = np.repeat(np.arange(len(sets)), lengths)[order[is_shared]]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    distances = np.add.outer(lengths, lengths)
    num_columns = columns[-1] + 1 if len(columns) else 0
    chunk_size = _MATRIX_CELLS // len(sets)
    for start in range(0, num_columns, chunk_size):
        entries = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, num_columns - start)), np.float32
        )
        incidence[rows[entries], columns[entries] - start] = 1
        distances -= 2 * (incidence @ incidence.T).astype(np.int32)
    return distances
