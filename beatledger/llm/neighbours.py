"""Exact top-k inner product search using a Voronoi k-nearest-neighbour join (Lu, Shen, Chen and Ooi, 2012).

An extra coordinate maps all vectors onto a sphere, where a higher inner product means a smaller distance. Queries
and data are partitioned into cells by nearest pivot. Cell statistics bound the search radius of each query cell,
data rows are replicated only to the cells that may need them, and each cell is scored locally with exact integers.

Pruning depends on the data: it removes nearly all work for clustered vectors and none for uniform high-dimensional
ones. Small cells are therefore bundled to share replicated data, and large ones are split into blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.llm.tasks import Columns, map_batches, map_cogroups
from beatledger.operators.ranking import first_per_key, top_per_key
from beatledger.session import get_cluster_parallelism
from beatledger.sources.scratch import materialise

MAX_PIVOTS = 1_024
# Approximate number of vector components a task holds for each side of the join (queries and data).
BLOCK_COMPONENTS = 1 << 22

_ROUNDING_TOLERANCE = 1e-6
_ROWS_PER_STEP = 2_048
_QUERIES_PER_PRODUCT = 64
_MAX_SCORE = 2**63 - 1
_TASK_KEY = ["bundle", "query_block", "data_block"]


@dataclass(frozen=True)
class Sphere:
    """Projection of vectors onto the unit sphere, along with the pivots on that sphere."""

    longest: float
    pivots: np.ndarray

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to matrix rows, zero-padding the shorter ones."""
        return _to_matrix(vectors, self.pivots.shape[1] - 1)

    def query_distances(self, queries: np.ndarray) -> np.ndarray:
        return _distances(_normalise_queries(queries), self.pivots)

    def data_distances(self, data: np.ndarray) -> np.ndarray:
        scaled = data / self.longest
        extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return _distances(np.column_stack([scaled, extra_coordinate]), self.pivots)


@dataclass(frozen=True)
class Bounds:
    """Per-cell upper bounds on a query's distance to its pivot (``radii``) and its k-th neighbour (``reaches``)."""

    sphere: Sphere
    radii: np.ndarray
    reaches: np.ndarray

    def needed(self, data: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return a mask of the data rows that are top-k candidates for each of the given query cells."""
        radii = self.radii[cells]
        search_radii = self.reaches[cells]
        pivot_distances = _distances(self.sphere.pivots, self.sphere.pivots[cells])
        masks = []
        for start in range(0, len(data), _ROWS_PER_STEP):
            distances = self.sphere.data_distances(data[start : start + _ROWS_PER_STEP])
            in_ball = distances[:, cells] <= radii + search_radii
            # A row is at least as far from a cell's queries as from the hyperplane between that cell and its own.
            squared_diffs = (
                distances[:, cells] ** 2 - distances.min(axis=1, keepdims=True) ** 2
            )
            masks.append(
                in_ball
                & (
                    squared_diffs
                    <= 2 * pivot_distances[distances.argmin(axis=1)] * search_radii
                    + _ROUNDING_TOLERANCE
                )
            )
        return np.concatenate(masks)


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component x to the integer floor(scale * x). Returns null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    all_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Find the ``k`` data rows with the highest inner product for each query, excluding the query's own id.

    Both inputs need a ``vec_id`` and an integer ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id. If there are fewer than ``k``
    candidates, all are returned. If either input is empty, so is the result.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the vector that
    sorts first. Shorter vectors are zero-padded. Scores that overflow 64 bits are clamped.
    """
    if k < 1:
        raise ValueError("k must be 1 at least")
    spark = data.sparkSession
    queries = _clean_vectors(queries)
    data = _clean_vectors(data)
    if queries.isEmpty() or data.isEmpty():
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )

    sphere = choose_sphere(queries, data)
    queries = assign_queries(queries, sphere)
    bounds, query_counts, candidate_counts = compute_cell_statistics(
        queries, data, sphere, k
    )
    block_rows = max(block_components // sphere.pivots.shape[1], 1)
    bundles = _bundle_cells(sphere.pivots, query_counts, block_rows)
    blocks = [
        {
            "bundle": bundle_id,
            "cells": cells.tolist(),
            "query_blocks": math.ceil(query_counts[cells].sum() / block_rows),
            "data_blocks": max(
                math.ceil(candidate_counts[cells].max(axis=0).sum() / block_rows),
                get_cluster_parallelism(spark) // len(bundles),
                1,
            ),
        }
        for bundle_id, cells in enumerate(bundles)
    ]
    layout = spark.createDataFrame(pa.Table.from_pylist(blocks))

    bundled_queries = queries.join(
        F.broadcast(layout.withColumn("cell", F.explode("cells")).drop("cells")), "cell"
    )
    bundled_data = replicate(data, bounds, bundles).join(
        F.broadcast(layout.drop("cells")), "bundle"
    )
    local_top_k = map_cogroups(
        _assign_blocks(bundled_queries, "query", "data").select(
            *_TASK_KEY, "vec_id", "embedding", "cell"
        ),
        _assign_blocks(bundled_data, "data", "query").select(
            *_TASK_KEY, "vec_id", "embedding"
        ),
        _TASK_KEY,
        partial(_compute_block_top_k, bounds=bounds, k=k),
        "query_id long, vec_id long, score long",
    )
    ranked = top_per_key(
        local_top_k, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def choose_sphere(queries: DataFrame, data: DataFrame) -> Sphere:
    """Build a sphere scaled by the maximum data norm, using the queries with the smallest id hashes as pivots."""
    squared_norm = F.aggregate(
        F.col("embedding").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    row_count, max_norm = data.agg(F.count("*"), F.sqrt(F.max(squared_norm))).first()
    (num_dims,) = queries.unionByName(data).agg(F.max(F.size("embedding"))).first()
    sample = (
        queries.orderBy(F.xxhash64("vec_id"))
        .limit(min(math.isqrt(row_count), MAX_PIVOTS))
        .collect()
    )
    pivots = _to_matrix(
        pa.array([row.embedding for row in sample], pa.list_(pa.int64())), num_dims
    )
    return Sphere(max(max_norm, 1.0), np.unique(_normalise_queries(pivots), axis=0))


def assign_queries(queries: DataFrame, sphere: Sphere) -> DataFrame:
    """Add each query's ``cell`` (the index of its nearest pivot) and its ``distance`` to that pivot."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            distances = sphere.query_distances(sphere.matrix(batch["embedding"]))
            yield *batch.columns, distances.argmin(axis=1), distances.min(axis=1)

    return materialise(
        map_batches(
            queries,
            assign_cells,
            "vec_id long, embedding array<long>, cell long, distance double",
        )
    )


def compute_cell_statistics(
    queries: DataFrame, data: DataFrame, sphere: Sphere, k: int
) -> tuple[Bounds, np.ndarray, np.ndarray]:
    """Return the pruning bounds, query counts per cell, and candidate row counts per (query cell, data cell)."""
    num_cells = len(sphere.pivots)

    def summarise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(num_cells, np.int64)
        radii = np.zeros(num_cells)
        closest = np.empty((num_cells, 0))
        for batch in batches:
            distances = sphere.data_distances(sphere.matrix(batch["embedding"]))
            counts += np.bincount(distances.argmin(axis=1), minlength=num_cells)
            np.maximum.at(radii, distances.argmin(axis=1), distances.min(axis=1))
            closest = np.sort(np.hstack([closest, distances.T]))[:, : k + 1]
        yield np.arange(num_cells), counts, radii, closest.tolist()

    def aggregate_by_cell(df: DataFrame, *aggregations: Column) -> np.ndarray:
        stats = np.zeros((len(aggregations), num_cells))
        for cell, *values in df.groupBy("cell").agg(*aggregations).collect():
            stats[:, cell] = values
        return stats

    schema = "cell int, n long, radius double, closest array<double>"
    partition_stats = materialise(map_batches(data, summarise_partition, schema))
    closest = top_per_key(
        partition_stats.select("cell", F.explode("closest").alias("distance")),
        ["cell"],
        ["distance"],
        k + 1,
    )
    query_counts, query_radii = aggregate_by_cell(
        queries, F.count("*"), F.max("distance")
    )
    data_counts, data_radii = aggregate_by_cell(
        partition_stats, F.sum("n"), F.max("radius")
    )
    # The k + 1 rows closest to a pivot leave k candidates for any query, even after excluding a self-match.
    search_radii = (
        query_radii
        + aggregate_by_cell(closest, F.max("distance"))[0]
        + _ROUNDING_TOLERANCE
    )
    in_range = (
        _distances(sphere.pivots, sphere.pivots) - data_radii
        <= (query_radii + search_radii)[:, None]
    )
    return (
        Bounds(sphere, query_radii, search_radii),
        query_counts,
        in_range * data_counts,
    )


def replicate(data: DataFrame, bounds: Bounds, bundles: list[np.ndarray]) -> DataFrame:
    """Replicate each data row to every ``bundle`` containing a cell for which it is a candidate."""

    def replicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            is_candidate = bounds.needed(
                bounds.sphere.matrix(batch["embedding"]), np.arange(len(bounds.radii))
            )
            for bundle_id, cells in enumerate(bundles):
                candidates = batch.filter(is_candidate[:, cells].any(axis=1))
                yield np.full(len(candidates), bundle_id), candidates[
                    "vec_id"
                ], candidates["embedding"]

    return map_batches(
        data, replicate_batches, "bundle long, vec_id long, embedding array<long>"
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<long>")
    )
    valid = typed.filter(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull())
    )
    return materialise(first_per_key(valid, ["vec_id"], ["embedding"]))


def _bundle_cells(
    pivots: np.ndarray, query_counts: np.ndarray, block_rows: int
) -> list[np.ndarray]:
    """Group neighbouring cells into bundles of at most ``block_rows`` queries. Larger cells get their own bundle."""
    pivot_distances = _distances(pivots, pivots)
    remaining = np.flatnonzero(query_counts)
    bundles = []
    while len(remaining):
        remaining = remaining[
            np.argsort(pivot_distances[remaining[-1], remaining], kind="stable")
        ]
        size = max(
            np.searchsorted(query_counts[remaining].cumsum(), block_rows, "right"), 1
        )
        bundles.append(remaining[:size])
        remaining = remaining[size:]
    return bundles


def _assign_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
    """Hash each row into one block on its side of the join, then replicate it for every block on the other side."""
    with_block = df.withColumn(
        f"{side}_block", F.pmod(F.xxhash64("vec_id"), F.col(f"{side}_blocks"))
    )
    return with_block.withColumn(
        f"{other_side}_block",
        F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)),
    )


def _compute_block_top_k(
    queries: pa.Table, data: pa.Table, bounds: Bounds, k: int
) -> list[tuple]:
    """Return the top ``k`` rows of a data block for each query in a query block."""
    data = data.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    query_matrix, data_matrix = (
        bounds.sphere.matrix(side["embedding"].combine_chunks())
        for side in (queries, data)
    )
    cells, cell_indices = np.unique(queries["cell"].to_numpy(), return_inverse=True)
    results = []
    for cell_index, is_candidate in enumerate(bounds.needed(data_matrix, cells).T):
        query_rows = np.flatnonzero(cell_indices == cell_index)
        ids = data_ids[is_candidate]
        candidates = data_matrix[is_candidate]
        for start in range(0, len(query_rows) if len(ids) else 0, _QUERIES_PER_PRODUCT):
            batch_rows = query_rows[start : start + _QUERIES_PER_PRODUCT]
            for query_id, scores in zip(
                query_ids[batch_rows].tolist(),
                _exact_products(query_matrix[batch_rows], candidates),
            ):
                cutoff_index = max(len(ids) - k - 1, 0)
                top_indices = np.flatnonzero(
                    (scores >= np.partition(scores, cutoff_index)[cutoff_index])
                    & (ids != query_id)
                )
                top_indices = top_indices[
                    np.argsort(-scores[top_indices], kind="stable")[:k]
                ]
                results += zip(
                    repeat(query_id),
                    ids[top_indices].tolist(),
                    scores[top_indices].tolist(),
                )
    return results


def _exact_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute inner products in float64 if every partial sum is exact, otherwise in arbitrary-precision integers."""
    left = queries.astype(float)
    right = data.astype(float)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**52:
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ data.astype(object).T, -_MAX_SCORE, _MAX_SCORE
    ).astype(np.int64)


def _to_matrix(vectors: pa.Array, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _normalise_queries(queries: np.ndarray) -> np.ndarray:
    """L2-normalise queries and append a zero coordinate. Zero vectors stay at the origin, equidistant from all data."""
    norms = np.linalg.norm(queries.astype(float), axis=1, keepdims=True)
    return np.column_stack([queries / np.maximum(norms, 1), np.zeros(len(queries))])


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1, keepdims=True)
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))
