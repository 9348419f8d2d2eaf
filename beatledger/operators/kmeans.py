"""Weighted 2D k-means for many groups in parallel.

Each group is initialised from a bounded-size summary, solved in a single task. Lloyd's algorithm
then runs over all points, as joins and aggregations, until every centre is the mean of its points.
Converged groups are excluded from later iterations. The steps are the same for groups of any size.

There is no randomness and all sums are exact, so the result is independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.functions.ratios import to_wide_decimal
from beatledger.operators.joins import skew_aware_join
from beatledger.operators.stacking import union_by_name
from beatledger.sources.scratch import materialise, materialise_with_metrics

# Summary cells widen with distance from the group's anchor point, so outliers don't reduce resolution in
# the middle. Points within a million times the finest cell width span fewer than 400 cells per axis.
_CELLS_PER_E_FOLD = 16
_FINEST_CELL_TOLERANCES = 10
_UNITS_PER_TOLERANCE = 10_000


def fit_kmeans_per_group(points: DataFrame, k: int, tolerance: float) -> DataFrame:
    """Fit ``k`` centres to each ``group`` of distinct points ``x``, ``y`` with integer ``weight``.

    Returns ``group``, ``centre`` (1-based, ordered by x then y), ``x``, ``y`` and ``weight``, the total weight
    of the points assigned to the centre, which is never 0. Each centre is within ``tolerance`` of their mean.
    A group with fewer than ``k`` points gets one centre per point.
    """
    points = materialise(points)
    active_groups = _initialise_centres(points, k, tolerance)
    converged = []
    has_active_groups = True
    while has_active_groups:
        step, metrics = materialise_with_metrics(
            _lloyd_step(points, active_groups, tolerance), moved=F.bool_or("moved")
        )
        converged.append(step.filter("NOT moved"))
        active_groups = step.filter("moved").select("group", "wanted", "centres")
        has_active_groups = metrics["moved"]
    clusters = union_by_name(converged).select("group", F.posexplode("clusters"))
    return clusters.selectExpr(
        "group", "pos + 1 AS centre", "col.x", "col.y", "col.weight"
    )


def _lloyd_step(points: DataFrame, groups: DataFrame, tolerance: float) -> DataFrame:
    """Run one iteration, returning each group's current ``clusters``, next ``centres`` and a ``moved`` flag."""
    x, y = F.col("x"), F.col("y")

    def with_distance(centre: Column) -> Column:
        return F.struct(
            F.hypot(x - centre["x"], y - centre["y"]).alias("distance"),
            centre.alias("centre"),
        )

    nearest = F.array_min(F.transform("centres", with_distance))
    assigned = skew_aware_join(points, groups, ["group"]).withColumn("nearest", nearest)
    clusters = assigned.groupBy(
        "group", "wanted", F.col("nearest.centre").alias("centre")
    ).agg(
        F.sum("weight").alias("weight"),
        F.struct(
            _deterministic_weighted_mean("x", tolerance),
            _deterministic_weighted_mean("y", tolerance),
        ).alias("mean"),
        F.max(F.struct("nearest.distance", F.struct(x, y).alias("point"))).alias(
            "farthest"
        ),
    )
    centre_shift = F.hypot(
        F.col("mean.x") - F.col("centre.x"), F.col("mean.y") - F.col("centre.y")
    )
    # Reinitialise an empty cluster at the point farthest from its assigned centre.
    has_empty_cluster = F.count("*") < F.col("wanted")
    means = F.collect_list("mean")
    return clusters.groupBy("group", "wanted").agg(
        F.sort_array(F.collect_list(F.struct("centre.x", "centre.y", "weight"))).alias(
            "clusters"
        ),
        F.when(has_empty_cluster, F.array_append(means, F.max("farthest")["point"]))
        .otherwise(means)
        .alias("centres"),
        (has_empty_cluster | (F.max(centre_shift) > tolerance)).alias("moved"),
    )


def _initialise_centres(points: DataFrame, k: int, tolerance: float) -> DataFrame:
    groups = points.groupBy("group").agg(
        F.count("*").alias("points"),
        F.min(F.struct(F.xxhash64("x", "y"), "x", "y")).alias("anchor"),
    )
    scale = tolerance * _FINEST_CELL_TOLERANCES * _CELLS_PER_E_FOLD

    def get_cell_index(axis: str) -> Column:
        return F.rint(
            F.asinh((F.col(axis) - F.col(f"anchor.{axis}")) / scale) * _CELLS_PER_E_FOLD
        )

    summary = (
        skew_aware_join(points, groups, ["group"])
        .groupBy(
            "group",
            F.least("points", F.lit(k)).alias("wanted"),
            get_cell_index("x"),
            get_cell_index("y"),
        )
        .agg(
            _deterministic_weighted_mean("x", tolerance),
            _deterministic_weighted_mean("y", tolerance),
            F.sum("weight").alias("weight"),
        )
        .select("group", "wanted", "x", "y", "weight")
    )
    schema = summary.select(
        "group", "wanted", F.array(F.struct("x", "y")).alias("centres")
    ).schema.toNullable()
    return summary.groupBy("group").applyInArrow(_make_summary_solver(), schema)


def _deterministic_weighted_mean(axis: str, tolerance: float) -> Column:
    """Compute a weighted mean using a fixed-point sum, so the result is independent of row order."""
    scale = _UNITS_PER_TOLERANCE / tolerance
    total = F.sum(
        to_wide_decimal(F.rint(F.col(axis) * scale).cast("long")) * F.col("weight")
    )
    return (total.cast("double") / F.sum("weight") / scale).alias(axis)


def _make_summary_solver() -> Callable[[pa.Table], pa.Table]:
    """Return the solver as a nested function, so it is pickled by value and executors don't need this package."""

    def solve(summary: pa.Table) -> pa.Table:
        summary = summary.sort_by([("x", "ascending"), ("y", "ascending")])
        points = summary["x"].to_numpy() + 1j * summary["y"].to_numpy()
        weights = summary["weight"].to_numpy().astype(float)

        # Greedy k-means++, choosing candidates at fixed cost quantiles instead of at random.
        centres = points[
            [np.abs(points - np.average(points, weights=weights)).argmin()]
        ]
        costs = weights * np.abs(points - centres[0]) ** 2
        while len(centres) < summary["wanted"][0].as_py() and costs.any():
            candidates = points[
                np.searchsorted(
                    costs.cumsum(), costs.sum() * np.linspace(0.05, 0.95, 10)
                )
            ]
            candidate_costs = np.minimum(
                costs, weights * np.abs(points - candidates[:, None]) ** 2
            )
            best_index = candidate_costs.sum(axis=1).argmin()
            centres, costs = (
                np.append(centres, candidates[best_index]),
                candidate_costs[best_index],
            )

        # The cost strictly decreases until convergence, so no iteration limit is needed.
        cost = np.inf
        while (
            new_cost := (distances := np.abs(points - centres[:, None])).min(axis=0)
            ** 2
            @ weights
        ) < cost:
            member_weights = (
                distances.argmin(axis=0) == np.arange(len(centres))[:, None]
            ) * weights
            member_weights = member_weights[member_weights.any(axis=1)]
            cost, centres = new_cost, (member_weights * points).sum(
                axis=1
            ) / member_weights.sum(axis=1)
        centres_array = pa.array(
            [[{"x": centre.real, "y": centre.imag} for centre in centres]]
        )
        return (
            summary.select(["group", "wanted"])
            .slice(0, 1)
            .append_column("centres", centres_array)
        )

    return solve
