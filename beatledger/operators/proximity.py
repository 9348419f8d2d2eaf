"""Exact radius and nearest-neighbour queries between two sets of geographic points, without a cross join.

Points are converted to 3D Cartesian coordinates, where chord length increases with great-circle distance
and the poles and the antimeridian need no special handling. Space is partitioned into a grid of cubes, and
each *probe* (query point) is compared only with the *targets* in the cubes that intersect its search radius.

To avoid a quadratic join, any cube with more than ``leaf_size`` targets is recursively subdivided into a
tree of bounding boxes. Traversal prunes boxes outside the radius, uses pre-aggregated totals for boxes
fully inside it, and descends only into the rest. No targets are dropped, so results remain exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatledger.functions.geo import EARTH_RADIUS_M, POINT, arc_m, to_cartesian, chord_m
from beatledger.operators.joins import KeyFilter
from beatledger.operators.stacking import union_by_name
from beatledger.session import get_cluster_parallelism
from beatledger.sources.scratch import materialise, materialise_with_metrics

LEAF_SIZE = 256

_CUBE_RADII = 4
_FILTER_CUBE_RADII = 2
_SLICES_PER_AXIS = 4
# Boxes narrower than this hold equivalent coordinates for one location (e.g. a pole) and can't be split.
_MIN_BOX_M = 1e-4
_TIE_DECIMALS = 6
# Tolerance well above the floating-point error in a point's position or a cube boundary.
_CUBE_MARGIN_M = 1e-3


def _format_per_axis(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(a=axis) for axis in "xyz")


# Squared Euclidean distances from a probe (px, py, pz) to a target (x, y, z), and to the nearest and
# farthest points of a bounding box (min_x to max_z).
_SQUARED_TARGET_DISTANCE = _format_per_axis("(p{a} - {a}) * (p{a} - {a})", " + ")
_MIN_SQUARED_BOX_DISTANCE = _format_per_axis(
    "pow(greatest(min_{a} - p{a}, p{a} - max_{a}, 0d), 2)", " + "
)
_MAX_SQUARED_BOX_DISTANCE = _format_per_axis(
    "pow(greatest(p{a} - min_{a}, max_{a} - p{a}), 2)", " + "
)
_BOX_WIDTH = f"greatest({_format_per_axis('max_{a} - min_{a}')})"


def count_within(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: float,
    by: Sequence[str] = (),
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return the total ``weight`` and minimum distance ``nearest_m`` of the targets within each probe's radius.

    Both inputs must be unique on ``by``, ``latitude`` and ``longitude``, and targets need a ``weight``
    column. The ``by`` columns act as additional join keys. Probes with no match are omitted.
    """
    index = _SpatialIndex(targets, radius_m, by, leaf_size)
    probe_cells = index.visits(probes)
    match_dfs = [
        index.direct_matches(probe_cells).select(*index.probe, "weight", "gap")
    ]
    if index.levels:
        match_dfs.append(
            index.nearest_in_trees(probe_cells).select(*index.probe, "gap")
        )
        match_dfs += index.weights_in_trees(probe_cells)
    return (
        union_by_name(match_dfs)
        .groupBy(*index.probe)
        .agg(
            F.sum("weight").alias("weight"),
            arc_m(F.sqrt(F.min("gap"))).alias("nearest_m"),
        )
    )


def find_nearest_within(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: float,
    by: Sequence[str] = (),
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return the ``label`` and ``distance_m`` of the nearest target within each probe's radius.

    Inputs are as for ``count_within``, but targets need a ``label`` column. Distances are compared to the
    micrometre, with ties broken by the smallest label. Probes with no match are omitted.
    """
    index = _SpatialIndex(
        targets.withColumn("weight", F.lit(1)), radius_m, by, leaf_size
    )
    probe_cells = index.visits(probes)
    columns = [*index.probe, "label", "gap"]
    matches = index.direct_matches(probe_cells).select(*columns)
    if index.levels:
        matches = matches.unionByName(
            index.nearest_in_trees(probe_cells).select(*columns)
        )
    chord = F.sqrt("gap")
    nearest = F.min(
        F.struct(F.rint(chord * 10**_TIE_DECIMALS), "label", chord.alias("chord"))
    ).alias("best")
    return (
        matches.groupBy(*index.probe)
        .agg(nearest)
        .select(
            *index.probe, "best.label", arc_m(F.col("best.chord")).alias("distance_m")
        )
    )


def with_nearest(
    probes: DataFrame, targets: DataFrame, usual_m: float, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Add the ``label`` and ``distance_m`` of each probe's nearest target, or nulls if there are no targets.

    Searches within ``usual_m`` first, then falls back to an unbounded search for the unmatched probes.
    """
    join_keys = list(POINT)
    probes = materialise(probes)
    local_df = materialise(
        probes.join(find_nearest_within(probes, targets, usual_m), join_keys, "left")
    )
    is_matched = F.col("distance_m").isNotNull()
    # Each unmatched probe is compared with many targets, so repartition for parallelism even if the input is small.
    unmatched = (
        local_df.filter(~is_matched)
        .select(*probes.columns)
        .repartition(get_cluster_parallelism(probes.sparkSession), *join_keys)
    )
    fallback_df = unmatched.join(
        find_nearest_within(unmatched, targets, math.inf, leaf_size=leaf_size),
        join_keys,
        "left",
    )
    return local_df.filter(is_matched).unionByName(fallback_df)


def prefilter_targets(
    probes: DataFrame, targets: DataFrame, radius_m: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return a superset of the targets within the radius of any probe, without shuffling the targets.

    The ``by`` columns act as additional join keys and must have the same types on both sides.
    """
    chord_radius = _padded_chord_m(radius_m)
    cube_size = max(_FILTER_CUBE_RADII * chord_radius, 1.0)
    cube_key = F.xxhash64(
        *by, *[F.floor(axis / cube_size) for axis in to_cartesian(*map(F.col, POINT))]
    )
    return KeyFilter(
        cube_key,
        _explode_candidate_cubes(probes, by, chord_radius, cube_size).select("cell"),
    ).matching(targets)


def _padded_chord_m(radius_m: float) -> float:
    if radius_m < 0:
        raise ValueError(f"the radius must not be negative, but is {radius_m}")
    # Pad so that floating-point error can't exclude a target at exactly the radius or at the antipode.
    return chord_m(radius_m) + 1e-8


def _explode_candidate_cubes(
    probes: DataFrame, by: Sequence[str], chord_radius: float, cube_size: float
) -> DataFrame:
    """Explode each probe into one row per cube that intersects both its search radius and the Earth's surface."""
    probe_cells = probes.select(*by, *POINT).withColumns(
        {
            f"p{axis}": value
            for axis, value in zip("xyz", to_cartesian(*map(F.col, POINT)))
        }
    )
    for axis in "xyz":
        index_bounds = [
            F.floor((F.col(f"p{axis}") + offset) / cube_size)
            for offset in (-chord_radius, chord_radius)
        ]
        probe_cells = probe_cells.withColumn(axis, F.explode(F.sequence(*index_bounds)))
    centre = f"({{a}} + 0.5d) * {cube_size!r}d"
    half_size = f"{cube_size / 2 + _CUBE_MARGIN_M!r}d"
    min_probe_dist_sq, min_origin_dist_sq, max_origin_dist_sq = (
        F.expr(_format_per_axis(f"pow(greatest({length}, 0d), 2)", " + "))
        for length in (
            f"abs({centre} - p{{a}}) - {half_size}",
            f"abs({centre}) - {half_size}",
            f"abs({centre}) + {half_size}",
        )
    )
    candidates = probe_cells.filter(
        (min_probe_dist_sq <= chord_radius**2)
        & F.lit(EARTH_RADIUS_M**2).between(min_origin_dist_sq, max_origin_dist_sq)
    )
    return candidates.withColumn("cell", F.xxhash64(*by, *"xyz"))


class _SpatialIndex:
    """Grid index over the targets, with a bounding-box tree for each dense cube.

    Each tree level has one row per box, with its ``cell``, ``parent``, bounds, total ``weight`` and a
    ``crowded`` flag marking boxes that are split at the next level. A target's ``cell`` identifies its cube,
    or its leaf box if the cube is dense.
    """

    def __init__(
        self, targets: DataFrame, radius_m: float, by: Sequence[str], leaf_size: int
    ):
        self.by, self.probe = by, [*by, *POINT]
        self.reach = _padded_chord_m(radius_m)
        self.side = max(_CUBE_RADII * self.reach, 1.0)
        cube_key = F.xxhash64(
            *by, *[F.floor(F.col(axis) / self.side) for axis in "xyz"]
        )
        cartesian_df = targets.withColumns(
            dict(zip("xyz", to_cartesian(*map(F.col, POINT))))
        )
        self.targets = materialise(
            cartesian_df.withColumns({"cell": cube_key, "parent": cube_key}).drop(
                *self.probe
            )
        )
        self.levels: list[DataFrame] = []
        self._split_crowded(leaf_size)

    def visits(self, probes: DataFrame) -> DataFrame:
        """Return one row per probe and candidate cube, identified by ``cell``."""
        return self._as_visits(
            _explode_candidate_cubes(probes, self.by, self.reach, self.side)
        )

    def direct_matches(self, probe_cells: DataFrame) -> DataFrame:
        """Join to targets on ``cell`` and return the pairs within the radius, with squared distance ``gap``."""
        pairs = probe_cells.join(self.targets, "cell").withColumn(
            "gap", F.expr(_SQUARED_TARGET_DISTANCE)
        )
        return pairs.filter(self._within_reach("gap"))

    def weights_in_trees(self, probe_cells: DataFrame) -> list[DataFrame]:
        """Return DataFrames whose ``weight`` sums, per probe, to the total within the radius in dense cubes."""
        weight_dfs = []
        leaves = []
        for boxes in self.levels:
            probe_boxes = self._open(probe_cells, boxes)
            is_contained = self._within_reach(_MAX_SQUARED_BOX_DISTANCE)
            weight_dfs.append(probe_boxes.filter(is_contained))
            leaves.append(
                self._as_visits(probe_boxes.filter(~is_contained & ~F.col("crowded")))
            )
            probe_cells = self._as_visits(
                probe_boxes.filter(~is_contained & F.col("crowded"))
            )
        weight_dfs.append(self.direct_matches(union_by_name(leaves)))
        return [df.select(*self.probe, "weight") for df in weight_dfs]

    def nearest_in_trees(self, probe_cells: DataFrame) -> DataFrame:
        """Return candidate matches that include each probe's nearest target within the radius in dense cubes."""
        # Boxes are never empty, so the maximum distance to any box is an upper bound on the nearest distance.
        upper_bound = F.min(F.expr(_MAX_SQUARED_BOX_DISTANCE)).over(
            Window.partitionBy(*self.probe)
        )
        is_candidate = (
            F.sqrt(F.expr(_MIN_SQUARED_BOX_DISTANCE))
            <= F.sqrt("bound") + 10**-_TIE_DECIMALS
        )
        leaves = []
        for boxes in self.levels:
            probe_boxes = (
                self._open(probe_cells, boxes)
                .withColumn("bound", upper_bound)
                .filter(is_candidate)
            )
            candidates = materialise(self._as_visits(probe_boxes, "crowded"))
            leaves.append(self._as_visits(candidates.filter(~F.col("crowded"))))
            probe_cells = self._as_visits(candidates.filter("crowded"))
        return self.direct_matches(union_by_name(leaves))

    def _split_crowded(self, leaf_size: int) -> None:
        bounds = [
            agg_fn(axis).alias(f"{agg_fn.__name__}_{axis}")
            for axis in "xyz"
            for agg_fn in (F.min, F.max)
        ]
        is_dense = (F.col("targets") > leaf_size) & (F.expr(_BOX_WIDTH) > _MIN_BOX_M)
        slice_indices = _format_per_axis(
            f"floor(({{a}} - min_{{a}}) / {_BOX_WIDTH} * {_SLICES_PER_AXIS})"
        )
        columns = self.targets.columns
        remaining = self.targets
        leaf_targets = []
        while True:
            boxes = remaining.groupBy("cell", "parent").agg(
                F.count("*").alias("targets"), F.sum("weight").alias("weight"), *bounds
            )
            boxes = boxes.withColumn("crowded", is_dense)
            boxes, metrics = materialise_with_metrics(
                boxes if self.levels else boxes.filter("crowded"),
                crowded=F.bool_or("crowded"),
            )
            if self.levels or metrics["crowded"]:
                self.levels.append(boxes)
            if not metrics["crowded"]:
                break
            dense_boxes = boxes.filter("crowded").drop("parent", "weight")
            leaf_targets.append(remaining.join(dense_boxes, "cell", "left_anti"))
            child_keys = {
                "parent": F.col("cell"),
                "cell": F.expr(f"xxhash64(cell, {slice_indices})"),
            }
            remaining = materialise(
                remaining.join(dense_boxes, "cell")
                .withColumns(child_keys)
                .select(*columns)
            )
        self.targets = union_by_name([*leaf_targets, remaining])

    def _open(self, probe_cells: DataFrame, boxes: DataFrame) -> DataFrame:
        """Join each probe-cell pair to the cell's child boxes, pruning those outside the radius."""
        children = probe_cells.withColumnRenamed("cell", "parent").join(boxes, "parent")
        return children.filter(self._within_reach(_MIN_SQUARED_BOX_DISTANCE))

    def _as_visits(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.select(*self.probe, "px", "py", "pz", "cell", *extra_cols)

    def _within_reach(self, squared_distance: str) -> Column:
        return F.expr(squared_distance) <= self.reach**2
