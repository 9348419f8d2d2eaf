"""Test the generic operators against brute-force results, using inputs that exercise their hot-key code paths."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatledger.operators.components import connected_components
from beatledger.operators.joins import skew_aware_join, filter_by_values
from beatledger.operators.kmeans import fit_kmeans_per_group
from beatledger.operators.pairing import match_one_to_one
from beatledger.operators.proximity import count_within, with_nearest
from beatledger.operators.ranking import top_per_key
from beatledger.operators.sequences import SkewAwareWindow, detect_hot_keys
from tests.comparison import haversine_m, collect_sorted_rows
from tests.samples import create_df

POINT_SCHEMA = "latitude double, longitude double"


@pytest.fixture
def draw() -> random.Random:
    return random.Random(3)


def generate_points(rng: random.Random, count: int) -> list[tuple[float, float]]:
    """Generate points in a dense urban cluster, on both sides of the date line and around the North Pole."""
    town = [(52 + rng.gauss(0, 0.002), rng.gauss(0, 0.003)) for _ in range(count)]
    date_line = [
        (rng.gauss(0, 0.001), rng.choice([-1, 1]) * (180 - rng.random() / 500))
        for _ in range(count // 10)
    ]
    pole = [
        (90 - rng.random() / 400, rng.uniform(-180, 180)) for _ in range(count // 10)
    ]
    return town + date_line + pole


def test_connected_components_handles_long_chains_and_large_stars(spark, draw):
    ordered = list(range(300))
    shuffled = draw.sample(range(1000, 1060), 60)
    star = list(range(2000, 2500))
    edges = [
        *zip(ordered, ordered[1:]),
        *zip(shuffled, shuffled[1:]),
        *((2250, leaf) for leaf in star),
    ]
    expected = sorted(
        (node, min(component))
        for component in (ordered, shuffled, star)
        for node in component
    )
    edges_with_duplicates_and_self_loop_df = create_df(
        spark, "a long, b long", [*edges, *edges[:9], (9000, 9000)]
    )
    assert (
        collect_sorted_rows(
            connected_components(edges_with_duplicates_and_self_loop_df)
        )
        == expected
    )


@pytest.mark.parametrize("leaf_size", [16, 10_000])
def test_count_within_matches_brute_force(spark, draw, leaf_size):
    targets = [(*point, draw.randint(1, 5)) for point in generate_points(draw, 600)]
    probes = [*generate_points(draw, 100), targets[0][:2], (10.0, 10.0)]
    result_df = count_within(
        create_df(spark, POINT_SCHEMA, probes),
        create_df(spark, f"{POINT_SCHEMA}, weight long", targets),
        200,
        leaf_size=leaf_size,
    )
    expected = []
    for probe in sorted(probes):
        neighbours = [
            (metres, target[2])
            for target in targets
            if (metres := haversine_m(probe, target[:2])) <= 200
        ]
        if neighbours:
            expected.append(
                (
                    *probe,
                    sum(weight for _, weight in neighbours),
                    pytest.approx(min(neighbours)[0], abs=1e-4),
                )
            )
    assert collect_sorted_rows(result_df) == expected


def test_with_nearest_finds_target_at_any_distance(spark, draw):
    targets = [(*point, label) for label, point in enumerate(generate_points(draw, 60))]
    probes = [*generate_points(draw, 50), (-52.0, 179.0), (0.5, 52.0), (-89.0, 3.0)]
    targets_df = create_df(spark, f"{POINT_SCHEMA}, label int", targets)
    result_df = with_nearest(
        create_df(spark, POINT_SCHEMA, probes), targets_df, usual_m=50, leaf_size=16
    )
    nearest = {
        probe: min((haversine_m(probe, target[:2]), target[2]) for target in targets)
        for probe in probes
    }
    expected = [
        (*probe, label, pytest.approx(metres, abs=1e-3))
        for probe, (metres, label) in sorted(nearest.items())
    ]
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize("size", [80, 4_000])
def test_kmeans_centroids_are_weighted_cluster_means(spark, draw, size):
    blobs = [
        (draw.gauss(x, 0.2), draw.gauss(y, 0.2), draw.randint(1, 9))
        for x, y in [(0, 0), (3, 0), (0, 4)] * size
    ]
    points = [("blobs", *point) for point in blobs] + [
        ("pair", 1.0, 1.0, 2),
        ("pair", 2.0, 1.0, 5),
    ]
    points_df = create_df(
        spark, "group string, x double, y double, weight long", points
    )
    *centroids, first, second = collect_sorted_rows(
        fit_kmeans_per_group(points_df, 3, 1e-4)
    )

    assert (first, second) == (("pair", 1, 1.0, 1.0, 2), ("pair", 2, 2.0, 1.0, 5))
    coordinates = np.array(blobs)[:, :2]
    weights = np.array(blobs)[:, 2]
    assignments = np.linalg.norm(
        coordinates[:, None] - [centroid[2:4] for centroid in centroids], axis=2
    ).argmin(axis=1)
    assert np.bincount(assignments).tolist() == [size] * 3
    for index, (_, _, x, y, weight) in enumerate(centroids):
        in_cluster = assignments == index
        assert weight == weights[in_cluster].sum()
        assert (
            math.dist(
                (x, y),
                np.average(
                    coordinates[in_cluster], axis=0, weights=weights[in_cluster]
                ),
            )
            <= 1e-4
        )


def test_matching_is_one_to_one_and_respects_priority(spark):
    claimants = [
        (claimant_id, "short" if claimant_id < 900 else "ample", claimant_id % 3)
        for claimant_id in range(1000)
    ]
    items = [(item_id, "short" if item_id < 400 else "ample") for item_id in range(700)]
    result_rows = match_one_to_one(
        create_df(
            spark,
            "claimant int, shop string, rank int",
            [*claimants, (-1, "closed", 0)],
        ),
        create_df(spark, "item int, shop string", items),
        ["shop"],
        priority="rank",
    ).collect()
    matched_rows = [row for row in result_rows if row.item is not None]

    assert sorted(row.claimant for row in result_rows) == list(range(-1, 1000))
    assert len({row.item for row in matched_rows}) == len(matched_rows) == 500
    assert {(row.item, row.shop) for row in matched_rows} <= set(items)
    assert Counter(row.rank for row in matched_rows if row.shop == "short") == {
        0: 300,
        1: 100,
    }


@pytest.mark.parametrize("in_blocks", [False, True])
def test_row_number_lag_and_lead_span_block_boundaries(spark, draw, in_blocks):
    times = sorted(draw.sample(range(1000), 200))
    values = [draw.choice([None, "a", "b"]) for _ in times]
    rows = [(key, *row) for key in (1, 2) for row in zip(times, values)]
    df = create_df(spark, "key int, time int, value string", rows)
    window = SkewAwareWindow(
        ["key"], ["time"], F.floor(F.col("time") / 20) if in_blocks else None
    )
    result_df = window.with_next(
        window.with_previous(window.with_position(df, "n"), "value", "before"),
        "value",
        "after",
    )
    expected = list(
        zip(times, values, range(1, 201), [None, *values], [*values[1:], None])
    )
    assert collect_sorted_rows(result_df) == [
        (key, *row) for key in (1, 2) for row in expected
    ]


def test_detects_hot_keys_from_sample(spark):
    assert detect_hot_keys(
        spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS key"),
        "key",
        min_rows=2_000,
    ) == [-1]


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_key_is_exact_for_small_and_large_limits(spark, limit):
    df = spark.range(5000).selectExpr("nullif(id % 2, 0) AS key", "id")
    expected = [
        (key, index * 2 + (key or 0), index + 1)
        for key in (None, 1)
        for index in range(limit)
    ]
    assert collect_sorted_rows(top_per_key(df, ["key"], ["id"], limit)) == expected


@pytest.mark.parametrize("max_inlined", [1, 100])
def test_filter_by_values_returns_same_rows_with_in_list_or_join(spark, max_inlined):
    rows = list(enumerate(["it's", "it's", "a\\b", "", "other", None]))
    values_df = create_df(
        spark, "name string", zip(["it's", "a\\b", "", "absent", None])
    )
    assert (
        collect_sorted_rows(
            filter_by_values(
                create_df(spark, "number int, name string", rows),
                values_df,
                max_inlined,
            )
        )
        == rows[:4]
    )


def test_skew_aware_join_matches_null_keys(spark):
    lookup_df = create_df(spark, "key int, label string", [(None, "none"), (1, "one")])
    result_df = skew_aware_join(
        create_df(spark, "key int", zip([None, 1, 2])), lookup_df, ["key"], "left"
    )
    assert collect_sorted_rows(result_df) == [(None, "none"), (1, "one"), (2, None)]
