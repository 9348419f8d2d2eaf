"""Tests for top-k inner product search, checked against brute force."""

import numpy as np
import pytest

from beatledger.llm import neighbours, queries
from beatledger.sql_specs import build_sql_spec
from tests.comparison import Result, assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import add_conflicting_columns
from tests.samples import create_df

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_knn(
    query_rows: list[tuple], data_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in data_rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def generate_clustered_vectors(num_rows: int) -> list[tuple]:
    rng = np.random.default_rng(1)
    vectors = 1_000 * np.eye(8, dtype=int)[
        rng.integers(8, size=num_rows)
    ] + rng.integers(-9, 9, (num_rows, 8))
    return list(enumerate(vectors.tolist()))


def test_query_matches_sql_spec(spark, corpus):
    actual = Result.of(queries.nearest_embeddings(spark, str(corpus)))
    assert_matches_sql(actual, corpus, build_sql_spec("nearest_embeddings"))


def test_matches_brute_force_with_small_blocks_varying_norms_and_skew(spark):
    random_vectors = (
        np.random.default_rng(2).integers(-30, 30, (200, 8))
        * np.arange(200)[:, None]
        // 5
    )
    rows = generate_clustered_vectors(400) + list(
        enumerate(random_vectors.tolist() + [[900] * 8] * 300, start=400)
    )
    result_df = neighbours.top_inner_products(
        create_df(spark, VECTORS_SCHEMA, rows[::4]),
        create_df(spark, VECTORS_SCHEMA, rows),
        7,
        400,
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(rows[::4], rows, 7)


def test_clustered_data_is_replicated_only_to_nearby_cells(spark):
    rows = generate_clustered_vectors(2_000)
    query_df = create_df(spark, VECTORS_SCHEMA, rows[::10])
    data_df = create_df(spark, VECTORS_SCHEMA, rows)
    sphere = neighbours.choose_sphere(query_df, data_df)
    bounds, _, _ = neighbours.compute_cell_statistics(
        neighbours.assign_queries(query_df, sphere), data_df, sphere, k=5
    )
    single_cell_groups = list(np.arange(len(sphere.pivots))[:, None])

    assert neighbours.replicate(
        data_df, bounds, single_cell_groups
    ).count() < 0.15 * len(rows) * len(sphere.pivots)
    assert collect_sorted_rows(
        neighbours.top_inner_products(query_df, data_df, 5, 300)
    ) == brute_force_knn(rows[::10], rows, 5)


def test_deduplicates_ids_and_keeps_large_scores_exact(spark):
    large_value = 2**30 + 1
    valid_rows = [
        (1, [large_value, 1]),
        (2, [large_value, 2]),
        (3, [large_value, 3]),
        (4, [5]),
    ]
    df = create_df(
        spark,
        VECTORS_SCHEMA,
        [
            *valid_rows,
            (2, [large_value, 2]),
            (3, [large_value, 9]),
            (None, [large_value, 9]),
            (5, [1, None]),
        ],
    )
    df = add_conflicting_columns(df, "cell", "score", "rank")
    assert collect_sorted_rows(
        neighbours.top_inner_products(df, df, 10)
    ) == brute_force_knn(valid_rows, valid_rows, 10)


def test_rejects_zero_k(spark):
    with pytest.raises(ValueError, match="k must"):
        neighbours.top_inner_products(*[create_df(spark, VECTORS_SCHEMA, [])] * 2, k=0)
