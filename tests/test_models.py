"""Tests that validate models against holdout data, a reference solver or optimality conditions."""

import numpy as np
import pandas as pd
import pytest

from beatledger.models import queries
from beatledger.models.forecast import forecast_counts
from beatledger.models.street_types import cluster_streets
from beatledger.silver.cleaning import clean_searches
from beatledger.silver.current import SEARCH_KEY
from beatledger.sql_specs import build_sql_spec
from tests.comparison import collect_sorted_rows, run_sql
from tests.samples import parametrize_extracts, create_df, search

CITY_CRIMES_SQL = f"({build_sql_spec('silver_crimes')}) JOIN ({build_sql_spec('folder_cities')}) USING (file_name)"


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positive_ranks = scores.rank()[labels == 1]
    positive_count = labels.sum()
    return (positive_ranks.mean() - (positive_count + 1) / 2) / (
        len(labels) - positive_count
    )


def load_labelled_searches(extract_dir) -> pd.DataFrame:
    query = f"SELECT *, (outcome = 'Arrest')::INT AS arrested FROM ({build_sql_spec('silver_searches')})"
    return run_sql(extract_dir, query).to_pandas()


@parametrize_extracts("crime_count_forecast")
def test_forecast_is_no_worse_than_seasonal_naive_baseline(
    result, extracts, name, extract
):
    monthly_counts_sql = f"SELECT city, year, month_num, count(*) FROM {CITY_CRIMES_SQL} WHERE year IS NOT NULL GROUP BY ALL"
    counts = {
        row[:3]: row[3] for row in run_sql(extracts[extract], monthly_counts_sql).rows
    }
    cities = sorted({city for city, *period in counts if period < [2024, 7]})
    expected_keys = [(city, 2024, month) for city in cities for month in range(7, 13)]

    assert sorted(row[:4] for row in result.rows) == [
        (*key, counts.get(key, 0)) for key in expected_keys
    ]
    assert all(0 <= row.forecast < np.inf for row in result.rows)
    if extract == "sample":
        naive_error = sum(
            abs(row.actual - counts.get((row.city, 2023, row.month_num), 0))
            for row in result.rows
        )
        assert sum(abs(row.actual - row.forecast) for row in result.rows) <= naive_error


def test_forecast_captures_seasonality_without_data_leakage(spark):
    history = [
        ("Aby", year, month, 20 if month == 2 else 10)
        for year in (2022, 2023)
        for month in range(1, 13)
    ]
    counts_df = create_df(
        spark,
        "city string, year int, month_num int, crimes long",
        [*history, ("Aby", 2024, 1, 9999)],
    )
    assert collect_sorted_rows(forecast_counts(counts_df, "2024-01", 2)) == [
        ("Aby", 2024, 1, 9999, 10.0),
        ("Aby", 2024, 2, 0, 20.0),
    ]


@parametrize_extracts("street_profile_clusters")
def test_streets_are_assigned_to_nearest_centroid(result, extracts, name, extract):
    named_streets_sql = f"""SELECT street_name, category FROM ({build_sql_spec("silver_crimes")})
        WHERE street_name <> 'Unnamed street' QUALIFY count(*) OVER (PARTITION BY street_name) >= 20"""
    crimes = run_sql(extracts[extract], named_streets_sql).to_pandas()
    streets = result.to_pandas().set_index("street_name")
    assert streets.crimes.to_dict() == crimes.street_name.value_counts().to_dict()
    if streets.empty:
        return
    profiles = pd.crosstab(crimes.street_name, crimes.category, normalize="index").loc[
        streets.index
    ]
    centroids = profiles.groupby(streets.cluster).mean()
    squared_distances = (
        (profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert centroids.index.tolist() == [1, 2, 3, 4][: len(profiles.drop_duplicates())]
    assert (squared_distances.argmin(axis=1) + 1 == streets.cluster).mean() >= 0.98
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.6 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_street_clusters_are_independent_of_partitioning(spark):
    crimes_df = spark.range(3000).selectExpr(
        "string(id % 60) AS street_name", "string(hash(id) % 3) AS category"
    )
    assert collect_sorted_rows(cluster_streets(crimes_df)) == collect_sorted_rows(
        cluster_streets(crimes_df.repartition(5))
    )


@parametrize_extracts("patrol_centres")
def test_patrol_centres_are_centroids_of_their_nearest_crimes(
    result, extracts, name, extract
):
    located_crimes_sql = f"({build_sql_spec('located_crimes')}) JOIN ({build_sql_spec('folder_cities')}) USING (file_name)"
    crimes = run_sql(
        extracts[extract], f"SELECT city, latitude, longitude FROM {located_crimes_sql}"
    ).to_pandas()
    all_centres = result.to_pandas()
    coord_columns = ["latitude", "longitude"]
    scale = np.array([1, 0.6])
    assert set(all_centres.city) == set(crimes.city)
    for city, city_crimes in crimes.groupby("city"):
        centres = all_centres[all_centres.city == city].sort_values(coord_columns)
        points = city_crimes[coord_columns].to_numpy() * scale
        centroids = centres[coord_columns].to_numpy() * scale
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = squared_distances.argmin(axis=1)

        assert centres.centre.tolist() == list(
            range(1, min(5, len(city_crimes.drop_duplicates())) + 1)
        )
        assert centres.crimes.tolist() == np.bincount(assignments).tolist()
        assert (
            np.abs(
                pd.DataFrame(points).groupby(assignments).mean().to_numpy() - centroids
            ).max()
            <= 5e-5
        )
        assert (
            squared_distances.min(axis=1).sum()
            <= ((points - points.mean(axis=0)) ** 2).sum() / 2
        )
