"""Tests that sketches and samples stay within their error bounds relative to exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from beatledger.maps.density import sample_per_category
from beatledger.reports.estimates import (
    estimate_distinct_streets,
    estimate_frequent_streets,
)
from beatledger.silver.views import read_silver_crimes
from beatledger.sql_specs import build_sql_spec
from tests.comparison import collect_sorted_rows, run_sql
from tests.samples import crime, create_table_df, parametrize_extracts

VALID_MONTH_CRIMES_SQL = (
    r"(FROM crimes WHERE regexp_full_match(month, '\d{4}-(0[1-9]|1[0-2])'))"
)


def generate_crimes(spark, count: int, street_expr: str):
    """Generate ``count`` copies of a crime, deriving each street from a SQL expression over the ``number`` column."""
    crimes_df = create_table_df(spark, "crimes", [crime(1)]).withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(count)))
    )
    street_struct = F.expr(
        f"named_struct('id', bigint({street_expr}), 'name', string({street_expr}))"
    )
    return crimes_df.repartition(5).withColumn(
        "location", F.col("location").withField("street", street_struct)
    )


@parametrize_extracts("approx_distinct_places")
def test_distinct_street_estimates_are_within_five_percent(
    result, extracts, name, extract
):
    exact_counts = run_sql(
        extracts[extract],
        f"""SELECT coalesce(category, 'Unknown'), period, count(DISTINCT location.street.id)
        FROM {VALID_MONTH_CRIMES_SQL}, unnest([month, month[1:4], 'all']) AS periods (period)
        WHERE location.street.id IS NOT NULL GROUP BY ALL""",
    )
    expected = [
        (category, period, pytest.approx(count, rel=0.05))
        for category, period, count in sorted(exact_counts.rows)
    ]
    assert sorted(map(tuple, result.rows)) == expected


def test_distinct_street_estimates_stay_accurate_when_cardinality_exceeds_sketch_size(
    spark,
):
    crimes_df = generate_crimes(spark, 100_000, "number")
    estimates = collect_sorted_rows(estimate_distinct_streets(crimes_df), "places")
    assert estimates == [(pytest.approx(100_000, rel=0.05),)] * 3
    assert (
        collect_sorted_rows(
            estimate_distinct_streets(
                crimes_df.union(crimes_df).repartition(3, "number")
            ),
            "places",
        )
        == estimates
    )


@parametrize_extracts("approx_heavy_streets")
def test_heavy_hitters_include_all_frequent_streets_and_no_rare_streets(
    result, extracts, name, extract
):
    streets_sql = f"SELECT month[1:4]::INT, coalesce(location.street.name, 'Unnamed street') FROM {VALID_MONTH_CRIMES_SQL}"
    rows = run_sql(extracts[extract], streets_sql).rows
    exact_counts = Counter(rows)
    yearly_counts = Counter(year for year, _ in rows)
    heavy_hitters = {
        (year, street)
        for (year, street), count in exact_counts.items()
        if count >= 0.005 * yearly_counts[year]
    }

    assert heavy_hitters <= {row[:2] for row in result.rows}
    for year, street, estimate, year_total in result.rows:
        assert year_total == yearly_counts[year]
        assert exact_counts[year, street] >= 0.003 * year_total
        assert abs(estimate - exact_counts[year, street]) <= 0.002 * year_total


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_size(spark):
    crimes_df = generate_crimes(
        spark, 100_000, "if(number % 200 = 0, -1, if(number % 400 = 1, -2, number))"
    )
    assert collect_sorted_rows(estimate_frequent_streets(crimes_df)) == [
        (2023, "-1", pytest.approx(500, abs=200), 100_000)
    ]


@parametrize_extracts("approx_density_breaks")
def test_density_breaks_rank_error_is_within_half_a_percent(
    result, extracts, name, extract
):
    densities = defaultdict(list)
    point_counts_sql = f"SELECT category, count(*) FROM ({build_sql_spec('located_crimes')}) GROUP BY category, latitude, longitude"
    for category, density in run_sql(extracts[extract], point_counts_sql).rows:
        densities[category].append(density)

    assert sorted(row[:2] for row in result.rows) == [
        (c, p) for c in sorted(densities) for p in (50, 75, 90, 95, 99)
    ]
    for category, percentile, density, count in result.rows:
        exact_densities = densities[category]
        assert count == len(exact_densities) and density in exact_densities
        assert (
            100 * sum(value < density for value in exact_densities)
            <= (percentile + 0.5) * count
        )
        assert (
            100 * sum(value <= density for value in exact_densities)
            >= (percentile - 0.5) * count
        )


@parametrize_extracts("crime_map_sample")
def test_stratified_sample_is_representative_of_each_category(
    result, extracts, name, extract
):
    columns = "persistent_id, id, category, latitude, longitude, year, street_name"
    population_rows = run_sql(
        extracts[extract], f"SELECT {columns} FROM ({build_sql_spec('located_crimes')})"
    ).rows
    weights = {row[:5]: row.weight for row in result.rows}
    category_sizes = Counter(row[2] for row in population_rows)
    sampled_rows = [row for row in population_rows if row[:5] in weights]

    assert len(sampled_rows) == len(result.rows)
    assert Counter(row[2] for row in sampled_rows) == {
        category: min(size, 200) for category, size in category_sizes.items()
    }
    assert all(
        weight == category_sizes[key[2]] / min(category_sizes[key[2]], 200)
        for key, weight in weights.items()
    )
    for column_index in (5, 6):
        sample_counts = Counter((row[2], row[column_index]) for row in sampled_rows)
        for (category, value), count in Counter(
            (row[2], row[column_index]) for row in population_rows
        ).items():
            assert (
                abs(
                    sample_counts[category, value] / min(category_sizes[category], 200)
                    - count / category_sizes[category]
                )
                <= 0.2
            )


def test_sample_depends_on_seed_but_not_partitioning(spark, extracts):
    crimes_df = read_silver_crimes(spark, str(extracts["odd"]))
    sampled_rows = collect_sorted_rows(sample_per_category(crimes_df, size=5))
    assert sampled_rows == collect_sorted_rows(
        sample_per_category(crimes_df.repartition(7), size=5)
    )
    assert sampled_rows != collect_sorted_rows(
        sample_per_category(crimes_df, size=5, seed=1)
    )
