"""Entry points for the named map queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatledger.functions.geo import POINT
from beatledger.functions.periods import PERIOD
from beatledger.maps import cells, density, distances
from beatledger.silver.current import SEARCH_KEY
from beatledger.silver.views import read_silver_crimes, read_silver_searches
from beatledger.sources.lake import open_input_tables


def heatmap_zoom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crime count and top category per grid cell at four zoom levels."""
    return cells.aggregate_zoom_levels(read_silver_crimes(spark, data_dir))


def heatmap_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the heat map over neighbouring cells to make hotspots less sensitive to cell boundaries."""
    return cells.smooth_cell_counts(
        cells.count_crimes_per_cell(read_silver_crimes(spark, data_dir))
    )


def hotspot_regions(
    spark: SparkSession, data_dir: str, min_crimes: int = 10
) -> DataFrame:
    """Group adjacent cells with at least ``min_crimes`` crimes into regions of any size and shape."""
    return cells.hotspot_regions(
        cells.count_crimes_per_cell(read_silver_crimes(spark, data_dir)), min_crimes
    )


def crime_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of map points that account for 25, 50 and 80 percent of each year's crimes."""
    return density.compute_concentration(read_silver_crimes(spark, data_dir))


def approx_density_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density quantiles to use as colour scale breaks for each category's heat map."""
    return density.estimate_density_quantiles(read_silver_crimes(spark, data_dir))


def crime_map_sample(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of each category's crimes, with sampling weights, for plotting."""
    return density.sample_per_category(read_silver_crimes(spark, data_dir), size, seed)


def crimes_near_searches(
    spark: SparkSession, data_dir: str, radius_m: float = 200.0
) -> DataFrame:
    """Count for each search the crimes of its month within ``radius_m``, whatever their street."""
    searches = read_silver_searches(spark, data_dir, *SEARCH_KEY, *PERIOD, *POINT)
    return distances.count_nearby_crimes(
        searches, read_silver_crimes(spark, data_dir), radius_m
    ).drop(*PERIOD, *POINT)


def nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every crime location to the nearest city centre and that city's force."""
    return distances.find_nearest_cities(
        read_silver_crimes(spark, data_dir), open_input_tables(spark, data_dir).cities()
    )


def patrol_centres(spark: SparkSession, data_dir: str, per_city: int = 5) -> DataFrame:
    """Compute patrol centres for each city by k-means clustering of its crime locations."""
    fetch_log = open_input_tables(spark, data_dir).fetch_log()
    return distances.patrol_centres(
        read_silver_crimes(spark, data_dir), fetch_log, per_city
    )
