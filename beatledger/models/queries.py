"""Named queries that fit or apply a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatledger.functions.periods import PERIOD
from beatledger.ingest.fetch_log import count_by_city
from beatledger.models import linkage
from beatledger.models.forecast import forecast_counts
from beatledger.models.street_types import cluster_streets
from beatledger.silver.views import read_silver_crimes, read_silver_searches
from beatledger.sources.lake import Lake, open_input_tables
from beatledger.sources.scratch import materialise

SCORED_FROM = "2024-01-01"


def crime_count_forecast(
    spark: SparkSession, data_dir: str, first_month: str = "2024-07", months: int = 6
) -> DataFrame:
    """Forecast each city's monthly crime counts from prior months and compare them with the actual counts."""
    counts = count_by_city(
        read_silver_crimes(spark, data_dir),
        open_input_tables(spark, data_dir).fetch_log(),
        PERIOD,
        "crimes",
    )
    return forecast_counts(materialise(counts), first_month, months)


def street_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group streets with at least 20 crimes into four clusters by crime category distribution."""
    return cluster_streets(read_silver_crimes(spark, data_dir))


def search_crime_linkage(
    spark: SparkSession, data_dir: str, radius_m: float = linkage.LINK_RADIUS_M
) -> DataFrame:
    """Link each successful search to the recorded crime that it most likely uncovered."""
    searches = read_silver_searches(spark, data_dir, *linkage.SEARCH_COLUMNS, sift=True)
    crimes = read_silver_crimes(spark, data_dir, sift=True)
    return linkage.link_searches(
        searches, crimes, open_input_tables(spark, data_dir).search_targets(), radius_m
    )


def linked_search_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure effectiveness per search object from linked crimes, counting events instead of pairs."""
    searches = read_silver_searches(spark, data_dir, "object_of_search", sift=True)
    return linkage.compute_effectiveness(
        searches, search_crime_linkage(spark, data_dir)
    )
