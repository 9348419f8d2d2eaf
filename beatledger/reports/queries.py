"""Named report queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatledger.datasets import CRIMES, FORCES
from beatledger.gold.matches import STREET_MONTH
from beatledger.reports import association, estimates, outcomes, places, trends
from beatledger.silver.views import (
    read_silver_categories,
    read_silver_crimes,
    read_silver_searches,
)
from beatledger.sources.lake import open_input_tables


def crime_trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series per category, with month-over-month and year-over-year changes."""
    return trends.compute_trend_changes(read_silver_crimes(spark, data_dir))


def street_crime_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find street-months whose crime count is far above the street's trailing twelve-month baseline."""
    return trends.detect_street_spikes(read_silver_crimes(spark, data_dir))


def labelled_outcome_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome shares per crime category, with display labels, for a stacked bar chart."""
    return outcomes.compute_outcome_shares(
        read_silver_crimes(spark, data_dir), read_silver_categories(spark, data_dir)
    )


def outcome_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay in months from crime to outcome, by category and outcome."""
    return outcomes.compute_outcome_delays(read_silver_crimes(spark, data_dir))


def search_arrest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrest rates across ethnic groups for each object of search."""
    return outcomes.compute_arrest_rates(
        read_silver_searches(
            spark, data_dir, "object_of_search", "officer_ethnicity", "outcome"
        )
    )


def search_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches and arrests by object of search, weekday and hour."""
    return outcomes.build_weekly_profile(
        read_silver_searches(
            spark, data_dir, "object_of_search", "datetime", "date", "outcome"
        )
    )


def city_top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten streets with the most crimes in each city and year."""
    return places.top_streets_per_city(
        read_silver_crimes(spark, data_dir),
        open_input_tables(spark, data_dir).fetch_log(),
    )


def force_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each police force's crimes, searches and arrests per year."""
    tables = open_input_tables(spark, data_dir)
    return places.build_force_scorecard(
        read_silver_crimes(spark, data_dir),
        read_silver_searches(spark, data_dir, "file_name", "year", "outcome"),
        tables.fetch_log(),
        tables.cities(),
        tables.bronze(FORCES),
    )


def effectiveness_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which objects of search and crime categories co-occur more often than expected by chance."""
    searches = read_silver_searches(spark, data_dir, *STREET_MONTH, "object_of_search")
    return association.build_object_category_matrix(
        read_silver_crimes(spark, data_dir), searches
    )


def search_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate street-level searches and crimes at leads and lags of up to three months."""
    return association.compute_lag_correlation(
        read_silver_crimes(spark, data_dir),
        read_silver_searches(spark, data_dir, *STREET_MONTH),
    )


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct street points for each crime category per month, per year and overall."""
    return estimates.estimate_distinct_streets(
        open_input_tables(spark, data_dir).bronze(CRIMES)
    )


def approx_heavy_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which street names account for at least 0.5% of a year's crime records."""
    return estimates.estimate_frequent_streets(
        open_input_tables(spark, data_dir).bronze(CRIMES)
    )
