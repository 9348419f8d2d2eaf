"""Named data quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatledger.datasets import CRIMES, DATASETS, SEARCHES
from beatledger.functions.periods import PERIOD
from beatledger.quality import completeness, reconciliation, revisions
from beatledger.silver.views import read_silver_crimes, read_silver_searches
from beatledger.sources.lake import open_input_tables


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders that are lost, waiting to be loaded, unlogged or loaded twice."""
    tables = open_input_tables(spark, data_dir)
    bronze = {dataset: tables.bronze(dataset) for dataset in DATASETS}
    return reconciliation.reconcile(tables.fetch_log(), tables.landed_lines(), bronze)


def crime_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null or blank values remaining after cleaning in each silver crimes column."""
    return completeness.profile_nulls(read_silver_crimes(spark, data_dir))


def search_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null or blank values remaining after cleaning in each silver searches column."""
    return completeness.profile_nulls(
        read_silver_searches(spark, data_dir).drop(*PERIOD)
    )


def search_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each stop-and-search field by city."""
    tables = open_input_tables(spark, data_dir)
    return completeness.compute_completeness_by_city(
        tables.bronze(SEARCHES), SEARCHES, tables.fetch_log()
    )


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the crimes that the API added, withdrew or changed between consecutive fetches of a city-month."""
    tables = open_input_tables(spark, data_dir)
    return revisions.count_refetch_changes(tables.bronze(CRIMES), tables.fetch_log())


def crime_outcome_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each crime's outcome history across fetches, as validity intervals without gaps or overlaps."""
    return revisions.build_outcome_history(
        open_input_tables(spark, data_dir).bronze(CRIMES)
    )


def crime_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first-arrival lag of each month's crimes, to show when the month's data is complete."""
    return revisions.compute_arrival_lag(
        open_input_tables(spark, data_dir).bronze(CRIMES)
    )


def crime_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match records of the same crime across fetches in which its id or persistent id changed."""
    return revisions.resolve_crime_identities(
        open_input_tables(spark, data_dir).bronze(CRIMES)
    )
