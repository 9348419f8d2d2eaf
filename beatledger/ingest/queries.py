"""Named queries on requests, responses and the fetch log. None of them call the API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatledger.bronze.views import flat_columns
from beatledger.datasets import CRIMES, SEARCHES
from beatledger.ingest import fetch_log, requests, responses
from beatledger.sources.lake import Lake, open_input_tables


def resolve_fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and resolve its coordinates, police force and API resource."""
    tables = open_input_tables(spark, data_dir)
    resolved_df = requests.resolve(tables.fetch_requests(), tables.cities())
    return resolved_df.select(
        "request_id", "status", "latitude", "longitude", "force_id", "resource"
    )


def pending_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid requests that have not been fetched yet."""
    tables = open_input_tables(spark, data_dir)
    return requests.pending(
        tables.fetch_requests(), tables.fetch_log(), tables.cities()
    ).drop("resource")


def latest_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the folder of every logged request's latest fetch."""
    return fetch_log.latest_fetches(open_input_tables(spark, data_dir).fetch_log())


def fetch_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    first_month: str = "2022-01",
    last_month: str = "2024-12",
) -> DataFrame:
    """List the month ranges whose crimes or searches were never fetched for a city, to plan a backfill."""
    tables = open_input_tables(spark, data_dir)
    return fetch_log.coverage_gaps(
        tables.fetch_log(),
        tables.cities(),
        [CRIMES.name, SEARCHES.name],
        first_month,
        last_month,
    )


def ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and log the API responses in a scratch lake, and return the ``verdict`` for each."""
    tables = open_input_tables(spark, data_dir)
    classified_df = responses.land(
        Lake.scratch(spark, tables), tables.responses(), tables.cities()
    )
    return classified_df.select("response_id", "verdict", "records", "file_name")


def response_crime_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the responses to crime requests into one typed row per crime."""
    crimes_df = responses.records(
        open_input_tables(spark, data_dir).responses(), CRIMES
    )
    output_cols = [
        "id",
        "persistent_id",
        "category",
        "month",
        "location",
        "outcome_status",
    ]
    return crimes_df.selectExpr("response_id", "position", *flat_columns(output_cols))
