"""Queries that replay an extract through each stream in several micro-batches and return the final stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.datasets import CRIMES, DATASETS, SEARCHES, Dataset
from beatledger.gold.store import EFFECTIVENESS, TREND
from beatledger.operators.stacking import union_by_name
from beatledger.silver.current import SEARCH_KEY
from beatledger.silver.store import silver_table
from beatledger.sources.lake import Lake, open_input_tables
from beatledger.sources.raw_zone import FOLDER
from beatledger.streaming import jobs
from beatledger.streaming.replay import replay_bronze, replay_landing


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files into empty bronze tables, and count loaded rows and quarantined lines per folder."""
    tables = open_input_tables(spark, data_dir)
    lake = Lake.scratch(spark)
    streams = [
        jobs.start_bronze_stream(lake, dataset, replay_landing(tables, lake, dataset))
        for dataset in DATASETS
    ]
    jobs.await_all(streams)
    ingested_df = union_by_name(
        table.read().select(
            F.lit(dataset.name).alias("data_type"),
            "file_name",
            F.lit(1).alias(count_col),
        )
        for dataset in DATASETS
        for count_col, table in (
            ("loaded_rows", lake.bronze(dataset)),
            ("bad_lines", lake.quarantine(dataset)),
        )
    )
    return ingested_df.groupBy(*FOLDER).agg(
        *[F.count(name).alias(name) for name in ("loaded_rows", "bad_lines")]
    )


def stream_silver_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of bronze rows into the silver crimes table."""
    crimes_df = _run_silver_stream(spark, data_dir, CRIMES)
    return crimes_df.drop(
        "location_type", "location_subtype", "outcome_date", "file_name"
    )


def stream_silver_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of bronze rows into the silver searches table."""
    searches_df = _run_silver_stream(spark, data_dir, SEARCHES)
    return searches_df.select(
        *SEARCH_KEY,
        "date",
        "outcome",
        "officer_ethnicity",
        "self_ethnicity",
        "ingestion_time",
    )


def stream_crime_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly crime counts, accounting for duplicate and reclassified crimes."""
    lake, trigger = replay_bronze(open_input_tables(spark, data_dir), [CRIMES])
    jobs.start_crime_trend_stream(lake, trigger).awaitTermination()
    return TREND.stored_in(lake).read()


def stream_daily_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily and seven-day search counts per object of search, by event date."""
    lake, trigger = replay_bronze(open_input_tables(spark, data_dir), [SEARCHES])
    jobs.start_daily_searches_stream(lake, trigger).awaitTermination()
    return jobs.daily_searches_table(lake).read()


def stream_search_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain search-to-crime match counts from separate crime and search streams."""
    lake, trigger = replay_bronze(
        open_input_tables(spark, data_dir), [CRIMES, SEARCHES]
    )
    jobs.start_search_effectiveness_stream(lake, trigger).awaitTermination()
    return EFFECTIVENESS.stored_in(lake).read()


def _run_silver_stream(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    lake, trigger = replay_bronze(open_input_tables(spark, data_dir), [dataset])
    jobs.start_silver_stream(lake, dataset, trigger).awaitTermination()
    return silver_table(lake, dataset).read()
