"""Named pipeline queries. Each runs on a scratch lake seeded from an extract."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.datasets import CRIMES, DATASET_NAMES, DATASETS, SEARCHES
from beatledger.functions.periods import timestamp_literal
from beatledger.gold import star
from beatledger.gold.store import EFFECTIVENESS
from beatledger.ingest.serving import serve_requests
from beatledger.operators.stacking import union_by_name
from beatledger.plans import runs
from beatledger.plans.reporting import publish_reports
from beatledger.session import map_concurrently
from beatledger.silver.queries import SECOND_BATCH_FROM
from beatledger.silver.store import merge
from beatledger.sources.extract import Extract
from beatledger.sources.lake import Lake, open_input_tables


def run_raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw folders of all four datasets into bronze and silver, and return the load metrics."""
    lake = Lake.restored(open_input_tables(spark, data_dir), DATASETS)
    return union_by_name(
        map_concurrently(
            spark, lambda name: runs.raw_to_silver(lake, name), DATASET_NAMES
        )
    )


def run_crime_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four crime gold tables from stored silver, and return their control totals per month."""
    lake = Lake.scratch(spark, open_input_tables(spark, data_dir))
    return runs.compute_monthly_totals(lake, runs.silver_to_gold(lake, "crime_heatmap"))


def run_gold_task(
    spark: SparkSession, data_dir: str, task: str = runs.ALL_TASKS
) -> DataFrame:
    """Run one or all gold tasks, and return the control totals of the published tables."""
    lake = Lake.scratch(spark, open_input_tables(spark, data_dir))
    return runs.compute_table_totals(lake, runs.silver_to_gold(lake, task))


def run_raw_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process raw crimes and searches into all gold tables, and return the search-to-crime matches."""
    lake = Lake.restored(open_input_tables(spark, data_dir), [CRIMES, SEARCHES])
    runs.raw_to_gold(lake)
    return EFFECTIVENESS.stored_in(lake).read()


def run_responses_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the crime trend table from API responses, and return the counts before and after."""
    tables = open_input_tables(spark, data_dir)
    return runs.responses_to_trend(
        Lake.scratch(spark, tables), tables.responses(), tables.cities()
    )


def run_fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each request from a logged or newly landed folder, and report which requests are still open."""
    tables = open_input_tables(spark, data_dir)
    return serve_requests(Lake.scratch(spark, tables), tables)


def run_crime_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete crimes withdrawn by the API from silver and gold, and return the withdrawn and remaining counts."""
    lake = Lake.scratch(spark, open_input_tables(spark, data_dir))
    runs.silver_to_gold(lake, "crime_heatmap")
    return runs.withdraw_crimes(lake)


def run_reporting_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = SECOND_BATCH_FROM
) -> DataFrame:
    """Publish the reports as of ``cutoff`` and again in full, and return each stage's catalog and CSV totals."""
    lake = Lake.scratch(spark)
    stages = _merge_in_two_stages(lake, open_input_tables(spark, data_dir), cutoff)
    return union_by_name(
        publish_reports(lake).select(F.lit(stage).alias("stage"), "*")
        for stage in stages
    )


def star_schema_run(
    spark: SparkSession, data_dir: str, cutoff: str = SECOND_BATCH_FROM
) -> DataFrame:
    """Load the star schema as of ``cutoff`` and again in full, and count the facts per dimension member."""
    lake = Lake.scratch(spark)
    for _ in _merge_in_two_stages(lake, open_input_tables(spark, data_dir), cutoff):
        star.load_star(lake)
    return star.member_counts(lake)


def _merge_in_two_stages(lake: Lake, tables: Extract, cutoff: str) -> Iterator[int]:
    """Merge crimes and searches ingested before the cutoff into silver, then the rest. Yields after each stage."""
    is_before_cutoff = F.col("ingestion_time") < timestamp_literal(cutoff)
    for stage, stage_filter in enumerate(
        [is_before_cutoff, ~is_before_cutoff], start=1
    ):
        batches = [
            (dataset, tables.bronze(dataset).filter(stage_filter))
            for dataset in (CRIMES, SEARCHES)
        ]
        map_concurrently(lake.spark, lambda batch: merge(lake, *batch), batches)
        yield stage
