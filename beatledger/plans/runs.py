"""Pipeline entry points for the lake.

Each step derives its pending work from the stored tables and publishes its result atomically.
Runs are therefore idempotent: a rerun completes an interrupted run, and a redundant run changes no rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.bronze.loading import load_new_folders
from beatledger.bronze.progress import loaded_folders
from beatledger.datasets import CRIMES, DATASETS, SEARCHES, Dataset, get_dataset
from beatledger.functions.periods import PERIOD
from beatledger.gold import store as gold
from beatledger.gold.store import GoldTable
from beatledger.ingest.responses import folder_name, land
from beatledger.ingest.serving import served_table
from beatledger.operators.joins import skew_aware_join
from beatledger.operators.stacking import union_by_name
from beatledger.session import map_concurrently, run_concurrently
from beatledger.silver.store import merge_new_loads
from beatledger.silver.withdrawals import remove_withdrawn
from beatledger.sources.lake import Lake

ALL_TASKS = "all"
GOLD_TASKS = {
    "search_outcome": (gold.SEARCH_OUTCOMES,),
    "crime_heatmap": (gold.HEATMAP, gold.TREND, gold.STREETS, gold.OUTCOMES),
    "search_effectiveness": (gold.EFFECTIVENESS,),
}


def responses_to_bronze(
    lake: Lake, responses: DataFrame, cities: DataFrame
) -> DataFrame:
    """Land and log the API responses for all datasets, load them into bronze, and return their verdicts."""
    verdicts = land(lake, responses, cities)
    map_concurrently(
        lake.spark, lambda dataset: _load_responses(lake, dataset, responses), DATASETS
    )
    return verdicts


def load_served_folders(lake: Lake) -> None:
    """Load the folders last served by ``serve_requests``, and any other new folders, into bronze."""
    served = served_table(lake).read()
    map_concurrently(
        lake.spark,
        lambda dataset: load_new_folders(lake, dataset, reopen=served),
        DATASETS,
    )


def raw_to_silver(lake: Lake, dataset_name: str) -> DataFrame:
    """Load a dataset's new raw folders into bronze, and merge the new loads into its silver table.

    Returns a single row of load metrics, which is evaluated lazily.
    """
    dataset = get_dataset(dataset_name)
    lake.database.create()
    bronze = lake.bronze(dataset)
    already_loaded = loaded_folders(bronze)
    appended = load_new_folders(lake, dataset)
    silver = merge_new_loads(lake, dataset)

    def count_rows(df: DataFrame, name: str) -> Column:
        return df.select(F.count("*")).scalar().alias(name)

    return lake.spark.range(0, 1, numPartitions=1).select(
        F.lit(dataset.name).alias("data_type"),
        count_rows(
            lake.raw.folders(dataset.name).join(
                already_loaded, "file_name", "left_semi"
            ),
            "skipped_files",
        ),
        count_rows(
            skew_aware_join(
                lake.quarantine(dataset).read(),
                already_loaded,
                ["file_name"],
                "left_anti",
            ),
            "bad_lines",
        ),
        count_rows(appended, "appended_rows"),
        count_rows(bronze.read(), "bronze_rows"),
        count_rows(silver.read(), "silver_rows"),
    )


def silver_to_gold(
    lake: Lake, task: str = ALL_TASKS, changes_only: bool = False
) -> dict[GoldTable, str]:
    """Rebuild the gold tables of one or all tasks from silver, and return a mapping of table to task.

    Only their upstream silver tables are refreshed first. Other gold tables are not modified.
    With ``changes_only``, tables and months whose silver rows are unchanged are also skipped.
    """
    if task != ALL_TASKS and task not in GOLD_TASKS:
        raise ValueError(
            f"unknown task {task!r}; choose one of {', '.join([ALL_TASKS, *GOLD_TASKS])}"
        )
    task_by_table = {
        table: name
        for name, tables in GOLD_TASKS.items()
        if task in (name, ALL_TASKS)
        for table in tables
    }
    input_datasets = {dataset for table in task_by_table for dataset in table.inputs}
    map_concurrently(
        lake.spark, lambda dataset: merge_new_loads(lake, dataset), input_datasets
    )
    write = gold.refresh if changes_only else gold.rebuild
    map_concurrently(lake.spark, lambda table: write(lake, table), task_by_table)
    return task_by_table


def raw_to_gold(lake: Lake) -> dict[GoldTable, str]:
    """Load newly landed crimes and searches into bronze and silver, and refresh all gold tasks."""
    map_concurrently(
        lake.spark, lambda dataset: load_new_folders(lake, dataset), [CRIMES, SEARCHES]
    )
    return silver_to_gold(lake, changes_only=True)


def responses_to_trend(
    lake: Lake, responses: DataFrame, cities: DataFrame
) -> DataFrame:
    """Update the trend table from crime API responses, rewriting only the affected months.

    Returns the trend's counts before (``count_before``) and after (``crime_count``) the run. Bronze loads from
    the raw zone rather than this run's verdicts, so it also picks up data an interrupted run landed and logged.
    """
    trend = gold.TREND.stored_in(lake)
    crime_responses = responses.filter(F.col("data_type") == CRIMES.name)

    def get_baseline_trend() -> DataFrame:
        if trend.snapshot() is None:
            merge_new_loads(lake, CRIMES)
            gold.rebuild(lake, gold.TREND)
        return trend.read().withColumnRenamed("crime_count", "count_before")

    baseline, _ = run_concurrently(
        lake.spark, get_baseline_trend, lambda: land(lake, crime_responses, cities)
    )
    _load_responses(lake, CRIMES, crime_responses)
    merge_new_loads(lake, CRIMES)
    gold.refresh(lake, gold.TREND)
    return _compare_with_trend(lake, baseline, "count_before")


def withdraw_crimes(lake: Lake) -> DataFrame:
    """Delete crimes that are missing from a later fetch from silver, and refresh the four crime gold tables.

    Returns the number of crimes ``withdrawn`` by this run and the remaining ``crime_count`` per month and category.
    """
    merge_new_loads(lake, CRIMES)
    withdrawn = gold.TREND.build(remove_withdrawn(lake)).withColumnRenamed(
        "crime_count", "withdrawn"
    )
    silver_to_gold(lake, "crime_heatmap", changes_only=True)
    return _compare_with_trend(lake, withdrawn, "withdrawn")


def compute_table_totals(lake: Lake, published: dict[GoldTable, str]) -> DataFrame:
    """Compute control totals from the stored files: each table's row count and the sum of its count column."""
    return union_by_name(
        table.stored_in(lake)
        .read()
        .select(
            F.lit(table.catalog_name).alias("table_name"),
            F.lit(task).alias("task"),
            *_control_total_columns(table),
        )
        for table, task in published.items()
    )


def compute_monthly_totals(lake: Lake, tables: Iterable[GoldTable]) -> DataFrame:
    """Compute control totals per table and stored month. The period is null for non-monthly tables."""
    totals = union_by_name(
        table.stored_in(lake)
        .read()
        .groupBy(
            F.lit(table.name).alias("table_name"), *(PERIOD if table.monthly else ())
        )
        .agg(*_control_total_columns(table))
        for table in tables
    )
    return totals.select("table_name", *PERIOD, "row_count", "total")


def _compare_with_trend(lake: Lake, other: DataFrame, count_col: str) -> DataFrame:
    aggregations = [
        F.zeroifnull(F.sum(name)).alias(name) for name in (count_col, "crime_count")
    ]
    return (
        union_by_name([other, gold.TREND.stored_in(lake).read()])
        .groupBy(*PERIOD, "category")
        .agg(*aggregations)
    )


def _load_responses(lake: Lake, dataset: Dataset, responses: DataFrame) -> None:
    # Responses received in the same second share a folder, which an earlier run may have partially loaded.
    load_new_folders(
        lake, dataset, reopen=responses.select(folder_name().alias("file_name"))
    )


def _control_total_columns(table: GoldTable) -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.zeroifnull(F.sum(table.count)).alias("total"),
    ]
