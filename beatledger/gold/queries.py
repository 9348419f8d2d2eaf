"""Named queries for the gold layer. Tables are written to a scratch lake and read back from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.datasets import CRIMES
from beatledger.functions.periods import PERIOD, timestamp_literal
from beatledger.gold import crimes, matches, store
from beatledger.gold.store import GoldTable
from beatledger.operators.counting import count_by
from beatledger.silver.cleaning import clean_crimes
from beatledger.silver.store import merge_cleaned, silver_table
from beatledger.silver.views import (
    read_silver_crimes,
    read_searches_for_object,
    read_silver_searches,
)
from beatledger.sources.lake import Lake, open_input_tables
from beatledger.sources.tables import month_partition_column

DRUGS = "Controlled drugs"
LATE_ROWS_FROM = "2025-01-01"


def gold_crime_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish crime counts by month, map point and category."""
    return _build_and_publish(store.HEATMAP, read_silver_crimes(spark, data_dir))


def heatmap_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time crime counts by map point and category."""
    return crimes.all_time_heatmap(read_silver_crimes(spark, data_dir))


def heatmap_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time crime counts by category and coordinates rounded to three decimals."""
    return crimes.clustered_heatmap(read_silver_crimes(spark, data_dir))


def gold_crime_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish crime counts by month and category."""
    return _build_and_publish(store.TREND, read_silver_crimes(spark, data_dir))


def gold_top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish crime counts by month and street."""
    return _build_and_publish(store.STREETS, read_silver_crimes(spark, data_dir))


def top_twenty_street_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twenty street-months with the most crimes."""
    return crimes.busiest_street_months(
        crimes.street_months(read_silver_crimes(spark, data_dir)), limit=20
    )


def top_streets_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all streets by all-time crime count."""
    return crimes.ranked_streets(read_silver_crimes(spark, data_dir))


def gold_outcome_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the frequency of each outcome per crime category."""
    return _build_and_publish(store.OUTCOMES, read_silver_crimes(spark, data_dir))


def gold_search_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish counts of search-crime pairs in the same street and month, by object, category and outcomes."""
    return _build_and_publish(
        store.EFFECTIVENESS, *_load_crimes_and_searches(spark, data_dir)
    )


def effectiveness_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly counts of search-crime pairs."""
    return _build_and_publish(
        store.MONTHLY_EFFECTIVENESS, *_load_crimes_and_searches(spark, data_dir)
    )


def drug_search_effectiveness(
    spark: SparkSession, data_dir: str, object_of_search: str = DRUGS
) -> DataFrame:
    """Count the pairs of a crime and a search for one object, by default controlled drugs."""
    searches_df = read_searches_for_object(
        spark, data_dir, object_of_search, *matches.SEARCH_COLUMNS
    )
    return matches.count_pairs(read_silver_crimes(spark, data_dir), searches_df)


def street_month_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches, crimes and pairs for every street-month."""
    return matches.street_month_activity(
        read_silver_crimes(spark, data_dir),
        read_silver_searches(spark, data_dir, *matches.STREET_MONTH),
    )


def gold_month_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = LATE_ROWS_FROM
) -> DataFrame:
    """Publish the trend as of ``cutoff``, then merge late-arriving rows and rewrite only the affected months."""
    lake = Lake.scratch(spark)
    silver = silver_table(lake, CRIMES)
    versions_df = clean_crimes(open_input_tables(spark, data_dir).bronze(CRIMES))
    versions_df = versions_df.select(
        "persistent_id", "id", "ingestion_time", *PERIOD, "category"
    )
    before_cutoff = F.col("ingestion_time") < timestamp_literal(cutoff)
    merge_cleaned(silver, CRIMES, versions_df.filter(before_cutoff))
    trend = store.rebuild(lake, store.TREND)
    refreshed = store.refresh(
        lake,
        store.TREND,
        also=merge_cleaned(silver, CRIMES, versions_df.filter(~before_cutoff)),
    )
    return trend.read().withColumn(
        "refreshed", month_partition_column().isin(sorted(refreshed))
    )


def gold_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export crime counts by month and street as CSV, and read the files back."""
    export = store.csv_export(Lake.scratch(spark), store.STREETS.name)
    export.replace(store.STREETS.build(read_silver_crimes(spark, data_dir)))
    return export.read()


def _load_crimes_and_searches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_silver_crimes(spark, data_dir), read_silver_searches(
        spark, data_dir, *matches.SEARCH_COLUMNS
    )


def _build_and_publish(gold: GoldTable, *silver_dfs: DataFrame) -> DataFrame:
    return store.publish(
        Lake.scratch(silver_dfs[0].sparkSession), gold, gold.build(*silver_dfs)
    ).read()
