"""Named queries for the silver layer. Tables are written to a scratch lake and read back from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.datasets import CATEGORIES, CRIMES, FORCES, SEARCHES, Dataset
from beatledger.functions.periods import PERIOD, timestamp_literal
from beatledger.silver import current, store
from beatledger.silver.cleaning import clean_crimes, clean_forces, clean_searches
from beatledger.sources.extract import Extract
from beatledger.sources.lake import Lake, open_input_tables

SECOND_BATCH_FROM = "2024-07-01"


def cleaned_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and clean every fetched version of every crime, without deduplicating."""
    return clean_crimes(open_input_tables(spark, data_dir).bronze(CRIMES))


def cleaned_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and clean every fetched search, without deduplicating."""
    return clean_searches(open_input_tables(spark, data_dir).bronze(SEARCHES)).drop(
        *PERIOD
    )


def force_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every fetched force profile into one cleaned row per contact channel."""
    return clean_forces(open_input_tables(spark, data_dir).bronze(FORCES))


def silver_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current version of every crime, flattened and cleaned."""
    return _rebuild_silver(spark, data_dir, CRIMES)


def silver_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current version of every stop and search, flattened and cleaned."""
    return _rebuild_silver(spark, data_dir, SEARCHES).drop(*PERIOD)


def silver_forces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest profile of every force that lists a contact channel."""
    return _rebuild_silver(spark, data_dir, FORCES)


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current label of every crime category."""
    return _rebuild_silver(spark, data_dir, CATEGORIES)


def silver_crimes_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one crime per persistent id, collapsing all crimes without one into a single row."""
    table = Lake.scratch(spark).table("silver", "crimes_collapsed")
    table.replace(current.deduplicate_by_persistent_id(cleaned_crimes(spark, data_dir)))
    return table.read()


def force_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contact channels of every force, including forces that have none."""
    return current.build_contact_directory(
        open_input_tables(spark, data_dir).bronze(FORCES)
    )


def upsert_crimes(
    spark: SparkSession, data_dir: str, cutoff: str = SECOND_BATCH_FROM
) -> DataFrame:
    """Upsert crimes ingested at or after ``cutoff`` into the earlier ones, and label each row's change type."""
    merged = _merge_in_two_batches(open_input_tables(spark, data_dir), CRIMES, cutoff)
    return merged.select(
        "persistent_id",
        "id",
        "category",
        "street_name",
        "outcome_category",
        *PERIOD,
        "ingestion_time",
        "change",
    )


def upsert_searches(
    spark: SparkSession, data_dir: str, cutoff: str = SECOND_BATCH_FROM
) -> DataFrame:
    """Upsert searches ingested at or after ``cutoff`` into the earlier ones, and label each row's change type."""
    merged = _merge_in_two_batches(open_input_tables(spark, data_dir), SEARCHES, cutoff)
    return merged.select(*current.SEARCH_KEY, "outcome", "ingestion_time", "change")


def _rebuild_silver(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    return store.rebuild(
        Lake.scratch(spark, open_input_tables(spark, data_dir)), dataset
    ).read()


def _merge_in_two_batches(tables: Extract, dataset: Dataset, cutoff: str) -> DataFrame:
    """Merge two batches split at ``cutoff``, then replay the first to simulate a retried job."""
    lake = Lake.scratch(tables.spark)
    bronze = tables.bronze(dataset)
    is_before_cutoff = F.col("ingestion_time") < timestamp_literal(cutoff)
    before = store.merge(lake, dataset, bronze.filter(is_before_cutoff)).read()
    store.merge(lake, dataset, bronze.filter(~is_before_cutoff))
    after = store.merge(lake, dataset, bronze.filter(is_before_cutoff)).read()
    changed = store.label_changes(
        before, after.filter(~is_before_cutoff), store.RULES[dataset].key()
    )
    return changed.unionByName(
        after.filter(is_before_cutoff).withColumn("change", F.lit("kept"))
    )
