"""Read silver data from a directory: from stored tables for a lake, or computed from bronze for an extract."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.datasets import CATEGORIES, CRIMES, SEARCHES, Dataset
from beatledger.operators.joins import KeyFilter
from beatledger.silver.cleaning import NOT_SPECIFIED, clean_crimes, clean_searches
from beatledger.silver.current import (
    crime_key,
    current_categories,
    current_crimes,
    current_searches,
    search_key,
)
from beatledger.silver.store import silver_table
from beatledger.sources.lake import LakeExtract, open_input_tables


def read_silver_crimes(
    spark: SparkSession, data_dir: str, sift: bool = False
) -> DataFrame:
    """Read the silver crimes. Spark reads and shuffles only the columns used downstream.

    With ``sift``, a first pass finds duplicate keys so that only their rows are shuffled. The result is the same,
    but it is faster when the caller uses many columns.
    """

    def build_from_bronze(bronze: DataFrame) -> DataFrame:
        return _get_current_records(
            clean_crimes(bronze),
            crime_key(),
            partial(current_crimes, ties_are_copies=True),
            sift,
        )

    return _read_silver(spark, data_dir, CRIMES, build_from_bronze)


def read_silver_searches(
    spark: SparkSession, data_dir: str, *columns: str, sift: bool = False
) -> DataFrame:
    """Read the silver searches. Specifying ``columns`` (all by default) avoids reading unneeded tiebreakers.

    See ``read_silver_crimes`` for ``sift``.
    """

    def build_from_bronze(bronze: DataFrame) -> DataFrame:
        return _get_current_records(
            clean_searches(bronze),
            search_key(),
            lambda df: current_searches(df, *columns),
            sift,
        )

    searches = _read_silver(spark, data_dir, SEARCHES, build_from_bronze)
    return searches.select(*columns) if columns else searches


def read_searches_for_object(
    spark: SparkSession, data_dir: str, object_of_search: str, *columns: str
) -> DataFrame:
    """Read silver searches for one object, with predicate pushdown. ``columns`` must include ``object_of_search``."""
    matches_object = F.col("object_of_search") == object_of_search
    bronze_filter = (
        matches_object | F.col("object_of_search").isNull()
        if object_of_search == NOT_SPECIFIED
        else matches_object
    )

    def build_from_bronze(bronze: DataFrame) -> DataFrame:
        return current_searches(clean_searches(bronze.filter(bronze_filter)), *columns)

    return (
        _read_silver(spark, data_dir, SEARCHES, build_from_bronze)
        .filter(matches_object)
        .select(*columns)
    )


def read_silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver categories."""
    return _read_silver(spark, data_dir, CATEGORIES, current_categories)


def _get_current_records(
    cleaned: DataFrame,
    key: list[Column],
    deduplicate: Callable[[DataFrame], DataFrame],
    sift: bool,
) -> DataFrame:
    if not sift:
        return deduplicate(cleaned)
    duplicate_keys = KeyFilter.of_repeated(cleaned, key)
    deduplicated = deduplicate(duplicate_keys.matching(cleaned))
    return deduplicated.unionByName(
        duplicate_keys.others(cleaned).select(*deduplicated.columns)
    )


def _read_silver(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    build_from_bronze: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    tables = open_input_tables(spark, data_dir)
    if isinstance(tables, LakeExtract):
        return silver_table(tables.lake, dataset).read()
    return build_from_bronze(tables.bronze(dataset))
