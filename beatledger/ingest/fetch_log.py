"""Query the fetch log for the latest fetch per request, the city of each folder, and coverage gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatledger.functions.periods import (
    month_index,
    parse_month_index,
    format_month_index,
)
from beatledger.ingest.requests import has_period
from beatledger.operators.counting import count_by
from beatledger.operators.joins import skew_aware_join
from beatledger.sources.extract import REQUEST_KEY


def latest_fetches(fetch_log: DataFrame) -> DataFrame:
    """Return the folder and timestamp of each request's latest fetch, with the request's distinct folder count."""
    folders_df = fetch_log.groupBy(*REQUEST_KEY, "file_name").agg(
        F.max("timestamp_fetched").alias("timestamp_fetched")
    )
    requests_df = folders_df.groupBy(*REQUEST_KEY).agg(
        F.max(F.struct("timestamp_fetched", "file_name")).alias("latest"),
        F.count("*").alias("fetches"),
    )
    return requests_df.select(
        *REQUEST_KEY, "latest.file_name", "latest.timestamp_fetched", "fetches"
    )


def folder_cities(fetch_log: DataFrame) -> DataFrame:
    """Return the city each folder was fetched for, taking the first alphabetically if several were logged."""
    return fetch_log.groupBy("file_name").agg(F.min("city").alias("city"))


def count_by_city(
    df: DataFrame, fetch_log: DataFrame, key: Sequence[str], count_col: str
) -> DataFrame:
    """Count rows per city and ``key``, excluding rows whose folder is not in the fetch log.

    Rows are pre-aggregated per folder, so even a very large folder contributes few rows to the join.
    """
    folder_counts_df = count_by(df, ["file_name", *key], count_col)
    with_city_df = skew_aware_join(
        folder_counts_df, folder_cities(fetch_log), ["file_name"]
    )
    return with_city_df.groupBy("city", *key).agg(F.sum(count_col).alias(count_col))


def coverage_gaps(
    fetch_log: DataFrame,
    cities: DataFrame,
    data_types: Sequence[str],
    first_month: str,
    last_month: str,
) -> DataFrame:
    """Find runs of consecutive unfetched months per city and dataset within an inclusive range.

    A gap lies between two covered months. The months just outside the range are added as sentinels, which
    exposes leading and trailing gaps as well as cities that were never fetched.
    """
    first_index = parse_month_index(first_month)
    last_index = parse_month_index(last_month)
    if first_index > last_index:
        raise ValueError(f"the span from {first_month} to {last_month} is empty")
    logged_month = month_index(
        F.col("year").try_cast("int"), F.col("month").try_cast("int")
    )
    logged_df = (
        fetch_log.filter(
            has_period()
            & logged_month.between(first_index, last_index)
            & F.col("data_type").isin(*data_types)
        )
        .select("city", "data_type", logged_month.alias("covered"))
        .distinct()
        .join(cities, "city", "left_semi")
    )
    sentinels_df = cities.select(
        "city", F.explode(F.lit(list(data_types))).alias("data_type")
    ).withColumn("covered", F.explode(F.lit([first_index - 1, last_index + 1])))
    gap_start = F.col("covered") + 1
    gap_end = F.col("next_covered") - 1
    window = Window.partitionBy("city", "data_type").orderBy("covered")
    return (
        logged_df.unionByName(sentinels_df)
        .withColumn("next_covered", F.lead("covered").over(window))
        .filter(gap_start <= gap_end)
        .select(
            "city",
            "data_type",
            format_month_index(gap_start).alias("first_month"),
            format_month_index(gap_end).alias("last_month"),
            (gap_end - gap_start + 1).alias("months"),
        )
    )
