"""Validate user requests and resolve them into pending fetches for an API client."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.datasets import DATASET_NAMES, DATASETS
from beatledger.sources.extract import REQUEST_KEY

# The API has no records from before this year.
FIRST_YEAR = 2022


def resolve(requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Enrich each request with its city's centre and police force, a ``status`` and, if valid, its ``resource``."""
    data_type = F.col("data_type")
    status = (
        F.when(F.col("known_city").isNull(), "unknown_city")
        .when(~(has_period() & (F.col("year") >= str(FIRST_YEAR))), "bad_period")
        .when(data_type.isin(*DATASET_NAMES), "ok")
        .otherwise("unsupported")
    )
    resource = F.coalesce(
        *[
            F.when(data_type == dataset.name, _render_template(dataset.resource))
            for dataset in DATASETS
        ]
    )
    return (
        requests.join(cities.withColumn("known_city", F.lit(True)), "city", "left")
        .withColumn("status", status)
        .withColumn("resource", F.when(F.col("status") == "ok", resource))
        .drop("known_city")
    )


def pending(requests: DataFrame, fetch_log: DataFrame, cities: DataFrame) -> DataFrame:
    """Return valid requests missing from the fetch log, with their request count, first request time and resource."""
    request_stats_df = requests.groupBy(*REQUEST_KEY).agg(
        F.count("*").alias("requests"),
        F.min("requested_at").alias("first_requested_at"),
    )
    valid_df = (
        resolve(request_stats_df, cities)
        .filter(F.col("status") == "ok")
        .select(*request_stats_df.columns, "resource")
    )
    return valid_df.join(
        fetch_log.select(*REQUEST_KEY).distinct(), list(REQUEST_KEY), "left_anti"
    )


def has_period() -> Column:
    """Check that ``year`` has four digits and ``month`` is 01 to 12. The result is never null."""
    well_formed = F.col("year").rlike(r"\A\d{4}\z") & F.col("month").rlike(
        r"\A(?:0[1-9]|1[0-2])\z"
    )
    return well_formed.eqNullSafe(True)


def _render_template(template: str) -> Column:
    """Build a string column by replacing each ``{name}`` placeholder with the value of that column."""
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        parts += [F.lit(text), name] if name else [F.lit(text)]
    return F.concat(*parts)
