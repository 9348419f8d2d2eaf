"""Reports by city and police force. Both are derived from the fetch that ingested each record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.gold.searches import is_arrest
from beatledger.ingest.fetch_log import count_by_city, folder_cities
from beatledger.operators.counting import count_by
from beatledger.operators.ranking import first_per_key, top_per_key
from beatledger.silver.cleaning import (
    UNKNOWN,
    filter_valid_month,
    fill_nulls,
    filter_named_streets,
)


def top_streets_per_city(
    crimes: DataFrame, fetch_log: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top named streets by crime count per city and year, with their share of named-street crimes."""
    city_year = ["city", "year"]
    street_counts = count_by_city(
        filter_named_streets(filter_valid_month(crimes)),
        fetch_log,
        ["year", "street_name"],
        "crime_count",
    )
    totals = street_counts.groupBy(*city_year).agg(F.sum("crime_count").alias("total"))
    top_streets = top_per_key(
        street_counts, city_year, [F.desc("crime_count"), "street_name"], limit
    )
    return top_streets.join(totals, city_year).selectExpr(
        *city_year,
        "position",
        "street_name",
        "crime_count",
        "crime_count / total AS share",
    )


def build_force_scorecard(
    crimes: DataFrame,
    searches: DataFrame,
    fetch_log: DataFrame,
    cities: DataFrame,
    bronze_forces: DataFrame,
) -> DataFrame:
    """Return yearly crime, search and arrest counts per force, labelled with the force's latest name."""
    folder_year = ["file_name", "year"]
    count_cols = ["crimes", "searches", "arrests"]
    search_counts = (
        filter_valid_month(searches)
        .groupBy(*folder_year)
        .agg(F.count("*").alias("searches"), F.count_if(is_arrest()).alias("arrests"))
    )
    per_folder = count_by(
        filter_valid_month(crimes), folder_year, "crimes"
    ).unionByName(search_counts, allowMissingColumns=True)
    totals = [F.zeroifnull(F.sum(name)).alias(name) for name in count_cols]
    per_city = (
        per_folder.join(folder_cities(fetch_log), "file_name")
        .groupBy("city", "year")
        .agg(*totals)
    )
    per_force = (
        per_city.join(cities.select("city", "force_id"), "city")
        .groupBy("force_id", "year")
        .agg(*totals)
    )
    latest_names = first_per_key(
        bronze_forces.dropna(subset="name"), ["id"], [F.desc("ingestion_time"), "name"]
    )
    return per_force.join(
        latest_names.selectExpr("id AS force_id", "name"), "force_id", "left"
    ).select(
        "force_id",
        "year",
        fill_nulls("name", UNKNOWN, "force_name"),
        *count_cols,
        F.try_divide("searches", "crimes").alias("searches_per_crime"),
    )
