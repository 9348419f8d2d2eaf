"""Detect and remove crimes that were withdrawn at the source.

The API does not report deletions. A withdrawn crime is simply absent when its city and month are fetched again,
so a merge, which only inserts and updates, would keep it indefinitely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.datasets import CRIMES
from beatledger.operators.joins import skew_aware_join
from beatledger.silver.cleaning import clean_crimes
from beatledger.silver.current import crime_key
from beatledger.silver.store import silver_table
from beatledger.sources.extract import REQUEST_KEY
from beatledger.sources.lake import Lake
from beatledger.sources.scratch import materialise
from beatledger.sources.tables import count_rows_per_month


def find_superseded_fetches(bronze: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each crime fetch that has a strictly later fetch of the same request in bronze.

    Fetches that are not logged against exactly one request are ignored: they neither supersede nor are superseded.
    """
    crime_log = fetch_log.filter(F.col("data_type") == CRIMES.name).select(
        "file_name", F.struct(*REQUEST_KEY).alias("request")
    )
    requests = (
        crime_log.distinct()
        .groupBy("file_name")
        .agg(F.min("request").alias("request"), F.count("*").alias("n"))
    )
    ingestion_times = bronze.groupBy("file_name").agg(
        F.max("ingestion_time").alias("time")
    )
    fetches = ingestion_times.join(requests.filter("n = 1"), "file_name")
    latest_per_request = fetches.groupBy("request").agg(F.max("time").alias("latest"))
    return (
        skew_aware_join(fetches, latest_per_request, ["request"])
        .filter("time < latest")
        .select("file_name")
    )


def find_withdrawn_keys(bronze: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Return the ``key`` of each crime that appears only in superseded fetches."""
    superseded = materialise(find_superseded_fetches(bronze, fetch_log)).withColumn(
        "superseded", F.lit(True)
    )
    crimes = clean_crimes(bronze).join(superseded, "file_name", "left")
    keys = crimes.groupBy(F.struct(*crime_key()).alias("key")).agg(
        F.every(F.isnotnull("superseded")).alias("withdrawn")
    )
    return keys.filter("withdrawn").select("key")


def remove_withdrawn(lake: Lake) -> DataFrame:
    """Delete withdrawn crimes from the silver table and return them. Only the affected partitions are rewritten.

    The rows remain in bronze. A crime is restored if a later fetch includes it, and rebuilding silver restores all.
    """
    table = silver_table(lake, CRIMES)
    snapshot = table.current()
    withdrawn_keys = materialise(
        find_withdrawn_keys(lake.bronze(CRIMES).read(), lake.fetch_log())
    )
    join_condition = F.struct(*crime_key()) == F.col("key")
    removed = materialise(
        table.read(snapshot).join(withdrawn_keys, join_condition, "left_semi")
    )
    if affected_months := count_rows_per_month(removed):
        remaining = table.read_months(snapshot, affected_months).join(
            withdrawn_keys, join_condition, "left_anti"
        )
        table.replace_months(snapshot, affected_months, remaining, snapshot.inputs)
    return removed
