"""Serve user requests from previously logged folders, falling back to new API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.ingest.fetch_log import latest_fetches
from beatledger.ingest.requests import resolve
from beatledger.ingest.responses import land
from beatledger.operators.joins import skew_aware_join
from beatledger.sources.extract import REQUEST_KEY, Extract
from beatledger.sources.lake import Lake
from beatledger.sources.scratch import materialise
from beatledger.sources.tables import Table


def served_table(lake: Lake) -> Table:
    """Return the table of requests served by the latest run, with their ``status`` and folder (``file_name``)."""
    return lake.table("ingest", "served_requests")


def serve_requests(lake: Lake, inbox: Extract | None = None) -> DataFrame:
    """Land and log responses to the valid requests in ``inbox`` (default: the lake's); return each request's status.

    The ``status`` is ``invalid``, ``reused`` (already logged), ``fetched`` (landed in this run, with a ``records``
    count), ``empty``, ``failed`` or ``unanswered``. Responses without a matching request are not landed.
    """
    inbox = inbox or lake.inbox
    requests_df = inbox.fetch_requests()
    join_key = list(REQUEST_KEY)
    valid_df = (
        resolve(requests_df.select(*join_key).distinct(), inbox.cities())
        .filter("status = 'ok'")
        .select(*join_key)
    )
    logged_df = latest_fetches(lake.fetch_log()).select(
        *join_key, F.col("file_name").alias("logged_folder")
    )
    valid_with_log_df = materialise(valid_df.join(logged_df, join_key, "left"))

    classified_df = land(
        lake,
        inbox.responses().join(valid_with_log_df, join_key, "left_semi"),
        inbox.cities(),
    )
    response_summary_df = classified_df.groupBy(*join_key).agg(
        F.max("file_name").alias("landed_folder"),
        F.max("records").alias("records"),
        F.bool_or(F.col("verdict") == "empty").alias("any_empty"),
    )
    status = (
        F.when(F.isnotnull("logged_folder"), "reused")
        .when(F.isnotnull("landed_folder"), "fetched")
        .when(F.col("any_empty"), "empty")
        .when(~F.col("any_empty"), "failed")
        .otherwise("unanswered")
    )
    folder = F.coalesce("logged_folder", "landed_folder").alias("file_name")
    outcomes_df = materialise(
        valid_with_log_df.join(response_summary_df, join_key, "left").select(
            *join_key, status.alias("status"), folder, "records"
        )
    )
    served_table(lake).replace(outcomes_df.dropna(subset="file_name").drop("records"))

    request_status_df = skew_aware_join(
        requests_df, outcomes_df, join_key, "left"
    ).select("request_id", "status", "file_name", "records")
    return request_status_df.fillna({"status": "invalid", "records": 0})
