"""Classify API responses, land the accepted ones in the raw zone, and log them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampNTZType

from beatledger.datasets import DATASET_NAMES, LONG, STRING, Dataset, record
from beatledger.functions import strict_json
from beatledger.functions.periods import format_instant
from beatledger.operators.counting import count_by
from beatledger.operators.joins import skew_aware_join
from beatledger.operators.ranking import first_per_key
from beatledger.session import get_cluster_parallelism, run_concurrently
from beatledger.sources.extract import REQUEST_KEY
from beatledger.sources.lake import Lake
from beatledger.sources.raw_zone import FOLDER, LINE_COLUMNS
from beatledger.sources.scratch import materialise
from beatledger.sources.tables import AppendTable

HTTP_OK = 200

_RECEIPT_SCHEMA = record(
    **dict.fromkeys(REQUEST_KEY, STRING),
    file_name=STRING,
    received_at=TimestampNTZType(),
    digests=ArrayType(LONG),
)


def folder_name() -> Column:
    """The folder of a response: its dataset and time on a twelve-hour clock, ``Crimes_2025-05-03_01-07-09PM``.

    ``date_format`` would take the time through the session's zone, where some hours don't exist.
    """
    received_at = F.col("received_at")
    hour = F.hour(received_at)
    time_parts = [
        (hour + 11) % 12 + 1,
        F.minute(received_at),
        F.second(received_at),
        F.when(hour < 12, "AM").otherwise("PM"),
    ]
    return F.format_string(
        "%s_%s_%02d-%02d-%02d%s",
        "data_type",
        received_at.cast("date").cast("string"),
        *time_parts,
    )


def classify_responses(
    responses: DataFrame, fetch_log: DataFrame, cities: DataFrame
) -> DataFrame:
    """Assign each response a ``verdict``: ``landed`` for the first valid response to a request not yet logged.

    Bodies are parsed before any shuffle; only their record counts are carried into the joins.
    """
    succeeded = F.col("status_code") == HTTP_OK
    record_count = F.col("length")
    metadata_df = materialise(
        responses.withColumn(
            "length", F.when(succeeded, strict_json.object_count(F.col("body")))
        ).drop("body")
    )
    earliest_df = first_per_key(
        metadata_df.filter(record_count > 0),
        REQUEST_KEY,
        ["received_at", "response_id"],
    )
    flagged_df = (
        skew_aware_join(
            metadata_df,
            _select_keys_with_flag(fetch_log, REQUEST_KEY, "logged").distinct(),
            REQUEST_KEY,
            "left",
        )
        .join(_select_keys_with_flag(cities, ["city"], "known_city"), "city", "left")
        .join(
            _select_keys_with_flag(earliest_df, ["response_id"], "earliest"),
            "response_id",
            "left",
        )
    )
    verdict = (
        F.when(F.col("known_city").isNull(), "unknown_city")
        .when(F.col("logged"), "already_fetched")
        .when(~F.col("data_type").isin(*DATASET_NAMES), "unsupported")
        .when(~succeeded, "failed")
        .when(record_count.isNull(), "undecodable")
        .when(record_count == 0, "empty")
        .when(F.col("earliest"), "landed")
        .otherwise("repeat")
    )
    is_landed = F.col("verdict") == "landed"
    return flagged_df.withColumn("verdict", verdict).select(
        "response_id",
        *REQUEST_KEY,
        "received_at",
        "verdict",
        F.when(is_landed, record_count).otherwise(0).cast("long").alias("records"),
        F.when(is_landed, folder_name()).alias("file_name"),
    )


def land(lake: Lake, responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Write each accepted response to its folder as JSON lines, then log it. Return all classified responses.

    The log is written last, so a logged request always has its data. If a run is interrupted in between, the
    retry accepts the same responses, reuses the lines already written, and logs them. Responses received in the
    same second share a folder and may be identical, so a receipt records each response's line hashes.
    """
    classified_df = materialise(classify_responses(responses, lake.fetch_log(), cities))
    accepted_df = classified_df.filter(F.col("verdict") == "landed")
    if accepted_df.isEmpty():
        return classified_df
    # Folder creation dominates write time, so repartition for parallelism even when the responses are small.
    bodies_df = responses.join(
        accepted_df.select("response_id", "file_name"), "response_id"
    ).repartition(get_cluster_parallelism(lake.spark), "response_id")
    ingestion_time = format_instant(F.col("received_at"))
    elements = strict_json.array_elements(F.col("body"))
    json_lines = F.transform(
        elements,
        lambda element: strict_json.with_text_field(
            element, "ingestion_time", ingestion_time
        ),
    )
    payloads_df = bodies_df.withColumn("lines", json_lines)
    lines_df = payloads_df.select(*FOLDER, F.explode("lines").alias("json_text"))
    receipts = AppendTable(lake.root / "raw" / "receipts", _RECEIPT_SCHEMA)
    orphaned_df = _find_orphaned_lines(lake, receipts, accepted_df)
    if not orphaned_df.isEmpty():
        lines_df = lines_df.exceptAll(orphaned_df)
    digests_df = payloads_df.withColumn(
        "digests", F.transform("lines", lambda line: F.xxhash64(line))
    )
    run_concurrently(
        lake.spark,
        lambda: lake.raw.land(lines_df),
        lambda: receipts.append(digests_df.select(*_RECEIPT_SCHEMA.names)),
    )
    lake.log_fetches(accepted_df.withColumnRenamed("received_at", "timestamp_fetched"))
    return classified_df


def records(responses: DataFrame, dataset: Dataset) -> DataFrame:
    """Explode a dataset's successful responses into one row per record: ``response_id``, ``position`` and its fields.

    Intended for inspecting responses, not loading them. String fields accept values of any type, and other
    fields become null on a type mismatch.
    """
    body = F.col("body")
    valid_df = responses.filter(
        (F.col("data_type") == dataset.name) & (F.col("status_code") == HTTP_OK)
    ).filter(strict_json.object_count(body).isNotNull())
    elements_df = valid_df.select(
        "response_id",
        F.posexplode(strict_json.array_elements(body)).alias("index", "element"),
    )
    fields = strict_json.fields_of(
        strict_json.parse_object(F.col("element"), dataset.fields)
    )
    parsed_df = elements_df.select(
        "response_id", (F.col("index") + 1).alias("position"), fields.alias("record")
    )
    return parsed_df.select(
        "response_id", "position", *[f"record.{name}" for name in dataset.fields.names]
    )


def _find_orphaned_lines(
    lake: Lake, receipts: AppendTable, accepted_df: DataFrame
) -> DataFrame:
    """Return lines in the accepted responses' folders that belong to no logged response, one row per orphaned copy."""
    log_df = lake.fetch_log().withColumnRenamed("timestamp_fetched", "received_at")
    logged_df = (
        receipts.read()
        .join(accepted_df, "file_name", "left_semi")
        .join(log_df, log_df.columns, "left_semi")
        .distinct()
    )
    logged_counts_df = count_by(
        logged_df.select("file_name", F.explode("digests").alias("digest")),
        ["file_name", "digest"],
        "n",
    )
    landed_counts_df = count_by(
        lake.raw.landed_in(accepted_df), LINE_COLUMNS, "copies"
    ).withColumn("digest", F.xxhash64("json_text"))
    orphans = F.array_repeat(
        "json_text", (F.col("copies") - F.zeroifnull("n")).cast("int")
    )
    return landed_counts_df.join(
        logged_counts_df, ["file_name", "digest"], "left"
    ).select(*FOLDER, F.explode(orphans).alias("json_text"))


def _select_keys_with_flag(
    df: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    return df.select(*key, F.lit(True).alias(flag_col))
