"""Reader for extracts: read-only folders with one Parquet table for each of the lake's inputs.

Bronze crime records in an extract with the same ``id`` and ``ingestion_time`` are assumed to be duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, TimestampNTZType

from beatledger.datasets import DATASETS, LONG, STRING, Dataset, record

REQUEST_KEY = ("year", "month", "city", "data_type")

_TIMESTAMP_TYPE = TimestampNTZType()
_REQUEST_FIELDS = dict.fromkeys(REQUEST_KEY, STRING)

# Explicit schemas avoid a schema inference job on every read.
SCHEMAS = {
    **{dataset.table: dataset.bronze_schema for dataset in DATASETS},
    "landed_lines": record(
        file_name=STRING, data_type=STRING, line_no=LONG, json_text=STRING
    ),
    "api_responses": record(
        response_id=LONG,
        **_REQUEST_FIELDS,
        status_code=IntegerType(),
        received_at=_TIMESTAMP_TYPE,
        body=STRING,
    ),
    "fetch_log": record(
        **_REQUEST_FIELDS, file_name=STRING, timestamp_fetched=_TIMESTAMP_TYPE
    ),
    "fetch_requests": record(
        request_id=LONG, **_REQUEST_FIELDS, requested_at=_TIMESTAMP_TYPE
    ),
    "cities": record(city=STRING, latitude=STRING, longitude=STRING, force_id=STRING),
    "search_targets": record(force_id=STRING, object_of_search=STRING, category=STRING),
}


class Extract:
    """The tables in ``SCHEMAS``, each stored as ``<folder>/<name>.parquet`` (a file or a folder of files)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def cities(self) -> DataFrame:
        """Return the cities that can be requested, with their centre coordinates and police force."""
        return self._read("cities")

    def search_targets(self) -> DataFrame:
        """Return each force's mapping from object of search to crime categories."""
        return self._read("search_targets")

    def fetch_requests(self) -> DataFrame:
        """Return the fetch requests submitted by users."""
        return self._read("fetch_requests")

    def responses(self) -> DataFrame:
        """Return the API responses."""
        return self._read("api_responses")

    def fetch_log(self) -> DataFrame:
        """Return the fetch log, with one row per logged fetch."""
        return self._read("fetch_log")

    def landed_lines(self, datasets: Iterable[Dataset] | None = None) -> DataFrame:
        """Return the raw zone lines for the given datasets. Defaults to all datasets, including undeclared ones."""
        lines_df = self._read("landed_lines")
        if datasets is None:
            return lines_df
        return lines_df.filter(
            F.col("data_type").isin([dataset.name for dataset in datasets])
        )

    def bronze(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's bronze table."""
        return self._read(dataset.table)

    def bronze_path(self, dataset: Dataset) -> str | None:
        """Return the path to the Parquet files of a dataset's bronze table, if it has any."""
        return self._path(dataset.table)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
