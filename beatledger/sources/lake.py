"""Data lake layout: all zones and tables under one root folder."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from beatledger.datasets import STRING, Dataset, record
from beatledger.sources.catalog import Database
from beatledger.sources.extract import SCHEMAS, Extract
from beatledger.sources.raw_zone import RawZone
from beatledger.sources.scratch import create_scratch_folder
from beatledger.sources.storage import StoragePath
from beatledger.sources.tables import AppendTable, MonthlyTable, Table

QUARANTINE_SCHEMA = record(
    file_name=STRING, source_file=STRING, reason=STRING, json_text=STRING
)


class Lake:
    """The raw zone, the fetch log and the bronze, silver and gold tables under ``root``.

    Args:
        root: a folder on storage accessible to all executors.
        history: an extract of historical data. Its bronze tables and fetch log are treated as the lake's
            earliest rows; they are read in place and never modified. Pass the same extract on every run.
        database: the catalog database for registered tables. Defaults to a name derived from the root,
            to avoid collisions between lakes.

    Attributes:
        inbox: where the API client writes ``cities``, ``fetch_requests`` and ``api_responses``,
            plus ``search_targets`` if searches should be linked to crimes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: Extract | None = None,
        database: str | None = None,
    ):
        self.spark, self.history = spark, history
        self.root = StoragePath(spark, root).qualified()
        self.inbox = Extract(spark, str(self.root / "inbox"))
        self.raw = RawZone(self.root / "raw")
        database_name = (
            database
            or f"lake_{hashlib.sha256(str(self.root).encode()).hexdigest()[:12]}"
        )
        self.database = Database(spark, database_name, str(self.root / "catalog"))

    @classmethod
    def scratch(cls, spark: SparkSession, history: Extract | None = None) -> Lake:
        """Create a temporary lake in scratch space. It is deleted when the application ends."""
        return cls(spark, str(create_scratch_folder(spark, "lake")), history)

    @classmethod
    def restored(cls, extract: Extract, datasets: Iterable[Dataset]) -> Lake:
        """Create a scratch lake with ``extract`` as its history, copying the given datasets' lines to the raw zone."""
        lake = cls.scratch(extract.spark, extract)
        lake.raw.land_bundled(extract.landed_lines(datasets))
        return lake

    def bronze(self, dataset: Dataset) -> AppendTable:
        """Return a dataset's bronze table, which holds every version of every loaded record."""
        history_path = self.history.bronze_path(dataset) if self.history else None
        return AppendTable(
            self.root / "bronze" / dataset.table, dataset.bronze_schema, history_path
        )

    def quarantine(self, dataset: Dataset) -> AppendTable:
        """Return the table of raw lines rejected by the bronze load, with their full text and rejection reason."""
        return AppendTable(self.root / "quarantine" / dataset.table, QUARANTINE_SCHEMA)

    def table(self, layer: str, name: str) -> Table:
        """Return a full-overwrite table. Once registered, its catalog entry ``<layer>_<name>`` is kept in sync."""
        return Table(
            self.root / layer / name, partial(self.database.follow, f"{layer}_{name}")
        )

    def monthly_table(
        self, layer: str, name: str, small_months: bool = False
    ) -> MonthlyTable:
        """Return a table that is overwritten by month partition. Its catalog entry is kept in sync as in ``table``."""
        return MonthlyTable(
            self.root / layer / name,
            partial(self.database.follow, f"{layer}_{name}"),
            small_months,
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location where a stream tracks the files it has processed."""
        return str(self.root / "checkpoints" / stream_name)

    def fetch_log(self) -> DataFrame:
        """Return one row per logged fetch, creating the log's catalog table if it is missing."""
        log_df = self.spark.table(self.register_fetch_log())
        return self.history.fetch_log().unionByName(log_df) if self.history else log_df

    def log_fetches(self, entries_df: DataFrame) -> None:
        """Append rows to the fetch log."""
        entries_df.select(*SCHEMAS["fetch_log"].names).write.insertInto(
            self.register_fetch_log()
        )

    def register_fetch_log(self) -> str:
        """Create the fetch log's catalog table if it is missing, and return its qualified name."""
        folder = self.root / "fetch_log"
        folder.make_folder()
        return self.database.register_folder(
            "fetch_log", str(folder), SCHEMAS["fetch_log"]
        )


class LakeExtract(Extract):
    """Adapter that exposes a lake through the ``Extract`` interface."""

    def __init__(self, lake: Lake):
        super().__init__(lake.spark, lake.inbox.folder)
        self.lake = lake

    def bronze_path(self, dataset: Dataset) -> str | None:
        path = self.lake.bronze(dataset).path
        return str(path) if path.exists() else None

    def bronze(self, dataset: Dataset) -> DataFrame:
        return self.lake.bronze(dataset).read()

    def fetch_log(self) -> DataFrame:
        return self.lake.fetch_log()

    def landed_lines(self, datasets: Iterable[Dataset] | None = None) -> DataFrame:
        return self.lake.raw.all_lines(
            None if datasets is None else [dataset.name for dataset in datasets]
        )


def open_input_tables(spark: SparkSession, folder: str) -> Extract:
    """Open the input tables in a folder, which must be either an extract or the root of a lake."""
    path = StoragePath(spark, folder)
    if any((path / f"{table}.parquet").exists() for table in SCHEMAS):
        return Extract(spark, folder)
    if any((path / zone).exists() for zone in ("inbox", "raw", "bronze")):
        return LakeExtract(Lake(spark, folder))
    raise FileNotFoundError(f"{folder} is neither an extract nor a lake")
