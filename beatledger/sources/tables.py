"""Parquet tables with atomic writes, so that an interrupted job never leaves a table partially written.

Overwriting a Parquet folder deletes it first, so a job that reads the table it writes, or fails midway,
loses data. A plain append that fails midway leaves a partial batch. Here Spark always writes to a new
folder, and a single rename then commits that folder to the table. Readers see a write entirely or not
at all, and a DataFrame stays pinned to the version of the table that it was read from.

Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import math
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatledger.functions.periods import PERIOD
from beatledger.operators.stacking import empty_dataframe, union_by_name
from beatledger.session import unless_configured
from beatledger.sources.storage import NULL_PARTITION, StoragePath, file_stream_reader

# A month partition of a monthly table, identified by its partition path: ``year=2024/month_num=7``.
Month = str

ROWS_PER_SHARD = 200_000

_SMALL_MONTH_WRITE_TASKS = 8
_MAX_OPEN_MONTHS = 48

log = logging.getLogger(__name__)


class SchemaMismatch(ValueError):
    """Raised when a DataFrame's schema doesn't match the target table's."""


def require_columns(rows: DataFrame, expected_schema: StructType) -> None:
    """Raise ``SchemaMismatch`` unless the rows have exactly the expected columns and types, in any order."""
    actual, expected = (
        {field.simpleString() for field in schema}
        for schema in (rows.schema, expected_schema)
    )
    if actual != expected:
        raise SchemaMismatch(
            f"missing columns {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )


class AppendTable:
    """An append-only table, stored as a folder with one numbered subfolder per load.

    ``history`` is an optional path to external Parquet files with rows that predate the first load. They are
    read in place.
    """

    def __init__(
        self, path: StoragePath, schema: StructType, history: str | None = None
    ):
        self.path = path
        self.schema = schema
        self.history = history

    def numbered_loads(self) -> dict[int, str]:
        """Return the load paths keyed by load number, oldest first. The history is load 0."""
        numbers = range(1, self.path.count_numbered(_load_name) + 1)
        load_paths = {number: str(self.path / _load_name(number)) for number in numbers}
        return {0: self.history, **load_paths} if self.history else load_paths

    def loads(self) -> list[str]:
        """Return the paths of all loads, oldest first."""
        return list(self.numbered_loads().values())

    def read(self, load_paths: Collection[str] | None = None) -> DataFrame:
        """Read the given loads. Defaults to the whole table."""
        load_paths = self.loads() if load_paths is None else load_paths
        if not load_paths:
            return empty_dataframe(self.path.spark, self.schema)
        return self.path.spark.read.schema(self.schema).parquet(
            *load_paths, recursiveFileLookup=True
        )

    def stream(self, files_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame of all existing and future rows."""
        self.path.make_folder()
        paths = [str(self.path)]
        if self.history:
            # The streaming file source accepts a single file only as a glob pattern.
            parent, _, name = self.history.rpartition("/")
            paths.append(f"{parent}/{{{name}}}")
        reader = file_stream_reader(self.path.spark, files_per_batch).schema(
            self.schema
        )
        return union_by_name(
            reader.parquet(path, recursiveFileLookup=True) for path in paths
        )

    def append(self, rows: DataFrame, rows_per_file: int = 0) -> DataFrame:
        """Append the rows, if any, as one load, and return them read back from storage.

        A ``rows_per_file`` of 0 means no limit.
        """
        require_columns(rows, self.schema)
        load_path = self.path / _load_name(self.path.count_numbered(_load_name) + 1)
        # Spark's batch and streaming readers ignore names that start with an underscore.
        staging_path = self.path / "_incoming" / uuid.uuid4().hex
        rows.write.option("maxRecordsPerFile", rows_per_file).parquet(str(staging_path))
        if self.read([str(staging_path)]).isEmpty():
            staging_path.remove()
            log.info("Nothing to append to %s", self.path)
            return self.read([])
        staging_path.rename(load_path)
        log.info("Appended %s", load_path)
        return self.read([str(load_path)])


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one version of a table.

    Attributes:
        version: the table version, starting at 1 and incremented on each commit.
        schema: the table schema in Spark's JSON representation.
        inputs: the high-water mark of each input table, from which the next run resumes.
        folder: the folder that holds all rows, or ``None`` once individual months have been overwritten.
        months: the folder that holds each month partition of a monthly table.
    """

    version: int
    schema: dict
    inputs: dict[str, int]
    folder: str | None
    months: dict[Month, str]

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)


class Table:
    """A table that is overwritten in full. A versioned snapshot file points to its current data folder.

    ``on_publish`` is called with the table whenever a new snapshot is published.
    """

    def __init__(
        self, path: StoragePath, on_publish: Callable[[Table], None] | None = None
    ):
        self.path, self._on_publish = path, on_publish

    @property
    def name(self) -> str:
        """The table's layer and folder, like ``silver/crimes``. It stays the same if the lake is moved."""
        return "/".join(str(self.path).split("/")[-2:])

    def snapshot(self, version: int | None = None) -> Snapshot | None:
        """Return the snapshot for ``version`` (default: latest), or ``None`` if the table has never been written."""
        folder = self.path / "snapshots"
        version = version or folder.count_numbered(_snapshot_name)
        return (
            Snapshot(**json.loads((folder / _snapshot_name(version)).read_text()))
            if version
            else None
        )

    def current(self) -> Snapshot:
        """Return the current snapshot, raising ``FileNotFoundError`` if the table doesn't exist."""
        snapshot = self.snapshot()
        if snapshot is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return snapshot

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read the table as of the given snapshot. Defaults to the current one."""
        snapshot = snapshot or self.current()
        return (
            self._reader(snapshot)
            .load(self.location(snapshot))
            .select(*snapshot.columns.names)
        )

    def location(self, snapshot: Snapshot | None = None) -> str:
        """Return the table's data location, for use by the catalog and other tools."""
        return str(self.path / ((snapshot or self.current()).folder or ""))

    def month_locations(self, snapshot: Snapshot | None = None) -> dict[Month, str]:
        """Return the location of each month partition, or an empty dict if the table isn't monthly."""
        months = (snapshot or self.current()).months
        return {
            month: str(self.path / folder / month) for month, folder in months.items()
        }

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Distribute rows across write tasks. The base implementation is a no-op."""
        return rows

    def replace(
        self,
        rows: DataFrame,
        inputs: Mapping[str, int] | None = None,
        merge_schema: bool = False,
        arranged: bool = False,
    ) -> None:
        """Overwrite the table with ``rows``.

        Their schema replaces the table's unless ``merge_schema`` is set, in which case existing columns missing
        from ``rows`` are kept and filled with nulls, so that downstream readers keep working. Set ``arranged``
        to skip repartitioning if the rows are already distributed for writing.
        """
        previous = self.snapshot()
        folder = _new_folder_name()
        if merge_schema and previous:
            rows = empty_dataframe(rows.sparkSession, previous.columns).unionByName(
                rows, allowMissingColumns=True
            )
        months = self._write(rows if arranged else self.arrange(rows), folder)
        version = previous.version + 1 if previous else 1
        self._publish(
            Snapshot(
                version, rows.schema.jsonValue(), dict(inputs or {}), folder, months
            )
        )

    def record_inputs(self, previous: Snapshot, inputs: Mapping[str, int]) -> None:
        """Advance the input high-water marks when newer ``inputs`` leave the rows unchanged. No data is written."""
        if previous.inputs == inputs:
            self.announce()
        else:
            self._publish(
                replace(previous, version=previous.version + 1, inputs=dict(inputs))
            )

    def announce(self) -> None:
        """Call ``on_publish``. No-op runs also do this, in case the previous run failed just before the callback."""
        if self._on_publish:
            self._on_publish(self)

    def superseded(self) -> list[str]:
        """List the folders not referenced by the current snapshot. They may be deleted while no job is running."""
        current = self.current()
        unreferenced = []
        referenced = {current.folder, *current.months.values()}
        for folder in self.path.children("write="):
            if folder in referenced:
                stale_months = [
                    month
                    for month in self._months_in(folder)
                    if current.months.get(month) != folder
                ]
                unreferenced += [f"{folder}/{month}" for month in stale_months]
            else:
                unreferenced.append(folder)
        return [str(self.path / name) for name in unreferenced]

    def _write(self, rows: DataFrame, folder: str) -> dict[Month, str]:
        """Write the rows to a new folder, and return the folder of each month partition written."""
        rows.write.parquet(str(self.path / folder))
        return {}

    def _months_in(self, folder: str) -> list[Month]:
        years = (self.path / folder).children("year=")
        return [
            f"{year}/{month}"
            for year in years
            for month in (self.path / folder / year).children("month_num=")
        ]

    def _publish(self, snapshot: Snapshot) -> None:
        staging_path = self.path / "snapshots" / f"_draft-{uuid.uuid4().hex}"
        staging_path.write_bytes(json.dumps(asdict(snapshot)).encode())
        staging_path.rename(self.path / "snapshots" / _snapshot_name(snapshot.version))
        log.info("Published version %d of %s", snapshot.version, self.path)
        self.announce()

    def _reader(self, snapshot: Snapshot) -> DataFrameReader:
        return self.path.spark.read.format("parquet").schema(snapshot.columns)


class MonthlyTable(Table):
    """A table partitioned by ``year`` and ``month_num``, whose partitions can be overwritten individually.

    Rows with a null period go to a separate partition. Set ``small_months`` if each month has one row per
    combination of dimension values, so that its size doesn't grow with data volume.
    """

    def __init__(
        self,
        path: StoragePath,
        on_publish: Callable[[Table], None] | None = None,
        small_months: bool = False,
    ):
        super().__init__(path, on_publish)
        self.small_months = small_months

    def read_months(self, snapshot: Snapshot, months: Collection[Month]) -> DataFrame:
        """Read the given month partitions without listing the others."""
        paths = [
            path
            for month, path in self.month_locations(snapshot).items()
            if month in months
        ]
        if not paths:
            return empty_dataframe(self.path.spark, snapshot.columns)
        return (
            self._reader(snapshot)
            .load(paths, basePath=str(self.path))
            .select(*snapshot.columns.names)
        )

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        snapshot = snapshot or self.current()
        return (
            super().read(snapshot)
            if snapshot.folder
            else self.read_months(snapshot, snapshot.months)
        )

    def replace_months(
        self,
        previous: Snapshot,
        months: Collection[Month],
        rows: DataFrame,
        inputs: Mapping[str, int],
        arranged: bool = False,
    ) -> None:
        """Overwrite the given month partitions with ``rows``, leaving all other partitions untouched.

        Set ``arranged`` to skip the shuffle for rows already partitioned by month, e.g. read from a monthly table.
        Any of the given months that has no rows is dropped.
        """
        require_columns(rows, previous.columns)
        log.info(
            "Replacing %d months of %s, which has %d",
            len(months),
            self.path,
            len(previous.months),
        )
        written = self._write(
            rows if arranged else self.arrange(rows), _new_folder_name()
        )
        if unexpected_months := written.keys() - set(months):
            raise ValueError(
                f"rows lie outside the months being replaced: {sorted(unexpected_months)}"
            )
        unchanged = {
            month: folder
            for month, folder in previous.months.items()
            if month not in months
        }
        self._publish(
            Snapshot(
                previous.version + 1,
                previous.schema,
                dict(inputs),
                None,
                unchanged | written,
            )
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        if self.small_months:
            # With so little data, Spark would otherwise use a single task that writes all the files sequentially.
            return rows.repartition(_SMALL_MONTH_WRITE_TASKS, *PERIOD)
        # Rebalancing writes a small month to one file and splits a large one across many tasks.
        return rows.hint("rebalance", *PERIOD)

    def _write(self, rows: DataFrame, folder: str) -> dict[Month, str]:
        # Use zstd: IDs make up most of the bytes, and Spark's default codec can't compress non-repeating strings.
        rows.write.partitionBy(*PERIOD).parquet(
            str(self.path / folder), compression="zstd"
        )
        return dict.fromkeys(self._months_in(folder), folder)


class MonthShards:
    """Splits month partitions into shards of bounded size, based on their ``row_counts``.

    A single shuffle by shard then serves both a window partitioned by ``COLUMNS`` and a monthly table write.
    """

    SHARD = "_shard"
    COLUMNS = (*PERIOD, SHARD)

    def __init__(self, row_counts: Mapping[Month, int]):
        self._counts = {
            month: math.ceil(row_count / ROWS_PER_SHARD)
            for month, row_count in row_counts.items()
        }
        self._full_shards = sum(row_counts.values()) // ROWS_PER_SHARD

    def label(self, rows: DataFrame, key: Sequence[Column | str]) -> DataFrame:
        """Add the shard column by hashing ``key``. Rows with the same month and key get the same shard."""
        map_args = [
            F.lit(value)
            for month, count in self._counts.items()
            if count > 1
            for value in (month, count)
        ]
        num_shards = (
            F.coalesce(
                F.try_element_at(F.create_map(*map_args), month_partition_column()),
                F.lit(1),
            )
            if map_args
            else F.lit(1)
        )
        return rows.withColumn(self.SHARD, F.pmod(F.xxhash64(*key), num_shards))

    def deal(self, sharded_df: DataFrame) -> DataFrame:
        """Repartition by month and shard. The task count scales with the row count, keeping task size bounded."""
        cores = sharded_df.sparkSession.sparkContext.defaultParallelism
        return sharded_df.repartition(
            max(self._full_shards, min(cores, sum(self._counts.values())), 1),
            *self.COLUMNS,
        )


def unsorted_writes(rows: DataFrame) -> AbstractContextManager[None]:
    """Enable concurrent output writers within the context, so tasks keep one file open per month instead of sorting.

    Sorting would make large tasks spill to disk. A task that exceeds the open file limit still sorts its remaining rows.
    """
    return unless_configured(
        rows.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_MONTHS)},
    )


def month_partition_column() -> Column:
    """Return an expression for a row's partition path in a monthly table."""
    values = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_PARTITION)) for name in PERIOD
    ]
    return F.format_string("year=%s/month_num=%s", *values)


def count_rows_per_month(rows: DataFrame) -> dict[Month, int]:
    """Count the rows in each month partition. The result has one entry per month, so it is safe to collect."""
    return dict(
        rows.groupBy(*PERIOD)
        .count()
        .select(month_partition_column(), "count")
        .collect()
    )


def get_changed_months(before: Snapshot, after: Snapshot) -> set[Month]:
    """Return the month partitions that were written or dropped between two snapshots of a monthly table."""
    return {month for month, _ in before.months.items() ^ after.months.items()}


def _load_name(number: int) -> str:
    return f"load-{number:08d}"


def _snapshot_name(version: int) -> str:
    return f"v{version:08d}.json"


def _new_folder_name() -> str:
    # Use a Hive-style partition name, so that one scan can read months from several writes.
    return f"write=w{uuid.uuid4().hex}"
