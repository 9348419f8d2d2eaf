"""Register folders as tables in the Spark catalog, so that SQL users and reporting tools can query them."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from beatledger.functions.periods import PERIOD
from beatledger.functions.text import sql_name, quote_sql_string
from beatledger.sources.storage import NULL_PARTITION, StoragePath
from beatledger.sources.tables import Month, MonthlyTable, Snapshot, Table


@dataclass(frozen=True)
class Database:
    """A catalog database of external Parquet tables, created on first use."""

    spark: SparkSession
    name: str
    location: str

    def create(self) -> None:
        """Create the database if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {sql_name(self.name)} LOCATION {quote_sql_string(self.location)}"
        )

    def table_name(self, name: str) -> str:
        """Return the qualified, quoted table name for use in SQL."""
        return sql_name(self.name, name)

    def register_folder(
        self,
        name: str,
        folder: str,
        schema: StructType,
        partition_columns: Sequence[str] = (),
    ) -> str:
        """Register a folder and its subfolders as a table if it does not exist, and return the qualified name."""
        self.create()
        qualified_name = self.table_name(name)
        location = StoragePath(self.spark, folder).qualified()
        if partition_columns:
            layout_clause = (
                f"PARTITIONED BY ({', '.join(map(sql_name, partition_columns))})"
            )
        else:
            layout_clause = "OPTIONS (recursiveFileLookup 'true')"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"{layout_clause} LOCATION {quote_sql_string(str(location))}"
        )
        self.spark.catalog.refreshTable(qualified_name)
        return qualified_name

    def register(self, name: str, table: Table) -> str:
        """Register a table's current snapshot, replacing any previous registration, and return the qualified name.

        The switch is atomic for readers, except for an unpartitioned table whose schema has changed, which is
        dropped and recreated.
        """
        qualified_name = self.table_name(name)
        snapshot = table.current()
        table_type = (
            self.spark.catalog.getTable(qualified_name).tableType
            if self.spark.catalog.tableExists(qualified_name)
            else None
        )
        if table_type not in (None, "EXTERNAL", "VIEW"):
            raise ValueError(
                f"{qualified_name} is not an external table, and dropping it would delete its rows"
            )
        if isinstance(table, MonthlyTable):
            self._register_months(name, table_type, table, snapshot)
        elif (
            table_type
            and self.spark.table(qualified_name).schema.simpleString()
            == snapshot.columns.simpleString()
        ):
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {quote_sql_string(table.location(snapshot))}"
            )
        else:
            if table_type:
                self.spark.sql(f"DROP TABLE {qualified_name}")
            self.register_folder(name, table.location(snapshot), snapshot.columns)
        return qualified_name

    def follow(self, name: str, table: Table) -> None:
        """Update the catalog entry to the table's current snapshot, if ``name`` is already registered."""
        if self.spark.catalog.tableExists(self.table_name(name)):
            self.register(name, table)

    def _register_months(
        self, name: str, table_type: str | None, table: MonthlyTable, snapshot: Snapshot
    ) -> None:
        """Register the snapshot as its own table behind a view, since partitions can only be moved one at a time."""
        month_locations = table.month_locations(snapshot)
        snapshot_table = f"{name}__{hashlib.sha256(repr([snapshot.schema, sorted(month_locations.values())]).encode()).hexdigest()[:12]}"
        catalog_tables = (
            self.spark.sql(f"SHOW TABLES IN {sql_name(self.name)}").collect()
            if table_type
            else []
        )
        registered_snapshots = {
            row.tableName
            for row in catalog_tables
            if re.fullmatch(f"{re.escape(name)}__[0-9a-f]{{12}}", row.tableName)
        }
        if table_type == "VIEW" and registered_snapshots == {snapshot_table}:
            return
        backing_table = self.register_folder(
            snapshot_table, str(table.path), snapshot.columns, PERIOD
        )
        if month_locations:
            self.spark.sql(
                f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(map(_partition_clause, month_locations, month_locations.values()))}"
            )
        if table_type == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {self.table_name(name)}")
        query = f"SELECT {', '.join(map(sql_name, snapshot.columns.names))} FROM {backing_table}"
        self.spark.sql(
            f"{'ALTER' if table_type == 'VIEW' else 'CREATE'} VIEW {self.table_name(name)} AS {query}"
        )
        for stale_table in registered_snapshots - {snapshot_table}:
            self.spark.sql(f"DROP TABLE {self.table_name(stale_table)}")


def _partition_clause(month: Month, location: str) -> str:
    partition_spec = month.replace("/", ", ").replace(NULL_PARTITION, "NULL")
    return f"PARTITION ({partition_spec}) LOCATION {quote_sql_string(location)}"
