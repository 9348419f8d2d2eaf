"""Publish tables for reporting tools under catalog names and CSV paths that are stable across runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.datasets import CRIMES, SEARCHES
from beatledger.gold.store import GoldTable, csv_export
from beatledger.operators.stacking import union_by_name
from beatledger.plans.runs import GOLD_TASKS, silver_to_gold
from beatledger.session import map_concurrently
from beatledger.silver.store import silver_table
from beatledger.sources.lake import Lake
from beatledger.sources.scratch import materialise

_SILVER_DATASETS = {"silver_crimes": CRIMES, "silver_searches": SEARCHES}
_GOLD_TABLES = [table for tables in GOLD_TASKS.values() for table in tables]


def publish_reports(lake: Lake, export_folder: str | None = None) -> DataFrame:
    """Refresh silver and the gold tasks, register each table in the catalog, and export gold as CSV.

    Exports are written to ``<export_folder>/<table>``, by default in the lake. Returns ``compute_published_totals``.
    """

    def publish_table(gold_table: GoldTable) -> None:
        table = gold_table.stored_in(lake)
        lake.database.register(gold_table.catalog_name, table)
        csv_export(lake, gold_table.name, export_folder).replace(table.read())

    silver_to_gold(lake, changes_only=True)
    for dataset in _SILVER_DATASETS.values():
        lake.database.register(f"silver_{dataset.table}", silver_table(lake, dataset))
    map_concurrently(lake.spark, publish_table, _GOLD_TABLES)
    return compute_published_totals(lake, export_folder)


def compute_published_totals(lake: Lake, export_folder: str | None = None) -> DataFrame:
    """Return each published table's current row count and total, read ``via`` its catalog name and CSV export."""

    def compute_totals(
        name: str, via: str, df: DataFrame, count_col: Column
    ) -> DataFrame:
        columns = [
            F.lit(name),
            F.lit(via),
            F.count("*"),
            F.zeroifnull(F.sum(count_col)),
        ]
        return df.select(*columns).toDF("table_name", "via", "row_count", "total")

    def read_catalog_table(name: str) -> DataFrame:
        return lake.spark.sql(
            "SELECT * FROM IDENTIFIER(:name)", {"name": lake.database.table_name(name)}
        )

    totals = [
        compute_totals(
            name, "name", read_catalog_table(f"silver_{dataset.table}"), F.lit(1)
        )
        for name, dataset in _SILVER_DATASETS.items()
    ]
    for gold_table in _GOLD_TABLES:
        sources = {
            "name": read_catalog_table(gold_table.catalog_name),
            "csv": csv_export(lake, gold_table.name, export_folder).read(),
        }
        totals += [
            compute_totals(gold_table.catalog_name, via, df, F.col(gold_table.count))
            for via, df in sources.items()
        ]
    return materialise(union_by_name(totals))
