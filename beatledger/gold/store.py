"""Gold table definitions and the functions that publish and refresh them."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.datasets import CRIMES, SEARCHES, Dataset
from beatledger.functions.periods import PERIOD
from beatledger.gold import crimes, matches, searches
from beatledger.silver.store import silver_table
from beatledger.sources.exports import CsvExport
from beatledger.sources.lake import Lake
from beatledger.sources.storage import StoragePath
from beatledger.sources.tables import (
    Month,
    MonthShards,
    Snapshot,
    Table,
    month_partition_column,
    get_changed_months,
)

# Above this many rows per key, map-side aggregation saves more than the second shuffle costs.
MAX_ROWS_PER_SPARSE_KEY = 2


@dataclass(frozen=True)
class GoldTable:
    """Definition of a gold table.

    Attributes:
        name: the table's folder name.
        inputs: the datasets whose silver rows are passed to ``build``, in order.
        build: the function that computes the table's rows.
        count: the name of the count column, if any.
        monthly: whether it is partitioned by month. Each partition must depend only on the same month of the inputs.
        by_label: whether its key contains only labels and periods, so its size doesn't grow with data volume.
        registered: whether it is automatically registered in the catalog. If so, schemas are merged on write and
            columns are never dropped.
        arranged: whether ``build`` returns rows already partitioned by month, so the write needs no shuffle.
        sparse_key: the grouping key within a month, set for single-input tables with few rows per key. ``build``
            must then also accept the partition columns to group by.
    """

    name: str
    inputs: tuple[Dataset, ...]
    build: Callable[..., DataFrame]
    count: str | None
    monthly: bool = False
    by_label: bool = True
    registered: bool = False
    arranged: bool = False
    sparse_key: tuple[str, ...] = ()

    @property
    def catalog_name(self) -> str:
        return f"gold_{self.name}"

    def stored_in(self, lake: Lake) -> Table:
        """Return the underlying table in ``lake``."""
        return (
            lake.monthly_table("gold", self.name, self.by_label)
            if self.monthly
            else lake.table("gold", self.name)
        )

    def for_reading(self, lake: Lake) -> DataFrame:
        """Read the table with the latest month and largest count first. Sorting is only worthwhile for display."""
        sort_cols = [*(PERIOD if self.monthly else ()), self.count]
        return self.stored_in(lake).read().orderBy(*sort_cols, ascending=False)


HEATMAP = GoldTable(
    "crime_heatmap",
    (CRIMES,),
    crimes.heatmap,
    "crime_density",
    monthly=True,
    by_label=False,
    sparse_key=crimes.HEATMAP_CELL,
)
TREND = GoldTable("crime_trend", (CRIMES,), crimes.trend, "crime_count", monthly=True)
STREETS = GoldTable(
    "top_streets",
    (CRIMES,),
    crimes.street_months,
    "crime_count",
    monthly=True,
    by_label=False,
)
OUTCOMES = GoldTable("outcome_stats", (CRIMES,), crimes.outcome_stats, "outcome_count")
SEARCH_OUTCOMES = GoldTable(
    "search_outcomes",
    (SEARCHES,),
    searches.search_outcomes,
    "total_searches",
    registered=True,
)
EFFECTIVENESS = GoldTable(
    "search_effectiveness", (CRIMES, SEARCHES), matches.count_pairs, "match_count"
)
MONTHLY_EFFECTIVENESS = GoldTable(
    "effectiveness_by_period",
    (CRIMES, SEARCHES),
    matches.monthly_pairs,
    "match_count",
    monthly=True,
)

GOLD_TABLES = {
    gold.name: gold
    for gold in (
        HEATMAP,
        TREND,
        STREETS,
        OUTCOMES,
        SEARCH_OUTCOMES,
        EFFECTIVENESS,
        MONTHLY_EFFECTIVENESS,
    )
}


def publish(
    lake: Lake,
    gold: GoldTable,
    df: DataFrame,
    inputs: dict[str, int] | None = None,
    prepartitioned: bool = False,
) -> Table:
    """Overwrite a gold table. The shuffle is skipped if ``df`` is ``prepartitioned`` by month."""
    table = gold.stored_in(lake)
    table.replace(
        df,
        inputs,
        merge_schema=gold.registered,
        arranged=prepartitioned or gold.arranged,
    )
    if gold.registered:
        lake.database.register(gold.catalog_name, table)
    return table


def rebuild(lake: Lake, gold: GoldTable) -> Table:
    """Fully rebuild a gold table from its silver tables."""
    snapshots = _get_source_snapshots(lake, gold)
    df, prepartitioned = _build(
        gold, [source.read(snapshot) for source, snapshot in snapshots.items()]
    )
    return publish(lake, gold, df, _get_source_versions(snapshots), prepartitioned)


def refresh(lake: Lake, gold: GoldTable, also: Collection[Month] = ()) -> set[Month]:
    """Refresh a gold table from its silver tables and return the overwritten months.

    For a monthly table, only months with changed silver rows and months in ``also`` are recomputed.
    The table records its source versions, so no changes are missed if a run is interrupted between the two
    layers, and no data is written if no silver row has changed.
    """
    table = gold.stored_in(lake)
    gold_snapshot = table.snapshot()
    snapshots = _get_source_snapshots(lake, gold)
    versions = _get_source_versions(snapshots)
    if gold_snapshot is None or gold_snapshot.inputs.keys() != versions.keys():
        return set(rebuild(lake, gold).current().months)

    months = set(also)
    for source, snapshot in snapshots.items():
        months |= get_changed_months(
            source.snapshot(gold_snapshot.inputs[source.name]), snapshot
        )
    if not months:
        table.record_inputs(gold_snapshot, versions)
    elif gold.monthly:
        df, prepartitioned = _build(
            gold,
            [
                source.read_months(snapshot, months)
                for source, snapshot in snapshots.items()
            ],
        )
        table.replace_months(gold_snapshot, months, df, versions, prepartitioned)
    else:
        return set(rebuild(lake, gold).current().months)
    if gold.registered:
        lake.database.register(gold.catalog_name, table)
    return months


def csv_export(lake: Lake, name: str, folder: str | None = None) -> CsvExport:
    """Return the named CSV export for reporting tools. ``folder`` defaults to the lake's exports folder."""
    return CsvExport(
        (
            StoragePath(lake.spark, folder).qualified()
            if folder
            else lake.root / "exports"
        ),
        name,
    )


def _build(gold: GoldTable, source_dfs: list[DataFrame]) -> tuple[DataFrame, bool]:
    """Build a gold DataFrame from stored silver rows; also return whether it is already partitioned by month.

    Aggregating by a high-cardinality key barely reduces the row count, so repartitioning the result would shuffle
    nearly as many rows again. Aggregating within month shards does both in a single shuffle.
    """
    if gold.sparse_key:
        (df,) = source_dfs
        aggregates = [
            F.count("*").alias("rows"),
            F.approx_count_distinct(F.xxhash64(*gold.sparse_key)).alias("keys"),
        ]
        month_stats = (
            df.groupBy(*PERIOD)
            .agg(*aggregates)
            .select(month_partition_column(), "rows", "keys")
            .collect()
        )
        row_counts = {month: row_count for month, row_count, _ in month_stats}
        if sum(row_counts.values()) < MAX_ROWS_PER_SPARSE_KEY * sum(
            key_count for _, _, key_count in month_stats
        ):
            shards = MonthShards(row_counts)
            counts_df = gold.build(
                shards.deal(shards.label(df, gold.sparse_key)), shards.COLUMNS
            )
            return counts_df.drop(shards.SHARD), True
    return gold.build(*source_dfs), gold.arranged


def _get_source_snapshots(lake: Lake, gold: GoldTable) -> dict[Table, Snapshot]:
    sources = [silver_table(lake, dataset) for dataset in gold.inputs]
    return {source: source.current() for source in sources}


def _get_source_versions(snapshots: dict[Table, Snapshot]) -> dict[str, int]:
    return {source.name: snapshot.version for source, snapshot in snapshots.items()}
