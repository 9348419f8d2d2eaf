"""Star schema for BI tools: crime and search fact tables and their shared dimensions.

Dimensions are append-only and surrogate keys never change, so saved filters and extracts stay valid. Stable keys
also let a load rewrite only the monthly fact partitions whose silver data has changed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from beatledger.datasets import CRIMES, LONG, SEARCHES, STRING, Dataset, record
from beatledger.functions.periods import month_index, format_month_index
from beatledger.gold.store import GoldTable, refresh
from beatledger.operators.counting import count_by
from beatledger.operators.sequences import SkewAwareWindow
from beatledger.operators.stacking import empty_dataframe, union_by_name
from beatledger.session import map_concurrently
from beatledger.silver.cleaning import UNKNOWN
from beatledger.silver.store import silver_table
from beatledger.sources.lake import Lake
from beatledger.sources.tables import (
    MonthShards,
    Snapshot,
    Table,
    get_changed_months,
    count_rows_per_month,
)

FACTS = {CRIMES: "crimes", SEARCHES: "searches"}
MAX_BROADCAST_MEMBERS = 1_000_000

_MEMBER_SCHEMA = record(member=STRING, member_key=LONG, first_load=IntegerType())
# The top ten bits of the hash split new members into 1,024 blocks, which are numbered in parallel.
_BLOCK_SHIFT = 54


@dataclass(frozen=True)
class Dimension:
    """A dimension of one or more fact tables. Its surrogate key replaces the silver ``column`` (None for month)."""

    name: str
    datasets: tuple[Dataset, ...]
    column: str | None = None

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def catalog_name(self) -> str:
        return f"gold_dim_{self.name}"

    def stored_in(self, lake: Lake) -> Table:
        return lake.table("gold", f"dim_{self.name}")

    def member(self) -> Column:
        """Return the expression that maps a silver row to its dimension member."""
        if self.column:
            return F.col(self.column)
        return F.when(F.col("year").isNull(), UNKNOWN).otherwise(
            format_month_index(month_index())
        )


DIMENSIONS = (
    Dimension("street", (CRIMES, SEARCHES), "street_name"),
    Dimension("month", (CRIMES, SEARCHES)),
    Dimension("category", (CRIMES,), "category"),
    Dimension("object", (SEARCHES,), "object_of_search"),
)


def load_star(lake: Lake) -> None:
    """Refresh the dimensions and then the facts from silver. Nothing is written if they are already up to date.

    Loading dimensions first preserves referential integrity at all times, even if the run is interrupted.
    """
    silver = {dataset: silver_table(lake, dataset).current() for dataset in FACTS}
    dim_snapshots = [dimension.stored_in(lake).snapshot() for dimension in DIMENSIONS]
    load = 1 + min(
        snapshot.inputs["load"] if snapshot else 0 for snapshot in dim_snapshots
    )
    map_concurrently(
        lake.spark,
        lambda dimension: _update_dimension(lake, dimension, silver, load),
        DIMENSIONS,
    )
    map_concurrently(
        lake.spark,
        lambda dataset: refresh(lake, _define_fact_table(lake, dataset)),
        FACTS,
    )


def member_counts(lake: Lake) -> DataFrame:
    """Count the crimes and searches that reference each dimension member, reading the tables from the catalog."""

    def read_table(name: str) -> DataFrame:
        return lake.spark.table(lake.database.table_name(name))

    def count_facts(dimension: Dimension) -> DataFrame:
        members_df = read_table(dimension.catalog_name)
        key = F.col(dimension.key).alias("member_key")
        for dataset in dimension.datasets:
            facts_df = read_table(_define_fact_table(lake, dataset).catalog_name)
            members_df = members_df.join(
                count_by(facts_df, [key], FACTS[dataset]), "member_key", "left"
            )
        return members_df.withColumn("dimension", F.lit(dimension.name))

    count_cols = [F.zeroifnull(name).alias(name) for name in FACTS.values()]
    return union_by_name(map(count_facts, DIMENSIONS)).select(
        "dimension", *_MEMBER_SCHEMA.names, *count_cols
    )


def _update_dimension(
    lake: Lake, dimension: Dimension, silver: dict[Dataset, Snapshot], load: int
) -> None:
    table = dimension.stored_in(lake)
    dim_snapshot = table.snapshot()
    versions = {dataset.table: silver[dataset].version for dataset in silver}

    def read_candidates(dataset: Dataset) -> DataFrame:
        source = silver_table(lake, dataset)
        snapshot = silver[dataset]
        months = (
            get_changed_months(
                source.snapshot(dim_snapshot.inputs[dataset.table]), snapshot
            )
            if dim_snapshot
            else snapshot.months
        )
        return source.read_months(snapshot, months).select(
            dimension.member().alias("member")
        )

    if not dim_snapshot or not versions.items() <= dim_snapshot.inputs.items():
        existing_df = (
            table.read(dim_snapshot)
            if dim_snapshot
            else empty_dataframe(lake.spark, _MEMBER_SCHEMA)
        )
        new_df = (
            union_by_name(map(read_candidates, dimension.datasets))
            .distinct()
            .join(existing_df, "member", "left_anti")
        )
        new_df = new_df.withColumns(
            {"first_load": F.lit(load), "lot": F.xxhash64("member")}
        )
        window = SkewAwareWindow(
            ["first_load"], ["lot", "member"], block=F.shiftright("lot", _BLOCK_SHIFT)
        )
        surrogate_key = F.col("position").cast("long") + (
            existing_df.count() if dim_snapshot else 0
        )
        keyed_df = window.with_position(new_df, "position").withColumn(
            "member_key", surrogate_key
        )
        table.replace(
            existing_df.unionByName(keyed_df.select(*existing_df.columns)),
            versions | {"load": load},
        )
    lake.database.register(dimension.catalog_name, table)


def _define_fact_table(lake: Lake, dataset: Dataset) -> GoldTable:
    name = f"fact_{FACTS[dataset]}"
    build = partial(_with_dimension_keys, lake, dataset)
    return GoldTable(
        name,
        (dataset,),
        build,
        count=None,
        monthly=True,
        by_label=False,
        registered=True,
        arranged=True,
    )


def _with_dimension_keys(lake: Lake, dataset: Dataset, rows: DataFrame) -> DataFrame:
    dimensions = [
        dimension for dimension in DIMENSIONS if dataset in dimension.datasets
    ]
    for dimension in dimensions:
        members_df = (
            dimension.stored_in(lake)
            .read()
            .select("member", F.col("member_key").alias(dimension.key))
        )
        rows = _with_dimension_key(
            rows.withColumn("member", dimension.member()), members_df, dimension.key
        ).drop("member")
    return rows.drop(
        *[dimension.column for dimension in dimensions if dimension.column]
    )


def _with_dimension_key(
    facts_df: DataFrame, members_df: DataFrame, key: str
) -> DataFrame:
    """Look up the surrogate ``key`` for each fact's ``member``, preserving silver's partitioning by month.

    A shuffle join with a dimension too large to broadcast would lose that partitioning, so the required
    dimension rows are replicated to each month shard instead.
    """
    if members_df.count() <= MAX_BROADCAST_MEMBERS:
        return facts_df.join(F.broadcast(members_df), "member")
    shards = MonthShards(count_rows_per_month(facts_df))
    labelled_df = shards.label(facts_df, facts_df.columns)
    partition_cols = [*shards.COLUMNS, "member"]
    lookup_df = (
        labelled_df.select(*partition_cols).distinct().join(members_df, "member")
    )
    sharded_df = shards.deal(union_by_name([labelled_df, lookup_df])).withColumn(
        "found", F.max(key).over(Window.partitionBy(*partition_cols))
    )
    return sharded_df.filter(F.isnull(key) & F.isnotnull("found")).select(
        *facts_df.columns, F.col("found").alias(key)
    )
