"""Write the silver tables and merge new bronze rows into them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatledger.datasets import CATEGORIES, CRIMES, FORCES, SEARCHES, Dataset
from beatledger.functions.periods import month_index
from beatledger.operators.joins import KeyFilter
from beatledger.operators.ranking import first_per_key
from beatledger.operators.stacking import union_by_name
from beatledger.silver import cleaning, current
from beatledger.sources.lake import Lake
from beatledger.sources.scratch import cached, materialise
from beatledger.sources.tables import (
    Month,
    MonthlyTable,
    MonthShards,
    Snapshot,
    Table,
    require_columns,
    count_rows_per_month,
    unsorted_writes,
)

# Maximum number of key hashes to broadcast per batch. Above this limit, keys share hash buckets.
MAX_BROADCAST_KEYS = 2_000_000
# Below this row count, avoiding a shuffle is not worth the overhead.
MIN_COPIED_ROWS = 250_000
# Records with more versions than this are deduplicated within each task before the shuffle.
MAX_SHUFFLED_VERSIONS = 32

_NO_LOAD = -1


@dataclass(frozen=True)
class SilverRules:
    """Rules for building a dataset's silver table.

    Attributes:
        clean: transforms bronze rows into candidate silver rows.
        keep_current: deduplicates the candidates, keeping the current version per key.
        key: returns the record key. Set only for large tables, which are partitioned by month so that
            a merge rewrites only the affected partitions.
        order: returns the sort order of a record's versions in such a table, current version first.
        moves: whether an update can move a record to a different month partition.
        mergeable: whether the table can be updated incrementally from its stored rows and a new batch.
    """

    clean: Callable[[DataFrame], DataFrame]
    keep_current: Callable[[DataFrame], DataFrame]
    key: Callable[[], list[Column]] | None = None
    order: Callable[[DataFrame], list[Column | str]] | None = None
    moves: bool = False
    mergeable: bool = True

    @property
    def monthly(self) -> bool:
        return self.key is not None


RULES = {
    CRIMES: SilverRules(
        cleaning.clean_crimes,
        current.current_crimes,
        current.crime_key,
        current.crime_order,
        moves=True,
    ),
    SEARCHES: SilverRules(
        cleaning.clean_searches,
        current.current_searches,
        current.search_key,
        current.search_order,
    ),
    FORCES: SilverRules(cleaning.first_channels, current.current_forces),
    # A superseded label regains its slug if the newer label moves to another slug, so the full history is needed.
    CATEGORIES: SilverRules(
        lambda bronze: bronze, current.current_categories, mergeable=False
    ),
}


def silver_table(lake: Lake, dataset: Dataset) -> Table:
    """Return the lake's silver table for a dataset."""
    return (lake.monthly_table if RULES[dataset].monthly else lake.table)(
        "silver", dataset.table
    )


def rebuild(lake: Lake, dataset: Dataset) -> Table:
    """Rebuild a silver table from all bronze loads."""
    rules = RULES[dataset]
    bronze = lake.bronze(dataset)
    table = silver_table(lake, dataset)
    loads = bronze.numbered_loads()
    rows = rules.keep_current(rules.clean(bronze.read(loads.values())))
    table.replace(rows, inputs={"bronze": max(loads, default=_NO_LOAD)})
    return table


def merge_new_loads(lake: Lake, dataset: Dataset) -> Table:
    """Merge unprocessed bronze loads into a silver table, creating it if it does not exist.

    The last processed load is committed atomically with the table's rows, so an interrupted run can
    safely be restarted.
    """
    bronze = lake.bronze(dataset)
    table = silver_table(lake, dataset)
    loads = bronze.numbered_loads()
    snapshot = table.snapshot()
    last_merged_load = snapshot.inputs.get("bronze", _NO_LOAD) if snapshot else _NO_LOAD
    new_loads = [path for number, path in loads.items() if number > last_merged_load]
    if snapshot is None or (new_loads and not RULES[dataset].mergeable):
        return rebuild(lake, dataset)
    if new_loads:
        merge(lake, dataset, bronze.read(new_loads), inputs={"bronze": max(loads)})
    else:
        table.announce()
    return table


def merge(
    lake: Lake,
    dataset: Dataset,
    batch: DataFrame,
    inputs: Mapping[str, int] | None = None,
) -> Table:
    """Merge a batch of bronze rows into a silver table, creating it if it does not exist.

    Merging is idempotent, and batches may arrive in any order. Raises ``SchemaMismatch`` before anything is
    written if the batch does not have exactly the bronze columns.
    """
    require_columns(batch, dataset.bronze_schema)
    table = silver_table(lake, dataset)
    merge_cleaned(table, dataset, RULES[dataset].clean(batch), inputs)
    return table


def merge_cleaned(
    table: Table,
    dataset: Dataset,
    batch: DataFrame,
    inputs: Mapping[str, int] | None = None,
) -> set[Month]:
    """Upsert cleaned rows into a table of current versions. Data is written only if a row is inserted or updated.

    For monthly tables, only changed partitions are rewritten. Returns the months affected by the batch, whether or
    not they changed: the months of its rows and of the stored versions of its records.
    """
    rules = RULES[dataset]
    if not rules.mergeable:
        raise ValueError(
            f"silver {dataset.table} can only be rebuilt from all of bronze"
        )
    snapshot = table.snapshot()
    if snapshot is None:
        if rules.monthly:
            _write_initial_batch(rules, table, batch, inputs)
        else:
            table.replace(rules.keep_current(batch), inputs)
        return set(table.current().months)
    inputs = inputs or snapshot.inputs
    if rules.monthly:
        return _merge_months(rules, table, snapshot, batch, inputs)
    merged = rules.keep_current(table.read(snapshot).unionByName(batch))
    if merged.subtract(table.read(snapshot)).isEmpty():
        table.record_inputs(snapshot, inputs)
    else:
        table.replace(merged, inputs)
    return set()


def label_changes(before: DataFrame, after: DataFrame, key: list[Column]) -> DataFrame:
    """Add a ``change`` column marking each row of ``after`` as inserted, updated or kept relative to ``before``."""
    candidates = KeyFilter.of(after, key, MAX_BROADCAST_KEYS).matching(before)
    previous = candidates.select(
        F.struct(*key).alias("key"), F.col("ingestion_time").alias("earlier_time")
    )
    change_type = (
        F.when(F.col("earlier_time").isNull(), "inserted")
        .when(F.col("earlier_time") == F.col("ingestion_time"), "kept")
        .otherwise("updated")
    )
    joined = after.withColumn("key", F.struct(*key)).join(previous, "key", "left")
    return joined.select(*after.columns, change_type.alias("change"))


def _write_initial_batch(
    rules: SilverRules,
    table: MonthlyTable,
    batch: DataFrame,
    inputs: Mapping[str, int] | None,
) -> None:
    """Create a table from its first batch."""
    flagged, unique_inserts = _detect_changes(
        rules, batch.withColumn("arriving", F.lit(True))
    )
    deduplicated = union_by_name([flagged.filter("changes"), *unique_inserts]).select(
        *batch.columns
    )
    with unsorted_writes(deduplicated) if unique_inserts else nullcontext():
        table.replace(deduplicated, inputs, arranged=True)


def _merge_months(
    rules: SilverRules,
    table: MonthlyTable,
    snapshot: Snapshot,
    batch: DataFrame,
    inputs: Mapping[str, int],
) -> set[Month]:
    """Compare a batch with the stored versions of its records, and rewrite only the partitions that change."""
    affected_months = set(count_rows_per_month(batch))
    if not affected_months:
        table.record_inputs(snapshot, inputs)
        return affected_months

    batch_keys = KeyFilter.of(batch, rules.key(), MAX_BROADCAST_KEYS)
    existing = batch_keys.matching(
        table.read_months(snapshot, snapshot.months if rules.moves else affected_months)
    )
    versions = existing.withColumn("arriving", F.lit(False)).unionByName(
        batch.withColumn("arriving", F.lit(True))
    )
    flagged, unique_inserts = _detect_changes(rules, versions)
    with cached(flagged) as cached_flagged:
        affected_months.update(count_rows_per_month(cached_flagged))
        changes = union_by_name([cached_flagged.filter("changes"), *unique_inserts])
        if changes_per_month := count_rows_per_month(changes):
            _rewrite_changed_months(
                rules, table, snapshot, changes, changes_per_month, inputs
            )
        else:
            table.record_inputs(snapshot, inputs)
    return affected_months


def _detect_changes(
    rules: SilverRules, versions: DataFrame
) -> tuple[DataFrame, list[DataFrame]]:
    """Set the ``changes`` flag on incoming (``arriving``) rows that rank first and on stored rows that don't.

    Ties keep the stored row. Most records stay in one month and are ranked within it, so a single shuffle both ranks
    their rows and partitions them for writing. Records that span months or have many versions are ranked by key first.
    Their stored versions are returned even if still current, as they identify other months affected by the batch.

    An incoming row that is the only version of its record needs no ranking. For large batches, these rows are
    returned separately and are not shuffled.
    """
    key = rules.key()
    order = [*rules.order(versions.drop("arriving")), "arriving"]
    key_hash = F.xxhash64(*key)
    month = F.coalesce(month_index(), F.lit(-1))
    needs_preranking = (F.min(month) != F.max(month)) | (
        F.count("*") > MAX_SHUFFLED_VERSIONS
    )
    key_stats = versions.groupBy(key_hash.alias("hash")).agg(
        F.count("*").alias("versions"), needs_preranking.alias("awkward")
    )
    duplicates = key_stats.filter("versions > 1")
    rows_per_month = count_rows_per_month(versions)
    unique_inserts = []
    if sum(rows_per_month.values()) > MIN_COPIED_ROWS:
        duplicates = materialise(duplicates)
        duplicate_keys = KeyFilter(
            key_hash, duplicates.select("hash"), MAX_BROADCAST_KEYS
        )
        versions, unique_inserts = duplicate_keys.matching(versions), [
            duplicate_keys.others(versions).filter("arriving")
        ]
    prerank_keys = KeyFilter(
        key_hash, duplicates.filter("awkward").select("hash"), MAX_BROADCAST_KEYS
    )

    key_window = Window.partitionBy(*key)
    ranked_by_key = first_per_key(
        prerank_keys.matching(versions), [*key, "arriving"], order
    ).withColumns(
        {
            "position": F.row_number().over(key_window.orderBy(*order)),
            "in_batch": F.bool_or("arriving").over(key_window),
        }
    )
    shards = MonthShards(rows_per_month)
    repartitioned = shards.deal(
        shards.label(
            union_by_name(
                [prerank_keys.others(versions), ranked_by_key.filter("in_batch")]
            ),
            key,
        )
    )
    rank = F.coalesce(
        "position",
        F.row_number().over(Window.partitionBy(*shards.COLUMNS, *key).orderBy(*order)),
    )
    flagged = repartitioned.withColumn("changes", F.col("arriving") == (rank == 1))
    return (
        flagged.filter("changes OR in_batch").select(*versions.columns, "changes"),
        unique_inserts,
    )


def _rewrite_changed_months(
    rules: SilverRules,
    table: MonthlyTable,
    snapshot: Snapshot,
    changes: DataFrame,
    changes_per_month: Mapping[Month, int],
    inputs: Mapping[str, int],
) -> None:
    """Rewrite the month partitions that changed.

    Small rewrites deduplicate the partitions in full, which also compacts small files. Large rewrites shuffle only
    the stored rows that may have been superseded; other stored rows and the upserts are written without a shuffle.
    """
    existing = table.read_months(snapshot, changes_per_month)
    upserts = changes.filter("arriving").select(*existing.columns)
    superseded = changes.filter("NOT arriving")
    if existing.count() + sum(changes_per_month.values()) <= MIN_COPIED_ROWS:
        table.replace_months(
            snapshot,
            changes_per_month,
            rules.keep_current(existing.unionByName(upserts)),
            inputs,
        )
        return
    superseded_keys = KeyFilter.of(superseded, rules.key(), MAX_BROADCAST_KEYS)
    key = F.struct(*rules.key())
    false_positives = superseded_keys.matching(existing).join(
        superseded.select(key.alias("lost")), key == F.col("lost"), "left_anti"
    )
    rows = union_by_name(
        [upserts, superseded_keys.others(existing), table.arrange(false_positives)]
    )
    with unsorted_writes(rows):
        table.replace_months(snapshot, changes_per_month, rows, inputs, arranged=True)
