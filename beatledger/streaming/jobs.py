"""Structured Streaming jobs over a lake. Each ``start_*`` function starts one and returns its ``StreamingQuery``.

Records arrive months late and are revised for years, so no stream uses a watermark or drops late rows.
After a restart, Spark replays the uncommitted micro-batch. Loads and merges are idempotent, and count
tables store the last applied batch ID, so each record is still applied exactly once.

The streams can all run concurrently, but not alongside a batch job that writes to the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatledger.bronze.loading import load_parsed
from beatledger.bronze.parsing import parse_lines
from beatledger.datasets import CRIMES, DATASETS, FORCES, SEARCHES, Dataset
from beatledger.functions.periods import PERIOD
from beatledger.gold import incremental, matches
from beatledger.gold import store as gold
from beatledger.gold.searches import daily_totals
from beatledger.operators.stacking import union_by_name
from beatledger.session import unless_configured
from beatledger.silver.cleaning import clean_searches, filter_valid_month
from beatledger.silver.current import SEARCH_KEY
from beatledger.silver.store import RULES, merge_cleaned, silver_table
from beatledger.sources.lake import Lake
from beatledger.sources.scratch import cached
from beatledger.sources.storage import StoragePath
from beatledger.sources.tables import Table

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a stream.

    Attributes:
        files_per_batch: maximum number of files read from each source per micro-batch.
        interval: processing-time trigger interval, e.g. ``"5 minutes"``. If unset, the stream processes
            all available files and then stops.
    """

    files_per_batch: int = 1000
    interval: str | None = None


def start_bronze_stream(
    lake: Lake, dataset: Dataset, trigger: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Ingest a dataset's files into bronze as they land, even if a folder arrives in parts."""
    parsed_df = parse_lines(
        lake.raw.line_stream(dataset.name, trigger.files_per_batch), dataset
    )
    return _start_stream(
        lake,
        f"bronze_{dataset.table}",
        parsed_df,
        lambda batch_df, _: load_parsed(lake, dataset, batch_df),
        trigger,
    )


def start_silver_stream(
    lake: Lake, dataset: Dataset, trigger: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Merge a dataset's bronze rows into its silver table as they are appended."""
    cleaned_df = RULES[dataset].clean(
        lake.bronze(dataset).stream(trigger.files_per_batch)
    )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as cached_df:
            merge_cleaned(silver_table(lake, dataset), dataset, cached_df)

    return _start_stream(
        lake, f"silver_{dataset.table}", cleaned_df, merge_batch, trigger
    )


def start_crime_trend_stream(
    lake: Lake, trigger: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Maintain crime counts per month and category by applying each micro-batch's deltas to the stored counts."""
    crimes_df = incremental.versions(
        CRIMES,
        lake.bronze(CRIMES).stream(trigger.files_per_batch),
        [*PERIOD, "category"],
    )

    def apply_deltas(deltas_df: DataFrame, batch_id: int) -> None:
        _apply_deltas_to_gold(lake, gold.TREND, deltas_df, batch_id)

    return _start_stateful_stream(
        lake,
        gold.TREND.name,
        incremental.signed_changes(crimes_df),
        apply_deltas,
        trigger,
    )


def start_search_effectiveness_stream(
    lake: Lake, trigger: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Maintain search-to-crime match counts, regardless of which side arrives first.

    A stream-stream join would produce every pair and could not retract those of a superseded version. Instead,
    each micro-batch's deltas are aggregated by street and month, then multiplied by the other side's counts
    for the same key. Both sides run in one query so that the output table has a single writer.
    """
    name = gold.EFFECTIVENESS.name
    # Store the journal under the checkpoint so that resetting the checkpoint also resets the journal.
    journal_path = StoragePath(lake.spark, lake.checkpoint(name)) / "street_months"
    versions_df = union_by_name(
        incremental.versions(
            dataset,
            lake.bronze(dataset).stream(trigger.files_per_batch),
            [*matches.STREET_MONTH, *label_cols],
        )
        for dataset, label_cols in (
            (CRIMES, matches.CRIME_LABELS),
            (SEARCHES, matches.SEARCH_LABELS),
        )
    )

    def apply_deltas(deltas_df: DataFrame, batch_id: int) -> None:
        with cached(
            incremental.compute_net_changes(filter_valid_month(deltas_df))
        ) as net_deltas_df:
            _apply_deltas_to_gold(
                lake,
                gold.EFFECTIVENESS,
                incremental.compute_match_deltas(net_deltas_df, journal_path, batch_id),
                batch_id,
            )

    return _start_stateful_stream(
        lake, name, incremental.signed_changes(versions_df), apply_deltas, trigger
    )


def start_daily_searches_stream(
    lake: Lake, trigger: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Maintain daily search counts and seven-day totals per object of search.

    A revision can't change a search's day or object, so no silver table is needed. The stream tracks seen
    keys in an on-disk state store, and each micro-batch adds only its new keys to the stored counts.
    """
    table = daily_searches_table(lake)
    # Unlike dropDuplicates, an aggregation combines duplicate searches before the shuffle.
    # In a stream, current_timestamp() is the micro-batch timestamp, which stays the same on replay.
    deduplicated_df = (
        filter_valid_month(
            clean_searches(lake.bronze(SEARCHES).stream(trigger.files_per_batch))
        )
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*SEARCH_KEY, "date")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def add_new_searches(batch_df: DataFrame, batch_id: int) -> None:
        new_searches_df = batch_df.filter("is_new").select(
            "date", "object_of_search", F.lit(1).alias("searches")
        )
        _apply_batch_idempotently(table, new_searches_df, batch_id, daily_totals)

    return _start_stateful_stream(
        lake, "daily_searches", deduplicated_df, add_new_searches, trigger
    )


# Maps each CLI name to the streams it starts. Silver categories can't be merged and need a full rebuild.
STREAMS: dict[str, Callable[[Lake, TriggerConfig], list[StreamingQuery]]] = {
    "bronze": lambda lake, trigger: [
        start_bronze_stream(lake, dataset, trigger) for dataset in DATASETS
    ],
    "silver": lambda lake, trigger: [
        start_silver_stream(lake, dataset, trigger)
        for dataset in (CRIMES, SEARCHES, FORCES)
    ],
    "crime_trend": lambda lake, trigger: [start_crime_trend_stream(lake, trigger)],
    "search_effectiveness": lambda lake, trigger: [
        start_search_effectiveness_stream(lake, trigger)
    ],
    "daily_searches": lambda lake, trigger: [
        start_daily_searches_stream(lake, trigger)
    ],
}


def daily_searches_table(lake: Lake) -> Table:
    """Return the gold table that ``start_daily_searches_stream`` writes to."""
    return lake.table("gold", "daily_searches")


def await_all(streams: Sequence[StreamingQuery]) -> None:
    """Wait for all streams to terminate. As soon as one fails, stop the others and raise its error."""
    try:
        while not all([stream.awaitTermination(1) for stream in streams]):
            pass
    finally:
        for stream in streams:
            stream.stop()


def _apply_deltas_to_gold(
    lake: Lake, table: gold.GoldTable, deltas_df: DataFrame, batch_id: int
) -> None:
    """Apply deltas to the stream's state table and publish the resulting counts to gold.

    The counts are stored separately because a batch job may write to gold while the stream is paused.
    """
    state_table = lake.table("state", table.name)
    signed_counts_df = deltas_df.withColumnRenamed(incremental.CHANGE, table.count)
    _apply_batch_idempotently(
        state_table,
        signed_counts_df,
        batch_id,
        lambda df: incremental.compute_net_changes(df, table.count),
    )
    gold.publish(lake, table, state_table.read())


def _apply_batch_idempotently(
    table: Table,
    batch_df: DataFrame,
    batch_id: int,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    if batch_id > 0 and table.current().inputs["batch"] == batch_id:
        # This batch was already applied before a restart. Run a no-op write to update only the state store.
        batch_df.write.format("noop").mode("overwrite").save()
        return
    # Batch 0 ignores any existing counts, including when the stream restarts with a new checkpoint.
    existing_dfs = [table.read()] if batch_id > 0 else []
    table.replace(
        aggregate(union_by_name([batch_df, *existing_dfs])), {"batch": batch_id}
    )


def _start_stateful_stream(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    trigger: TriggerConfig,
) -> StreamingQuery:
    with unless_configured(lake.spark, _ROCKSDB_STATE_SETTINGS):
        return _start_stream(
            lake, name, stream_df, process_batch, trigger, output_mode="update"
        )


def _start_stream(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    trigger: TriggerConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    trigger_kwargs = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", lake.checkpoint(name))
        .trigger(**trigger_kwargs)
        .start()
    )
