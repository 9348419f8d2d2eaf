"""Maintain gold counts with signed deltas, so a batch's cost depends on its changes rather than on the table size.

A new version of a record increments its own group and decrements the group of the version it replaces.
Versions are kept in the stream's keyed state, where a batch touches only its own record keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.datasets import CRIMES, Dataset
from beatledger.functions.periods import PERIOD, timestamp_literal
from beatledger.gold import matches
from beatledger.silver.store import RULES
from beatledger.sources.storage import StoragePath
from beatledger.sources.tables import count_rows_per_month

CHANGE = "change"
# Approximate number of bytes a Python worker buffers per chunk.
CHUNK_BYTES = 16 << 20

_RECORD = "record"
_RANK = ("age", "id_rank")


def versions(
    dataset: Dataset, bronze_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Clean crimes or searches and select the ``record`` key, two rank columns and ``columns``.

    The row that sorts first for a key is its current version.
    """
    record_key = F.to_json(F.struct(*RULES[dataset].key()))
    age = F.timestamp_diff(
        "MICROSECOND", "ingestion_time", timestamp_literal("1970-01-01")
    )
    id_rank = F.bitwise_not("id") if dataset == CRIMES else F.lit(0).cast("long")
    return (
        RULES[dataset]
        .clean(bronze_df)
        .select(record_key, age, id_rank, *columns)
        .toDF(_RECORD, *_RANK, *columns)
    )


def signed_changes(versions_df: DataFrame) -> DataFrame:
    """Convert a stream of ``versions`` to deltas: +1 for each new current version, -1 for the one it supersedes.

    The stream must run in update mode. An aggregation emits only its new value, so the state stores each version
    with its batch timestamp to recover the previous value. That timestamp is stable when a batch is replayed.
    """
    columns = [name for name in versions_df.columns if name not in (_RECORD, *_RANK)]
    batch_time = F.current_timestamp()
    version = F.struct(
        *_RANK, F.struct(*columns).alias("values"), batch_time.alias("arrived")
    )
    by_record = (
        _deduplicate_per_chunk(versions_df)
        .withColumn("version", version)
        .groupBy(_RECORD)
    )
    states_df = by_record.agg(F.collect_set("version").alias("versions")).select(
        F.array_min(F.filter("versions", lambda v: v["arrived"] != batch_time))[
            "values"
        ].alias("before"),
        F.array_min("versions")["values"].alias("after"),
    )

    def with_sign(column: str, sign: int) -> Column:
        return F.col(column).withField(CHANGE, F.lit(sign))

    changed_df = states_df.filter(~F.col("before").eqNullSafe(F.col("after")))
    return changed_df.select(
        F.inline(
            F.array_compact(F.array(with_sign("before", -1), with_sign("after", 1)))
        )
    )


def compute_net_changes(changes_df: DataFrame, count_col: str = CHANGE) -> DataFrame:
    """Sum a signed count grouped by all other columns, dropping groups that net to zero."""
    return (
        changes_df.groupBy(*changes_df.drop(count_col).columns)
        .agg(F.sum(count_col).alias(count_col))
        .filter(F.col(count_col) != 0)
    )


def compute_match_deltas(
    changes_df: DataFrame, journal: StoragePath, batch_id: int
) -> DataFrame:
    """Compute a batch's ``match_count`` deltas from the net changes in crimes and searches per street-month.

    The delta of the product is the crime delta times the updated search count, plus the previous crime count times
    the search delta. Previous counts come from a month-partitioned journal to which each batch appends its changes.
    """
    entries_df = changes_df.withColumn("batch", F.lit(batch_id).cast("long"))
    partition_paths = [journal / month for month in count_rows_per_month(changes_df)]
    history_df = entries_df.limit(0)
    if existing_paths := [str(path) for path in partition_paths if path.exists()]:
        history_df = journal.spark.read.load(
            existing_paths, "parquet", entries_df.schema, basePath=str(journal)
        )
    entries_df.hint("rebalance", *PERIOD).write.mode("append").partitionBy(
        *PERIOD
    ).parquet(str(journal))

    keys_df = changes_df.select(*matches.STREET_MONTH).distinct()
    # Deduplicate, because a replayed batch appends the same entries again.
    history_df = (
        history_df.filter(F.col("batch") < batch_id)
        .join(keys_df, keys_df.columns, "left_semi")
        .distinct()
    )
    combined_df = history_df.withColumnRenamed(CHANGE, "before").unionByName(
        changes_df, allowMissingColumns=True
    )
    counts_df = combined_df.groupBy(*changes_df.drop(CHANGE).columns).agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in ("before", CHANGE)]
    )

    def select_side(labels: Sequence[str], name: str) -> DataFrame:
        side_df = counts_df.dropna(subset=list(labels))
        return side_df.select(
            *matches.STREET_MONTH, *labels, F.struct("before", CHANGE).alias(name)
        )

    pairs_df = select_side(matches.CRIME_LABELS, "crimes").join(
        select_side(matches.SEARCH_LABELS, "searches"), keys_df.columns
    )
    delta_expr = "crimes.change * (searches.before + searches.change) + crimes.before * searches.change"
    return pairs_df.select(*matches.MATCH_KEY, F.expr(delta_expr).alias(CHANGE))


def _deduplicate_per_chunk(versions_df: DataFrame) -> DataFrame:
    """Keep one version per record in each chunk of a partition, to limit state size for records with many versions.

    Streaming DataFrames can't be sorted or ranked. The helpers are nested so executors don't need this package.
    """

    def deduplicate_chunk(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(chunk)
        sort_keys = [(name, "ascending") for name in table.column_names[1:]]
        table = table.sort_by(sort_keys, null_placement="at_start")
        row_indices = pa.table({"record": table[0], "place": np.arange(len(table))})
        first_indices = row_indices.group_by("record", use_threads=False).aggregate(
            [("place", "min")]
        )
        return table.take(first_indices["place_min"]).to_batches()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, buffered_bytes = [], 0
        for batch in batches:
            chunk.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= CHUNK_BYTES:
                yield from deduplicate_chunk(chunk)
                chunk, buffered_bytes = [], 0
        if chunk:
            yield from deduplicate_chunk(chunk)
        pa.default_memory_pool().release_unused()

    return versions_df.mapInArrow(deduplicate_batches, versions_df.schema)
