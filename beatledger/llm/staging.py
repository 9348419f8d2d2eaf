"""Staging tables for operators that run multiple Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.sources.scratch import create_scratch_folder

Store = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_ROWS = 1_000_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def staging(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to shared scratch storage and reads it back.

    Staged tables survive executor loss. They can be as large as the corpus, so they are deleted when the context
    exits. Unless the session is configured otherwise, shuffle files are cleaned up as soon as each job finishes.
    """
    staging_dir = create_scratch_folder(spark, "staging")
    table_ids = count()

    def store(rows: DataFrame) -> DataFrame:
        path = str(staging_dir / str(next(table_ids)))
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    was_unset = spark.conf.get(_SHUFFLE_CLEANUP, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield store
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        staging_dir.remove()


def broadcast_if_small(table: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint if ``rows`` is at most ``MAX_BROADCAST_ROWS``. Assumes a few numeric values per row."""
    return F.broadcast(table) if rows <= MAX_BROADCAST_ROWS else table
