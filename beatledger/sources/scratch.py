"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from beatledger.sources.storage import StoragePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, prefix: str) -> StoragePath:
    """Make a new folder under ``spark.checkpoint.dir``. It is removed when the application ends."""
    folder = (
        StoragePath(spark, _get_checkpoint_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    )
    file_system, path = folder.resolve()
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialise(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to scratch space and read it back.

    This truncates lineage in a way that survives executor loss, avoids recomputation across multiple
    consumers, and gives the optimiser accurate size statistics. ``compression`` overrides the session's codec.
    """
    spark = rows.sparkSession
    path = str(create_scratch_folder(spark, "stage") / "rows")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialise_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialise the DataFrame and compute aggregate metrics in the same pass.

    A retried task may be observed more than once, so use aggregates that are insensitive to duplicates.
    """
    observation = Observation()
    materialised_df = materialise(
        rows.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    )
    return materialised_df, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame within the context. Lineage is preserved, so lost partitions are recomputed."""
    # Caching a single struct bypasses per-column compression, which costs more than it saves over a few reads.
    packed_df = rows.select(F.struct("*").alias("row")).persist()
    try:
        yield packed_df.select("row.*")
    finally:
        packed_df.unpersist()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="beatledger-"))
    return sc.getCheckpointDir()
