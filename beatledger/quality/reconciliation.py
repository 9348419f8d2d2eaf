"""Reconcile folders across the fetch log, the raw zone and bronze."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.datasets import Dataset
from beatledger.operators.counting import count_by
from beatledger.operators.stacking import union_by_name
from beatledger.sources.raw_zone import FOLDER

_COUNT_COLUMNS = ("log_rows", "landed_rows", "bronze_rows", "repeated_rows")


def reconcile(
    fetch_log: DataFrame, landed_lines: DataFrame, bronze: Mapping[Dataset, DataFrame]
) -> DataFrame:
    """Return each folder's row counts in the fetch log, raw zone and bronze, with a reconciliation ``status``."""
    source_counts = [
        fetch_log.selectExpr(*FOLDER, "1L AS log_rows"),
        landed_lines.selectExpr(*FOLDER, "1L AS landed_rows"),
        *[
            count_by(df, df.columns, "bronze_rows")
            .selectExpr("file_name", "bronze_rows", "bronze_rows - 1 AS repeated_rows")
            .withColumn("data_type", F.lit(dataset.name))
            for dataset, df in bronze.items()
        ],
    ]
    folders = (
        union_by_name(source_counts)
        .groupBy(*FOLDER)
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS])
    )
    is_logged, is_landed, is_loaded, has_duplicates = (
        F.col(name) > 0 for name in _COUNT_COLUMNS
    )
    status = (
        F.when(~is_logged, "unlogged")
        .when(~is_landed & ~is_loaded, "lost")
        .when(~is_loaded, "waiting")
        .when(has_duplicates, "repeated")
        .otherwise("loaded")
    )
    return folders.withColumn("status", status)
