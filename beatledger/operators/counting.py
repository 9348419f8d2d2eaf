"""Row counts by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[Column | str], output_col: str) -> DataFrame:
    """Return the row count per key in ``output_col``, including null keys."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))
