"""Top-N rows per key and global ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Columns = Sequence[Column | str]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_SALT_BUCKETS = 1024


def top_per_key(
    df: DataFrame,
    keys: Columns,
    order_by: Columns,
    limit: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per key in the given order, with a 1-based row number in ``position_col``.

    Spark applies small limits in each task before the shuffle, so a hot key shuffles at most ``limit``
    rows per task. For larger limits, a salted first pass has the same effect.
    """

    def get_top_rows(candidates: DataFrame, partition_cols: Columns) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(position_col, row_number).filter(
            F.col(position_col) <= limit
        )

    if limit >= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = get_top_rows(
            df, [*keys, F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS))]
        )
    return get_top_rows(df, keys)


def first_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order. Null keys compare equal."""
    return top_per_key(df, keys, order_by, 1, "_position").drop("_position")


def rank_by_count(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``, ranking rows by descending ``count_col``. Ties share a rank and leave gaps, as in SQL RANK.

    An unpartitioned window would move all rows into one task, so only the histogram of counts is ranked.
    Counts that sum to n have fewer than sqrt(2n) distinct values, about 1.4 million for a trillion.
    """
    preceding_window = Window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = df.groupBy(count_col).agg(F.count("*").alias("_rows"))
    ranks = histogram.select(
        count_col,
        (F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0)) + 1).alias(
            rank_col
        ),
    )
    return df.join(F.broadcast(ranks), count_col).select(*df.columns, rank_col)
