"""Skew-aware ``row_number``, ``lag`` and ``lead`` for keys too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from beatledger.operators.counting import count_by

HOT_KEY_ROWS = 200_000
MAX_HOT_KEYS = 1_000

_SAMPLED_ROWS_PER_HOT_KEY = 100


@dataclass(frozen=True)
class SkewAwareWindow:
    """Window partitioned by a non-null ``key`` and sorted by ascending ``order``, which must have no ties.

    Without ``block``, the methods are plain window functions that process each key in a single task. With
    it, each block is processed independently and only per-block summaries are combined across the key.
    ``block`` must be non-decreasing in the sort order, e.g. a timestamp truncated to the minute.
    """

    key: Sequence[str]
    order: Sequence[str]
    block: Column | None = None

    def with_position(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        if self.block is None:
            return df.withColumn(output_col, F.row_number().over(self._window()))
        position = F.row_number().over(self._window("_block")) + F.coalesce(
            "_carried", F.lit(0)
        )
        with_offsets = self._with_carry(
            df, F.count("*"), lambda size, window: F.sum(size).over(window) - size
        )
        return with_offsets.select(*df.columns, position.cast("int").alias(output_col))

    def with_previous(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the previous row's value of ``column``, or null for the first row of a key."""
        return self._with_neighbour(df, column, output_col, F.lag, F.max_by)

    def with_next(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the next row's value of ``column``, or null for the last row of a key."""
        return self._with_neighbour(df, column, output_col, F.lead, F.min_by)

    def _with_neighbour(
        self,
        df: DataFrame,
        column: str,
        output_col: str,
        shift_fn: Callable,
        boundary_fn: Callable,
    ) -> DataFrame:
        if self.block is None:
            return df.withColumn(output_col, shift_fn(column).over(self._window()))
        # Wrap in a struct to distinguish a null value from a missing neighbour.
        value = F.struct(column)
        summary = boundary_fn(value, F.struct(*self.order))
        with_boundaries = self._with_carry(
            df, summary, lambda boundary, window: shift_fn(boundary).over(window)
        )
        neighbour = F.coalesce(shift_fn(value).over(self._window("_block")), "_carried")
        return with_boundaries.select(*df.columns, neighbour[column].alias(output_col))

    def _with_carry(
        self, df: DataFrame, summary: Column, carry_fn: Callable
    ) -> DataFrame:
        """Aggregate each block, apply ``carry_fn`` across a key's blocks, and join the result back as ``_carried``."""
        block_key = [*self.key, "_block"]
        with_blocks = df.withColumn("_block", self.block)
        block_summaries = with_blocks.groupBy(*block_key).agg(summary.alias("_summary"))
        carry_value = carry_fn(
            F.col("_summary"), Window.partitionBy(*self.key).orderBy("_block")
        )
        return with_blocks.join(
            block_summaries.select(*block_key, carry_value.alias("_carried")), block_key
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.key, *extra_keys).orderBy(*self.order)


def detect_hot_keys(df: DataFrame, column: str, min_rows: int = HOT_KEY_ROWS) -> list:
    """Return the values of ``column`` estimated from a sample to have at least ``min_rows`` rows.

    The result is approximate, so use it only to choose between exact strategies. At most ``MAX_HOT_KEYS``
    are returned, so any value dropped by that limit accounts for no more than about 0.1% of the rows.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    counts = count_by(
        df.select(column).sample(fraction, seed=0).dropna(), [column], "_rows"
    )
    hot_keys = (
        counts.filter(F.col("_rows") >= min_rows * fraction)
        .orderBy(F.desc("_rows"))
        .limit(MAX_HOT_KEYS)
    )
    return [row[column] for row in hot_keys.collect()]
