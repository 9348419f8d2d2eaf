"""Arithmetic on counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to two decimals.

    Rounding uses integer arithmetic, because a double can't represent most midpoints exactly.
    """
    return F.call_function("div", count * 20_000 + total, total * 2) / 100


def to_wide_decimal(count: Column) -> Column:
    """Cast a count to ``decimal(38, 0)`` to avoid overflow and precision loss in squares and products."""
    return count.cast("decimal(38, 0)")
