"""Forecast monthly crime counts as a per-city level multiplied by a seasonal factor shared by all cities.

Most cities have too few crimes to estimate their own seasonality, so it is pooled across cities. Months with
no crimes are treated as missing data (never fetched) and lower neither the level nor the seasonal factor.
Cities with no crimes in the last ``INACTIVE_MONTHS`` months are considered inactive and forecast as zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatledger.functions.periods import (
    PERIOD,
    month_index,
    parse_month_index,
    period_from_index,
)

HALF_LIFE_MONTHS = 12
INACTIVE_MONTHS = 6


def forecast_counts(
    counts: DataFrame, first_month: str, horizon_months: int
) -> DataFrame:
    """Forecast ``horizon_months`` months starting at ``first_month``, with the ``actual`` counts for comparison.

    ``counts`` must have ``city``, ``year``, ``month_num`` and ``crimes``. The model is fitted only on months before
    ``first_month``. Results are rounded to mask floating-point differences caused by Spark's summation order.
    """
    start = parse_month_index(first_month)
    month = F.col("month")
    history = counts.withColumn("month", month_index()).filter(month < start)
    seasonality = F.broadcast(  # One row per calendar month.
        history.withColumn("usual", F.avg("crimes").over(Window.partitionBy("city")))
        .groupBy("month_num")
        .agg(F.round(F.sum("crimes") / F.sum("usual"), 9).alias("season"))
    )
    decay_weight = F.greatest(
        F.pow(0.5, (start - month) / HALF_LIFE_MONTHS), F.lit(1e-9)
    )
    level = F.try_divide(
        F.sum(decay_weight * F.col("crimes")), F.sum(decay_weight * F.col("season"))
    )
    is_active = F.max(month) >= start - INACTIVE_MONTHS
    city_levels = (
        history.join(seasonality, "month_num")
        .groupBy("city")
        .agg(F.when(is_active, level).alias("level"))
    )
    forecast = F.round(F.zeroifnull("level") * F.coalesce("season", F.lit(1.0)), 4)
    return (
        city_levels.withColumn(
            "month", F.explode(F.lit(list(range(start, start + horizon_months))))
        )
        .select("city", *period_from_index(month), "level")
        .join(seasonality, "month_num", "left")
        .join(counts, ["city", *PERIOD], "left")
        .select(
            "city",
            *PERIOD,
            F.zeroifnull("crimes").alias("actual"),
            forecast.alias("forecast"),
        )
    )
