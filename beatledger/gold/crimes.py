"""Aggregations of silver crimes. Null periods and coordinates are kept as groups, so totals match across tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatledger.functions.geo import POINT
from beatledger.functions.periods import PERIOD
from beatledger.operators.counting import count_by
from beatledger.operators.ranking import rank_by_count

HEATMAP_CELL = (*POINT, "category")


def heatmap(crimes: DataFrame, within: Sequence[str] = PERIOD) -> DataFrame:
    """Count crimes by month, location and category. Set ``within`` to group at a finer grain than month."""
    return count_by(crimes, [*within, *HEATMAP_CELL], "crime_density")


def all_time_heatmap(crimes: DataFrame) -> DataFrame:
    """Count crimes by location and category."""
    return count_by(crimes, [*POINT, "category"], "crime_density")


def clustered_heatmap(crimes: DataFrame, decimals: int = 3) -> DataFrame:
    """Count crimes by category and grid cell, rounding coordinates half away from zero."""
    cell_cols = [
        F.round("latitude", decimals).alias("lat_round"),
        F.round("longitude", decimals).alias("lon_round"),
    ]
    return count_by(crimes, [*cell_cols, "category"], "total_crimes")


def trend(crimes: DataFrame) -> DataFrame:
    """Count crimes by month and category."""
    return count_by(crimes, [*PERIOD, "category"], "crime_count")


def street_months(crimes: DataFrame) -> DataFrame:
    """Count crimes by month and street. Streets with the same name are grouped together regardless of location."""
    return count_by(crimes, [*PERIOD, "street_name"], "crime_count")


def busiest_street_months(counts_df: DataFrame, limit: int = 20) -> DataFrame:
    """Rank the top ``street_months`` rows by crime count, breaking ties by latest month, then street name."""
    sort_cols = [
        F.desc("crime_count"),
        F.desc_nulls_last("year"),
        F.desc_nulls_last("month_num"),
        "street_name",
    ]
    position = F.row_number().over(Window.orderBy(*sort_cols)).alias("position")
    return counts_df.orderBy(*sort_cols).limit(limit).select(position, "*")


def ranked_streets(crimes: DataFrame) -> DataFrame:
    """Rank all streets by all-time crime count. Ties share the same rank."""
    return rank_by_count(
        count_by(crimes, ["street_name"], "crime_count"), "crime_count", "street_rank"
    )


def outcome_stats(crimes: DataFrame) -> DataFrame:
    """Count crimes by category and latest outcome."""
    return count_by(crimes, ["category", "outcome_category"], "outcome_count")
