"""Crime trend reports. Windows run over monthly counts, so their size is bounded by the number of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatledger.functions.periods import month_index, period_from_index
from beatledger.functions.ratios import to_wide_decimal
from beatledger.operators.counting import count_by
from beatledger.silver.cleaning import filter_valid_month, filter_named_streets
from beatledger.sources.scratch import materialise_with_metrics

MONTHS_PER_YEAR = 12


def compute_trend_changes(crimes: DataFrame) -> DataFrame:
    """Return gap-filled monthly counts per category, with monthly and yearly changes and a rolling 12-month total."""
    counts, month_bounds = materialise_with_metrics(
        count_by(
            filter_valid_month(crimes),
            ["category", month_index().alias("month")],
            "crime_count",
        ),
        first=F.min("month"),
        last=F.max("month"),
    )
    all_months = F.sequence(
        F.lit(month_bounds["first"]).cast("int"),
        F.lit(month_bounds["last"]).cast("int"),
    )
    counts_by_month = F.map_from_entries(
        F.collect_list(F.struct("month", "crime_count"))
    ).alias("by_month")
    series = (
        counts.groupBy("category")
        .agg(counts_by_month)
        .withColumn("month", F.explode(all_months))
        .select(
            "category",
            "month",
            F.zeroifnull(F.try_element_at("by_month", "month")).alias("crime_count"),
        )
    )
    count = F.col("crime_count")
    category_window = Window.partitionBy("category").orderBy("month")
    rolling_window = category_window.rowsBetween(1 - MONTHS_PER_YEAR, 0)
    return series.select(
        "category",
        *period_from_index(F.col("month")),
        count,
        (count - F.lag(count).over(category_window)).alias("month_change"),
        (count - F.lag(count, MONTHS_PER_YEAR).over(category_window)).alias(
            "year_change"
        ),
        F.when(
            F.count(count).over(rolling_window) == MONTHS_PER_YEAR,
            F.sum(count).over(rolling_window),
        ).alias("total_12m"),
    )


def detect_street_spikes(
    crimes: DataFrame, min_crimes: int = 5, z_threshold: int = 3
) -> DataFrame:
    """Return street-months more than ``z_threshold`` standard deviations above the mean of the previous twelve months.

    Months without crimes count as 0 and need no rows, since they add nothing to either sum. The comparison is
    rearranged to use exact integer arithmetic, so a count exactly on the threshold is never flagged.
    """
    counts, month_bounds = materialise_with_metrics(
        count_by(
            filter_named_streets(filter_valid_month(crimes)),
            ["street_name", month_index().alias("month")],
            "crime_count",
        ),
        first=F.min("month"),
    )
    count = F.col("crime_count")
    month = F.col("month")
    baseline_window = (
        Window.partitionBy("street_name")
        .orderBy(month)
        .rangeBetween(-MONTHS_PER_YEAR, -1)
    )
    total, sum_squares = (
        F.zeroifnull(F.sum(value).over(baseline_window))
        for value in (count, to_wide_decimal(count) * count)
    )
    # excess = 12 * (count - mean); spread = (12 * standard deviation) ** 2.
    baselines = counts.withColumns(
        {
            "total": total,
            "excess": to_wide_decimal(count * MONTHS_PER_YEAR - total),
            "spread": sum_squares * MONTHS_PER_YEAR - to_wide_decimal(total) * total,
        }
    )
    excess, spread = F.col("excess"), F.col("spread")
    is_eligible = (
        month >= F.lit(month_bounds["first"]).cast("int") + MONTHS_PER_YEAR
    ) & (count >= min_crimes)
    return baselines.filter(
        is_eligible & (excess > 0) & (excess * excess > spread * z_threshold**2)
    ).select(
        "street_name",
        *period_from_index(month),
        count,
        (F.col("total") / MONTHS_PER_YEAR).alias("baseline_mean"),
        (F.sqrt(spread) / MONTHS_PER_YEAR).alias("baseline_sd"),
    )
