"""Reports on crime and search outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatledger.functions.periods import month_index, parse_period, parse_local_hour
from beatledger.gold.crimes import outcome_stats
from beatledger.gold.searches import is_arrest
from beatledger.operators.counting import count_by
from beatledger.silver.cleaning import UNKNOWN_CATEGORY, fill_nulls


def compute_outcome_shares(crimes: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each outcome's share of a category's crimes, with the category's display label."""
    share = F.col("outcome_count") / F.sum("outcome_count").over(
        Window.partitionBy("category")
    )
    shares = outcome_stats(crimes).withColumn("share", share)
    return shares.join(
        categories.withColumnRenamed("url", "category"), "category", "left"
    ).select(
        "category",
        "outcome_category",
        fill_nulls("name", UNKNOWN_CATEGORY, "category_name"),
        "outcome_count",
        "share",
    )


def compute_outcome_delays(crimes: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile of the delay in months from a crime to its outcome.

    The percentiles are exact, and are computed from a histogram with one row per delay value.
    """
    group_cols = ["category", "outcome_category"]
    delay = F.col("delay")
    count = F.col("with_delay")
    delay_months = month_index(**parse_period(F.col("outcome_date"))) - month_index()
    histogram = count_by(
        crimes.withColumn("delay", delay_months), [*group_cols, "delay"], "with_delay"
    ).filter(delay >= 0)
    group_window = Window.partitionBy(*group_cols)
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum(count).over(group_window.orderBy(delay)),
            "all": F.sum(count).over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("so_far") * 100 >= F.col("all") * percent, delay))

    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum(count).alias("crimes"),
        (F.sum(count * delay) / F.sum(count)).alias("mean_months"),
        percentile(50).alias("median_months"),
        percentile(90).alias("p90_months"),
    )


def compute_arrest_rates(
    searches: DataFrame, group: str = "officer_ethnicity"
) -> DataFrame:
    """Compute the arrest rate per group and object of search, and its ratio to that of the object's other searches."""
    object_window = Window.partitionBy("object_of_search")
    other_searches, other_arrests = (
        F.sum(name).over(object_window) - F.col(name)
        for name in ("searches", "arrests")
    )
    rate = F.col("arrests") / F.col("searches")
    return _count_searches_and_arrests(searches, "object_of_search", group).withColumns(
        {
            "arrest_rate": rate,
            "rate_ratio": F.try_divide(
                rate, F.try_divide(other_arrests, other_searches)
            ),
        }
    )


def build_weekly_profile(searches: DataFrame) -> DataFrame:
    """Count searches and arrests per object of search, weekday (1 is Monday) and hour, in the recorded local time."""
    weekday = F.weekday("date") + 1
    hour = parse_local_hour(F.col("datetime"))
    return _count_searches_and_arrests(
        searches, "object_of_search", weekday.alias("weekday"), hour.alias("hour")
    )


def _count_searches_and_arrests(
    searches: DataFrame, *group_cols: Column | str
) -> DataFrame:
    return searches.groupBy(*group_cols).agg(
        F.count("*").alias("searches"), F.count_if(is_arrest()).alias("arrests")
    )
