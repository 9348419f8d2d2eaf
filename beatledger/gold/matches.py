"""Match searches to crimes in the same street and month.

A street-month with n searches and m crimes has n times m *pairs*, so the pair count grows quadratically
and is heavily skewed towards common street names. To avoid materialising the pairs, both sides are
pre-aggregated and their counts multiplied. Regardless of its volume, a street contributes one row
per month and label combination to the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.functions.periods import PERIOD
from beatledger.operators.counting import count_by

STREET_MONTH = ("street_name", *PERIOD)
SEARCH_LABELS = ("object_of_search", "outcome")
CRIME_LABELS = ("category", "outcome_category")
MATCH_KEY = ("object_of_search", "category", "outcome", "outcome_category")
SEARCH_COLUMNS = (*STREET_MONTH, *SEARCH_LABELS)


def count_pairs(
    crimes: DataFrame, searches: DataFrame, key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Count pairs per ``key``, which may include the period and labels of either side. Undated rows never match."""

    def pre_aggregate(
        df: DataFrame, labels: Sequence[str], count_col: str
    ) -> DataFrame:
        return count_by(
            df, [*STREET_MONTH, *(label for label in labels if label in key)], count_col
        )

    joined_df = pre_aggregate(searches, SEARCH_LABELS, "searches").join(
        pre_aggregate(crimes, CRIME_LABELS, "crimes"), list(STREET_MONTH)
    )
    return joined_df.groupBy(*key).agg(
        F.sum(F.col("searches") * F.col("crimes")).alias("match_count")
    )


def monthly_pairs(crimes: DataFrame, searches: DataFrame) -> DataFrame:
    """Count pairs by month, object of search, crime category and both outcomes."""
    return count_pairs(crimes, searches, [*PERIOD, *MATCH_KEY])


def total_pairs(monthly_df: DataFrame) -> DataFrame:
    """Sum the output of ``monthly_pairs`` across all months."""
    return monthly_df.groupBy(*MATCH_KEY).agg(F.sum("match_count").alias("match_count"))


def street_month_activity(crimes: DataFrame, searches: DataFrame) -> DataFrame:
    """Count searches, crimes and pairs for every street-month with at least one search or crime."""
    events_df = searches.select(
        *STREET_MONTH, F.lit(True).alias("is_search")
    ).unionByName(crimes.select(*STREET_MONTH, F.lit(False).alias("is_search")))
    is_search = F.col("is_search")
    activity_df = (
        events_df.filter(F.col("year").isNotNull())
        .groupBy(*STREET_MONTH)
        .agg(
            F.count_if(is_search).alias("searches"),
            F.count_if(~is_search).alias("crimes"),
        )
    )
    return activity_df.withColumn("pairs", F.col("searches") * F.col("crimes"))
