"""Approximate aggregations over all of bronze. Each task builds small sketches, and only those are shuffled."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.functions.periods import parse_period
from beatledger.silver.cleaning import (
    UNKNOWN,
    clean_crimes,
    filter_valid_month,
    fill_nulls,
)

# A theta sketch is exact up to 2**14 distinct values, and has a standard error of 0.8% beyond that.
_SKETCH_BITS = 14


def estimate_distinct_streets(bronze: DataFrame) -> DataFrame:
    """Estimate the number of distinct street ids per category for each month, each year and overall (``all``).

    Yearly and overall estimates are unions of the monthly sketches. A theta sketch depends only on the set
    of input values, so duplicates and row order do not affect the estimate.
    """
    crime_locations = filter_valid_month(
        bronze.withColumns(parse_period(F.col("month")))
    ).select(
        fill_nulls("category", UNKNOWN),
        "month",
        F.col("location.street.id").alias("place"),
    )
    sketch = F.theta_sketch_agg("place", _SKETCH_BITS).alias("sketch")
    monthly_sketches = crime_locations.dropna().groupBy("category", "month").agg(sketch)
    periods = F.array("month", F.substring("month", 1, 4), F.lit("all"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("category", "period")
        .agg(
            F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS)).alias(
                "places"
            )
        )
    )


def estimate_frequent_streets(
    bronze: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find street names that account for at least ``share`` of a year's rows, using a frequent-items sketch.

    Estimates are accurate to within ``error`` times the year's row count. Every name that reaches the share
    is reported, and no name more than twice the error below it is.
    """
    if not 0 < 2 * error < share:
        raise ValueError("the error must be positive and less than half the share")
    # The sketch's error is at most 3.5 * row count / number of counters.
    num_counters = math.ceil(3.5 / error)
    num_candidates = math.ceil(1 / (share - 2 * error))
    per_year = (
        filter_valid_month(clean_crimes(bronze))
        .groupBy("year")
        .agg(
            F.expr(
                f"approx_top_k(street_name, {num_candidates}, {max(num_counters, num_candidates)})"
            ).alias("top"),
            F.count("*").alias("year_rows"),
        )
    )
    streets = per_year.select(
        "year", F.inline("top").alias("street_name", "estimated_rows"), "year_rows"
    )
    return streets.filter(
        F.col("estimated_rows") >= F.col("year_rows") * (share - error)
    )
