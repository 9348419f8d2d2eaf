"""Crime density statistics per map point, and stratified sampling for plotting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatledger.functions.geo import POINT
from beatledger.operators.counting import count_by
from beatledger.operators.ranking import top_per_key
from beatledger.silver.cleaning import filter_valid_month, located

# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def compute_concentration(
    crimes: DataFrame, percents: Sequence[int] = (25, 50, 80)
) -> DataFrame:
    """Compute the minimum number of points that account for the given percentages of each year's crimes.

    Sorting all of a year's points would run in a single task. Points with equal counts are interchangeable, so
    the cumulative sum runs over a histogram of the counts, taking only as many points as needed from the last bin.
    """
    point_counts = count_by(
        filter_valid_month(located(crimes)), ["year", *POINT], "each"
    )
    histogram = count_by(point_counts, ["year", "each"], "alike").withColumn(
        "held", F.col("each") * F.col("alike")
    )
    year_window = Window.partitionBy("year")
    preceding_window = year_window.orderBy(F.desc("each")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_totals = histogram.withColumns(
        {
            "points": F.sum("alike").over(year_window),
            "crimes": F.sum("held").over(year_window),
            "points_before": F.zeroifnull(F.sum("alike").over(preceding_window)),
            "held_before": F.zeroifnull(F.sum("held").over(preceding_window)),
        }
    )
    return (
        running_totals.withColumn("percent", F.explode(F.lit(list(percents))))
        .withColumn("lacking", F.expr("(crimes * percent + 99) DIV 100 - held_before"))
        .filter("lacking BETWEEN 1 AND held")
        .selectExpr(
            "year",
            "percent",
            "points_before + (lacking + each - 1) DIV each AS points_needed",
            "points",
            "crimes",
        )
    )


def estimate_density_quantiles(
    crimes: DataFrame, percents: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Compute approximate quantiles of crimes per point in each category, for a heat map's colour scale."""
    point_counts = count_by(located(crimes), ["category", *POINT], "density")
    quantiles = F.percentile_approx(
        "density", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    category_stats = point_counts.groupBy("category").agg(
        quantiles.alias("breaks"), F.count("*").alias("points")
    )
    breaks = F.explode(F.map_from_arrays(F.lit(list(percents)), "breaks")).alias(
        "percent", "density"
    )
    return category_stats.select("category", breaks, "points")


def sample_per_category(crimes: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` crimes per category; ``weight`` is the number of crimes each sampled row represents.

    Selects the rows with the smallest seeded hash of their key, so the sample is uniform within each category
    and deterministic regardless of row order or partitioning.
    """
    key_columns = ["persistent_id", "id"]
    candidates = located(crimes).select(*key_columns, "category", *POINT)
    sample = top_per_key(
        candidates,
        ["category"],
        [F.xxhash64(F.lit(seed), *key_columns), *key_columns],
        size,
    )
    weight = F.col("located") / F.least("located", F.lit(size))
    return sample.join(
        count_by(candidates, ["category"], "located"), "category"
    ).select(*candidates.columns, weight.alias("weight"))
