"""Measure the association between searches and crimes, by category and over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatledger.functions.periods import month_index
from beatledger.functions.ratios import to_wide_decimal
from beatledger.gold.matches import count_pairs, street_month_activity
from beatledger.silver.cleaning import filter_named_streets
from beatledger.sources.scratch import materialise_with_metrics

_CATEGORIES_PER_CHUNK = 100


def build_object_category_matrix(crimes: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the match count, share and lift for every combination of object of search and crime category.

    A lift above 1 means the two co-occur in a street-month more often than expected by chance. Empty
    cells are filled in chunks of categories, so that no single task has to hold them all.
    """
    cell_key = ["object_of_search", "category"]
    total_pairs = F.sum("match_count")
    cells, metrics = materialise_with_metrics(
        count_pairs(crimes, searches, cell_key),
        width=F.approx_count_distinct("category"),
    )
    num_chunks = 1 + metrics["width"] // _CATEGORIES_PER_CHUNK
    category_totals = cells.groupBy("category").agg(total_pairs.alias("category_pairs"))
    matrix = (
        cells.groupBy("object_of_search")
        .agg(total_pairs.alias("object_pairs"))
        .withColumn("strip", F.explode(F.sequence(F.lit(0), F.lit(num_chunks - 1))))
        .join(
            category_totals.withColumn(
                "strip", F.pmod(F.hash("category"), F.lit(num_chunks))
            ),
            "strip",
        )
        .join(cells, cell_key, "left")
        .fillna(0, ["match_count"])
        .withColumn("all_pairs", cells.select(total_pairs).scalar())
    )
    share = F.col("match_count") / F.col("object_pairs")
    lift = share / (F.col("category_pairs") / F.col("all_pairs"))
    return matrix.select(
        *cell_key, "match_count", share.alias("share"), lift.alias("lift")
    )


def compute_lag_correlation(
    crimes: DataFrame, searches: DataFrame, max_lag: int = 3
) -> DataFrame:
    """Compute the Pearson correlation between a street's monthly searches and its crimes ``lag_months`` later.

    Every named street has an observation for every month from the first crime to the last. Most street-months
    are empty and add nothing to any sum, so they are counted but never materialised. The sums are integers,
    so zero variance is detected exactly.
    """
    month, lag = F.col("month"), F.col("lag_months")
    crime_month = F.when(F.col("crimes") > 0, month)
    activity, month_range = materialise_with_metrics(
        street_month_activity(
            filter_named_streets(crimes), filter_named_streets(searches)
        ).select("street_name", month_index().alias("month"), "searches", "crimes"),
        first=F.coalesce(F.min(crime_month), F.lit(0)),
        last=F.coalesce(F.max(crime_month), F.lit(-1)),
    )

    def is_in_range(index: Column) -> Column:
        return index.between(month_range["first"], month_range["last"])

    lags = range(-max_lag, max_lag + 1)
    per_month = _compute_monthly_sums(activity.filter(is_in_range(month)), lags)
    # Include a month's searches only if month + lag is in range, and its crimes only if month - lag is.
    include_searches = is_in_range(month + lag)
    include_crimes = is_in_range(month - lag)
    sum_conditions = {
        "x": include_searches,
        "xx": include_searches,
        "y": include_crimes,
        "yy": include_crimes,
        "xy": include_searches,
    }
    per_lag = per_month.groupBy(lag).agg(
        F.sum("new_streets").alias("streets"),
        *[
            to_wide_decimal(F.sum(F.when(condition, F.col(name)))).alias(name)
            for name, condition in sum_conditions.items()
        ],
    )
    num_months = F.greatest(
        month_range["last"] - month_range["first"] + 1 - F.abs(lag), F.lit(0)
    )
    all_lags = crimes.sparkSession.range(
        lags.start, lags.stop, numPartitions=1
    ).selectExpr("int(id) AS lag_months")
    return (
        all_lags.join(per_lag, "lag_months", "left")
        .withColumn("n", F.zeroifnull("streets") * num_months)
        .selectExpr(
            "lag_months",
            "n AS observations",
            "try_divide(n * zeroifnull(xy) - x * y, sqrt(n * xx - x * x) * sqrt(n * yy - y * y)) AS correlation",
        )
    )


def _compute_monthly_sums(activity: DataFrame, lags: range) -> DataFrame:
    """Sum searches ``x``, crimes ``y`` and their products over all streets, per month and lag.

    ``xy`` uses the crimes from ``lag_months`` later. ``new_streets`` counts each street in its first month.
    """
    street_window = Window.partitionBy("street_name").orderBy("month")
    x = F.col("searches")
    y = F.col("crimes")
    shifted_crimes = {
        f"later_{index}": F.sum(y).over(street_window.rangeBetween(lag, lag))
        for index, lag in enumerate(lags)
    }
    sums = (
        activity.withColumns(
            {**shifted_crimes, "is_first": F.row_number().over(street_window) == 1}
        )
        .groupBy("month")
        .agg(
            F.count_if("is_first").alias("new_streets"),
            F.sum(x).alias("x"),
            F.sum(y).alias("y"),
            F.sum(to_wide_decimal(x) * x).alias("xx"),
            F.sum(to_wide_decimal(y) * y).alias("yy"),
            F.array(
                *[
                    F.sum(F.when(x > 0, to_wide_decimal(x) * F.col(name)))
                    for name in shifted_crimes
                ]
            ).alias("products"),
        )
    )
    return sums.select(
        "*",
        F.explode(F.map_from_arrays(F.lit(list(lags)), "products")).alias(
            "lag_months", "xy"
        ),
    )
