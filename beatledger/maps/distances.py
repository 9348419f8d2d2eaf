"""Proximity analysis of crimes relative to searches, city centres and patrol centres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.functions.geo import POINT
from beatledger.functions.periods import PERIOD
from beatledger.functions.text import to_number
from beatledger.ingest.fetch_log import count_by_city
from beatledger.operators.counting import count_by
from beatledger.operators.joins import skew_aware_join
from beatledger.operators.kmeans import fit_kmeans_per_group
from beatledger.operators.proximity import count_within, with_nearest
from beatledger.silver.cleaning import filter_valid_month, located
from beatledger.sources.scratch import materialise

# The API returns crimes within one mile of the requested centre point.
FETCH_RADIUS_M = 1_700
# Length of a degree of longitude relative to a degree of latitude at the centre of the coverage area.
LONGITUDE_SCALE = 0.6
CENTRE_TOLERANCE_DEGREES = 5e-5


def count_nearby_crimes(
    searches: DataFrame, crimes: DataFrame, radius_m: float = 200
) -> DataFrame:
    """Add ``nearby_crimes`` (same month, within ``radius_m``) and ``nearest_m`` to each search with a valid month.

    Distances are computed between distinct points, so duplicate coordinates add no distance calculations.
    """
    join_keys = [*PERIOD, *POINT]
    searches = materialise(filter_valid_month(located(searches)))
    crime_points = count_by(filter_valid_month(located(crimes)), join_keys, "weight")
    nearby_counts = count_within(
        searches.select(*join_keys).distinct(), crime_points, radius_m, by=PERIOD
    )
    return skew_aware_join(searches, nearby_counts, join_keys, "left").select(
        *searches.columns, F.zeroifnull("weight").alias("nearby_crimes"), "nearest_m"
    )


def find_nearest_cities(crimes: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each crime point with its ``crimes`` count, nearest city centre, that city's force and the distance."""
    centres = located(
        cities.withColumns({axis: to_number(F.col(axis)) for axis in POINT})
    )
    targets = centres.groupBy(*POINT).agg(
        F.min(F.struct("city", "force_id")).alias("label")
    )
    points = with_nearest(
        count_by(located(crimes), POINT, "crimes"), targets, usual_m=FETCH_RADIUS_M
    )
    return points.select(*POINT, "crimes", "label.city", "label.force_id", "distance_m")


def patrol_centres(
    crimes: DataFrame, fetch_log: DataFrame, centres_per_city: int = 5
) -> DataFrame:
    """Cluster each city's crime locations with k-means and return the centroids with their crime counts."""
    points = count_by_city(located(crimes), fetch_log, POINT, "weight").select(
        F.col("city").alias("group"),
        F.col("latitude").alias("x"),
        (F.col("longitude") * LONGITUDE_SCALE).alias("y"),
        "weight",
    )
    return fit_kmeans_per_group(
        points, centres_per_city, CENTRE_TOLERANCE_DEGREES
    ).select(
        F.col("group").alias("city"),
        "centre",
        F.col("x").alias("latitude"),
        (F.col("y") / LONGITUDE_SCALE).alias("longitude"),
        F.col("weight").alias("crimes"),
    )
