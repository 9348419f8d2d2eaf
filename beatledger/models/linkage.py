"""Link each successful search to the recorded crime that it most likely uncovered.

The service publishes no join key between the two, and crime dates have only monthly precision. The match
tables therefore count pairs, and one search can have thousands. This module links searches and crimes
one-to-one. The crime must be in the same month, in a category that corresponds to the object of the search,
and within walking distance.

Each iteration assigns every unmatched search to the nearest map point that still has eligible crimes, then
allocates those crimes to the closest searches. This repeats until no unmatched search has an available crime
within the radius. Candidate pairs are never enumerated, however many records share a point.

Links are inferred and should not be treated as ground truth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.functions.geo import POINT, distance_m, has_valid_coordinates
from beatledger.functions.periods import PERIOD
from beatledger.operators.counting import count_by
from beatledger.operators.joins import skew_aware_join
from beatledger.operators.pairing import match_one_to_one
from beatledger.operators.proximity import prefilter_targets, find_nearest_within
from beatledger.operators.stacking import union_by_name
from beatledger.silver.cleaning import (
    NOT_RECORDED,
    NOT_SPECIFIED,
    filter_valid_month,
    located,
)
from beatledger.silver.current import SEARCH_KEY
from beatledger.sources.scratch import materialise

SEARCH_COLUMNS = (
    *SEARCH_KEY,
    *PERIOD,
    *POINT,
    "outcome",
    "outcome_linked_to_object_of_search",
)

# Searches and crimes are anonymised by snapping to a nearby map point, which may differ between the two.
LINK_RADIUS_M = 400.0

_SEARCH_LOCATION_KEY = (*PERIOD, "sought", *POINT)
_CRIME_LOCATION_KEY = (*PERIOD, "recorded", *POINT)
_NO_ACTION = "A no further action disposal"
_MISSING_OUTCOMES = ("", NOT_RECORDED, NOT_SPECIFIED)


def is_successful() -> Column:
    """Return whether a search led to further action or, if the outcome is missing, found its object."""
    outcome = _normalise_text("outcome")
    is_missing = outcome.isin([text.lower() for text in _MISSING_OUTCOMES])
    return F.when(is_missing, F.col("outcome_linked_to_object_of_search")).otherwise(
        outcome != _NO_ACTION.lower()
    )


def get_consensus_targets(search_targets: DataFrame) -> DataFrame:
    """Map search objects (``sought``) to crime categories (``recorded``).

    A mapping is kept if at least half of the forces that list the object agree on it.
    """
    pairs = search_targets.select(
        "force_id", _normalise_text("object_of_search"), _normalise_text("category")
    )
    pairs = (
        pairs.toDF("force_id", "sought", "recorded")
        .filter("sought != '' AND recorded != ''")
        .distinct()
    )
    force_counts = pairs.groupBy("sought").agg(
        F.count_distinct("force_id").alias("listing")
    )
    votes = count_by(pairs, ["sought", "recorded"], "agreeing").join(
        force_counts, "sought"
    )
    return votes.filter("2 * agreeing >= listing").select("sought", "recorded")


def link_searches(
    searches: DataFrame,
    crimes: DataFrame,
    search_targets: DataFrame,
    radius_m: float = LINK_RADIUS_M,
) -> DataFrame:
    """Return one row per successful search, with its linked crime, if any, and a ``status`` explaining the result."""
    targets = materialise(get_consensus_targets(search_targets))
    known_objects = targets.select("sought").distinct()
    successful = materialise(
        searches.filter(is_successful())
        .join(
            known_objects,
            _normalise_text("object_of_search").eqNullSafe(F.col("sought")),
            "left",
        )
        .select(
            F.struct(*SEARCH_KEY).alias("claimant"), "outcome", *_SEARCH_LOCATION_KEY
        )
    )
    candidates = crimes.withColumn("recorded", _normalise_text("category"))
    crime_struct = F.struct("id", "persistent_id", "category", *POINT).alias("item")
    available = filter_valid_month(located(candidates)).select(
        crime_struct, *_CRIME_LOCATION_KEY
    )
    links = _assign_crimes_to_searches(
        filter_valid_month(located(successful)).dropna(subset="sought"),
        available,
        targets,
        radius_m,
    )
    status = (
        F.when(F.col("status").isNotNull(), F.col("status"))
        .when(F.col("sought").isNull(), "unknown_object")
        .when(has_valid_coordinates() & F.col("year").isNotNull(), "no_crime_in_reach")
        .otherwise("no_place_or_date")
    )
    return successful.join(links, "claimant", "left").select(
        "claimant.*",
        "outcome",
        status.alias("status"),
        "item.persistent_id",
        F.col("item.id").alias("crime_id"),
        "item.category",
        distance_m(POINT, [f"item.{axis}" for axis in POINT]).alias("distance_m"),
    )


def compute_effectiveness(searches: DataFrame, links: DataFrame) -> DataFrame:
    """Count total, successful and linked searches per search object, and compute the linked share of the total."""
    link_counts = links.groupBy("object_of_search").agg(
        F.count("*").alias("successful"), F.count("crime_id").alias("linked")
    )
    totals = searches.groupBy("object_of_search").agg(F.count("*").alias("searches"))
    joined = totals.join(link_counts, "object_of_search", "left").fillna(0)
    return joined.withColumn("linked_share", F.col("linked") / F.col("searches"))


def _assign_crimes_to_searches(
    pending: DataFrame, available: DataFrame, targets: DataFrame, radius_m: float
) -> DataFrame:
    """Return the crime (``item``) and ``status`` for each search (``claimant``) with an eligible crime in range.

    A search stays unmatched only if its nearest point runs out of crimes, so the iteration count is bounded by
    the number of points within the radius of one search. Each iteration processes only the remaining searches
    and the crimes near them.
    """

    def prefilter_crimes(searches: DataFrame, crimes: DataFrame) -> DataFrame:
        probes = searches.join(targets, "sought").to(
            crimes.select(*_CRIME_LOCATION_KEY).schema.toNullable()
        )
        return prefilter_targets(probes, crimes, radius_m, [*PERIOD, "recorded"])

    is_matched = F.col("item").isNotNull()
    available = _materialise_compressed(
        prefilter_crimes(pending, available)
        .join(targets, "recorded", "left_semi")
        .select(*available.columns)
    )
    iterations = [_match_nearest_crimes(pending, available, targets, radius_m)]
    while not (unmatched := iterations[-1].filter(~is_matched)).isEmpty():
        pending = unmatched.select("claimant", "origin.*")
        available = _materialise_compressed(
            prefilter_crimes(pending, available).join(
                iterations[-1].filter(is_matched), "item", "left_anti"
            )
        )
        iterations.append(_match_nearest_crimes(pending, available, targets, radius_m))

    all_matches = (
        union_by_name(iterations)
        .filter(is_matched)
        .select("claimant", F.col("item").alias("found"))
    )
    status = (
        F.when(is_matched, "nearest_point")
        .when(F.isnotnull("found"), "farther_point")
        .otherwise("crimes_taken")
    )
    assignments = (
        iterations[0].select("claimant", "item").join(all_matches, "claimant", "left")
    )
    return assignments.select(
        "claimant", F.col("found").alias("item"), status.alias("status")
    )


def _match_nearest_crimes(
    pending: DataFrame, available: DataFrame, targets: DataFrame, radius_m: float
) -> DataFrame:
    """Return searches that have an available crime in range, with their ``origin`` and matched ``item``, if any."""
    crime_locations = (
        available.select(*_CRIME_LOCATION_KEY).distinct().join(targets, "recorded")
    )
    points = crime_locations.groupBy(*_SEARCH_LOCATION_KEY).agg(
        F.min(F.struct(*POINT, "recorded")).alias("label")
    )
    nearest = find_nearest_within(
        pending.select(*_SEARCH_LOCATION_KEY).distinct(),
        points,
        radius_m,
        [*PERIOD, "sought"],
    )
    claimants = skew_aware_join(pending, nearest, _SEARCH_LOCATION_KEY).select(
        "claimant",
        F.struct(*_SEARCH_LOCATION_KEY).alias("origin"),
        *PERIOD,
        "label.*",
        F.ceil("distance_m").alias("metres"),
    )
    assignments = match_one_to_one(
        materialise(claimants), available, _CRIME_LOCATION_KEY, priority="metres"
    )
    return _materialise_compressed(assignments.select("claimant", "origin", "item"))


def _materialise_compressed(crimes: DataFrame) -> DataFrame:
    # IDs dominate the data size, and Spark's default codec can't compress strings without repeated sequences.
    return materialise(crimes, compression="zstd")


def _normalise_text(column: str) -> Column:
    return F.lower(F.trim(column))
