"""Deduplicate fetched records, keeping the current version of each.

Every rule prefers the latest fetch and then breaks ties by value, so the result is deterministic regardless
of row order or duplicates. This makes merges and streams safe to replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.functions.periods import PERIOD
from beatledger.operators.ranking import first_per_key
from beatledger.silver.cleaning import (
    MISSING_ID,
    NO_ADDRESS,
    UNKNOWN_CATEGORY,
    clean_forces,
    fill_nulls,
)

SEARCH_KEY = ("datetime", "gender", "object_of_search", "street_name")

_PRIMARY_SEARCH_TIEBREAKERS = ("outcome", "officer_ethnicity", "self_ethnicity")
_TIED_SEARCH_SHARED_COLUMNS = (*SEARCH_KEY, "ingestion_time", "date", *PERIOD)


def crime_key() -> list[Column]:
    """Return the key of a cleaned crime: ``persistent_id``, falling back to ``id`` when it is missing."""
    persistent_id = F.col("persistent_id")
    return [
        persistent_id,
        F.when(persistent_id == MISSING_ID, F.col("id"))
        .otherwise(0)
        .alias("fallback_id"),
    ]


def search_key() -> list[Column]:
    """Return the composite key of a search (time, gender, object and street), since searches have no id."""
    return [F.col(name) for name in SEARCH_KEY]


def crime_recency_order() -> list[Column]:
    """Return the latest-first sort order for crime versions. Ties are duplicates unless the API is inconsistent."""
    return [F.desc("ingestion_time"), F.desc("id")]


def crime_order(cleaned: DataFrame) -> list[Column | str]:
    """Return the latest-first sort order for crime versions, with the remaining columns as tiebreakers."""
    return [
        *crime_recency_order(),
        *cleaned.drop("persistent_id", "ingestion_time", "id").columns,
    ]


def search_order(cleaned: DataFrame) -> list[Column | str]:
    """Return the sort order for search versions: latest first, then outcome, ethnicities and other columns by name."""
    other_columns = set(cleaned.columns) - {
        *_PRIMARY_SEARCH_TIEBREAKERS,
        *_TIED_SEARCH_SHARED_COLUMNS,
    }
    return [
        F.desc("ingestion_time"),
        *_PRIMARY_SEARCH_TIEBREAKERS,
        *sorted(other_columns),
    ]


def current_crimes(cleaned: DataFrame, ties_are_copies: bool = False) -> DataFrame:
    """Return the latest version of each crime.

    The remaining columns break ties. ``ties_are_copies`` skips these tiebreakers, so Spark can prune unused columns.
    """
    return first_per_key(
        cleaned,
        crime_key(),
        crime_recency_order() if ties_are_copies else crime_order(cleaned),
    )


def deduplicate_by_persistent_id(cleaned: DataFrame) -> DataFrame:
    """Deduplicate on ``persistent_id`` alone, so all crimes without one collapse into a single row.

    ``merged_ids`` counts the distinct ids merged into each row, which shows how many crimes this rule drops.
    """
    latest_per_id = first_per_key(
        cleaned, ["persistent_id", "id"], crime_recency_order()
    )
    latest_record = F.max_by(
        F.struct(*cleaned.drop("persistent_id").columns),
        F.struct("ingestion_time", "id"),
    )
    merged = latest_per_id.groupBy("persistent_id").agg(
        latest_record.alias("newest"), F.count("*").alias("merged_ids")
    )
    return merged.select("persistent_id", "newest.*", "merged_ids")


def current_searches(cleaned: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each search, with the given columns (all by default).

    Tiebreakers after the last requested column can't change the result, so they are neither read nor
    shuffled. Request only the columns you need.
    """
    columns = columns or tuple(cleaned.columns)
    latest_first, *tiebreakers = search_order(cleaned)
    while tiebreakers and tiebreakers[-1] not in columns:
        tiebreakers.pop()
    return first_per_key(cleaned, SEARCH_KEY, [latest_first, *tiebreakers]).select(
        *columns
    )


def current_forces(cleaned: DataFrame) -> DataFrame:
    """Return one row per force: the latest profile that lists a channel, with its first channel by URL."""
    tiebreakers = [
        name for name in cleaned.columns if name not in ("id", "ingestion_time")
    ]
    return first_per_key(cleaned, ["id"], [F.desc("ingestion_time"), *tiebreakers])


def current_categories(bronze: DataFrame) -> DataFrame:
    """Map slugs to labels one-to-one: keep the latest slug per label, then the latest label per slug."""
    latest_first = F.desc("ingestion_time")
    latest_per_name = first_per_key(
        bronze, ["name"], [latest_first, F.asc_nulls_last("url")]
    )
    filled = latest_per_name.select(
        fill_nulls("url", NO_ADDRESS),
        fill_nulls("name", UNKNOWN_CATEGORY),
        "ingestion_time",
    )
    return first_per_key(filled, ["url"], [latest_first, "name"]).select("url", "name")


def build_contact_directory(bronze_forces: DataFrame) -> DataFrame:
    """Return the latest version of every channel a force has ever listed, or one placeholder row if it has none."""
    channel_key = ["id", "engagement_url", "engagement_title"]
    order = [F.desc("listed"), F.desc("ingestion_time"), "engagement_desc", "name"]
    contacts = first_per_key(
        clean_forces(bronze_forces, keep_unlisted=True), channel_key, order
    )
    forces_with_channels = (
        bronze_forces.filter(F.size("engagement_methods") > 0)
        .select(F.col("id").alias("force"))
        .distinct()
    )
    is_redundant_placeholder = ~F.col("listed") & F.col("id").eqNullSafe(F.col("force"))
    return contacts.join(
        forces_with_channels, is_redundant_placeholder, "left_anti"
    ).select(*channel_key, "engagement_desc", "name", "listed", "ingestion_time")
