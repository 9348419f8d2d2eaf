"""Row-level transformations that flatten bronze records and fill missing values.

Strings are never trimmed or normalised, and only nulls are filled unless stated otherwise: an empty string
is a value returned by the API, so reports show it as is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.functions.geo import has_valid_coordinates
from beatledger.functions.periods import parse_period, parse_local_date
from beatledger.functions.text import fill_blank, to_number

# Placeholders for missing values. Reports and dashboards filter on these exact strings.
MISSING_ID = "MISSING"
UNKNOWN = "Unknown"
UNNAMED_STREET = "Unnamed street"
NOT_RECORDED = "Not recorded"
NOT_SPECIFIED = "Not specified"
NOT_AVAILABLE = "Not available"
NOT_PROVIDED = "Not provided"
NO_ADDRESS = "N/A"
UNKNOWN_CATEGORY = "Unknown Category"


def fill_nulls(
    column: Column | str, default: str | bool, alias: str | None = None
) -> Column:
    """Replace nulls with ``default``, keeping the column name unless ``alias`` is given."""
    return F.coalesce(column, F.lit(default)).alias(alias or column)


def clean_crimes(bronze: DataFrame) -> DataFrame:
    """Flatten and clean crimes, dropping the free-text context. Unparseable coordinates and months become null."""
    period = parse_period(F.col("month"))
    return bronze.select(
        fill_blank(F.col("persistent_id"), MISSING_ID).alias("persistent_id"),
        "id",
        fill_nulls("category", UNKNOWN),
        fill_nulls("location_type", UNKNOWN),
        fill_blank(F.col("location_subtype"), UNKNOWN).alias("location_subtype"),
        _parse_coordinate("latitude"),
        _parse_coordinate("longitude"),
        fill_nulls("location.street.name", UNNAMED_STREET, "street_name"),
        fill_nulls("outcome_status.category", NOT_RECORDED, "outcome_category"),
        fill_nulls("outcome_status.date", NOT_AVAILABLE, "outcome_date"),
        *[value.alias(name) for name, value in period.items()],
        "ingestion_time",
        "file_name",
    )


def clean_searches(bronze: DataFrame) -> DataFrame:
    """Flatten and clean searches. ``datetime`` stays a string as it is part of the key; ``date`` is its local date."""
    searches = bronze.select(
        "datetime",
        fill_nulls(F.upper("gender"), NOT_SPECIFIED, "gender"),
        fill_nulls("object_of_search", NOT_SPECIFIED),
        fill_nulls("location.street.name", UNNAMED_STREET, "street_name"),
        fill_nulls("outcome", NOT_RECORDED),
        fill_nulls(
            F.upper("officer_defined_ethnicity"), NOT_SPECIFIED, "officer_ethnicity"
        ),
        fill_nulls(F.upper("self_defined_ethnicity"), NOT_SPECIFIED, "self_ethnicity"),
        fill_nulls("age_range", UNKNOWN),
        parse_local_date(F.col("datetime")).alias("date"),
        "file_name",
        "ingestion_time",
        "involved_person",
        _parse_coordinate("latitude"),
        fill_nulls("legislation", UNKNOWN),
        _parse_coordinate("longitude"),
        "operation_name",
        F.col("outcome_object.id").alias("outcome_id"),
        fill_nulls("outcome_linked_to_object_of_search", False),
        fill_nulls("outcome_object.name", NOT_RECORDED, "outcome_name"),
        F.col("removal_of_more_than_outer_clothing")
        .eqNullSafe(True)
        .cast("int")
        .alias("outer_clothing_removed"),
        "removal_of_more_than_outer_clothing",
        fill_nulls("type", UNKNOWN, "search_type"),
    )
    return searches.withColumns({"year": F.year("date"), "month_num": F.month("date")})


def clean_forces(bronze: DataFrame, keep_unlisted: bool = False) -> DataFrame:
    """Explode each force profile into one row per contact channel.

    Profiles without channels are dropped unless ``keep_unlisted`` is set. In that case each produces one row
    with default channel values, and an extra ``listed`` column is false for those rows.
    """
    explode_fn = F.explode_outer if keep_unlisted else F.explode
    has_channels = (F.size("engagement_methods") > 0).eqNullSafe(True).alias("listed")
    channels = bronze.withColumn("channel", explode_fn("engagement_methods"))
    return channels.select(
        *_profile_columns(),
        *_channel_columns(F.col("channel")),
        "ingestion_time",
        *[has_channels] * keep_unlisted,
    )


def first_channels(bronze: DataFrame) -> DataFrame:
    """Return each profile's first ``clean_forces`` row by URL, avoiding an explode that would copy its long strings."""
    first_channel = F.array_min(
        F.transform(
            "engagement_methods", lambda channel: F.struct(*_channel_columns(channel))
        )
    )
    profiles = bronze.filter(F.size("engagement_methods") > 0).withColumn(
        "channel", first_channel
    )
    return profiles.select(*_profile_columns(), "channel.*", "ingestion_time")


def filter_valid_month(df: DataFrame) -> DataFrame:
    """Keep the crimes or searches that have a valid month."""
    return df.filter(F.col("year").isNotNull())


def filter_named_streets(df: DataFrame) -> DataFrame:
    """Keep the crimes or searches that have a known street name."""
    return df.filter(F.col("street_name") != UNNAMED_STREET)


def located(df: DataFrame) -> DataFrame:
    """Keep the crimes or searches that have valid coordinates."""
    return df.filter(has_valid_coordinates())


def _profile_columns() -> list[Column]:
    defaults = {
        "name": UNKNOWN,
        "description": NOT_AVAILABLE,
        "url": NO_ADDRESS,
        "telephone": NO_ADDRESS,
    }
    return [
        F.col("id"),
        *[fill_nulls(name, default) for name, default in defaults.items()],
    ]


def _channel_columns(channel: Column) -> list[Column]:
    return [
        fill_nulls(channel["url"], NO_ADDRESS, "engagement_url"),
        fill_nulls(channel["title"], UNKNOWN, "engagement_title"),
        fill_nulls(channel["description"], NOT_PROVIDED, "engagement_desc"),
    ]


def _parse_coordinate(name: str) -> Column:
    return to_number(F.col(f"location.{name}")).alias(name)
