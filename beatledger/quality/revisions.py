"""Track how the API revises crimes between fetches. All checks read bronze, which retains every version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatledger.bronze.views import flat_columns
from beatledger.datasets import CRIMES
from beatledger.functions.periods import (
    PERIOD,
    format_minute,
    month_index,
    parse_period,
)
from beatledger.functions.text import has_text
from beatledger.operators.components import connected_components
from beatledger.operators.counting import count_by
from beatledger.operators.joins import skew_aware_join
from beatledger.operators.ranking import first_per_key
from beatledger.operators.sequences import (
    HOT_KEY_ROWS,
    SkewAwareWindow,
    detect_hot_keys,
)
from beatledger.silver.cleaning import NOT_RECORDED, fill_nulls
from beatledger.silver.current import crime_recency_order
from beatledger.sources.scratch import materialise

_KEY = ("known_as", "fallback_id")
_CITY_MONTH = ("year", "month", "city")
_FOLDER_PAIR = ("old_file", "new_file")


def count_refetch_changes(bronze: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Count the added, withdrawn, changed and unchanged crimes between consecutive fetches of a city-month."""
    pairs = materialise(_pair_consecutive_fetches(bronze, fetch_log))
    paired_folders = pairs.select(
        F.explode(F.array(*_FOLDER_PAIR)).alias("file_name")
    ).distinct()
    versions = materialise(
        _version_per_folder(
            skew_aware_join(bronze, paired_folders, ["file_name"], "left_semi")
        )
    )
    crime_counts = count_by(versions, ["file_name"], "crimes")
    for side in ("old", "new"):
        pairs = skew_aware_join(
            pairs, crime_counts.toDF(f"{side}_file", f"{side}_crimes"), [f"{side}_file"]
        )
    return (
        skew_aware_join(
            pairs, _count_shared_crimes(pairs, versions), _FOLDER_PAIR, "left"
        )
        .fillna(0, ["shared", "changed"])
        .selectExpr(
            *_CITY_MONTH,
            *_FOLDER_PAIR,
            "new_crimes - shared AS added",
            "old_crimes - shared AS withdrawn",
            "changed",
            "shared - changed AS unchanged",
        )
    )


def build_outcome_history(
    bronze: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Build an SCD Type 2 outcome history per persistent id. Each version is valid until the next was first seen.

    A typical id has few versions and needs one shuffle. Hot keys with at least ``hot_key_rows`` rows, such as
    a placeholder that a force uses for all its crimes, are processed in per-minute blocks to limit skew.
    """
    outcomes = bronze.filter(has_text("persistent_id")).select(
        "persistent_id",
        "id",
        fill_nulls("outcome_status.category", NOT_RECORDED, "outcome_category"),
        F.col("ingestion_time").alias("valid_from"),
    )
    hot_ids = detect_hot_keys(outcomes, "persistent_id", hot_key_rows)
    is_hot = F.col("persistent_id").isin(hot_ids)
    history = _build_outcome_intervals(
        outcomes.filter(~is_hot).repartition("persistent_id"), block=None
    )
    return (
        history.unionByName(
            _build_outcome_intervals(
                outcomes.filter(is_hot), format_minute("valid_from")
            )
        )
        if hot_ids
        else history
    )


def compute_arrival_lag(bronze: DataFrame) -> DataFrame:
    """Count each month's crimes by the lag in months until first ingestion, with their cumulative share."""
    with_period = _with_key(bronze).withColumns(parse_period(F.col("month")))
    first_seen = first_per_key(with_period, _KEY, ["ingestion_time", "id"]).filter(
        F.col("year").isNotNull()
    )
    lag = (
        month_index(F.year("ingestion_time"), F.month("ingestion_time")) - month_index()
    )
    month_window = Window.partitionBy(*PERIOD)
    share = F.sum("crimes").over(month_window.orderBy("lag_months")) / F.sum(
        "crimes"
    ).over(month_window)
    return count_by(
        first_seen, [*PERIOD, lag.alias("lag_months")], "crimes"
    ).withColumn("cumulative_share", share)


def resolve_crime_identities(bronze: DataFrame) -> DataFrame:
    """Group ids that refer to the same crime, i.e. that are transitively linked by shared persistent ids.

    Each id gets an edge only to the smallest id with the same persistent id, so the edge count is bounded
    by the row count. Only ids with an edge are passed to the connected components algorithm.
    """
    id_mappings = bronze.filter(has_text("persistent_id")).select("id", "persistent_id")
    # One row per persistent id. Its value is needed downstream only if several ids share it.
    representatives = materialise(
        id_mappings.groupBy("persistent_id")
        .agg(F.min("id").alias("node"), F.max("id").alias("last"))
        .selectExpr("node", "if(last > node, persistent_id, NULL) AS persistent_id")
    )
    components = connected_components(
        id_mappings.join(representatives, "persistent_id").select("id", "node")
    )
    component_sizes = count_by(components, ["component"], "ids").join(
        count_by(
            representatives.join(components, "node"), ["component"], "persistent_ids"
        ),
        "component",
    )
    all_ids = bronze.selectExpr("id AS node", "0 AS anchored").union(
        representatives.selectExpr("node", "1")
    )
    return (
        all_ids.groupBy("node")
        .agg(F.sum("anchored").alias("own_persistent_ids"))
        .join(
            skew_aware_join(components, component_sizes, ["component"]), "node", "left"
        )
        .selectExpr(
            "node AS id",
            "coalesce(component, node) AS group_id",
            "coalesce(ids, 1) AS group_ids",
            "coalesce(persistent_ids, own_persistent_ids) AS group_persistent_ids",
        )
    )


def _with_key(bronze: DataFrame) -> DataFrame:
    """Add the key columns for raw crimes: the unmodified persistent id, falling back to the id if it is blank."""
    has_persistent_id = has_text("persistent_id")
    return bronze.withColumns(
        {
            "known_as": F.when(has_persistent_id, F.col("persistent_id")).otherwise(""),
            "fallback_id": F.when(has_persistent_id, 0).otherwise(F.col("id")),
        }
    )


def _pair_consecutive_fetches(bronze: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Pair each loaded folder (``new_file``) with the previous one for the same city-month (``old_file``)."""
    fetches = (
        fetch_log.filter(F.col("data_type") == CRIMES.name)
        .groupBy(*_CITY_MONTH, "file_name")
        .agg(F.min("timestamp_fetched").alias("fetched"))
    )
    loaded_fetches = skew_aware_join(
        fetches, bronze.select("file_name").distinct(), ["file_name"], "left_semi"
    )
    window = SkewAwareWindow(
        _CITY_MONTH, ["fetched", "file_name"], block=format_minute("fetched")
    )
    return (
        window.with_previous(loaded_fetches, "file_name", "old_file")
        .filter(F.col("old_file").isNotNull())
        .selectExpr(*_CITY_MONTH, "old_file", "file_name AS new_file")
    )


def _version_per_folder(bronze: DataFrame) -> DataFrame:
    """Return the ``content`` of the latest version of each crime in each folder."""
    content = F.expr(
        f"struct({', '.join(flat_columns(['category', 'month', 'location', 'outcome_status']))})"
    )
    keyed = _with_key(bronze).withColumn("content", content)
    return first_per_key(keyed, [*_KEY, "file_name"], crime_recency_order()).select(
        "file_name", *_KEY, "content"
    )


def _count_shared_crimes(pairs: DataFrame, versions: DataFrame) -> DataFrame:
    """Count the crimes ``shared`` by each pair of folders, and how many of those ``changed``.

    Crimes from the smaller folder are looked up in the larger one, so a very large folder that is
    logged for many requests is not replicated for each of them.
    """
    pairs_by_size = pairs.selectExpr(
        *_FOLDER_PAIR,
        "if(old_crimes < new_crimes, old_file, new_file) AS smaller",
        "if(old_crimes < new_crimes, new_file, old_file) AS larger",
    ).distinct()
    return (
        versions.toDF("smaller", *_KEY, "one")
        .join(pairs_by_size, "smaller")
        .join(versions.toDF("larger", *_KEY, "other"), ["larger", *_KEY])
        .groupBy(*_FOLDER_PAIR)
        .agg(
            F.count("*").alias("shared"),
            F.count_if(F.col("one") != F.col("other")).alias("changed"),
        )
    )


def _build_outcome_intervals(outcomes: DataFrame, block: Column | None) -> DataFrame:
    window = SkewAwareWindow(["persistent_id"], ["valid_from"], block)
    versions = first_per_key(outcomes, ["persistent_id", "valid_from"], [F.desc("id")])
    changes = window.with_previous(versions, "outcome_category", "before").filter(
        "before IS DISTINCT FROM outcome_category"
    )
    intervals = window.with_next(
        window.with_position(changes, "version"), "valid_from", "valid_to"
    )
    return intervals.select(
        "persistent_id", "version", "outcome_category", "valid_from", "valid_to"
    )
