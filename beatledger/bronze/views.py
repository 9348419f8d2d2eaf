"""Flattened bronze views for tools that don't support nested columns. Values are not cleaned or modified."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

_FLATTEN_EXPRESSIONS = {
    "location": (
        "location.latitude",
        "location.longitude",
        "location.street.id AS street_id",
        "location.street.name AS street_name",
    ),
    "outcome_status": (
        "outcome_status.category AS outcome_category",
        "outcome_status.date AS outcome_date",
    ),
    "outcome_object": (
        "outcome_object.id AS outcome_id",
        "outcome_object.name AS outcome_name",
    ),
    "engagement_methods": ("array_size(engagement_methods) AS method_count",),
}


def flat_columns(names: Iterable[str]) -> list[str]:
    """Return the SQL expressions that flatten the given bronze columns."""
    return [
        expression
        for name in names
        for expression in _FLATTEN_EXPRESSIONS.get(name, (name,))
    ]


def flatten_bronze(bronze_df: DataFrame) -> DataFrame:
    """Replace structs with their leaf fields and arrays with their size."""
    return bronze_df.selectExpr(*flat_columns(bronze_df.columns))
