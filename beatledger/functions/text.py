"""String helpers for blank values, numeric parsing and SQL quoting."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_PATTERN = r"\A *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def has_text(text: Column | str) -> Column:
    """Check that a value is not null, empty or all spaces. Tabs and non-breaking spaces count as text."""
    return F.coalesce(F.trim(text) != "", F.lit(False))


def fill_blank(text: Column, default: str) -> Column:
    """Replace null, empty or all-space values with ``default``, leaving other values unchanged."""
    return F.when(F.trim(text) != "", text).otherwise(default)


def to_number(text: Column) -> Column:
    """Parse a finite decimal string as a double, returning null for anything else.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMERIC_PATTERN) & (F.abs(number) < math.inf), number)


def recode(
    value: Column, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Map values by exact match, falling back to ``default`` for values not in ``mapping``."""
    lookup = F.create_map(*[F.lit(text) for pair in mapping.items() for text in pair])
    return F.coalesce(F.try_element_at(lookup, value), F.lit(default))


def quote_sql_string(value: str) -> str:
    """Quote a value as a Spark SQL string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def sql_name(*parts: str) -> str:
    """Quote each part of a SQL identifier, so it can contain dots, spaces or backticks."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
