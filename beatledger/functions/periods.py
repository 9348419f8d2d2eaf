"""Month, date and timestamp helpers, all independent of the session time zone.

A *month index* counts calendar months (``year * 12 + month - 1``), which turns month offsets
and consecutive-month checks into integer arithmetic.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD = ("year", "month_num")

_MONTH = r"\A\d{4}-(?:0[1-9]|1[0-2])\z"
_LEADING_DATE = r"\A\d{4}-\d\d-\d\d"
_HOUR_AFTER_DATE = r"\A.{10}T(?:[01]\d|2[0-3])"

# ISO 8601 date and time in extended or basic format; everything after the date is optional.
_INSTANT = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
_FULL_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
_FULL_INSTANT_FORMAT = "%s-%s-%sT%s:%s:%s.%s%s"
_INSTANT_PART_DEFAULTS = ("", "", "", "00", "00", "00", "0", "Z")


def parse_period(text: Column) -> dict[str, Column]:
    """Parse a strict yyyy-MM string into ``year`` and ``month_num``; both are null for invalid input."""
    is_valid = text.rlike(_MONTH)
    return {
        "year": F.when(is_valid, text.substr(1, 4).try_cast("int")),
        "month_num": F.when(is_valid, text.substr(6, 2).try_cast("int")),
    }


def month_index(year: Column | None = None, month_num: Column | None = None) -> Column:
    """Compute a month index, using the ``year`` and ``month_num`` columns by default."""
    if year is None or month_num is None:
        year, month_num = map(F.col, PERIOD)
    return year * 12 + month_num - 1


def parse_month_index(month: str) -> int:
    """Parse a yyyy-MM string into a month index, raising ``ValueError`` if it is invalid."""
    first_day = datetime.strptime(month, "%Y-%m")
    return first_day.year * 12 + first_day.month - 1


def period_from_index(index: Column) -> list[Column]:
    """Convert a month index to ``year`` and ``month_num`` columns."""
    return [
        F.floor(index / 12).cast("int").alias("year"),
        (index % 12 + 1).cast("int").alias("month_num"),
    ]


def format_month_index(index: Column) -> Column:
    """Format a month index as yyyy-MM."""
    return F.format_string("%04d-%02d", *period_from_index(index))


def parse_local_date(text: Column) -> Column:
    """Parse the leading yyyy-MM-dd date, ignoring any UTC offset. Returns null if invalid."""
    return F.when(text.rlike(_LEADING_DATE), text.substr(1, 10).try_cast("date"))


def parse_local_hour(text: Column) -> Column:
    """Extract the hour following a valid date and ``T`` separator, ignoring any UTC offset."""
    is_valid = parse_local_date(text).isNotNull() & text.rlike(_HOUR_AFTER_DATE)
    return F.when(is_valid, text.substr(12, 2).try_cast("int"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 string as a UTC ``timestamp_ntz``, or null if invalid. The offset defaults to UTC."""
    parts = [
        F.regexp_replace(F.regexp_extract(text, _INSTANT, group), r"\A\z", default)
        for group, default in enumerate(_INSTANT_PART_DEFAULTS, start=1)
    ]
    normalised = F.when(text.rlike(_FULL_INSTANT), text).when(
        text.rlike(_INSTANT), F.format_string(_FULL_INSTANT_FORMAT, *parts)
    )
    epoch_micros = F.unix_micros(normalised.try_cast("timestamp_ltz"))
    return F.timestamp_add("MICROSECOND", epoch_micros, timestamp_literal("1970-01-01"))


def format_instant(timestamp: Column) -> Column:
    """Format a UTC ``timestamp_ntz`` as ISO 8601."""
    return F.concat(F.translate(timestamp.cast("string"), " ", "T"), F.lit("Z"))


def format_minute(timestamp_col: str) -> Column:
    """Format a ``timestamp_ntz`` column as yyyy-MM-dd HH:mm, which sorts chronologically."""
    return F.col(timestamp_col).cast("string").substr(1, len("yyyy-MM-dd HH:mm"))


def timestamp_literal(text: str) -> Column:
    """Create a UTC ``timestamp_ntz`` literal."""
    return F.lit(text).cast("timestamp_ntz")
