"""Tests for column expressions on edge cases that a plain cast or round would get wrong."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from beatledger.functions import geo, periods
from beatledger.functions.ratios import percent
from beatledger.functions.text import fill_blank, sql_name, quote_sql_string, to_number
from tests.samples import create_df


def apply_to_values(spark, column_fn, values, data_type="string") -> dict:
    return dict(
        create_df(spark, f"value {data_type}", zip(values))
        .select("value", column_fn(F.col("value")))
        .collect()
    )


def test_to_number_parses_only_finite_decimals(spark):
    valid_cases = {"52.10": 52.1, " -0.5 ": -0.5, "+.5": 0.5, "7.": 7.0, "1e2": 100.0}
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            " ",
            "n/a",
            "52,01",
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            "0x1p3",
            "\t1",
            "1\n",
        ]
    )
    assert (
        apply_to_values(spark, to_number, valid_cases | invalid_cases)
        == valid_cases | invalid_cases
    )


def test_fill_blank_replaces_null_empty_and_space_only_strings(spark):
    expected = {None: "-", "": "-", "  ": "-", "\t": "\t", " ": " ", " a ": " a "}
    assert (
        apply_to_values(spark, lambda col: fill_blank(col, "-"), expected) == expected
    )


def test_parse_period_requires_strict_year_month_format(spark):
    expected = {
        "2024-12": 12,
        **dict.fromkeys(
            [None, "2024-1", "2024-13", "2024-00", "2024-12-01", "2024-12\n"]
        ),
    }
    assert (
        apply_to_values(
            spark, lambda col: periods.parse_period(col)["month_num"], expected
        )
        == expected
    )


def test_local_date_and_hour_are_parsed_without_timezone_conversion(spark):
    expected = {
        "2024-03-01T00:30:00+01:00": (date(2024, 3, 1), 0),
        "2024-02-29": (date(2024, 2, 29), None),
        "2024-02-29T24:00": (date(2024, 2, 29), None),
        "2023-02-29T10:00": (None, None),
        "2024-3-1": (None, None),
    }
    actual = apply_to_values(
        spark,
        lambda col: F.struct(
            periods.parse_local_date(col), periods.parse_local_hour(col)
        ),
        expected,
    )
    assert actual == expected


def test_parse_instant_normalizes_to_utc(spark):
    expected = {
        "2025-04-09T11:00:00.363Z": datetime(2025, 4, 9, 11, 0, 0, 363_000),
        "2025-04-09T00:30:00+02:00": datetime(2025, 4, 8, 22, 30),
        "20250409T1100-0130": datetime(2025, 4, 9, 12, 30),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            [None, "", "now", "2025", "2025-02-30T10:00:00Z", "09/04/2025 11:00"]
        ),
    }
    assert apply_to_values(spark, periods.parse_instant, expected) == expected


def test_percent_rounds_half_up(spark):
    total = 4000
    exact_percentages = {
        count: Decimal(100 * count) / total for count in range(total + 1)
    }
    expected = {
        count: float(pct.quantize(Decimal("0.01"), ROUND_HALF_UP))
        for count, pct in exact_percentages.items()
    }
    assert (
        apply_to_values(spark, lambda col: percent(col, F.lit(total)), expected, "long")
        == expected
    )


def test_grid_cells_match_decimal_rounding(spark):
    coordinates = [
        str(Decimal(step) / 2000)
        for step in [*range(-2500, 2500), *range(104_000, 105_000)]
    ]
    expected = {
        coord: int((Decimal(coord) * 1000).to_integral_value(ROUND_HALF_UP))
        for coord in coordinates
    }
    assert (
        apply_to_values(
            spark, lambda col: geo.to_grid_cell(to_number(col), 1000), expected
        )
        == expected
    )


@pytest.mark.parametrize("text", ["it's", "back\\slash", "a`b.c", "two\nlines"])
def test_quoted_literals_and_identifiers_round_trip_through_sql(spark, text):
    assert spark.sql(
        f"SELECT {quote_sql_string(text)} AS {sql_name(text)}"
    ).first().asDict() == {text: text}


def test_quote_sql_string_prevents_variable_substitution(spark):
    assert (
        spark.sql(f"SELECT {quote_sql_string('${spark.app.name}')}").first()[0]
        == "${spark.app.name}"
    )
