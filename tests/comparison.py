"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same extract."""

import math
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


@dataclass(frozen=True)
class Result:
    """A collected query result: column names with their Spark types, and rows."""

    columns: list[tuple[str, str]]
    rows: list[tuple]

    @classmethod
    def of(cls, df: DataFrame) -> "Result":
        return cls(df.dtypes, df.collect())

    def to_pandas(self) -> pd.DataFrame:
        return pd.DataFrame(self.rows, columns=[name for name, _ in self.columns])


def run_sql(data_dir: Path, sql: str) -> Result:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_path in data_dir.glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        relation = connection.sql(sql)
        return Result(
            list(
                zip(
                    relation.columns,
                    [SPARK_TYPES[str(dtype)] for dtype in relation.types],
                )
            ),
            relation.fetchall(),
        )


def assert_matches_sql(result: Result, data_dir: Path, sql: str) -> None:
    """Assert that the result matches DuckDB's in column names, order and types, and in rows as a multiset."""
    expected = run_sql(data_dir, sql)
    assert result.columns == expected.columns, f"{result.columns} != {expected.columns}"
    assert_same_rows(result.rows, expected.rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.select(*(columns or ["*"])).collect()), key=_row_sort_key
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def haversine_m(point1: tuple[float, float], point2: tuple[float, float]) -> float:
    """Return the haversine distance in metres between two (latitude, longitude) points."""
    lat1, lon1, lat2, lon2 = map(math.radians, [*point1, *point2])
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term))
    )


def local_path(uri) -> Path:
    """Convert a ``file:`` URI to a local path."""
    return Path(urlparse(str(uri)).path)


def _row_sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-8)
    return got == wanted
