"""Completeness checks that count null and blank values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from beatledger.datasets import STRING, Dataset, leaf_fields
from beatledger.functions.text import sql_name, quote_sql_string
from beatledger.ingest.fetch_log import folder_cities


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and each column's count of null, empty or space-only values."""
    count_exprs = [
        f"count_if({sql_name(field.name)} IS NULL OR {_is_blank(sql_name(field.name), field.dataType)}) "
        f"AS {sql_name(field.name + '_null_or_blank')}"
        for field in df.schema
    ]
    return df.selectExpr("count(*) AS row_count", *count_exprs)


def compute_completeness_by_city(
    bronze: DataFrame, dataset: Dataset, fetch_log: DataFrame
) -> DataFrame:
    """Return row, null and blank counts for each city and schema field.

    All fields are counted as columns in a single pass, and unpivoted only after aggregating by city.
    """
    count_conditions = {"row_count": "true"}
    stack_rows = []
    for index, (path, data_type) in enumerate(leaf_fields(dataset.fields)):
        count_conditions[f"null_{index}"] = f"{sql_name(*path)} IS NULL"
        count_conditions[f"blank_{index}"] = _is_blank(sql_name(*path), data_type)
        stack_rows.append(
            f"{quote_sql_string('.'.join(path))}, row_count, null_{index}, blank_{index}"
        )
    per_folder = bronze.groupBy("file_name").agg(
        *[
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        ]
    )
    per_city = (
        per_folder.join(folder_cities(fetch_log), "file_name", "left")
        .groupBy("city")
        .agg(*[F.expr(f"sum({name}) AS {name}") for name in count_conditions])
    )
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (field, row_count, null_count, blank_count)"
    return per_city.selectExpr("city", stack_expr)


def _is_blank(column: str, data_type: DataType) -> str:
    return f"trim({column}) = ''" if data_type == STRING else "false"
