"""Named queries for the bronze layer.

Load queries copy the extract's landed lines into the raw zone of a scratch lake seeded with the
extract's bronze tables, and load them from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.bronze.inferred import describe_fields, load_inferred
from beatledger.bronze.loading import load_new_folders
from beatledger.bronze.views import flatten_bronze
from beatledger.datasets import (
    CATEGORIES,
    CRIMES,
    DATASETS,
    FORCES,
    LONG,
    SEARCHES,
    STRING,
    Dataset,
    record,
)
from beatledger.operators.counting import count_by
from beatledger.operators.stacking import empty_dataframe, union_by_name
from beatledger.session import map_concurrently
from beatledger.sources.lake import Lake, open_input_tables


def bronze_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the newly landed crimes to bronze, and return the appended rows."""
    return _load_and_flatten(spark, data_dir, CRIMES)


def bronze_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the newly landed searches to bronze, and return the appended rows."""
    return _load_and_flatten(spark, data_dir, SEARCHES)


def bronze_forces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the newly landed force profiles to bronze, and return the appended rows."""
    return _load_and_flatten(spark, data_dir, FORCES)


def bronze_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the newly landed category lists to bronze, and return the appended rows."""
    return _load_and_flatten(spark, data_dir, CATEGORIES)


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four datasets, and return the quarantined lines with their rejection reasons."""
    lake = Lake.restored(open_input_tables(spark, data_dir), DATASETS)

    def load_and_read_quarantine(dataset: Dataset) -> DataFrame:
        load_new_folders(lake, dataset)
        data_type = F.lit(dataset.name).alias("data_type")
        return (
            lake.quarantine(dataset)
            .read()
            .select(data_type, "file_name", "reason", "json_text")
        )

    return union_by_name(map_concurrently(spark, load_and_read_quarantine, DATASETS))


def bronze_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed dataset, declared or not, using schema inference, and describe the stored columns."""
    lake = Lake.scratch(spark)
    lake.raw.land_bundled(open_input_tables(spark, data_dir).landed_lines())

    def load_and_describe(data_type: str) -> DataFrame:
        return describe_fields(load_inferred(lake, data_type)).select(
            F.lit(data_type).alias("data_type"), "*"
        )

    schema = record(
        data_type=STRING,
        column_name=STRING,
        column_type=STRING,
        row_count=LONG,
        filled_rows=LONG,
    )
    return union_by_name(
        [
            empty_dataframe(spark, schema),
            *map_concurrently(spark, load_and_describe, lake.raw.data_types()),
        ]
    )


def crime_lookup_by_id(
    spark: SparkSession, data_dir: str, crime_id: int = 125748786
) -> DataFrame:
    """Find every stored version of one crime. Predicate pushdown skips non-matching row groups."""
    folder = open_input_tables(spark, data_dir).bronze_path(CRIMES)
    if folder is None:
        raise FileNotFoundError(f"no crimes have been loaded under {data_dir}")
    name = Lake.scratch(spark).database.register_folder(
        "bronze_crimes", folder, CRIMES.bronze_schema
    )
    return flatten_bronze(
        spark.sql(
            "SELECT * FROM IDENTIFIER(:name) WHERE id = :id",
            {"name": name, "id": crime_id},
        )
    )


def distinct_search_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bronze searches and count the occurrences of each distinct row."""
    searches_df = open_input_tables(spark, data_dir).bronze(SEARCHES)
    return flatten_bronze(count_by(searches_df, searches_df.columns, "copies"))


def _load_and_flatten(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    lake = Lake.restored(open_input_tables(spark, data_dir), [dataset])
    return flatten_bronze(load_new_folders(lake, dataset))
