"""Convert data from a legacy pipeline to raw zone lines (``data_type``, ``file_name``, ``json_text``).

Imported records enter the lake through the raw zone, so they go through the same validation as any other record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.datasets import Dataset
from beatledger.sources.raw_zone import LINE_COLUMNS

# By default Spark writes timestamps with only millisecond precision.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_folder_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the lines of files laid out as ``<root>/<data_type>/<file_name>/*.json``."""
    lines_df = spark.read.text(
        root, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    # The path is a URI, where "+" is literal. Escape it so that url_decode doesn't turn it into a space.
    path_parts = F.split(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))), "/"
    )
    return lines_df.select(
        F.element_at(path_parts, -3), F.element_at(path_parts, -2), "value"
    ).toDF(*LINE_COLUMNS)


def table_to_json_lines(df: DataFrame, dataset: Dataset, file_name: str) -> DataFrame:
    """Serialise a bronze table to JSON lines. Its inferred schema may omit declared fields or have extra ones.

    Rows must have an ``ingestion_time``. ``file_name`` is the default for rows without a folder name of their own.
    """
    file_name_cols = [F.col("file_name")] if "file_name" in df.columns else []
    json_text = F.to_json(F.struct("*"), _MICROSECOND_TIMESTAMP_OPTIONS)
    return df.select(
        F.lit(dataset.name), F.coalesce(*file_name_cols, F.lit(file_name)), json_text
    ).toDF(*LINE_COLUMNS)
