"""Corpus readers and column expressions shared by the operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def read_tokenizer(name_or_path: str) -> str:
    """Read a tokenizer's JSON definition. A bare file name is resolved against ``TOKENIZER_DIR``.

    The JSON is shipped in the task closure, so executors don't need access to the file.
    """
    path = (
        name_or_path
        if os.path.dirname(name_or_path)
        else os.path.join(os.environ["TOKENIZER_DIR"], name_or_path)
    )
    with open(path, encoding="utf-8") as source:
        return source.read()


def to_valid_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def to_utf8_bytes(column: str = "text") -> Column:
    """Convert a column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold using CRC32. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting columns with the same names."""
    temp_name = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def unwrap(
    df: DataFrame, struct_name: str, result_cols: dict[str, Column]
) -> DataFrame:
    """Select the fields of ``struct_name`` plus ``result_cols``, which replace fields with the same names."""
    result_names = {name.lower() for name in result_cols}
    passthrough_cols = {
        name: F.col(struct_name)[name]
        for name in df.schema[struct_name].dataType.names
        if name.lower() not in result_names
    }
    return df.select(
        [
            column.alias(name)
            for name, column in (passthrough_cols | result_cols).items()
        ]
    )
