"""Apply a dataset's declared schema to raw JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from beatledger.datasets import STRING, Dataset
from beatledger.functions import strict_json
from beatledger.functions.periods import parse_instant
from beatledger.functions.text import has_text


def parse_lines(lines_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse non-blank lines into the bronze columns, keeping their ``source_file``.

    Invalid lines get a rejection ``reason`` and retain their ``json_text``; both are null for valid
    lines. Undeclared fields are dropped, and missing declared fields are null.
    """
    schema = StructType([*dataset.fields, StructField("ingestion_time", STRING)])
    text, parsed = F.col("json_text"), F.col("parsed")
    reason = (
        F.when(~strict_json.was_object(parsed), "not one JSON object")
        .when(~strict_json.fits(parsed, text, schema), "field of the wrong type")
        .when(F.col("ingestion_time").isNull(), "no valid ingestion_time")
    )
    for name in dataset.required:
        reason = reason.when(F.col(f"record.{name}").isNull(), f"no {name}")
    return (
        lines_df.filter(has_text(text))
        .withColumn("parsed", strict_json.parse_object(text, schema))
        .withColumn("record", strict_json.fields_of(parsed))
        .withColumn("ingestion_time", parse_instant(F.col("record.ingestion_time")))
        .withColumn("reason", reason)
        .select(
            *[f"record.{name}" for name in dataset.fields.names],
            "ingestion_time",
            "file_name",
            "source_file",
            "reason",
            F.when(F.col("reason").isNotNull(), text).alias("json_text"),
        )
    )
