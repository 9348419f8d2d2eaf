"""Load raw JSON lines using schema inference.

Used for datasets without a declared schema, and for fields that the declared schemas drop. Schema
evolution is additive: new fields are added, and existing fields keep their original type.
Lines that don't match the schema or aren't JSON objects are preserved in ``unparsed_line``.
"""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StructType,
    VariantType,
)

from beatledger.bronze.progress import loaded_folders, unfinished_bundles
from beatledger.datasets import STRING, leaf_fields, record
from beatledger.functions import strict_json
from beatledger.functions.text import has_text, sql_name, quote_sql_string
from beatledger.sources.lake import Lake
from beatledger.sources.tables import AppendTable

MAX_SCHEMA_CHARS = 1_000_000

_METADATA_SCHEMA = record(file_name=STRING, unparsed_line=STRING)
_QUOTED_NAME_OR_OBJECT = re.compile(r"(`[^`]*`)|OBJECT<")


def inferred_table(lake: Lake, data_type: str) -> AppendTable:
    """Return a dataset's table of ``file_name``, ``unparsed_line`` and a ``record`` struct of inferred fields."""
    table = AppendTable(
        lake.root / "bronze_inferred" / f"dataset-{quote(data_type, safe='')}",
        _METADATA_SCHEMA,
    )
    loads = table.loads()
    return (
        AppendTable(table.path, lake.spark.read.parquet(loads[-1]).schema)
        if loads
        else table
    )


def load_inferred(lake: Lake, data_type: str) -> AppendTable:
    """Append all non-blank lines from raw folders that have not been loaded yet."""
    table = inferred_table(lake, data_type)
    loaded_folders_df = loaded_folders(table) if table.loads() else None
    with unfinished_bundles(lake.raw, data_type, table) as bundles:
        return _append_inferred(
            table,
            lake.raw.lines(data_type, loaded_folders_df, bundles).filter(
                has_text("json_text")
            ),
        )


def _append_inferred(table: AppendTable, lines_df: DataFrame) -> AppendTable:
    text, parsed = F.col("json_text"), F.col("parsed")
    inferred = infer_fields(lines_df)
    schema = merge_types(
        table.schema["record"].dataType if "record" in table.schema.names else None,
        inferred,
    )
    is_invalid = ~strict_json.was_object(parsed) | strict_json.lost_values(parsed)
    for name in _find_case_conflicts(inferred, schema):
        is_invalid |= text.contains(f'"{name}"')

    columns = [F.col("file_name"), F.when(is_invalid, text).alias("unparsed_line")]
    if schema.names:
        values = [
            strict_json.fields_of(parsed)[name].alias(name) for name in schema.names
        ]
        columns.append(
            F.when(strict_json.was_object(parsed), F.struct(*values)).alias("record")
        )
    df = lines_df.withColumn(
        "parsed", strict_json.parse_object(text, schema, fractions_as_text=False)
    ).select(*columns)
    evolved_table = AppendTable(table.path, df.schema)
    evolved_table.append(df)
    return evolved_table


def infer_fields(lines_df: DataFrame) -> StructType:
    """Infer a schema from the fields that are non-null in any line. Conflicting types fall back to string."""
    text = F.col("json_text")
    objects_df = lines_df.filter(text.rlike(r"\A\s*\{"))
    schema = F.schema_of_variant_agg(F.try_parse_json(text))
    (schema_text,) = objects_df.select(schema.substr(1, MAX_SCHEMA_CHARS + 1)).first()
    if len(schema_text) > MAX_SCHEMA_CHARS:
        raise ValueError(
            "the lines have too many different fields for a table; are values used as field names?"
        )
    ddl = _QUOTED_NAME_OR_OBJECT.sub(lambda match: match[1] or "STRUCT<", schema_text)
    return _to_storage_type(DataType.fromDDL(ddl)) or record()


def merge_types(existing: DataType | None, inferred: DataType) -> DataType:
    """Recursively add newly inferred fields to the existing type, if there is one.

    Spark can't store names that differ only in case. Prefer the existing name, then the lower-case one.
    """
    if existing is not None and type(existing) is not type(inferred):
        return existing
    if isinstance(inferred, ArrayType):
        return ArrayType(
            merge_types(
                existing.elementType if existing else None, inferred.elementType
            )
        )
    if not isinstance(inferred, StructType):
        return inferred
    fields = {field.name: field.dataType for field in existing or []}
    canonical_names = {
        name.lower(): name for name in [*sorted(inferred.names), *fields]
    }
    for field in inferred:
        if canonical_names[field.name.lower()] == field.name:
            fields[field.name] = merge_types(fields.get(field.name), field.dataType)
    return record(**fields)


def describe_fields(table: AppendTable) -> DataFrame:
    """Return one row per leaf column with its type, total row count and non-null count."""
    columns = [
        f"named_struct('column_name', {quote_sql_string('.'.join(path))}, 'column_type', {quote_sql_string(dtype.simpleString())}, "
        f"'row_count', count(*), 'filled_rows', count({sql_name(*path)}))"
        for path, dtype in leaf_fields(table.schema)
    ]
    return (
        table.read()
        .selectExpr(f"array({', '.join(columns)}) AS columns")
        .select(F.inline("columns"))
    )


def _to_storage_type(dtype: DataType) -> DataType | None:
    """Map an inferred type to its storage type, or ``None`` if no value was ever present."""
    if isinstance(dtype, StructType):
        fields = {
            field.name: storage_type
            for field in dtype
            if (storage_type := _to_storage_type(field.dataType))
        }
        return record(**fields) if fields else None
    if isinstance(dtype, ArrayType):
        return ArrayType(_to_storage_type(dtype.elementType) or STRING)
    return {NullType: None, VariantType: STRING, DecimalType: DoubleType()}.get(
        type(dtype), dtype
    )


def _find_case_conflicts(inferred: DataType, stored: DataType) -> set[str]:
    """Recursively find inferred field names dropped because they differ from a stored name only in case."""
    if isinstance(inferred, ArrayType) and isinstance(stored, ArrayType):
        return _find_case_conflicts(inferred.elementType, stored.elementType)
    if not (isinstance(inferred, StructType) and isinstance(stored, StructType)):
        return set()
    conflicts = set(inferred.names) - set(stored.names)
    for name in set(inferred.names) - conflicts:
        conflicts |= _find_case_conflicts(
            inferred[name].dataType, stored[name].dataType
        )
    return conflicts
