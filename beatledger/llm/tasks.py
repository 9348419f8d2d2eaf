"""Helpers for running this package's Python code in Spark tasks on size-limited Arrow batches.

Python workers are reused across tasks and operators, so each task releases unused Arrow memory when it finishes.
"""

from __future__ import annotations

import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatledger.llm.corpus import with_struct_fields

# One sequence of values per field, in schema order.
Columns = Iterable[pa.Array | np.ndarray | list | tuple]

SLICE_BYTES = 8 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_BATCH = 2_000
_PACKAGE = Path(__file__).parents[1]
_contexts_with_package = WeakSet()
_package_lock = Lock()


def add_columns(
    df: DataFrame,
    source: Column,
    func_factory: Callable[[], Callable[[pa.Array], Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns by applying a function to slices of ``source``. Each task creates it with ``func_factory()``.

    Only ``source`` is sent to Python, and the UDF is pruned if its output is unused.
    """
    arrow_schema = _prepare(df.sparkSession, schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for values in split_batch(batch, slice_bytes):
                yield _record_batch(func(values), arrow_schema).to_struct_array()
        del func
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimiser does not evaluate it for a filter and again for the projection.
    return with_struct_fields(
        df, F.arrow_udf(compute, schema).asNondeterministic()(source)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition with a generator that consumes record batches and yields columns."""
    arrow_schema = _prepare(df.sparkSession, schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(part for batch in batches for part in split_batch(batch)):
            yield _record_batch(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(compute, schema)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
    rows_per_batch: int = _ROWS_PER_BATCH,
) -> DataFrame:
    """Map each partition with a generator of tuples, for expensive per-row work. Rows are transferred in batches."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffer_bytes = [], 0
        for row in func(row for batch in batches for row in iter_rows(batch)):
            buffer.append(row)
            buffer_bytes += sum(
                len(value) for value in row if isinstance(value, (bytes, str))
            )
            if len(buffer) >= rows_per_batch or buffer_bytes >= SLICE_BYTES:
                yield zip(*buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield zip(*buffer)

    return map_batches(df, compute, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key_cols: list[str],
    func: Callable[[pa.Table, pa.Table], list[tuple]],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames and apply ``func`` for each key present in both. The caller must keep groups small."""
    arrow_schema = _prepare(left.sparkSession, schema)

    def compute(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        results = (
            func(left_rows, right_rows) if len(left_rows) and len(right_rows) else []
        )
        return pa.Table.from_batches(
            [_record_batch(zip(*results), arrow_schema)] if results else [],
            arrow_schema,
        )

    return (
        left.groupBy(*key_cols)
        .cogroup(right.groupBy(*key_cols))
        .applyInArrow(compute, schema)
    )


def split_batch(
    batch: pa.Array | pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Recursively halve a batch until each slice fits in ``max_bytes`` or is a single row."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from split_batch(batch[: len(batch) // 2], max_bytes)
        yield from split_batch(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def iter_rows(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples."""
    return zip(*[column.to_pylist() for column in batch.columns])


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def buffer_to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a data buffer and byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def binary_array_to_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array. Inverse of ``buffer_to_binary_array``."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _prepare(spark: SparkSession, schema: str) -> pa.Schema:
    _distribute_package(spark)
    # With Spark's default limit, a batch of documents can use 64 MB off-heap and as much again in Python.
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, SLICE_BYTES * 3 // 4)
    return to_arrow_schema(StructType.fromDDL(schema))


def _distribute_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once per SparkContext, so it does not need to be installed there."""
    with _package_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        # Spark keeps distributed files in this directory for the lifetime of the application.
        path = Path(
            SparkFiles.getRootDirectory(), f"{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
        )
        with zipfile.ZipFile(path, "x", strict_timestamps=False) as archive:
            for source in _PACKAGE.rglob("*.py"):
                archive.write(source, source.relative_to(_PACKAGE.parent))
        spark.sparkContext.addPyFile(str(path))
        _contexts_with_package.add(spark.sparkContext)
