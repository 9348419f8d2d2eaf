"""Test helpers for measuring shuffle volume using large synthetic records."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import crime, create_table_df

LARGE_RECORD_COUNT = 500
_ID_BYTES = 4_096


def generate_large_crime_records(spark: SparkSession, **fields) -> DataFrame:
    """Generate bronze crime records with incompressible persistent IDs long enough to dominate shuffle size."""
    long_id_sql = f"array_join(transform(sequence(1, {_ID_BYTES // 64}), n -> sha2(concat(id, ' ', n), 256)), '')"
    id_col = F.expr(f"explode(sequence(1L, {LARGE_RECORD_COUNT}))")
    crimes_df = create_table_df(spark, "crimes", [crime(0, **fields)]).withColumn(
        "id", id_col
    )
    return crimes_df.withColumn("persistent_id", F.expr(long_id_sql))


@contextmanager
def shuffling_at_most(spark: SparkSession, times: float) -> Iterator[None]:
    """Assert that the shuffle files left by the block total at most ``times`` times the test dataset size.

    The test dataset is the output of ``generate_large_crime_records``.
    """
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        file_sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size
        return file_sizes

    existing_files = get_shuffle_file_sizes()
    yield
    assert (
        sum(
            size
            for file, size in get_shuffle_file_sizes().items()
            if file not in existing_files
        )
        / (LARGE_RECORD_COUNT * _ID_BYTES)
        <= times
    )
