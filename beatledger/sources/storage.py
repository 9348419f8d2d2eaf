"""File system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# The placeholder Spark uses in partition paths for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StoragePath:
    """A path on any file system that Spark can access: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._path

    def __truediv__(self, child: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._path}/{child}")

    def qualified(self) -> StoragePath:
        """Return the absolute path including its scheme, as the catalog requires."""
        file_system, path = self.resolve()
        return StoragePath(self.spark, file_system.makeQualified(path).toString())

    def exists(self) -> bool:
        file_system, path = self.resolve()
        return file_system.exists(path)

    def children(self, prefix: str = "") -> list[str]:
        """Return the sorted child names that start with ``prefix``, or an empty list if the folder is missing."""
        file_system, path = self.resolve()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if name.startswith(prefix))

    def count_numbered(self, name_fn: Callable[[int], str]) -> int:
        """Count children numbered from 1 without gaps, using exponential search instead of a directory listing."""
        upper_bound = 1
        while (self / name_fn(upper_bound)).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not (self / name_fn(n)).exists(),
        )

    def make_folder(self) -> None:
        file_system, path = self.resolve()
        file_system.mkdirs(path)

    def read_text(self) -> str:
        file_system, path = self.resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file at this path, which must not already exist."""
        file_system, path = self.resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: StoragePath) -> None:
        """Rename this file or folder, raising ``FileExistsError`` if the target exists."""
        file_system, path = self.resolve()
        _, target_path = target.resolve()
        if file_system.exists(target_path):
            raise FileExistsError(
                f"{target} exists already: another job wrote to the table meanwhile"
            )
        if not file_system.rename(path, target_path):
            raise OSError(f"could not rename {self} to {target}")

    def remove(self) -> None:
        """Delete this folder recursively. Use only for unpublished data that the caller has just written."""
        file_system, path = self.resolve()
        file_system.delete(path, True)

    def resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the underlying Hadoop ``FileSystem`` and ``Path`` objects."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a streaming file reader that, unlike Spark's default, doesn't ignore files over a week old."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
