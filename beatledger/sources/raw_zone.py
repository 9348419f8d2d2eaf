"""The raw zone: JSON lines as they landed, before any schema is applied.

Lines are stored in two layouts, which all readers treat the same way:

* ``fetches/data_type=<dataset>/file_name=<folder>/`` is one folder of JSON lines per fetch. API
  responses land in this layout.
* ``bundles/data_type=<dataset>/`` holds large JSON files in which every line includes its folder name.
  Backfills of many small fetches use this layout, because per-folder overhead would dominate their cost.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.datasets import STRING, record
from beatledger.operators.joins import skew_aware_join, filter_by_values
from beatledger.operators.stacking import empty_dataframe, union_by_name
from beatledger.session import unless_configured
from beatledger.sources.storage import StoragePath, file_stream_reader

FOLDER = ("data_type", "file_name")
LINE_COLUMNS = (*FOLDER, "json_text")

_LINE_WITH_SOURCE_SCHEMA = record(
    data_type=STRING, file_name=STRING, json_text=STRING, source_file=STRING
)
_FETCH_READ_OPTIONS = {
    "format": "text",
    "schema": record(json_text=STRING, file_name=STRING),
    "lineSep": "\n",
}
_BUNDLE_READ_OPTIONS = {
    "format": "json",
    "schema": record(file_name=STRING, json_text=STRING),
    "mode": "FAILFAST",
}
# The binaryFile source lists files without opening them, as long as the content column is not selected.
_FETCH_LISTING_OPTIONS = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp_ltz, length long, content binary, file_name string",
}

# On a mounted file system Hadoop would otherwise add a checksum file to each of the many small fetch folders.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class RawZone:
    """Reads and writes raw JSON lines under one root folder."""

    def __init__(self, path: StoragePath):
        self.spark = path.spark
        self.fetches = path / "fetches"
        self.bundles = path / "bundles"

    def land(self, lines_df: DataFrame) -> None:
        """Append lines (``data_type``, ``file_name``, ``json_text``), partitioned by dataset and folder name."""
        writer = (
            lines_df.select(*LINE_COLUMNS)
            .write.mode("append")
            .options(**_NO_CHECKSUM_OPTIONS)
        )
        writer.partitionBy(*FOLDER).text(str(self.fetches))

    def land_bundled(self, lines_df: DataFrame, lines_per_file: int = 0) -> None:
        """Write the lines of many folders to a few large files. A ``lines_per_file`` of 0 means no limit."""
        writer = (
            lines_df.select(*LINE_COLUMNS)
            .write.mode("append")
            .option("maxRecordsPerFile", lines_per_file)
        )
        writer.partitionBy("data_type").json(str(self.bundles))

    def data_types(self) -> list[str]:
        """List the dataset names in the raw zone, including undeclared ones."""
        return sorted(
            _list_dataset_folders(self.fetches) | _list_dataset_folders(self.bundles)
        )

    def folders(self, data_type: str) -> DataFrame:
        """Return a dataset's distinct folder names in a ``file_name`` column."""
        listing_df = self._read(self.fetches, data_type, _FETCH_LISTING_OPTIONS)
        bundles_df = self._read(self.bundles, data_type, _BUNDLE_READ_OPTIONS)
        return union_by_name([listing_df, bundles_df]).select("file_name").distinct()

    def bundle_files(self, data_type: str) -> list[str]:
        """List a dataset's bundle file names. Bundles are immutable once written."""
        folder = _list_dataset_folders(self.bundles).get(data_type)
        names = StoragePath(self.spark, folder).children() if folder else []
        return [name for name in names if not name.startswith(("_", "."))]

    def lines(
        self,
        data_type: str,
        skip: DataFrame | None = None,
        bundles: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a dataset's lines with their ``source_file``, excluding the folders in ``skip.file_name``.

        Skipped fetch folders are listed but not read. ``skip`` must have no duplicates and should be materialised,
        so that Spark knows its size and can broadcast it instead of shuffling the lines. If ``bundles`` is given,
        only that subset of ``bundle_files`` is opened.
        """
        fetches_df = self._read(self.fetches, data_type, _FETCH_READ_OPTIONS)
        bundles_df = self._read(self.bundles, data_type, _BUNDLE_READ_OPTIONS, bundles)
        if skip is not None:
            bundles_df = skew_aware_join(bundles_df, skip, ["file_name"], "left_anti")
            if data_type in _list_dataset_folders(self.fetches):
                listing_df = self._read(
                    self.fetches, data_type, _FETCH_LISTING_OPTIONS
                ).select("file_name")
                fetches_df = filter_by_values(
                    fetches_df, listing_df.join(skip, "file_name", "left_anti")
                )
        return fetches_df.unionByName(bundles_df)

    def all_lines(self, data_types: Iterable[str] | None = None) -> DataFrame:
        """Read the lines of the given datasets. Defaults to all datasets."""
        names = self.data_types() if data_types is None else data_types
        return union_by_name(
            [
                empty_dataframe(self.spark, _LINE_WITH_SOURCE_SCHEMA),
                *map(self.lines, names),
            ]
        )

    def landed_in(self, folders_df: DataFrame) -> DataFrame:
        """Read the lines that ``land`` wrote to the folders in ``folders_df.file_name``."""
        dfs = [
            self._read(self.fetches, name, _FETCH_READ_OPTIONS)
            for name in _list_dataset_folders(self.fetches)
        ]
        if not dfs:
            return empty_dataframe(self.spark, _LINE_WITH_SOURCE_SCHEMA)
        return filter_by_values(union_by_name(dfs), folders_df.select("file_name"))

    def line_stream(self, data_type: str, files_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame of a declared dataset's lines with their ``source_file``."""
        streams = []
        for root, options in (
            (self.fetches, _FETCH_READ_OPTIONS),
            (self.bundles, _BUNDLE_READ_OPTIONS),
        ):
            folder = root / f"data_type={data_type}"
            folder.make_folder()
            stream_df = file_stream_reader(self.spark, files_per_batch).load(
                str(folder), **options
            )
            streams.append(_with_source_metadata(stream_df, data_type))
        return union_by_name(streams)

    def _read(
        self,
        root: StoragePath,
        data_type: str,
        options: dict,
        files: Sequence[str] | None = None,
    ) -> DataFrame:
        folder = _list_dataset_folders(root).get(data_type)
        paths = [folder] if files is None else [f"{folder}/{name}" for name in files]
        if folder is None or not paths:
            return empty_dataframe(self.spark, _LINE_WITH_SOURCE_SCHEMA)
        # Cap the listing parallelism; by default Spark would launch one task per folder.
        with unless_configured(
            self.spark,
            {
                _LISTING_PARALLELISM_SETTING: str(
                    self.spark.sparkContext.defaultParallelism
                )
            },
        ):
            return _with_source_metadata(
                self.spark.read.load(paths, **options), data_type
            )


def _list_dataset_folders(root: StoragePath) -> dict[str, str]:
    prefix = "data_type="
    return {
        unquote(name.removeprefix(prefix)): str(root / name)
        for name in root.children(prefix)
    }


def _with_source_metadata(df: DataFrame, data_type: str) -> DataFrame:
    metadata_cols = {
        "data_type": F.lit(data_type),
        "source_file": F.col("_metadata.file_path"),
    }
    # Partition paths don't distinguish an empty string from null.
    return df.withColumns(metadata_cols).fillna({"file_name": ""})
