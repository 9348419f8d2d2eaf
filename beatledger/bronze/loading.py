"""Idempotent loads from the raw zone into the bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.bronze.parsing import parse_lines
from beatledger.bronze.progress import loaded_folders, unfinished_bundles
from beatledger.datasets import Dataset
from beatledger.operators.joins import skew_aware_join, filter_by_values
from beatledger.sources.lake import Lake
from beatledger.sources.scratch import cached, materialise


def load_new_folders(
    lake: Lake, dataset: Dataset, reopen: DataFrame | None = None
) -> DataFrame:
    """Load a dataset's raw folders that have no rows in bronze yet, and return the appended rows as stored.

    Loads are atomic, so a folder with any row in bronze is fully loaded, unless it received more lines
    later. List such folders in ``reopen.file_name`` to reprocess them.
    """
    bronze = lake.bronze(dataset)
    loaded_folders_df = loaded_folders(bronze)
    if reopen is not None:
        loaded_folders_df = materialise(
            loaded_folders_df.subtract(reopen.select("file_name"))
        )
    with unfinished_bundles(lake.raw, dataset.name, bronze) as bundles:
        parsed_df = parse_lines(
            lake.raw.lines(dataset.name, loaded_folders_df, bundles), dataset
        )
        return load_parsed(lake, dataset, parsed_df, may_overlap=reopen is not None)


def load_parsed(
    lake: Lake, dataset: Dataset, parsed_df: DataFrame, may_overlap: bool = True
) -> DataFrame:
    """Append valid records to bronze, deduplicated per folder, and quarantine invalid lines.

    Both writes are idempotent. Pass ``may_overlap=False`` only if none of the input folders are already
    in bronze. The quarantine is written first, because a folder that has reached bronze
    is not read again. Returns the rows appended to bronze.
    """
    bronze = lake.bronze(dataset)
    quarantine = lake.quarantine(dataset)
    with cached(parsed_df) as cached_df:
        invalid_df = cached_df.filter(F.isnotnull("reason")).select(
            *quarantine.schema.names
        )
        if quarantine.loads():
            join_keys = ["file_name", "source_file"]
            invalid_df = skew_aware_join(
                invalid_df,
                quarantine.read().select(*join_keys).distinct(),
                join_keys,
                "left_anti",
            )
        # Each task has only a few invalid lines, so rebalance to avoid writing many small files.
        quarantine.append(invalid_df.hint("rebalance"))

        valid_df = cached_df.filter(F.isnull("reason")).select(*bronze.schema.names)
        new_df = valid_df.distinct()
        if may_overlap and bronze.loads():
            new_df = new_df.subtract(
                filter_by_values(bronze.read(), valid_df.select("file_name"))
            )
        return bronze.append(new_df)
