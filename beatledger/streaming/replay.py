"""Replay an extract into a lake as a backlog of files for the streams to process in micro-batches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from beatledger.datasets import Dataset
from beatledger.session import map_concurrently
from beatledger.sources.extract import Extract
from beatledger.sources.lake import Lake
from beatledger.streaming.jobs import TriggerConfig

BATCHES = 3
# Each file is read by a single task, so large batches need many files for parallelism.
MAX_ROWS_PER_FILE = 100_000


def replay_bronze(
    extract: Extract, datasets: Sequence[Dataset], batches: int = BATCHES
) -> tuple[Lake, TriggerConfig]:
    """Return a scratch lake with the extract's rows in bronze, and a trigger sized for ``batches`` micro-batches.

    A file can't span micro-batches, so tables with too few files are copied into more. Others are read in place.
    """
    bronze_dfs = {dataset: extract.bronze(dataset) for dataset in datasets}
    file_counts = [len(df.inputFiles()) for df in bronze_dfs.values()]
    row_counts = (
        {dataset: df.count() for dataset, df in bronze_dfs.items()}
        if min(file_counts) < batches
        else {}
    )
    if not any(row_counts.values()):
        return Lake.scratch(extract.spark, extract), TriggerConfig(
            _chunk_size(max(file_counts), batches)
        )
    lake = Lake.scratch(extract.spark)

    def copy_to_bronze(dataset: Dataset) -> int:
        return len(
            lake.bronze(dataset)
            .append(bronze_dfs[dataset], _rows_per_file(row_counts[dataset], batches))
            .inputFiles()
        )

    return lake, TriggerConfig(
        _chunk_size(
            max(map_concurrently(lake.spark, copy_to_bronze, datasets)), batches
        )
    )


def replay_landing(
    extract: Extract, lake: Lake, dataset: Dataset, batches: int = BATCHES
) -> TriggerConfig:
    """Write a dataset's landed lines to the raw zone and return a trigger sized for ``batches`` micro-batches."""
    lines_df = extract.landed_lines([dataset])
    lake.raw.land_bundled(lines_df, _rows_per_file(lines_df.count(), batches))
    return TriggerConfig(
        _chunk_size(len(lake.raw.lines(dataset.name).inputFiles()), batches)
    )


def _rows_per_file(total_rows: int, batches: int) -> int:
    return min(_chunk_size(total_rows, batches), MAX_ROWS_PER_FILE)


def _chunk_size(total: int, num_chunks: int) -> int:
    return max(1, math.ceil(total / num_chunks))
