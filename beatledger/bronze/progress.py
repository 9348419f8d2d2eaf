"""Track incremental load progress per table, to avoid rescanning processed raw files and existing rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from beatledger.operators.stacking import union_by_name
from beatledger.sources.raw_zone import RawZone
from beatledger.sources.tables import AppendTable, Table


def loaded_folders_table(table: AppendTable) -> Table:
    """Return the state table that stores the result of ``loaded_folders``."""
    return Table(table.path / "_folders")


def loaded_folders(table: AppendTable) -> DataFrame:
    """Return a table's distinct ``file_name`` values, scanning only loads added since the last call."""
    state = loaded_folders_table(table)
    loads = table.numbered_loads()
    snapshot = state.snapshot()
    new_loads = [
        path
        for number, path in loads.items()
        if not snapshot or number > snapshot.inputs["load"]
    ]
    folders_df = union_by_name(
        [
            table.read(new_loads).select("file_name"),
            *([state.read(snapshot)] if snapshot else []),
        ]
    )
    if not new_loads:
        return folders_df
    state.replace(folders_df.distinct(), {"load": max(loads)})
    return state.read()


@contextmanager
def unfinished_bundles(
    raw: RawZone, data_type: str, table: AppendTable
) -> Iterator[list[str]]:
    """Yield the bundles not yet fully loaded into a table, and mark them finished if the block succeeds."""
    log_dir = table.path / "_finished_bundles"
    finished = {
        name
        for log_file in log_dir.children()
        for name in (log_dir / log_file).read_text().splitlines()
    }
    bundles = [name for name in raw.bundle_files(data_type) if name not in finished]
    yield bundles
    if bundles:
        (log_dir / uuid.uuid4().hex).write_bytes("\n".join(bundles).encode())
