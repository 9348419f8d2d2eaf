"""Lake-wide maintenance tasks."""

from __future__ import annotations

from beatledger.bronze.progress import loaded_folders_table
from beatledger.datasets import DATASETS
from beatledger.gold.star import FACTS
from beatledger.gold.store import GOLD_TABLES
from beatledger.silver.store import RULES
from beatledger.sources.exports import list_unused_exports
from beatledger.sources.lake import Lake
from beatledger.sources.tables import Table

_CATALOG_LAYERS = ("ingest", "silver", "gold", "models")
_MONTHLY_TABLES = {
    *[("silver", dataset.table) for dataset, rules in RULES.items() if rules.monthly],
    *[("gold", gold.name) for gold in GOLD_TABLES.values() if gold.monthly],
    *[("gold", f"fact_{name}") for name in FACTS.values()],
}


def register_all_tables(lake: Lake) -> None:
    """Register every stored table in the catalog, e.g. as ``silver_crimes``. Later writes keep the entries current."""
    lake.register_fetch_log()
    for dataset in DATASETS:
        for layer, table in (
            ("bronze", lake.bronze(dataset)),
            ("quarantine", lake.quarantine(dataset)),
        ):
            if table.path.exists():
                lake.database.register_folder(
                    f"{layer}_{dataset.table}", str(table.path), table.schema
                )
    for name, table in _discover_tables(lake, *_CATALOG_LAYERS).items():
        lake.database.register(name, table)


def list_superseded_folders(lake: Lake) -> list[str]:
    """List folders left by old snapshots and interrupted writes. None is referenced by the lake's catalog entries.

    The library never deletes them, because it cannot tell whether they still have active readers.
    """
    progress_tables = (
        loaded_folders_table(lake.bronze(dataset)) for dataset in DATASETS
    )
    tables = [
        *_discover_tables(lake, *_CATALOG_LAYERS, "state").values(),
        *filter(Table.snapshot, progress_tables),
    ]
    for table in tables:
        table.announce()
    return [
        folder for table in tables for folder in table.superseded()
    ] + list_unused_exports(lake.root / "exports")


def _discover_tables(lake: Lake, *layers: str) -> dict[str, Table]:
    tables = {}
    for layer in layers:
        for name in (lake.root / layer).children():
            if lake.table(layer, name).snapshot():
                open_table = (
                    lake.monthly_table
                    if (layer, name) in _MONTHLY_TABLES
                    else lake.table
                )
                tables[f"{layer}_{name}"] = open_table(layer, name)
    return tables
