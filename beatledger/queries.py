"""Registry of named queries. Each takes a session and a lake or extract folder, and returns a DataFrame.

Queries never modify the rows in that folder. Those that write tables use a scratch lake, so they act as
a dry run of the job. See ``beatledger.plans.runs`` for the entry points that persist changes to a lake.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "ingest",
    "bronze",
    "silver",
    "gold",
    "plans",
    "streaming",
    "quality",
    "reports",
    "maps",
    "models",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every topic's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"beatledger.{topic}.queries") for topic in TOPICS
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
