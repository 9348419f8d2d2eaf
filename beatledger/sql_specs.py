"""Reference SQL for validating query results against an independent engine.

Each ``sql/<name>.sql`` file sits next to the query of the same name and defines its expected result in simple
DuckDB SQL over the tables of an extract. A ``-- uses: a, b`` directive includes other files as CTEs with
those names. ``-- uses: a = b`` substitutes ``b`` for ``a`` in everything that follows.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)\n", re.MULTILINE)


def spec_names() -> list[str]:
    """Return the names of all SQL specs, including those used only as dependencies."""
    return sorted(_find_sql_files())


def build_sql_spec(name: str, outer_ctes: Collection[str] = ()) -> str:
    """Build the SQL for a spec, prepending a CTE for each dependency that is not already in ``outer_ctes``."""
    sql_text = _find_sql_files()[name].read_text(encoding="utf-8")
    in_scope = set(outer_ctes)
    ctes = []
    for directive in _USES_PATTERN.findall(sql_text):
        for dependency in directive.split(", "):
            alias, _, source = dependency.partition(" = ")
            if alias not in in_scope:
                body = (
                    f"SELECT * FROM {source}\n"
                    if source in in_scope
                    else build_sql_spec(source or alias, in_scope)
                )
                ctes.append(f"{alias} AS (\n{body})")
                in_scope.add(alias)
    statement = _USES_PATTERN.sub("", sql_text)
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})\n"
        if ctes
        else statement
    )


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
