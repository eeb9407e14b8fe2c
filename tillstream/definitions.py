"""Reference implementations of the exact queries in plain DuckDB SQL.

The statements are in the ``sql`` directory next to each query's code. They favour clear correctness
over performance, and the tests validate the Spark jobs against them. A statement can select from
any other by its file name.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def build_reference_sql(name: str, given: Collection[str] = ()) -> str:
    """Build the query for ``name``, inlining as CTEs all dependencies except input tables and those in ``given``."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", _text(current))
        dependencies[current] = [
            table for table in tables if table in SQL_FILES and table not in given
        ]
        pending += [
            table for table in dependencies[current] if table not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_text(cte_name)})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _text(name: str) -> str:
    return SQL_FILES[name].read_text(encoding="utf-8")
