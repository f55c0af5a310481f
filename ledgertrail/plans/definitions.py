"""Reference implementations of the plans in plain DuckDB SQL over the same tables.

These are deliberately naive: they enumerate every chain and join on account alone. The tests compare
the Spark results against them. Each file in `sql` is one SELECT, and `sql/shared` holds the shared
CTEs. Two comment directives declare dependencies between the files:

    -- reads: link, limits               the other files that this one references as tables
    -- with: limits = wide_net_limits    overrides a direct or transitive dependency with another file
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_definitions(folders: Sequence[Path] = (SQL_FOLDER,)) -> dict[str, str]:
    """Return the SQL statement for every query in `folders`, keyed by name."""
    return {
        file.stem: build_definition(file.stem, folders)
        for folder in folders
        for file in sorted(folder.glob("*.sql"))
    }


def build_definition(name: str, folders: Sequence[Path] = (SQL_FOLDER,)) -> str:
    """Build a self-contained SQL statement for a query or shared CTE, including its dependencies."""
    files = {file.stem: file for folder in folders for file in folder.rglob("*.sql")}
    query_sql = files[name].read_text()
    overrides = dict(re.findall(r"^-- with: (\w+) = (\w+)$", query_sql, re.MULTILINE))
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for cte_name in _parse_dependencies(sql):
            if cte_name in ctes:
                continue
            source_name = overrides.get(cte_name, cte_name)
            body = files[source_name].read_text()
            if "-- with:" in body:
                body = build_definition(source_name, folders)
            else:
                add_dependencies(body)
            ctes[cte_name] = body

    add_dependencies(query_sql)
    ctes[name] = query_sql
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body.strip()}\n)"
        for cte_name, body in ctes.items()
    )
    return f"WITH RECURSIVE {cte_sql}\nSELECT * FROM {name}"


def _parse_dependencies(sql: str) -> list[str]:
    match = re.search(r"^-- reads: (.+)$", sql, re.MULTILINE)
    return match.group(1).split(", ") if match else []
