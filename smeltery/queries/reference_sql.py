"""Reference DuckDB SQL queries that define each job's expected output for tests.

Each query lives in ``sql/<name>.sql`` and reads the data directory's tables by name. A
``-- uses: a, b`` line declares other queries as dependencies, which are included as CTEs.
``${name}`` inlines a query, so that it reads any tables overridden by an enclosing ``WITH``.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def reference_sql(name: str, outer_ctes: Collection[str] = ()) -> str:
    """Build the named query with its dependencies as CTEs, skipping those in ``outer_ctes``."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)", sql, re.MULTILINE):
            for dependency in line.split(", "):
                if dependency not in ctes and dependency not in outer_ctes:
                    add_cte(dependency)
        overrides = re.findall(r"(\w+) AS \(FROM \w+\)", sql)
        sql = re.sub(
            r"\$\{(\w+)\}", lambda match: reference_sql(match[1], overrides), sql
        )
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
