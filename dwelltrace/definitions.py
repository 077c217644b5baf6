"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each definition lives in the `sql` directory next to the query's code and favors simplicity over
scalability. Tests compare the output of the Spark jobs against them. A `-- uses: a, b` line makes
other definitions available as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_definition(name: str) -> bool:
    """Return whether the query `name` has a reference SQL definition."""
    return name in _SQL_FILES


def load_query_sql(name: str) -> str:
    """Build a single SQL statement for the query `name`, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
