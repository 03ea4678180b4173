"""Reference queries in DuckDB SQL that define the expected output of the jobs.

Each query lives in a ``sql`` directory next to its job, targets the default business day, and is
written for clarity rather than speed. The tests compare job output against these queries. A file's
``-- uses:`` line lists the other files that it reads as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def exists(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build a self-contained query from the named file, inlining its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _collect_ctes(name: str, ctes: dict[str, str]) -> None:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
        for dependency in line.split(", "):
            if dependency not in ctes:
                _collect_ctes(dependency, ctes)
    ctes[name] = sql
