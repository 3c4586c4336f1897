"""Load the DuckDB reference SQL used to independently verify query results.

Each statement lives in ``sql/<query>.sql``. A directive such as ``-- uses: people, jobs`` lists
its dependencies in ``sql/shared``, which are inlined as common table expressions (CTEs). The form
``file as table`` aliases the CTE so that it substitutes for that table.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def _collect_dependencies(
    path: Path, shared_paths: dict[str, Path], ctes: dict[str, str]
) -> str:
    """Return a file's SQL, recursively adding its dependencies to ``ctes`` in topological order."""
    sql = path.read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    for dependency in uses_match[1].split(", ") if uses_match else ():
        file_stem = dependency.split()[0]
        cte_name = dependency.split()[-1]
        if cte_name not in ctes:
            ctes[cte_name] = _collect_dependencies(
                shared_paths[file_stem], shared_paths, ctes
            )
    return sql


def load_statement(path: Path) -> str:
    """Load a SQL statement with its dependencies prepended as CTEs."""
    shared_paths = {
        f.stem: f
        for folder in (SQL_FOLDER, path.parent)
        for f in folder.glob("shared/*.sql")
    }
    ctes: dict[str, str] = {}
    sql = _collect_dependencies(path, shared_paths, ctes)
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})" if ctes else sql
