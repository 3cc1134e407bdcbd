"""Reference SQL definitions for validating query results against DuckDB.

Each file in `sql` is one SELECT over the exported tables, written for clarity rather than speed. A line
`-- uses: a, b` declares its dependencies on other SQL files.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_definitions() -> set[str]:
    """Return the names of the queries and intermediate results that have a SQL definition."""
    return {
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    }


def build_sql(name: str) -> str:
    """Build a single SQL statement for a definition, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {name: sql}
