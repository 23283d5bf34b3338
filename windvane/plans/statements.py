"""DuckDB reference queries for validating job output on small datasets.

A statement may begin with a ``-- uses: a, b`` line, which declares other statements that it reads
as tables.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _collect_with_dependencies(name: str, statements: dict[str, str]) -> dict[str, str]:
    """Add a statement's SQL to ``statements``, after the SQL of all its dependencies."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_with_dependencies(dependency, statements)
    statements.setdefault(name, sql)
    return statements


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build the full query with its CTEs. Snapshot tables must be registered under their names."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_with_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
