"""Reference SQL implementations of the named queries.

Each package stores them in its ``sql`` directory. They use the DuckDB dialect, assume a UTC session
and favor clarity over speed. The tests compare Spark job output against their results. A statement
declares its dependencies in a ``-- uses:`` comment.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether the named query has a reference SQL implementation."""
    return name in _SQL_FILES


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement over views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _resolve_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_steps(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            ctes |= _resolve_steps(dependency)
    return ctes | {name: sql}
