"""Independent DuckDB SQL implementations of the queries, used to test the Spark code.

Each `.sql` file next to a query contains one SELECT. A `-- uses: a, b` line declares other SQL
files that it references as tables. `b as c` substitutes file `b` wherever `c` is referenced, which
lets the cleaning rules run on a different input.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the named SQL file exists. Sampling and model fitting have no SQL version."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the named SQL file as a single statement that depends only on the source tables."""
    return with_dependencies(_read_sql_file(name))


def with_dependencies(query: str) -> str:
    """Prepend a query's transitive dependencies as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}
    _collect_dependencies(query, ctes)
    if not ctes:
        return query
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})"


def _collect_dependencies(query: str, ctes: dict[str, str]) -> None:
    for line in _USES_PATTERN.findall(query):
        for dependency in line.split(", "):
            name, _, alias = dependency.partition(" as ")
            if (alias or name) not in ctes:
                body = _read_sql_file(name)
                _collect_dependencies(body, ctes)
                ctes[alias or name] = body


def _read_sql_file(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
