"""Reference queries for the jobs, in plain DuckDB SQL over views named after the input tables.

The queries in the `sql` folders are written for clarity, using cross joins, recursion and
correlated subqueries where the jobs use scalable alternatives. The tests compare each job's output
with its query. A `$name` placeholder in a query expands to the contents of `name.sql`.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_plain_sql(name: str) -> str:
    """Load the query called `name`, recursively expanding placeholders for shared fragments."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: load_plain_sql(match[1]), sql)


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES
