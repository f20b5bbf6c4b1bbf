"""Reference DuckDB SQL that defines each job's expected output from the raw feeds.

The queries live next to the jobs, in each package's ``sql`` directory, and are written to be
easy to verify rather than fast. ``${name}`` references another query.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def has_sql_definition(name: str) -> bool:
    """Return whether the job has an exact reference SQL definition."""
    return name in _SQL_FILES


def get_sql_definition(name: str) -> str:
    """Return the fully expanded SQL for a job or shared relation."""
    return expand_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Inline each ``${name}`` reference as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{get_sql_definition(match[1])})", sql
    )
