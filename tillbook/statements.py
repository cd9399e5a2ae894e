"""Reference SQL statements that define the expected results of the exact queries.

Each ``NAME.sql`` is stored next to the query of the same name. It is written for DuckDB, over
views named after the tables, and favors clarity over speed; the tests validate the Spark
results against it. ``{{other}}`` includes the contents of ``other.sql``.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL file."""
    return any(_PACKAGE.rglob(f"{name}.sql"))


def load_statement(name: str) -> str:
    """Load the SQL for the named query, expanding includes recursively."""
    (path,) = _PACKAGE.rglob(f"{name}.sql")
    return _INCLUDE.sub(
        lambda match: load_statement(match[1]), path.read_text(encoding="utf-8")
    )
