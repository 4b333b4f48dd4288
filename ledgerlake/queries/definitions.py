"""Reference SQL definitions for validating query results in DuckDB.

A statement references input tables by name and other statements with a `${name}` placeholder.
"""

import re
from functools import cache
from pathlib import Path

_SQL_FOLDER = Path(__file__).with_name("sql")


def list_query_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


@cache
def definition(name: str) -> str:
    """Return the fully expanded SQL for a query or shared subquery."""
    return expand_subqueries(next(_SQL_FOLDER.rglob(f"{name}.sql")).read_text())


def expand_subqueries(statement: str) -> str:
    """Replace each `${name}` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{definition(match[1])})", statement
    )
