"""Reference SQL definitions of the queries, written for DuckDB.

Each definition is the simplest SQL for its result, is not tuned for scale, and reads views named
after the input tables. The tests compare each Spark query with its definition.

In a ``.sql`` file, ``{{other}}`` inlines the query in ``other.sql``. ``{{other a b}}`` also
substitutes ``a`` and ``b`` for its ``@1`` and ``@2`` placeholders.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{([\w. ]+)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Return whether the named query has a reference SQL definition."""
    return name in _find_sql_files()


def render_sql_definition(name: str, *args: str) -> str:
    """Return a definition's SQL with placeholders substituted and includes expanded."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    for position, arg in enumerate(args, start=1):
        sql = sql.replace(f"@{position}", arg)
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{render_sql_definition(*match[1].split())})", sql
    )
