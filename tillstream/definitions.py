"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each query with an exactly specifiable result has a ``.sql`` file of the same name next to its module. The SQL
favours simplicity over scalability, and the tests compare the Spark job's output against it.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_PATH = Path(__file__).with_name("shared_views.sql")


def get_sql_definition(query: Callable) -> str | None:
    """Return the query's reference SQL over views named after the feeds, or None if it has no exact definition."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    return with_shared_views(path.read_text(encoding="utf-8"))


def with_shared_views(select_sql: str) -> str:
    """Wrap a ``SELECT`` so that the shared views are in scope.

    A query that redefines feeds can redeclare the views with a ``/* shared views */`` placeholder.
    """
    views_sql = _SHARED_VIEWS_PATH.read_text(encoding="utf-8")
    return f"{views_sql}\nSELECT * FROM (\n{select_sql.replace('/* shared views */', views_sql)}\n)"
