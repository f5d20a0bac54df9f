"""Reference SQL that defines each query's expected result, without optimizing for scale.

A package's ``sql`` folder holds one file per query, in DuckDB's dialect, over views named after the
input tables. The files may use the CTEs in ``common_relations.sql``. The library never runs them;
they document the results, and the tests validate the Spark jobs against them.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def plain_sql(query: Callable) -> str | None:
    """Return a query's self-contained reference SQL, or None if it has no exact expected result."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_common_ctes(sql_path.read_text("utf-8")) if sql_path.exists() else None


def with_common_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a SQL statement."""
    common_ctes = Path(__file__).with_name("common_relations.sql").read_text("utf-8")
    return f"{common_ctes}SELECT * FROM (\n{statement}\n)"
