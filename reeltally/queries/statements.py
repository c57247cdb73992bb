"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

``sql/<query>.sql`` runs against views of the raw tables. Each ``$name`` placeholder expands to the
shared common table expressions in ``sql/shared/<name>.sql``.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files("reeltally.queries") / "sql"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def load_sql(name: str) -> str:
    """Load a query's SQL, recursively expanding shared CTE placeholders."""
    sql = Template((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip())
    return sql.substitute(
        {cte: load_sql(f"shared/{cte}") for cte in sql.get_identifiers()}
    )
