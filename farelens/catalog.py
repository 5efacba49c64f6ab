"""Registry of the built-in queries and their equivalent reference SQL."""

from collections.abc import Callable
from importlib import import_module, resources
from inspect import getfile, isfunction
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = ("reports", "quality", "plans", "streaming", "models", "steps")


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions of a package's ``queries`` module. Each takes a session and a table directory."""
    module = import_module(f"farelens.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the built-in queries of all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return DuckDB SQL that matches the query under the default rules, or None if it has no exact equivalent.

    The SQL is stored in ``sql/`` next to the query's module and may reference the CTEs in ``relations.sql``.
    """
    sql_path = Path(getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    return prepend_shared_ctes(sql_path.read_text()) if sql_path.is_file() else None


def prepend_shared_ctes(statement: str) -> str:
    """Prefix a DuckDB query with the shared CTEs (clean trips, valid records, etc.)."""
    shared_ctes = (resources.files("farelens") / "relations.sql").read_text()
    return f"{shared_ctes}SELECT * FROM (\n{statement}\n)"
