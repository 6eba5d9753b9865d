"""Registry of queries and their equivalent reference SQL, keyed by name."""

import inspect
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries import (
    audits,
    cancellations,
    cleaning,
    csv_files,
    customers,
    loading,
    monitoring,
    predictions,
    products,
    profiling,
    rebuilds,
    reporting,
    revenue,
    streams,
    updates,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    profiling,
    csv_files,
    cleaning,
    validation,
    monitoring,
    loading,
    reporting,
    rebuilds,
    updates,
    audits,
    cancellations,
    revenue,
    customers,
    products,
    streams,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql() -> dict[str, str]:
    """Return equivalent DuckDB SQL over the same tables for each deterministic query.

    The SQL is a reference implementation written for clarity rather than scale. A ``${name}``
    placeholder expands to the query or shared fragment of that name, as a subquery.
    """

    def read_sql_files(sql_dir: Traversable) -> dict[str, str]:
        sql_files = [
            entry for entry in sql_dir.iterdir() if entry.name.endswith(".sql")
        ]
        return {
            sql_file.name.removesuffix(".sql"): sql_file.read_text("utf-8")
            for sql_file in sql_files
        }

    queries = read_sql_files(files(__package__) / "sql")
    sql_by_name = queries | read_sql_files(files(__package__) / "sql" / "shared")

    def render_sql(name: str) -> str:
        template = Template(sql_by_name[name])
        return template.substitute(
            {ref: f"(\n{render_sql(ref)})" for ref in template.get_identifiers()}
        )

    return {name: render_sql(name) for name in sorted(queries)}
