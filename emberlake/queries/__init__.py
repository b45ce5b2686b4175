"""Predefined queries over a dataset folder (see ``sources.datasets``).

Each query takes ``(spark, folder)`` and returns a DataFrame. Queries that write data use a new warehouse in
the shared scratch folder and read their results back from it, so the dataset is never modified.

A query may have an equivalent DuckDB SQL file alongside it, which the tests use to verify its result.
"""

from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from importlib.resources.abc import Traversable
from inspect import isfunction
from string import Template

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "loading",
    "cleaning",
    "warehouse",
    "report",
    "audits",
    "analyses",
    "places",
    "estimates",
    "streams",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public query functions defined in the topic packages, keyed by name."""
    modules = (import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _find_sql_file(name: str) -> Traversable | None:
    candidates = (
        files(__name__) / folder / f"{name}.sql" for folder in (*TOPICS, "shared")
    )
    return next((candidate for candidate in candidates if candidate.is_file()), None)


def has_sql(name: str) -> bool:
    """Return whether ``<name>.sql`` exists."""
    return _find_sql_file(name) is not None


def duckdb_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively replacing each ``${other}`` placeholder with the SQL in ``other.sql``."""
    sql_file = _find_sql_file(name)
    if sql_file is None:
        raise KeyError(f"there is no statement named {name}")
    template = Template(sql_file.read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: duckdb_sql(ref) for ref in template.get_identifiers()}
    )
