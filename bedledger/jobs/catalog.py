"""Registry for looking up jobs and their SQL definitions by name."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from bedledger.jobs import (
    audits,
    comparisons,
    coverage,
    insights,
    merges,
    reports,
    rules,
    steps,
    streams,
)

MODULES = (
    reports,
    merges,
    streams,
    rules,
    comparisons,
    coverage,
    audits,
    insights,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}

_SQL_DIR = resources.files(__package__) / "sql"


def has_sql_definition(name: str) -> bool:
    """Return whether the job has a SQL definition. Jobs with approximate results have none."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Load the definition ``name`` as a single DuckDB query over views named after the source tables.

    Each ``${other}`` placeholder is recursively expanded to the definition named ``other``.
    """
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{([\w/]+)\}",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        template,
    )
