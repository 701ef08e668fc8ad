"""Helpers for building column expressions."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a Spark SQL identifier, which may contain dots, spaces or ``%``."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Convert an exact column name to a Column. A Column is returned unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def constant(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of ``data_type``. Unlike ``lit``, it is a single node in the plan."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def apply_sql_lambda(lambda_sql: str, value: ColumnOrName) -> Column:
    """Apply a Spark SQL lambda such as ``x -> x * x``. The value is evaluated once per row."""
    return F.call_function("transform", F.array(column(value)), F.expr(lambda_sql))[0]


def first_matching_name(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first condition that is true."""
    (name, condition), *remaining = conditions.items()
    result = F.when(condition, name)
    for name, condition in remaining:
        result = result.when(condition, name)
    return result.otherwise(otherwise)


def all_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of all conditions that are true."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column(value)), F.lit(0))
