"""Projections, filters and unions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions.columns import ColumnOrName, column


def project(df: DataFrame, outputs: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select, order and alias columns using ``{output name: source column or expression}``."""
    return df.select(*[column(source).alias(name) for name, source in outputs.items()])


def filter_equal(df: DataFrame, col_name: str, value: object) -> DataFrame:
    """Return rows where the column equals ``value``. Nulls are dropped."""
    return df.filter(column(col_name) == value)


def filter_all(df: DataFrame, *conditions: Column) -> DataFrame:
    """Return rows that satisfy every condition. A null condition drops the row."""
    return df.filter(reduce(operator.and_, conditions, F.lit(True)))


def stack(*frames: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def merge_denylists(*denylists: DataFrame, col_name: str = "name") -> DataFrame:
    """Return the distinct values across all denylists."""
    return stack(
        *[denylist.select(column(col_name)) for denylist in denylists]
    ).distinct()


def exclude_values(
    df: DataFrame, col_name: str, denylist: DataFrame | Iterable[str]
) -> DataFrame:
    """Drop rows whose value exactly matches a denylist entry. Unlike ``NOT IN``, this keeps nulls.

    ``denylist`` is either a collection of literals or a DataFrame with a column of the same name,
    which Spark broadcasts if it is small enough.
    """
    if isinstance(denylist, DataFrame):
        denied_df = denylist.select(column(col_name).alias("_denied"))
        return df.join(denied_df, column(col_name) == F.col("_denied"), "left_anti")
    return df.filter(~F.coalesce(column(col_name).isin(list(denylist)), F.lit(False)))
