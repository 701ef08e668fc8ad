"""Read tables and query results from a SQL warehouse over JDBC."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

# Without a fetch size, PostgreSQL-style clients buffer a task's entire result set in memory.
DEFAULT_OPTIONS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}

Bound = int | float | Decimal | date | datetime


@dataclass(frozen=True)
class Partitioning:
    """Partitions a read into up to ``count`` ranges of a numeric, date or timestamp column.

    The bounds only determine the split points; out-of-range and null rows are still read. Spark's
    built-in ``partitionColumn`` supports neither TIMESTAMP_NTZ columns nor fractional bounds.
    """

    column: str
    lower: Bound
    upper: Bound
    count: int

    def predicates(self) -> list[str]:
        """Return one SQL predicate per partition. Every row matches exactly one."""
        span = self.upper - self.lower
        divide = operator.floordiv if isinstance(span, int) else operator.truediv
        split_points = {
            self.lower + divide(span * i, self.count) for i in range(1, self.count)
        }
        boundaries = [
            f"'{point}'" if isinstance(point, date) else point
            for point in sorted(split_points)
        ]
        if not boundaries:
            return ["1 = 1"]
        return [
            f"{self.column} < {boundaries[0]} OR {self.column} IS NULL",
            *[
                f"{self.column} >= {start} AND {self.column} < {end}"
                for start, end in pairwise(boundaries)
            ],
            f"{self.column} >= {boundaries[-1]}",
        ]


@dataclass(frozen=True)
class WarehouseSource:
    """A JDBC database.

    ``options`` are Spark JDBC options, such as ``user`` and ``password``. ``tables`` maps the
    library's table names to the warehouse's, and ``partitioning`` configures partitioned reads
    for large tables. Each task opens its own connection and closes it on completion, so a
    partitioned read is consistent only if the tables don't change while it runs.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    tables: Mapping[str, str] = field(default_factory=dict)
    partitioning: Mapping[str, Partitioning] = field(default_factory=dict)

    def table_of(self, name: str) -> str:
        return self.tables.get(name, name)

    def load(self, spark: SparkSession, name: str) -> DataFrame:
        return self._read(spark, self.table_of(name), self.partitioning.get(name))

    def read_query(
        self, spark: SparkSession, sql: str, partitioning: Partitioning | None = None
    ) -> DataFrame:
        """Run ``sql`` in the database and return the result with lowercase column names."""
        df = self._read(spark, _derived_table(sql), partitioning)
        return df.toDF(*[name.lower() for name in df.columns])

    def even_ranges(
        self, spark: SparkSession, sql: str, column: str, num_partitions: int
    ) -> Partitioning | None:
        """Build a partitioning from a result column's min and max, or None if it has no values."""
        bounds_select = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest"
        lower, upper = self.read_query(
            spark, f"{bounds_select} FROM {_derived_table(sql)}"
        ).first()
        return (
            None
            if lower is None
            else Partitioning(column, lower, upper, num_partitions)
        )

    def _read(
        self, spark: SparkSession, table: str, partitioning: Partitioning | None
    ) -> DataFrame:
        predicates = partitioning.predicates() if partitioning else None
        options = {
            name: str(value) for name, value in (DEFAULT_OPTIONS | self.options).items()
        }
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )


def _derived_table(sql: str) -> str:
    return f"({sql.strip().rstrip(';')}\n) query_result"
