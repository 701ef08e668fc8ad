"""Deduplication and ranking of versioned rows by recency."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedledger.functions.columns import column, quoted
from bedledger.operators.identity import ROW_ID, with_row_id
from bedledger.operators.sequence import with_sequence
from bedledger.operators.skew import fingerprint

# Periods are stored as a bitmask in a signed 64-bit integer.
MAX_PERIODS = 63


@dataclass(frozen=True)
class Recency:
    """Ordering that defines the latest row: greatest ``time``, then each ``tie_break`` column.

    A null time ranks as the latest, matching ``ORDER BY time DESC`` in a SQL warehouse, unless
    ``undated_wins`` is false. Nulls rank lowest in the tie-break columns.
    """

    time: str
    tie_break: Sequence[str] = ()
    undated_wins: bool = True

    def columns(self, apart_from: Sequence[str] = ()) -> list[str]:
        return [name for name in (self.time, *self.tie_break) if name not in apart_from]

    def order(self, apart_from: Sequence[str] = ()) -> list[Column]:
        """Return sort expressions that are greatest for the latest row."""
        return [F.expr(self._undated()), *map(column, self.columns(apart_from))]

    def struct(self, apart_from: Sequence[str] = ()) -> Column:
        """Return ``order`` as a single comparable struct, with fields named after the columns."""
        fields = [
            f"{self._undated()} AS _undated",
            *map(quoted, self.columns(apart_from)),
        ]
        return F.expr(f"struct({', '.join(fields)})")

    def then(self, *tie_break_cols: str) -> "Recency":
        return Recency(self.time, (*self.tie_break, *tie_break_cols), self.undated_wins)

    def _undated(self) -> str:
        return f"{quoted(self.time)} IS NULL" if self.undated_wins else "false"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], recency: Recency
) -> DataFrame:
    """Return the latest row for each key, with all its columns. Null keys form a single group.

    Keys may be long strings or nested values and are compared in full. Uses an aggregation rather
    than a window: each task shuffles one row per key, so hot keys cost no more than others.
    """
    sort_key = recency.struct(apart_from=keys)
    order_cols = recency.columns(apart_from=keys)
    payload_cols = [
        name for name in df.columns if name not in keys and name not in order_cols
    ]
    aggregates = [F.max(sort_key).alias("_compared")]
    if payload_cols:
        aggregates.append(
            F.max_by(F.struct(*map(quoted, payload_cols)), sort_key).alias("_carried")
        )
    struct_prefixes = dict.fromkeys(order_cols, "_compared.") | dict.fromkeys(
        payload_cols, "_carried."
    )
    # Where possible, Spark sorts on an eight-byte prefix of the first key. JSON strings share the
    # same prefix, so put a hash ahead of the actual keys.
    return (
        df.groupBy(fingerprint(keys), *map(quoted, keys))
        .agg(*aggregates)
        .selectExpr(
            *[struct_prefixes.get(name, "") + quoted(name) for name in df.columns]
        )
    )


def deduplicate_by_key_sets(
    df: DataFrame, key_sets: Iterable[Sequence[str]], recency: Recency
) -> DataFrame:
    """Apply ``get_latest_per_key`` for each key set in turn, to the output of the previous step.

    Order matters: a row dropped in a later step is not replaced by a row dropped earlier.
    """
    for keys in key_sets:
        df = get_latest_per_key(df, keys, recency)
    return df


def get_latest_per_period(
    df: DataFrame, keys: Sequence[str], recency: Recency, periods_col: str
) -> DataFrame:
    """Apply ``get_latest_per_key`` to up to ``MAX_PERIODS`` snapshots of the data at once.

    ``periods_col`` is a bitmask of the periods a row belongs to. It is reduced to the periods in
    which the row is the latest for its key, and rows left with an empty mask are dropped. Rows are
    not replicated per period, and the window processes one row per key and distinct bitmask.
    """
    newer_rows_window = (
        Window.partitionBy(fingerprint(keys), *map(quoted, keys))
        .orderBy(*[sort_expr.desc() for sort_expr in recency.order(apart_from=keys)])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    superseded_mask = F.coalesce(
        F.bit_or(periods_col).over(newer_rows_window), F.lit(0)
    )
    return (
        get_latest_per_key(df, [*keys, periods_col], recency)
        .withColumn(
            periods_col, F.col(periods_col).bitwiseAND(F.bitwise_not(superseded_mask))
        )
        .filter(F.col(periods_col) != 0)
    )


def with_recency_rank(
    df: DataFrame, keys: Sequence[str], recency: Recency, rank_col: str = "recency_rank"
) -> DataFrame:
    """Add a 1-based row number per key, latest first. Duplicates get consecutive numbers."""
    sort_exprs = recency.then(ROW_ID).order(apart_from=keys)
    return with_sequence(
        with_row_id(df), keys, sort_exprs, number=rank_col, descending=True
    ).drop(ROW_ID)
