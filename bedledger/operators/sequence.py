"""Skew-tolerant ``row_number``, ``lag`` and ``lead`` for groups too large for one task.

A standard window sorts each group in a single task. This module range-partitions hot groups into
slices at sampled split points and runs the window per slice. One summary row per slice (its row
count and its first and last values) is then used to correct the results across slice boundaries.
If there are no hot groups, it falls back to a standard window.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from bedledger.functions.columns import ColumnOrName, column
from bedledger.operators.identity import LOSSLESS_JSON_OPTIONS
from bedledger.operators.joins import join_on
from bedledger.operators.skew import SAMPLE_SEED, HotKeys, find_hot_keys, fingerprint
from bedledger.session import get_shuffle_partitions

MAX_SLICES = 10_000
SAMPLES_PER_SLICE = 20


def with_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *,
    number: str,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    descending: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number and optional lag and lead columns within each group.

    ``order_by`` must be unique within a group; nulls sort lowest. Null keys form a single group.
    ``previous`` and ``following`` map output column names to the source columns for ``lag`` and
    ``lead``. ``sample_from`` is a cheaper DataFrame with the same key and ordering columns to
    sample for hot keys, such as the table that ``df`` was aggregated from.
    """
    previous, following = previous or {}, following or {}
    order_by = [column(col) for col in order_by]
    sort_cols = [col.desc() if descending else col.asc() for col in order_by]
    sample_from = df if sample_from is None else sample_from

    def apply_window(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*map(column, partition_cols)).orderBy(*sort_cols)
        return input_df.withColumns(
            {number: F.row_number().over(window).cast("long")}
            | {
                name: F.lag(column(source)).over(window)
                for name, source in previous.items()
            }
            | {
                name: F.lead(column(source)).over(window)
                for name, source in following.items()
            }
        )

    hot_keys = find_hot_keys(sample_from, keys)
    if not hot_keys:
        return apply_window(df, keys)

    is_hot = hot_keys.contain(keys)
    sort_key = F.struct(
        *[col.alias(f"_{i}") for i, col in enumerate([fingerprint(keys), *order_by])]
    )
    slice_index = _find_slice_index(sort_key, sample_from.filter(is_hot), hot_keys)
    sliced_df = df.withColumn(
        "_slice", F.when(is_hot, -slice_index if descending else slice_index)
    )

    first_by, last_by = (F.max_by, F.min_by) if descending else (F.min_by, F.max_by)
    slice_window = Window.partitionBy(*map(column, keys)).orderBy("_slice")
    boundaries_df = (
        sliced_df.filter(is_hot)
        .groupBy(*map(column, keys), "_slice")
        .agg(
            F.count("*").alias("_size"),
            *[
                last_by(column(source), sort_key).alias(f"_{name}")
                for name, source in previous.items()
            ],
            *[
                first_by(column(source), sort_key).alias(f"_{name}")
                for name, source in following.items()
            ],
        )
        .withColumns(
            {"_offset": F.sum("_size").over(slice_window) - F.col("_size")}
            | {f"_{name}": F.lag(f"_{name}").over(slice_window) for name in previous}
            | {f"_{name}": F.lead(f"_{name}").over(slice_window) for name in following}
        )
    )

    def fill_boundary_value(name: str, is_boundary: Column) -> Column:
        return F.when(is_boundary, F.col(f"_{name}")).otherwise(F.col(name))

    slice_row_number = F.col(number)
    numbered_df = apply_window(sliced_df, [*keys, "_slice"])
    # Safe to broadcast: at most MAX_HOT_KEYS + MAX_SLICES boundary rows, regardless of input size.
    return (
        join_on(
            numbered_df,
            F.broadcast(boundaries_df),
            [*keys, "_slice"],
            "left",
            nulls_match=True,
        )
        .withColumns(
            {number: slice_row_number + F.coalesce("_offset", F.lit(0))}
            | {
                name: fill_boundary_value(name, slice_row_number == 1)
                for name in previous
            }
            | {
                name: fill_boundary_value(name, slice_row_number == F.col("_size"))
                for name in following
            }
        )
        .select(*map(column, df.columns), number, *previous, *following)
    )


def _find_slice_index(sort_key: Column, hot_df: DataFrame, hot_keys: HotKeys) -> Column:
    """Count the sampled split points at or below ``sort_key`` using binary search."""
    sample_size = (
        min(get_shuffle_partitions(hot_df.sparkSession), MAX_SLICES) * SAMPLES_PER_SLICE
    )
    points_df = hot_df.select(sort_key.alias("point"))
    sample_df = points_df.sample(
        fraction=min(1.0, sample_size / hot_keys.rows), seed=SAMPLE_SEED
    )
    # The sample has about ``sample_size`` rows regardless of input size, so one task can sort it.
    quantiles = F.filter(
        F.sort_array(F.collect_list("point")),
        lambda _, i: (i + 1) % SAMPLES_PER_SLICE == 0,
    )
    # Embed the split points as a literal so that every task and retry uses the same boundaries.
    splits_json = sample_df.agg(
        F.to_json(F.slice(quantiles, 1, MAX_SLICES), LOSSLESS_JSON_OPTIONS)
    ).first()[0]
    splits = F.from_json(
        F.lit(splits_json),
        ArrayType(points_df.schema["point"].dataType),
        LOSSLESS_JSON_OPTIONS,
    )
    steps = [
        2**power for power in range(len(json.loads(splits_json)).bit_length(), -1, -1)
    ]

    def binary_search(value: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(splits, index + step - 1) <= value, index + step
            ).otherwise(index)

        return F.aggregate(F.lit(steps), F.lit(0), advance)

    return F.transform(F.array(sort_key), binary_search)[0]
