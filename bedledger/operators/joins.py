"""Skew-resistant joins and dimension lookups."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions.columns import column, quoted
from bedledger.operators.skew import find_hot_keys, fingerprint
from bedledger.session import is_broadcastable, get_shuffle_partitions

# Maximum Bloom filter size in 64-bit words. The false positive rate rises with the number of keys.
BLOOM_FILTER_WORDS = 2**20


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named keys and an optional ``condition``.

    The join keys keep their position among the columns of ``left``.
    """
    key_aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    equality_op = "<=>" if nulls_match else "="
    join_expr = F.expr(
        " AND ".join(
            f"{quoted(key)} {equality_op} {alias}" for key, alias in key_aliases.items()
        )
    )
    if condition is not None:
        join_expr &= condition
    return left.join(right.withColumnsRenamed(key_aliases), join_expr, how).drop(
        *key_aliases.values()
    )


def balanced_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    condition: Column | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Apply ``join_on`` to potentially skewed ``rows`` and an unskewed ``other`` side.

    If ``other`` is below the session's broadcast threshold, ``rows`` is not shuffled. Otherwise,
    hot keys are salted across all partitions and their few matching rows in ``other`` are
    replicated for each salt. ``sample_from`` is a cheaper DataFrame to use in place of ``rows``
    for hot key detection.
    """
    if not rows.isStreaming and not is_broadcastable(other):
        if hot_keys := find_hot_keys(
            rows if sample_from is None else sample_from, keys
        ):
            rows, other = _add_salt(rows, other, hot_keys.contain(keys))
            keys = [*keys, "_salt"]
    joined_df = join_on(
        rows, other, keys, how, nulls_match=nulls_match, condition=condition
    )
    return joined_df.drop("_salt")


def apply_bloom_filter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``rows`` to keys in ``other`` without shuffling them. False positives may remain.

    Use before a join where ``other`` is too large to broadcast: only a bounded-size Bloom filter
    is broadcast. Null keys match each other.
    """
    if is_broadcastable(other) or any(
        rows.schema[key].dataType != other.schema[key].dataType for key in keys
    ):
        return rows
    key_hash = fingerprint(keys)
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    ]
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    word_index = F.pmod(key_hash, F.lit(BLOOM_FILTER_WORDS))
    mask = reduce(lambda a, b: a.bitwiseOR(b), bit_masks)
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    left_key: str,
    right_key: str,
    columns: Sequence[str],
    *,
    skewed: bool = True,
) -> DataFrame:
    """Left join ``columns`` from a dimension table.

    Rows with a null or unmatched key are kept, with nulls. Duplicate dimension keys fan out rows.
    Set ``skewed=False`` to skip hot key detection if ``df`` is known to have few rows per key.
    """
    lookup_df = dimension.select(
        column(right_key).alias(left_key), *map(quoted, columns)
    )
    join_fn = balanced_join if skewed else join_on
    return join_fn(df, lookup_df, [left_key], "left")


@dataclass(frozen=True)
class LookupStep:
    """One level of a hierarchy. ``left_key`` is among the ``columns`` of the level below."""

    dimension: DataFrame
    left_key: str
    right_key: str
    columns: Sequence[str]


def join_hierarchy(
    df: DataFrame, steps: Sequence[LookupStep], *, skewed: bool = True
) -> DataFrame:
    """Join a dimension hierarchy bottom-up. An unmatched level and all levels above it are null.

    ``df`` is shuffled at most once: higher levels that are too large to broadcast are joined to
    the lowest level first.
    """
    lowest_step, *higher_steps = steps
    if not all(is_broadcastable(step.dimension) for step in higher_steps):
        columns = [name for step in steps for name in step.columns]
        flattened_df = join_hierarchy(lowest_step.dimension, higher_steps)
        steps = [
            LookupStep(
                flattened_df, lowest_step.left_key, lowest_step.right_key, columns
            )
        ]
    for step in steps:
        df = join_dimension(
            df,
            step.dimension,
            step.left_key,
            step.right_key,
            step.columns,
            skewed=skewed,
        )
    return df


def _add_salt(
    rows: DataFrame, other: DataFrame, is_hot: Column
) -> tuple[DataFrame, DataFrame]:
    num_salts = get_shuffle_partitions(rows.sparkSession)
    # Unlike a random salt, a hash of the row and its input partition is stable across task retries.
    # Exact duplicates are only kept together within an input partition, which one task can handle.
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *map(quoted, rows.columns)), F.lit(num_salts)
    )
    salt_values = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    return (
        rows.withColumn("_salt", F.when(is_hot, salt).otherwise(0)),
        other.withColumn("_salt", F.explode(salt_values)),
    )
