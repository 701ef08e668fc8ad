"""Jaccard set-similarity self-join that avoids an all-pairs comparison.

Identical sets are deduplicated first. Distinct sets are compared only if they share a signature
built from their least frequent items, which holds for every similar pair (prefix filtering;
Chaudhuri et al., ICDE 2006, and Wang et al., SIGMOD 2012). A frequent item alone therefore never
produces a candidate pair.

Many large sets over a small vocabulary have no rare items and produce oversized blocks. The
signature of an oversized block is extended with the next item that a pair must share, for as long
as that reduces the pair count. Blocks that remain large are distributed across tasks. Every step
is exact, regardless of input size.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions.columns import constant
from bedledger.operators.blocks import compute_block_sizes, join_within_blocks
from bedledger.operators.joins import balanced_join
from bedledger.operators.relational import stack
from bedledger.scratch import ScratchDir
from bedledger.session import get_shuffle_partitions


@dataclass(frozen=True)
class _SizeTier:
    """Signature ``width`` for pairs whose smaller set has between ``least`` and ``most`` items."""

    least: int
    most: int | None
    width: int


# Wide signatures stay selective when all items are frequent, but their count grows with set size.
_SIZE_TIERS = (_SizeTier(1, 15, 4), _SizeTier(16, 100, 2), _SizeTier(101, None, 1))
# A block is oversized if its pair count exceeds the square of this value. Does not affect results.
MAX_BLOCK_SIZE = 20
# Extend a signature only if at most this fraction of its pairs would remain.
REFINEMENT_THRESHOLD = 0.8


def find_similar_pairs(
    df: DataFrame,
    key_col: str,
    items_col: str,
    threshold: float,
    max_block_size: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Return the pairs of rows whose sets have a Jaccard similarity of at least ``threshold``.

    ``key_col`` must be unique and ``items_col`` must be an array of distinct, non-null values. Empty
    sets never match. The output columns are ``first``, ``second``, ``shared`` and ``similarity``,
    with ``first`` < ``second``.
    """
    if not 0.5 <= threshold <= 1:
        raise ValueError("the threshold must lie between 0.5 and 1")
    scratch = ScratchDir(df.sparkSession)
    sorted_items = F.sort_array(items_col)
    members_df = scratch.table(
        df.select(F.col(key_col).alias("key"), sorted_items.alias("items")).withColumn(
            "set_id", F.unhex(F.sha2(F.to_json("items"), 256))
        )
    ).filter(F.size("items") > 0)
    sets_df = scratch.table(
        sort_items_by_frequency(members_df.select("set_id", "items").distinct())
    )

    # Match every set with itself so that rows with identical sets are paired.
    matches_df = sets_df.select(
        F.col("set_id").alias("left"),
        F.col("set_id").alias("right"),
        F.size("items").alias("shared"),
        F.lit(1.0).alias("similarity"),
    )
    if threshold < 1:
        exact_threshold = Fraction(str(threshold))
        candidates_df = scratch.table(
            generate_candidate_pairs(sets_df, exact_threshold, max_block_size)
        )
        matches_df = stack(
            matches_df, _verify_candidates(candidates_df, sets_df, exact_threshold)
        )

    def alias_members(side: str) -> DataFrame:
        return members_df.select(
            F.col("set_id").alias(side), F.col("key").alias(f"{side}_key")
        )

    # A set shared by many rows fans out into many pairs, so repartition those rows across all tasks.
    left_matches_df = balanced_join(alias_members("left"), matches_df, ["left"])
    repartitioned_df = left_matches_df.repartition(
        get_shuffle_partitions(df.sparkSession), "left_key"
    )
    return (
        balanced_join(
            repartitioned_df,
            alias_members("right"),
            ["right"],
            sample_from=alias_members("right"),
        )
        .filter(
            (F.col("left") != F.col("right")) | (F.col("left_key") < F.col("right_key"))
        )
        .select(
            F.least("left_key", "right_key").alias("first"),
            F.greatest("left_key", "right_key").alias("second"),
            "shared",
            "similarity",
        )
    )


def sort_items_by_frequency(sets_df: DataFrame) -> DataFrame:
    """Sort each set's items by the number of sets that contain them, least frequent first.

    ``unshared`` counts the leading items that appear in no other set.
    """
    items_df = sets_df.select("set_id", F.explode("items").alias("item"))
    frequencies_df = items_df.groupBy("item").agg(F.count("*").alias("frequency"))
    return (
        balanced_join(items_df, frequencies_df, ["item"])
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "item")))["item"].alias(
                "items"
            ),
            F.count_if(F.col("frequency") == 1).alias("unshared"),
        )
    )


def generate_candidate_pairs(
    sets_df: DataFrame, threshold: Fraction, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return candidate pairs of distinct sets, with the smaller set on the left.

    ``sets_df`` must be the output of ``sort_items_by_frequency``.
    """
    scratch = ScratchDir(sets_df.sparkSession)
    sides = [
        _explode_signatures(sets_df, threshold, is_smaller)
        for is_smaller in (True, False)
    ]
    sizes_df, finalized_sides, large_blocks = (
        compute_block_sizes(*sides, "block"),
        [],
        [],
    )
    while True:
        oversized_df = sizes_df.filter(F.col("pairs") > max_block_size**2)
        oversized_df, oversized_count = scratch.measured_table(
            oversized_df, F.count("*")
        )
        if not oversized_count:
            break
        extended_sides = [
            scratch.table(
                _extend_signatures(
                    side.join(oversized_df, "block", "left_semi"), sets_df
                )
            )
            for side in sides
        ]
        sizes_df = scratch.table(
            compute_block_sizes(*extended_sides, "parent", "block")
        )
        remaining_df = (
            sizes_df.groupBy("parent").agg(F.sum("pairs")).toDF("block", "remaining")
        )
        should_refine = F.coalesce(
            "remaining", F.lit(0)
        ) <= REFINEMENT_THRESHOLD * F.col("pairs")
        oversized_df = scratch.table(
            oversized_df.join(remaining_df, "block", "left").withColumn(
                "pays", should_refine
            )
        )
        large_blocks.append(oversized_df.filter("NOT pays"))
        parents_df = oversized_df.filter("pays").select("block")
        finalized_sides.append(
            [side.join(parents_df, "block", "left_anti") for side in sides]
        )
        *sides, sizes_df = [
            df.join(parents_df.toDF("parent"), "parent", "left_semi").drop("parent")
            for df in (*extended_sides, sizes_df)
        ]

    def alias_columns(df: DataFrame, side: str) -> DataFrame:
        selected_df = df.select("block", "set_id", "size", "skipped")
        return selected_df.toDF("block", side, f"{side}_size", f"{side}_skipped")

    left_df, right_df = map(
        alias_columns, map(stack, sides, *finalized_sides), ("left", "right")
    )
    left_size = F.col("left_size")
    right_size = F.col("right_size")
    # Items skipped by a signature are not shared, which gives an upper bound on the overlap.
    max_overlap = F.least(
        left_size - F.col("left_skipped"), right_size - F.col("right_skipped")
    )
    return (
        join_within_blocks(
            left_df, right_df, stack(*large_blocks) if large_blocks else None
        )
        .filter(
            (left_size < right_size)
            | ((left_size == right_size) & (F.col("left") < F.col("right")))
        )
        .filter(
            max_overlap * threshold.denominator
            >= (left_size + right_size - max_overlap) * threshold.numerator
        )
        .select("left", "right")
        .distinct()
    )


def _explode_signatures(
    sets_df: DataFrame, threshold: Fraction, is_smaller: bool
) -> DataFrame:
    """Return one row per set and signature.

    Every item up to index ``last`` is either in the signature or counted in ``skipped``. ``spare``
    is the maximum number of the set's items that a matching set can lack; this limit is lower for
    the smaller set of a pair.
    """
    max_missing_ratio = (
        (1 - threshold) / (1 + threshold) if is_smaller else 1 - threshold
    )
    max_missing = F.floor(
        F.size("items") * max_missing_ratio.numerator / max_missing_ratio.denominator
    ).cast("int")
    signatures = F.concat(
        *[
            _build_signatures(tier, threshold, max_missing_ratio, is_smaller)
            for tier in _SIZE_TIERS
        ]
    )
    sized_df = sets_df.withColumns({"size": F.size("items"), "spare": max_missing})
    return sized_df.select("set_id", "size", "spare", F.inline(signatures))


def _extend_signatures(signatures_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Extend each signature with every possible next shared item, or null past the end of the set."""
    gap = F.col("gap")
    last_index = F.col("last") + F.col("gap") + 1
    return (
        signatures_df.join(sets_df.select("set_id", "items"), "set_id")
        .withColumn(
            "gap", F.explode(F.sequence(F.lit(0), F.col("spare") - F.col("skipped")))
        )
        .select(
            "set_id",
            "size",
            "spare",
            F.col("block").alias("parent"),
            F.xxhash64("block", F.get("items", last_index)).alias("block"),
            last_index.alias("last"),
            (F.col("skipped") + gap).alias("skipped"),
        )
    )


def _verify_candidates(
    candidates_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their exact overlap and similarity."""
    id_pairs_df = candidates_df
    for side in ("left", "right"):
        items_df = sets_df.select("set_id", "items").toDF(side, f"{side}_items")
        candidates_df = balanced_join(
            candidates_df, items_df, [side], sample_from=id_pairs_df
        )
    overlap = F.col("shared")
    union_size = F.size("left_items") + F.size("right_items") - overlap
    return (
        candidates_df.withColumn(
            "shared", F.size(F.array_intersect("left_items", "right_items"))
        )
        .filter(overlap * threshold.denominator >= union_size * threshold.numerator)
        .select("left", "right", "shared", (overlap / union_size).alias("similarity"))
    )


def _build_signatures(
    tier: _SizeTier, threshold: Fraction, max_missing_ratio: Fraction, is_smaller: bool
) -> Column:
    """Build a signature for each combination of items that could be a pair's first shared items.

    Each combination has up to ``tier.width`` items, drawn from the set's prefix of
    ``spare + width`` items.
    """
    # Two distinct sets that meet the threshold share at least this many items.
    min_overlap = math.ceil(threshold / (1 - threshold))
    width = min(tier.width, min_overlap)
    size = F.col("size")
    max_missing = F.col("spare")
    in_tier = size >= max(tier.least, min_overlap)
    if tier.most is None:
        index_combinations = F.transform(
            F.sequence(F.lit(0), max_missing), lambda index: F.array(index)
        )
    else:
        max_size = tier.most if is_smaller else math.floor(tier.most / threshold)
        in_tier &= size <= max_size
        prefix_length = math.floor(max_size * max_missing_ratio) + width
        index_combinations = constant(
            list(combinations(range(prefix_length), width)), "array<array<int>>"
        )
    valid_combinations = F.filter(
        index_combinations,
        lambda indices: (indices[0] >= F.col("unshared"))
        & (indices[width - 1] < max_missing + width),
    )

    def build_signature(indices: Column) -> Column:
        block_key = F.xxhash64(F.transform(indices, lambda i: F.col("items")[i])).alias(
            "block"
        )
        last_index = indices[width - 1]
        return F.struct(
            block_key,
            last_index.alias("last"),
            (last_index + 1 - width).alias("skipped"),
        )

    return F.when(in_tier, F.transform(valid_combinations, build_signature)).otherwise(
        F.array()
    )
