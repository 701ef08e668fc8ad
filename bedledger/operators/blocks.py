"""Joins on a blocking key, with oversized blocks split across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.operators.relational import stack
from bedledger.session import get_shuffle_partitions

# Large blocks are split into tiles with roughly this many rows from each side.
TILE_ROWS = 300


def compute_block_sizes(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Count ``left_rows``, ``right_rows`` and ``pairs`` for each key present on both sides."""
    union_df = stack(left.select(*keys, F.lit(1).alias("is_left")), right.select(*keys))
    left_count = F.count("is_left")
    right_count = F.count("*") - F.count("is_left")
    pair_count = (left_count.cast("double") * right_count).alias("pairs")
    block_sizes = union_df.groupBy(*keys).agg(
        left_count.alias("left_rows"), right_count.alias("right_rows"), pair_count
    )
    return block_sizes.filter("pairs > 0")


def join_within_blocks(
    left: DataFrame, right: DataFrame, block_sizes: DataFrame | None
) -> DataFrame:
    """Join on ``block``, splitting large blocks in ``block_sizes`` into tiles spread across tasks."""
    join_keys = ["block"]
    if block_sizes is not None:
        tile_counts = block_sizes.select(
            "block", _tile_count("left"), _tile_count("right")
        )
        tile_counts = tile_counts.filter("left_tiles > 1 OR right_tiles > 1")
        left, right = _assign_tiles(left, tile_counts, "left", "right"), _assign_tiles(
            right, tile_counts, "right", "left"
        )
        join_keys += ["left_tile", "right_tile"]
    # Small inputs can produce many pairs, so prevent both broadcasting and partition coalescing.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left, right = (df.repartition(num_partitions, *join_keys) for df in (left, right))
    return left.join(right.hint("merge"), join_keys).drop(*join_keys)


def _tile_count(side: str) -> Column:
    return F.ceil(F.col(f"{side}_rows") / TILE_ROWS).alias(f"{side}_tiles")


def _assign_tiles(
    df: DataFrame, tile_counts: DataFrame, this_side: str, other_side: str
) -> DataFrame:
    """Hash each row to one tile index on ``this_side`` and replicate it across ``other_side``."""
    num_tiles, num_other_tiles = (
        F.coalesce(f"{side}_tiles", F.lit(1)) for side in (this_side, other_side)
    )
    return df.join(tile_counts, "block", "left").select(
        *df.columns,
        F.pmod(F.xxhash64(*df.columns), num_tiles).alias(f"{this_side}_tile"),
        F.explode(F.sequence(F.lit(0), num_other_tiles - 1)).alias(
            f"{other_side}_tile"
        ),
    )
