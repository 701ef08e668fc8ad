"""Partition rows with a k-d tree into balanced shards that each cover a compact metadata region.

The tree is built one level at a time. Each node is split along its widest dimension at the weighted
median, or at the corresponding quantile if it has an odd number of leaves. Split points are exact:
a few passes of histograms, aggregated before the shuffle, narrow them down. Only one row per node
is collected to the driver. A hash breaks ties between rows with equal coordinates, so a split can
divide a skewed source or a group of duplicates. Everything runs as native Spark expressions.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from bedledger.functions.columns import ColumnOrName, column, constant, sum_or_zero
from bedledger.llm.rows import content_hash, with_copy_index
from bedledger.scratch import materialize
from bedledger.session import get_shuffle_partitions

# A sort key is a coordinate in the high bits and a tie-breaking hash in the low bits.
COORDINATE_BITS, TIE_BITS = 30, 32
HISTOGRAM_BINS = 4096
# Approximate number of a shard's rows that one task assigns slots to.
ROWS_PER_SLICE = 1_000_000


@dataclass
class _Node:
    """A tree node covering ``leaves`` shards from ``shard`` on. Keys <= ``cut`` go to ``child``."""

    shard: int
    leaves: int
    dimension: int = 0
    cut: int = 0
    child: int | None = None


@dataclass
class _CutSearch:
    """Search state for a split key that lies ``goal`` bytes into the range [``low``, ``high``]."""

    dimension: int
    low: int
    high: int
    goal: int


def assign_shards(
    docs: DataFrame,
    size: ColumnOrName,
    dimensions: Sequence[ColumnOrName],
    *,
    target_bytes: int = 2**30,
    shards: int | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous zero-based index within the shard.

    Nodes are split until ``size`` sums to about ``target_bytes`` per leaf. If ``shards`` is given,
    the target is the total size divided by ``shards``. Each split is within half a row's size of
    its target. Numeric ``dimensions`` are min-max scaled, and others are treated as categories in
    arbitrary order. If several dimensions are equally wide, the first is split.

    Null, NaN and infinite coordinates sort first, and a null or negative size counts as 0.
    Duplicate rows get distinct slots. The result is independent of input order and partitioning.
    Small inputs may leave some shards empty. All columns are preserved, except that existing
    ``shard`` or ``slot`` columns are replaced; select only the id beforehand to get just an index.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError("sharding needs a dimension and a positive target")
    points, row_count, total_bytes = _build_weighted_points(docs, size, dimensions)
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))
    tree = _build_partition_tree(points, len(dimensions), shards)
    shard = constant([node.shard for node in tree], "array<int>")[_locate_node(tree)]
    num_slices = (
        max(row_count // ROWS_PER_SLICE, get_shuffle_partitions(docs.sparkSession))
        // shards
        + 1
    )
    assigned = _with_slots(
        points.select("payload", "tie", shard.alias("shard")), num_slices
    )
    payload_cols = [
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    return assigned.select(
        *[F.col("payload")[name].alias(name) for name in payload_cols], "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new ``path``, partitioned by shard and sorted by slot."""
    slice_id = F.floor(F.col("slot") / ROWS_PER_SLICE)
    sorted_df = sharded.repartition("shard", slice_id).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _build_weighted_points(
    docs: DataFrame, size: ColumnOrName, dimensions: Sequence[ColumnOrName]
) -> tuple[DataFrame, int, int]:
    """Return (payload, weight, tie, keys) rows, the row count and the total weight.

    ``keys`` holds one sort key per dimension.
    """
    dimension_cols = list(map(column, dimensions))
    data_types = [field.dataType for field in docs.select(*dimension_cols).schema]
    weighted = docs.select(
        F.struct("*").alias("payload"),
        F.greatest(column(size).cast("long"), F.lit(0)).alias("weight"),
        F.array(*map(_to_sort_key, dimension_cols, data_types)).alias("at"),
        content_hash(docs).alias("content"),
    )
    rows = with_copy_index(weighted).withColumn("tie", F.xxhash64("content", "copy"))
    row_count, total_weight, lows, highs = rows.agg(
        F.count("*"),
        sum_or_zero("weight"),
        *_min_max_aggregates("at", len(dimension_cols)),
    ).first()

    def build_key(index: int) -> Column:
        # Halve the values so that the difference between any two doubles cannot overflow.
        low = (lows[index] or 0) / 2
        high = (highs[index] or 0) / 2
        normalized = (F.col("at")[index] / 2 - low) / (high - low or 1.0)
        coordinate = F.coalesce(
            F.floor(normalized * (2**COORDINATE_BITS - 2)) + 1, F.lit(0)
        )
        return F.shiftleft(coordinate, TIE_BITS) + F.shiftrightunsigned(
            "tie", 64 - TIE_BITS
        )

    keys = F.array(*map(build_key, range(len(dimension_cols)))).alias("keys")
    return rows.select("payload", "weight", "tie", keys), row_count, total_weight


def _to_sort_key(value: Column, kind: DataType) -> Column:
    if isinstance(kind, NumericType):
        as_double = value.cast("double")
        return F.when(F.abs(as_double) < math.inf, as_double)
    return F.when(value.isNotNull(), F.xxhash64(value.cast("string")).cast("double"))


def _min_max_aggregates(col_name: str, length: int) -> list[Column]:
    """Return aggregates for the element-wise minimum and maximum of an array column."""
    return [
        F.array(*[agg(F.col(col_name)[i]) for i in range(length)])
        for agg in (F.min, F.max)
    ]


def _build_partition_tree(
    points: DataFrame, num_dimensions: int, shards: int
) -> list[_Node]:
    tree = [_Node(shard=0, leaves=shards)]
    for _ in range((shards - 1).bit_length()):
        # explode() stops the optimizer from inlining the tree traversal into downstream filters.
        node_points = points.select(
            "weight", "keys", F.explode(F.array(_locate_node(tree))).alias("node")
        )
        node_stats = node_points.groupBy("node").agg(
            F.sum("weight"), *_min_max_aggregates("keys", num_dimensions)
        )
        searches = {}
        for node_id, weight, lows, highs in node_stats.collect():
            if (leaves := tree[node_id].leaves) > 1:
                widths = [
                    (high >> TIE_BITS) - (low >> TIE_BITS)
                    for low, high in zip(lows, highs)
                ]
                split_dim = widths.index(max(widths))
                target_weight = weight * (leaves // 2) // leaves
                searches[node_id] = _CutSearch(
                    split_dim, lows[split_dim], highs[split_dim], target_weight
                )
        for node_id, cut in sorted(
            _find_weighted_cuts(node_points, searches, len(tree)).items()
        ):
            node = tree[node_id]
            left_leaves = tree[node_id].leaves // 2
            node.dimension, node.cut, node.child = (
                searches[node_id].dimension,
                cut,
                len(tree),
            )
            tree += [
                _Node(node.shard, left_leaves),
                _Node(node.shard + left_leaves, node.leaves - left_leaves),
            ]
    return tree


def _locate_node(tree: Sequence[_Node]) -> Column:
    """Return the index of the deepest node whose region contains a row's ``keys``."""
    schema = "array<struct<dimension: int, cut: long, child: int>>"
    nodes = constant(list(map(asdict, tree)), schema)

    def descend(node_id: Column, _: Column) -> Column:
        node = nodes[node_id]
        child_offset = (F.col("keys")[node.dimension] > node.cut).cast("int")
        return F.coalesce(node.child + child_offset, node_id)

    levels = F.array_repeat(F.lit(0), (tree[0].leaves - 1).bit_length())
    return F.aggregate(levels, F.lit(0), descend)


def _find_weighted_cuts(
    node_points: DataFrame, searches: dict[int, _CutSearch], num_nodes: int
) -> dict[int, int]:
    """Return, for each node, the split key whose cumulative weight is closest to the target."""
    cuts = {}
    empty_range = _CutSearch(dimension=0, low=-1, high=-1, goal=0)
    while searches:
        search_rows = [
            asdict(searches.get(node_id, empty_range)) for node_id in range(num_nodes)
        ]
        schema = "array<struct<dimension: int, low: long, high: long, goal: long>>"
        search = constant(search_rows, schema)[F.col("node")]
        key = F.col("keys")[search.dimension]
        bin_index = F.floor(
            (key - search.low) / (search.high - search.low + 1) * HISTOGRAM_BINS
        )
        cumulative_weight = F.sum("weight").over(
            Window.partitionBy("node").orderBy("bin")
        )
        target_bins = (
            node_points.filter(key.between(search.low, search.high))
            .groupBy("node", bin_index.alias("bin"))
            .agg(
                F.min(key).alias("low"),
                F.max(key).alias("high"),
                F.sum("weight").alias("weight"),
            )
            .withColumn("excess", cumulative_weight - search.goal)
            .filter("excess >= 0")
            .groupBy("node")
            .agg(F.min(F.struct("low", "high", "weight", "excess")))
        )
        prev_searches, searches = searches, {}
        for node_id, (low, high, weight, excess) in target_bins.collect():
            if low < high:
                searches[node_id] = _CutSearch(
                    prev_searches[node_id].dimension, low, high, weight - excess
                )
            else:
                cuts[node_id] = low if 2 * excess <= weight else low - 1
    return cuts


def _with_slots(sharded: DataFrame, num_slices: int) -> DataFrame:
    """Number each shard's rows in ``tie`` order, with one range of that hash per task."""
    unsigned_hash = F.shiftright("tie", 32) + 2**31
    sliced = sharded.withColumn("slice", F.shiftright(unsigned_hash * num_slices, 32))
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("slice")) - F.col(
        "count"
    )
    slice_offsets = (
        sliced.groupBy("shard", "slice")
        .count()
        .withColumn("before", offset)
        .drop("count")
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "slice").orderBy("tie")
    )
    return (
        sliced.withColumn("within", row_number)
        .join(materialize(slice_offsets), ["shard", "slice"])
        .withColumn("slot", F.col("before") + F.col("within") - 1)
    )
