import math
import random
from collections import defaultdict

import pyarrow.parquet as pq

from bedledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import document, make_documents_df, make_edge_case_documents
from tests.support import assert_same_rows, make_df, get_physical_plan


def group_by_shard(sharded_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sharded_df.collect():
        shards[row.shard].append(row)
    return shards


def reference_kd_split(
    points: list[tuple], spans: list[float], num_leaves: int
) -> list[list[tuple]]:
    """Return the leaves of a k-d tree over (weight, x, y) points, sorting at each split."""
    if num_leaves == 1:
        return [points]
    widths = [
        (max(axis) - min(axis)) / span
        for axis, span in zip(list(zip(*points))[1:], spans)
    ]
    points = sorted(points, key=lambda point: point[1 + widths.index(max(widths))])
    target_weight = sum(point[0] for point in points) * (num_leaves // 2) // num_leaves
    split_index = min(
        range(len(points), -1, -1),
        key=lambda n: abs(sum(p[0] for p in points[:n]) - target_weight),
    )
    left = reference_kd_split(points[:split_index], spans, num_leaves // 2)
    return left + reference_kd_split(
        points[split_index:], spans, num_leaves - num_leaves // 2
    )


def test_shards_match_reference_kd_tree_leaves(spark):
    rng = random.Random(3)
    points = [
        (rng.randint(1, 99), rng.expovariate(1), rng.gauss(0, 1e6)) for _ in range(300)
    ]
    spans = [max(axis) - min(axis) for axis in list(zip(*points))[1:]]
    target_bytes = math.ceil(sum(point[0] for point in points) / 5)
    df = make_df(spark, "bytes int, x double, y double", points)
    sharded_df = assign_shards(df, "bytes", ["x", "y"], target_bytes=target_bytes)
    leaves = reference_kd_split(points, spans, 5)
    expected = [(*point, shard) for shard, leaf in enumerate(leaves) for point in leaf]
    assert_same_rows(sharded_df.drop("slot"), expected)
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "Arrow" not in get_physical_plan(sharded_df)


def test_duplicates_are_split_across_shards_and_slots_are_contiguous(spark, tmp_path):
    rows = [document(n, "x" * (n % 50), source=f"s{n % 3}") for n in range(400)]
    rows += [document(1, "copy" * 10)] * 400 + [
        row for row in make_edge_case_documents() if row[0] != 9005
    ]
    docs = make_documents_df(spark, rows, clashing=True)
    sharded_df = assign_shards(docs, "n_chars", ["source", "n_chars"], shards=4)
    assert_same_rows(sharded_df.drop("shard", "slot"), docs.drop("shard", "slot"))
    shards = group_by_shard(sharded_df)
    sizes = [row[4] or 0 for row in rows]
    assert sorted(shards) == [0, 1, 2, 3]
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.n_chars or 0 for row in shard_rows) - sum(sizes) / 4) <= max(
            sizes
        )

    write_shards(sharded_df, str(tmp_path / "shards"))
    slots = pq.read_table(tmp_path / "shards" / "shard=2")["slot"].to_pylist()
    assert slots == list(range(len(shards[2])))


def test_sharding_of_edge_case_coordinates_is_independent_of_partitioning(
    spark, configure
):
    values = [None, math.nan, math.inf, -math.inf, 1.7e308, -1.7e308, 0.0, 0.0]
    df = make_df(spark, "bytes int, x double", [(1, value) for value in values])
    baseline = assign_shards(df, "bytes", ["x"], shards=2).collect()
    assert {row.x for row in baseline if row.shard == 1} == {1.7e308, -1.7e308, 0.0}
    configure("spark.sql.shuffle.partitions", 7)
    assert_same_rows(
        assign_shards(df.repartition(2), "bytes", ["x"], shards=2), baseline
    )


def test_fewer_rows_than_shards(spark):
    assert assign_shards(
        make_documents_df(spark), "n_chars", ["lang"], shards=3
    ).isEmpty()
    single_row_df = make_documents_df(spark, [document(1, None)])
    assert_same_rows(
        assign_shards(single_row_df, "n_chars", ["lang"], shards=3).select("slot"),
        [(0,)],
    )
