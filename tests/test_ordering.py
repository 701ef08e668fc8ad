"""Tests for latest-record selection, ranking and lag/lead, checked against plain window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bedledger.operators.latest import (
    Recency,
    deduplicate_by_key_sets,
    get_latest_per_key,
    get_latest_per_period,
    with_recency_rank,
)
from bedledger.operators.sequence import with_sequence
from tests.support import assert_same_rows, make_df, get_physical_plan

RECENCY = Recency("time", ("id", "a", "b"))
NEWEST_FIRST = (F.desc_nulls_first, F.desc, F.desc, F.desc)


@pytest.fixture(scope="module")
def versions(spark):
    rng = random.Random(3)
    keys = [None] * 4 + ["hot"] * 8 + ["", "x", "X", "x "]
    rows = [
        (
            rng.choice(keys),
            rng.choice(keys),
            rng.choice([None, *range(30)]),
            rng.choice("pq"),
        )
        for _ in range(400)
    ]
    return make_df(
        spark, "a string, b string, time int, id string", rows + [rows[0]] * 200
    )


def with_window_rank(df, key):
    sort_order = [
        direction(name) for direction, name in zip(NEWEST_FIRST, RECENCY.columns())
    ]
    return df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(key).orderBy(*sort_order))
    )


def top(df, key):
    return with_window_rank(df, key).filter("rank = 1").drop("rank")


def test_latest_per_key_matches_first_row_of_window(versions):
    assert_same_rows(
        get_latest_per_key(versions.repartition(5), ["a"], RECENCY), top(versions, "a")
    )


def test_deduplicate_by_key_sets_is_sequential_and_idempotent(versions):
    deduplicated_df = deduplicate_by_key_sets(versions, [["a"], ["b"]], RECENCY)
    assert_same_rows(deduplicated_df, top(top(versions, "a"), "b"))
    assert_same_rows(
        deduplicate_by_key_sets(deduplicated_df, [["a"], ["b"]], RECENCY),
        deduplicated_df,
    )


def test_null_timestamps_rank_first_unless_disabled(spark):
    df = make_df(
        spark,
        "key int, time int, `a.b` string",
        [(1, None, "undated"), (1, 5, "dated")],
    )
    assert get_latest_per_key(df, ["key"], Recency("time")).collect() == [
        (1, None, "undated")
    ]
    nulls_last = Recency("time", undated_wins=False)
    assert get_latest_per_key(df, ["key"], nulls_last).collect() == [(1, 5, "dated")]


def test_nested_keys_are_compared_by_full_value(spark):
    keys = [None, [], [None], [(None,)], [("A",)], [("A",), ("B",)], [("B",), ("A",)]]
    rows = [(key, time) for key in keys for time in (1, 2)]
    nested_df = spark.createDataFrame(rows, "key array<struct<label:string>>, time int")
    assert_same_rows(
        get_latest_per_key(nested_df, ["key"], Recency("time")),
        [(key, 2) for key in keys],
    )


def test_periods_are_ranked_independently(versions):
    with_periods_df = versions.withColumn(
        "periods", F.pmod(F.hash("time", "b"), F.lit(8)).cast("long")
    )
    latest_df = get_latest_per_period(with_periods_df, ["a"], RECENCY, "periods")
    for period in range(3):
        in_period = F.bit_get("periods", F.lit(period)) == 1
        expected_df = top(with_periods_df.filter(in_period), "a")
        assert_same_rows(
            latest_df.filter(in_period).drop("periods"), expected_df.drop("periods")
        )


def test_ranks_are_continuous_across_slices_of_skewed_key(versions, as_if_large):
    ranked_df = with_recency_rank(versions, ["a"], RECENCY)
    assert "_slice" in get_physical_plan(ranked_df)
    assert_same_rows(ranked_df, with_window_rank(versions, "a"))


@pytest.mark.parametrize("descending", [False, True])
def test_lag_and_lead_cross_slice_boundaries(spark, as_if_large, descending):
    df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id DIV 10) END AS key",
        "nullif(id, 300) AS time",
        "nullif(id % 5, 0) AS value",
    )
    window = Window.partitionBy("key").orderBy(
        F.desc("time") if descending else F.asc("time")
    )
    window_functions = (F.row_number(), F.lag("value"), F.lead("value"))
    sequenced_df = with_sequence(
        df,
        ["key"],
        ["time"],
        number="number",
        previous={"before": "value"},
        following={"after": "value"},
        descending=descending,
    )
    assert_same_rows(
        sequenced_df,
        df.select("*", *[function.over(window) for function in window_functions]),
    )
