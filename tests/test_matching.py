"""Tests for set similarity joins and fuzzy name matching, checked against brute-force comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bedledger.operators.blocks import compute_block_sizes, join_within_blocks
from bedledger.operators.similarity import (
    generate_candidate_pairs,
    sort_items_by_frequency,
    find_similar_pairs,
)
from bedledger.operators.spelling import find_nearest_spellings
from bedledger.scratch import materialize
from tests.support import assert_same_rows, make_df


@pytest.mark.parametrize(
    ("threshold", "crowded"), [(0.5, 999), (0.8, 999), (1.0, 999), (0.8, 2), (0.5, 6)]
)
def test_finds_exactly_the_pairs_meeting_jaccard_threshold(spark, threshold, crowded):
    rng = random.Random(8)
    sets = [set(), set()]
    for size in (1, 2, 4, 5, 8, 9, 14, 15, 16, 18, 40, 95, 100, 101, 124, 160):
        base_items = rng.sample(range(3 * size), size)
        for _ in range(10):
            sampled_items = rng.sample(base_items, size - rng.randint(0, size // 5))
            sets.append(
                {*sampled_items, *rng.sample(range(500), rng.randint(0, 1 + size // 8))}
            )
    expected = [
        (left_id, right_id, len(a & b), len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(enumerate(sets), 2)
        if a and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    ]
    sets_df = make_df(spark, "name int, places array<int>", enumerate(map(list, sets)))
    assert_same_rows(
        find_similar_pairs(sets_df, "name", "places", threshold, crowded), expected
    )


def test_sets_sharing_only_frequent_items_are_not_compared(spark):
    # A brute-force comparison of these sets would produce over a billion pairs.
    sets_df = spark.range(50_000).selectExpr(
        "id", "array(-1L, -2L, -3L, -4L, -5L, id) AS places"
    )
    assert find_similar_pairs(sets_df, "id", "places", 0.8).isEmpty()


def test_sets_without_rare_items_yield_few_candidates_and_no_false_negatives(spark):
    rng = random.Random(14)
    sets = [{*range(14), *rng.sample(range(14, 54), 8)} for _ in range(3000)]
    sets_df = make_df(spark, "set_id int, items array<int>", enumerate(map(list, sets)))
    candidates = set(
        generate_candidate_pairs(
            materialize(sort_items_by_frequency(sets_df)), Fraction(4, 5)
        ).collect()
    )
    bitmasks = np.uint64([sum(1 << item for item in items) for items in sets])
    is_similar = np.triu(np.bitwise_count(bitmasks[:, None] & bitmasks) >= 20, k=1)
    assert set(map(tuple, np.argwhere(is_similar).tolist())) <= candidates
    assert len(candidates) < 0.03 * 3000**2 / 2


def test_skewed_block_is_fully_joined_across_multiple_partitions(spark):
    left_df, right_df = (
        spark.range(size).selectExpr("int(id < 3) AS block", f"id AS {name}")
        for name, size in (("a", 1000), ("b", 700))
    )
    pairs_df = join_within_blocks(
        left_df, right_df, compute_block_sizes(left_df, right_df, "block")
    )
    partition_sizes = [
        row_count
        for _, row_count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == pairs_df.distinct().count() == 997 * 697 + 9
    assert max(partition_sizes) < sum(partition_sizes) / 2


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
    return row[-1]


def add_typos(rng: random.Random, text: str) -> str:
    for _ in range(rng.randint(0, 3)):
        position = rng.randint(0, len(text))
        inserted = rng.choice(["", "a", "É", "\U0001f3e0"])
        text = text[:position] + inserted + text[position + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize("crowded", [0.01, 1])
def test_nearest_spellings_match_brute_force(spark, crowded):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices("abBé ", k=length))
        for length in range(22)
        for _ in range(4)
    ]
    known_names = [
        (rng.choice("gh"), text) for text in texts + [f"House {n}" for n in range(30)]
    ]
    queries = {(group, add_typos(rng, text)) for group, text in known_names * 2}

    def find_nearest(group, text):
        candidates = [
            (edit_distance(text.lower(), name.lower()), name)
            for g, name in known_names
            if g == group
        ]
        distance, suggestion = min(candidates)
        return (suggestion, distance) if distance <= 2 else (None, None)

    schema = "level string, name string"
    actual_df = find_nearest_spellings(
        make_df(spark, schema, queries),
        make_df(spark, schema, [*known_names, *known_names, ("g", None)]),
        "level",
        "name",
        crowded,
    )
    assert_same_rows(actual_df, [(*row, *find_nearest(*row)) for row in queries])


@pytest.mark.parametrize(
    ("name", "known_count", "sought_count"),
    [("Long remark " * 33, 500, 300), ("House ", 50_000, 6)],
    ids=["long names", "many names"],
)
def test_nearest_spellings_of_numbered_names_match_brute_force(
    spark, name, known_count, sought_count
):
    rng = random.Random(10)
    known_df = spark.range(known_count).selectExpr(
        "'g' AS level", f"'{name}' || (id + 10000) AS name"
    )
    original_numbers = rng.choices(range(10_000, 10_000 + known_count), k=sought_count)
    mistyped_numbers = {add_typos(rng, str(number)) for number in original_numbers}
    queries_df = make_df(
        spark,
        "level string, name string",
        [("g", name + suffix) for suffix in mistyped_numbers],
    )
    all_pairs_df = known_df.toDF("level", "suggestion").join(queries_df, "level")
    suffixes = [
        F.lower(F.substr(column, F.lit(len(name)))) for column in ("name", "suggestion")
    ]
    distance = F.levenshtein(*suffixes, 2)
    best_match = F.min(
        F.when(distance >= 0, F.struct(distance.alias("distance"), "suggestion"))
    )
    expected_df = all_pairs_df.groupBy("level", "name").agg(
        best_match.suggestion, best_match.distance
    )
    assert_same_rows(
        find_nearest_spellings(queries_df, known_df, "level", "name"), expected_df
    )
