import pytest
from pyspark.sql import functions as F

from bedledger.operators.identity import (
    content_checksum,
    row_digest,
    row_hash,
    filter_new_rows_by_id,
    filter_new_rows,
)
from bedledger.operators.joins import (
    LookupStep,
    balanced_join,
    join_on,
    join_dimension,
    join_hierarchy,
    apply_bloom_filter,
)
from bedledger.operators.relational import (
    exclude_values,
    filter_all,
    filter_equal,
    merge_denylists,
    project,
)
from bedledger.scratch import materialize
from tests.support import assert_same_rows, make_df, get_physical_plan


def names(spark, *values):
    return make_df(spark, "name string", [(value,) for value in values])


def test_project_handles_special_characters_in_column_names(spark):
    df = make_df(spark, "`a.b` int, `c``d` int", [(1, 2)])
    projected_df = project(df, {"wp%": "c`d", "Working Professional": "a.b"})
    assert projected_df.first().asDict() == {"wp%": 2, "Working Professional": 1}


def test_filters_drop_nulls(spark):
    df = names(spark, "A", "a", "A ", None)
    assert_same_rows(filter_equal(df, "name", "A"), [("A",)])
    assert_same_rows(
        filter_all(df, F.col("name") != "a", F.col("name") != "A"), [("A ",)]
    )


def test_denylists_match_exactly_and_keep_nulls(spark):
    df = names(spark, "A", "A ", "a", "B", None, None)
    merged_df = merge_denylists(names(spark, "A", "B"), names(spark, "B", None))
    assert_same_rows(merged_df, [("A",), ("B",), (None,)])
    for denylist in (merged_df, {"A", "B"}):
        filtered_df = exclude_values(df, "name", denylist)
        assert_same_rows(filtered_df, [("A ",), ("a",), (None,), (None,)])
    assert exclude_values(df, "name", []).count() == 6


def test_join_dimension_keeps_unmatched_rows_and_fans_out_on_duplicate_keys(spark):
    dimension_df = make_df(
        spark, "key string, size int", [("A", 1), ("A", 2), (None, 3)]
    )
    joined_df = join_dimension(
        names(spark, "A", "B", None), dimension_df, "name", "key", ["size"]
    )
    assert_same_rows(joined_df, [("A", 1), ("A", 2), ("B", None), (None, None)])


def test_join_hierarchy_result_is_independent_of_join_order(spark, request):
    child_df = make_df(
        spark, "id string, parent string", [("A", "p"), ("A", None), ("B", "lost")]
    )
    parent_df = make_df(
        spark, "id string, title string", [("p", "P"), ("p", "Q"), (None, "R")]
    )
    steps = [
        LookupStep(child_df, "name", "id", ["parent"]),
        LookupStep(parent_df, "parent", "id", ["title"]),
    ]
    df = names(spark, "A", "B", None)
    expected = [
        ("A", "p", "P"),
        ("A", "p", "Q"),
        ("A", None, None),
        ("B", "lost", None),
    ]
    expected.append((None, None, None))
    assert_same_rows(join_hierarchy(df, steps), expected)
    request.getfixturevalue("as_if_large")
    assert_same_rows(join_hierarchy(df, steps), expected)


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how, nulls_match):
    keys = [1] * 40 + [None] * 40 + [2] * 40 + list(range(3, 9))
    left_df = make_df(
        spark, "key int, n int", [(key, i % 7) for i, key in enumerate(keys)]
    )
    right_df = make_df(
        spark, "key long, m int", [(1, 1), (1, 2), (None, 3), (4, 4), (99, 5)]
    )
    salted_df = balanced_join(left_df, right_df, ["key"], how, nulls_match=nulls_match)
    assert "_salt" in get_physical_plan(salted_df)
    assert_same_rows(
        salted_df, join_on(left_df, right_df, ["key"], how, nulls_match=nulls_match)
    )


def test_balanced_join_spreads_skewed_key_across_partitions(
    spark, as_if_large, configure
):
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(6000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    joined_df = balanced_join(skewed_df, spark.range(6000).toDF("key"), ["key"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000
    assert max(partition_sizes) < 6000 / 3


def test_balanced_join_broadcasts_small_table_without_salting(spark):
    skewed_df = spark.range(100_000).selectExpr("0L AS key")
    plan = get_physical_plan(
        balanced_join(skewed_df, spark.range(10).toDF("key"), ["key"], "left")
    )
    assert "_salt" not in plan and "hashpartitioning" not in plan


def test_new_row_filters_exclude_existing_rows_and_push_down_id_range(spark):
    existing_df = materialize(
        make_df(spark, "key string, at long", [("a", 1), ("b", 5), ("c", None)])
    )
    batch_df = make_df(
        spark, "key string, at long", [("b", 5), ("c", None), ("d", 7), ("e", None)]
    )
    assert_same_rows(
        filter_new_rows(batch_df, existing_df, ["key"]), [("d", 7), ("e", None)]
    )
    new_df = filter_new_rows_by_id(batch_df.dropna(), existing_df, "at")
    assert "GreaterThanOrEqual(at,5)" in get_physical_plan(new_df)
    assert_same_rows(new_df, [("d", 7)])


def test_row_hashes_are_consistent_with_value_equality(spark):
    rows = [
        ("a", None, 0.0),
        ("a", None, -0.0),
        (None, "a", 0.0),
        ("a", "", 0.0),
        ("", "a", 0.0),
    ]
    df = make_df(spark, "x string, y string, z double", rows)
    for hash_expr in (row_digest(df.schema), row_hash(df.columns)):
        assert df.select(hash_expr).distinct().count() == 4


def test_checksum_ignores_row_order_but_not_duplicates(spark):
    checksum = content_checksum(names(spark, "A", "B"))
    assert content_checksum(names(spark, "B", "A")) == checksum
    assert content_checksum(names(spark, "A", "B", "A", "A")) != checksum
    assert content_checksum(names(spark, "A"), names(spark, "B")) != checksum


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, as_if_large
):
    join_keys = [None, *map(str, range(0, 3000, 30))]
    df = names(spark, None, *map(str, range(3000)))
    retained_keys = {
        name
        for (name,) in apply_bloom_filter(
            df, names(spark, *join_keys), ["name"]
        ).collect()
    }
    assert set(join_keys) <= retained_keys and len(retained_keys) < len(join_keys) + 10
