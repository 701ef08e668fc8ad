import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bedledger.llm.batches import rebatch_by_bytes, flatten_to_bytes, rebatch_by_key
from bedledger.llm.rows import sample_per_label, with_copy_index, row_key, take_rows
from tests.support import assert_same_rows, to_multiset, make_df

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(
    st.lists(st.none() | st.text(max_size=30)), st.integers(1, 9), st.integers(1, 90)
)
def test_rebatch_by_bytes_preserves_rows_and_splits_at_byte_limit(
    texts, input_batch_rows, byte_limit
):
    table = pa.table({"text": pa.array(texts, pa.string())})
    batches = [
        batch["text"]
        for batch in rebatch_by_bytes(
            table.to_batches(input_batch_rows), "text", byte_limit
        )
    ]
    assert [text for batch in batches for text in batch.to_pylist()] == texts
    for batch in batches:
        data, offsets = flatten_to_bytes(batch)
        assert data.tobytes().decode() == "".join(filter(None, batch.to_pylist()))
        assert offsets[-2] < byte_limit


@deterministic_settings
@given(st.lists(st.integers(0, 9)).map(sorted), st.integers(1, 9), st.integers(1, 9))
def test_rebatch_by_key_never_splits_a_key_across_batches(
    keys, input_batch_rows, target_rows
):
    table = pa.table({"key": pa.array(keys, pa.int64())})
    batches = rebatch_by_key(table.to_batches(input_batch_rows), "key", target_rows)
    keys_per_batch = [batch["key"].to_pylist() for batch in batches]
    assert sum(keys_per_batch, []) == keys and all(keys_per_batch)
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))


def test_with_copy_index_spreads_large_duplicate_group_across_partitions(spark):
    indexed_df = with_copy_index(
        spark.range(3500).select((F.col("id") > 0).alias("hot"))
    )
    assert_same_rows(
        indexed_df, [(False, 0), *[(True, copy_index) for copy_index in range(3499)]]
    )
    assert (
        indexed_df.filter("hot").select(F.spark_partition_id()).distinct().count() > 1
    )


def test_take_rows_returns_requested_number_of_copies(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, None), (2, "")]
    df = make_df(spark, "id int, text string", rows)
    counts_df = (
        df.groupBy(row_key(df, "id"), "text").count().toDF("key", "text", "present")
    )
    copies = F.expr("CASE text WHEN 'a' THEN 3 WHEN 'b' THEN 0 ELSE 1 END")
    result_df = take_rows(
        df, "id", counts_df.select("key", "present", copies.alias("copies"))
    )
    assert_same_rows(result_df, [(1, "a")] * 3 + [(None, None), (2, "")])


def test_sample_per_label_caps_sample_size_and_keeps_rare_labels(spark):
    df = spark.range(5000).selectExpr("if(id % 3 = 2, -1, id) AS x", "id < 2 AS rare")
    sample_df = sample_per_label(df, "x", "rare", per_label=50).distinct()
    assert to_multiset(sample_df.select("label")) == {(True,): 2, (False,): 50}
