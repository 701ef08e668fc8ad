import csv
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from bedledger.files import Files
from bedledger.plans.sheets import audit_cell_risks
from bedledger.sinks import snapshot
from bedledger.sinks.bucketed import BUCKET_ROWS_SETTING, BucketedSnapshot
from bedledger.sinks.keyed import KeyedSnapshot
from bedledger.sinks.partitioned import PartitionedSnapshot
from bedledger.sinks.snapshot import Snapshot, read_snapshot, write_snapshot
from tests.support import assert_same_rows, day, make_df

PAIRS_SCHEMA = "key string, n int"
EDGE_CASE_CELLS = [
    None,
    "",
    "-",
    " a ",
    "\t",
    '"',
    '""',
    'a,"b"',
    "\\",
    "\\N",
    '\\"',
    "null",
    "#a",
]
EDGE_CASE_CELLS += [
    "a\nb",
    "a\r\nb",
    "\r",
    "\n",
    "\x00",
    "\ufeffa",
    "é\U0001f3e0",
    "key",
    "x" * 70_000,
]


def make_failing_df(spark):
    return spark.range(100).selectExpr("if(id < 99, id, raise_error('bad')) AS id")


def test_overwrite_replaces_all_rows_and_preserves_sibling_tables(spark, target):
    write_snapshot(spark.range(3), target, "sibling")
    assert write_snapshot(spark.range(100), target, "report") == 100
    previous_df = read_snapshot(spark, target, "report")
    assert write_snapshot(spark.range(2), target, "report") == 2
    assert_same_rows(read_snapshot(spark, target, "report"), [(0,), (1,)])
    assert read_snapshot(spark, target, "sibling").count() == 3
    assert previous_df.count() == 100


def test_overwrite_with_empty_df_preserves_its_schema(spark, target):
    table = Snapshot(spark, target)
    table.replace(make_df(spark, PAIRS_SCHEMA, [("a", 1)]))
    assert table.replace(make_df(spark, "`wp%` double, `a b` string", [])) == 0
    assert table.read().columns == ["wp%", "a b"] and table.read().isEmpty()
    assert len(table.unused_folders()) == 1


def test_direct_parquet_read_fails_instead_of_mixing_snapshots(spark, target):
    for _ in range(2):
        Snapshot(spark, target).replace(spark.range(2))
    with pytest.raises(AnalysisException):
        spark.read.parquet(target)


def test_read_before_first_commit_raises(spark, target):
    with pytest.raises(FileNotFoundError):
        Snapshot(spark, target).read()


def test_append_is_idempotent_before_and_after_compaction(spark, target):
    table = Snapshot(spark, target)
    reader = Snapshot(spark, target)
    assert table.append(spark.range(2), position=0) == 2
    assert reader.position() == 0
    assert [table.append(spark.range(2, 4), position) for position in (0, 1, 1)] == [
        0,
        2,
        0,
    ]
    table.compact()
    assert table.append(spark.range(9), position=1) == 0
    assert len(reader.folders()) == 1
    assert_same_rows(reader.read(), spark.range(4))
    with pytest.raises(ValueError, match="columns"):
        table.append(make_df(spark, PAIRS_SCHEMA, []))


def test_commit_file_cannot_be_overwritten(spark, target):
    files = Files(spark, target)
    files.create("commit", "first")
    with pytest.raises(FileExistsError):
        files.create("commit", "second")
    assert files.read_last("commit") == "first"


def test_replace_keys_supersedes_old_rows_before_and_after_compaction(spark, target):
    table = KeyedSnapshot(spark, target, "key", max_patches=2)
    expected = [("a", 1), ("a", 1), ("b", 2), (None, 3)]
    table.replace(make_df(spark, PAIRS_SCHEMA, expected), position=4)
    for keys, rows in [
        (["a", None], [("a", 4)]),
        (["a", "c"], [("c", 5)]),
        ([None], [(None, 6)]),
    ]:
        table.replace_keys(
            make_df(spark, "key string", zip(keys)), make_df(spark, PAIRS_SCHEMA, rows)
        )
        expected = [row for row in expected if row[0] not in keys] + rows
        assert_same_rows(table.read(), expected)
    assert (len(table.folders()), table.position()) == (1, 4)
    assert_same_rows(
        table.read(matching=make_df(spark, "key string", [(None,)])), [(None, 6)]
    )


def test_single_key_batch_reads_and_rewrites_only_its_bucket(spark, configure, target):
    configure(BUCKET_ROWS_SETTING, 20)
    table = KeyedSnapshot(spark, target, "key", max_patches=1)
    initial_rows = [(str(i), i) for i in range(100)]
    table.replace(make_df(spark, PAIRS_SCHEMA, initial_rows))
    all_files = set(table.read().inputFiles())
    key_df = make_df(spark, "key string", [("0",)])
    bucket_files = set(table.read(matching=key_df).inputFiles())
    assert (len(all_files), len(bucket_files)) == (8, 1)
    for value, expected_dir_count in [(-1, 9), (-2, 8)]:
        table.replace_keys(key_df, make_df(spark, PAIRS_SCHEMA, [("0", value)]))
        assert_same_rows(table.read(), [("0", value), *initial_rows[1:]])
        assert len(table.folders()) == expected_dir_count
        assert all_files - bucket_files <= set(table.read().inputFiles())


def test_read_near_prunes_buckets_by_batch_dates(spark, configure, target):
    configure(BUCKET_ROWS_SETTING, 20)
    timestamps = [None, *[day(i / 2) for i in range(100)]]
    table = BucketedSnapshot(spark, target, F.col("saved").cast("date"))
    table.append(make_df(spark, "saved timestamp_ntz", zip(timestamps)))
    pruned_df = table.read_near(
        make_df(spark, "saved timestamp_ntz", [(None,), (day(7.1),)])
    )
    assert len(pruned_df.inputFiles()) <= 2 < len(table.folders())
    assert {None, day(7), day(7.5)} <= {saved_at for (saved_at,) in pruned_df.collect()}


def test_appends_trigger_tiered_compaction(spark, monkeypatch, target):
    monkeypatch.setattr(snapshot, "MERGE_FACTOR", 3)
    table = Snapshot(spark, target)
    for batch_id in range(7):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), position=batch_id
        )
    assert (len(table.folders()), table.position()) == (2, 6)
    assert_same_rows(table.read(), spark.range(7))


def test_partition_values_get_distinct_directories_and_round_trip(spark, target):
    keys = [None, "", "_null", "A", "A ", "A/B", "A-B", "%2F", "..", "*", "é" * 300]
    rows = [(key, 1) for key in keys]
    table = PartitionedSnapshot(spark, target, "key")
    table.replace(make_df(spark, PAIRS_SCHEMA, rows))
    assert len(list(Path(target).glob("_data/partition=*"))) == len(keys)
    assert_same_rows(table.read(), rows)


def test_replace_partitions_overwrites_or_drops_only_listed_partitions(spark, target):
    table = PartitionedSnapshot(spark, target, "key")
    table.replace(make_df(spark, PAIRS_SCHEMA, [("a", 1), ("b", 2), ("c", 3)]))
    unchanged_files = table.read_partitions({"c"}).inputFiles()
    table.replace_partitions({"a", "b"}, make_df(spark, PAIRS_SCHEMA, [("a", 9)]))
    assert_same_rows(table.read(), [("a", 9), ("c", 3)])
    assert table.partitions() == {"a", "c"}
    assert table.read_partitions({"c"}).inputFiles() == unchanged_files


def test_audit_cell_risks_flags_spreadsheet_unsafe_values(spark):
    safe_values = [None, "", "-", "-5.0", "0", "404", "a=b"]
    values_by_risk = {
        "formula": ["+1", "-a", "=1+1", "@a"],
        "lossy_number": ["007", "1" * 16],
        "too_long": ["x" * 40_000],
        "line_break": ["a\nb"],
        "hidden_padding": ["a "],
    }
    cells_df = make_df(
        spark, "text string", zip(sum(values_by_risk.values(), safe_values))
    )
    assert_same_rows(
        audit_cell_risks({"report": cells_df}),
        [
            ("report", "text", risk, len(values), values[0])
            for risk, values in values_by_risk.items()
        ],
    )
