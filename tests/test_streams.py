"""Tests for streaming jobs with new input files between runs. The corrupt lines are synthetic."""

from datetime import timedelta
from pathlib import Path

import pytest

from bedledger.jobs.streams import (
    stream_feed_hourly_health,
    stream_rule_edit_sessions,
    stream_rule_feed_dedup,
)
from bedledger.session import get_shuffle_partitions
from bedledger.streaming.feed import (
    HEALTH_STATE_PARTITIONS,
    FeedHealthStream,
    FeedIngestStream,
)
from tests.support import (
    assert_same_rows,
    day,
    append_table_file,
    make_feed_line,
    make_rule,
)


def minute(offset: float):
    return day(1) + timedelta(minutes=offset)


def test_single_file_is_replayed_in_multiple_micro_batches(
    spark, awkward_folder, target
):
    stream_feed_hourly_health(spark, awkward_folder, target, batches=3)
    assert FeedHealthStream(spark, target).hours.last_commit().number == 3
    assert (
        len(list(Path(target).glob("checkpoint/state/0/[0-9]*")))
        == HEALTH_STATE_PARTITIONS
    )
    assert get_shuffle_partitions(spark) == 8


def test_existing_output_without_checkpoint_raises(spark, awkward_folder, target):
    FeedHealthStream(spark, target).hours.replace(spark.range(1), position=5)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        stream_feed_hourly_health(spark, awkward_folder, target)


def test_late_event_merges_sessions_and_duplicate_is_ignored(spark, tmp_path, target):
    def ingest_and_get_sessions(*minute_offsets):
        rule_versions = [
            make_rule("1", "A", None, updatedat=minute(offset))
            for offset in minute_offsets
        ]
        append_table_file(tmp_path, "allocation_rules", rule_versions)
        return stream_rule_edit_sessions(spark, tmp_path, target).drop(
            "name", "active_count"
        )

    initial_sessions = [
        (minute(offset), minute(offset), 1) for offset in (0, 60, 90.001)
    ]
    assert_same_rows(ingest_and_get_sessions(0, 60, 90.001), initial_sessions)
    assert_same_rows(
        ingest_and_get_sessions(30, 60),
        [(minute(0), minute(60), 3), initial_sessions[2]],
    )


def test_versions_are_deduplicated_regardless_of_json_formatting(
    spark, tmp_path, target
):
    version = make_rule("1", "A", 1, shares=(40.0, 0.0, None, 1.5))
    undated_version = make_rule("1", "A", None)
    reformatted_version = dict(
        reversed(make_rule("1", "A", 1, shares=(40, 0, None, 1.5), extra=1).items())
    )
    batches = [
        [version, undated_version, "{"],
        [reformatted_version, undated_version, "{", make_rule("1", "B", 1)],
    ]
    for batch_id, payloads in enumerate(batches):
        lines = [
            make_feed_line(10 * batch_id + i, 1 + 400 * batch_id, payload)
            for i, payload in enumerate(payloads)
        ]
        append_table_file(tmp_path, "rule_feed", lines)
        deduplicated_df = stream_rule_feed_dedup(spark, tmp_path, target)
    assert_same_rows(
        deduplicated_df, [version, undated_version, make_rule("1", "B", 1)]
    )
    quarantine_df = (
        FeedIngestStream(spark, target).lines.quarantine().drop("received_at")
    )
    assert_same_rows(quarantine_df, [(2, "{", "malformed"), (12, "{", "malformed")])
