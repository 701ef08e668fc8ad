"""Tests that jobs that persist data produce the same result after repeated crashes and restarts."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from bedledger.files import Files
from bedledger.jobs.catalog import JOBS
from tests.support import assert_same_rows, run_sql_definition

RESUMABLE_JOBS = {
    "refresh_all_reports": {"run": 20250114},
    "rule_feed_load": {},
    "residence_master_merge": {},
    "allocation_month_end_backfill": {},
    "allocation_report_incremental": {},
    "live_property_report_incremental": {},
    **{name: {"batches": 2} for name in JOBS if name.startswith("stream_")},
}


class SimulatedCrash(Exception):
    pass


@pytest.fixture(autouse=True)
def without_adaptive_execution(configure):
    """Disable AQE. Other tests run these jobs with it enabled, and both modes must be correct."""
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 2)


@pytest.fixture
def commits(monkeypatch) -> set:
    """Crash the running job right after each new commit, up to eight times."""
    seen_commits = set()
    original_create = Files.create

    def create_and_crash(files: Files, name: str, text: str) -> None:
        original_create(files, name, text)
        commit = json.loads(text)
        commit_key = (files.root, commit["position"], commit["number"] == 1)
        if commit_key not in seen_commits and len(seen_commits) < 8:
            seen_commits.add(commit_key)
            raise SimulatedCrash

    monkeypatch.setattr(Files, "create", create_and_crash)
    return seen_commits


@pytest.mark.parametrize("name", RESUMABLE_JOBS)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_folder, target, commits, name
):
    crash_count, result_df = 0, None
    while result_df is None:
        try:
            result_df = JOBS[name](
                spark, awkward_folder, target, **RESUMABLE_JOBS[name]
            )
        except (SimulatedCrash, StreamingQueryException):
            crash_count += 1
            if crash_count > len(commits):
                raise
    assert crash_count > 0
    assert_same_rows(result_df, run_sql_definition(awkward_folder, name))
