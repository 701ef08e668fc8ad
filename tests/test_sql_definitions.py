"""Tests that each job with a SQL definition returns exactly the same rows as that SQL."""

import pytest

from bedledger.jobs.catalog import JOBS, has_sql_definition
from tests.support import assert_same_rows, run_sql_definition

JOBS_WITH_SQL = [name for name in JOBS if has_sql_definition(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_tables(spark, as_if_large, awkward_folder, name):
    expected = run_sql_definition(awkward_folder, name)
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, awkward_folder), expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_folder, name):
    expected = run_sql_definition(empty_folder, name) if name in JOBS_WITH_SQL else []
    assert_same_rows(JOBS[name](spark, empty_folder), expected)
