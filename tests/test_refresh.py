"""Tests for configuration, the scheduled refresh and the CLI. All credentials are fake."""

import re
from pathlib import Path

import pytest

from bedledger.cli import main
from bedledger.jobs import steps
from bedledger.jobs.catalog import JOBS
from tests.support import make_residence, make_rule, write_tables

WAREHOUSE_SETTINGS = """
root = "/reports"
targets = { allocation = "Tab A" }
denylist = { city = ["Blocked "] }
extracts.towns = { query = "SELECT 1" }

[source]
url = "jdbc:postgresql://${HOST}/erp"
options = { password = "${PASSWORD}" }
partitioning.residences = { column = "room_count", lower = 0, upper = 200, count = 4 }
"""


@pytest.fixture
def source(tmp_path) -> str:
    rules = [make_rule("1", "A", 1, "P", "Q"), make_rule("2", "Blocked", 1, "R")]
    return write_tables(
        tmp_path / "source", allocation_rules=rules, residences=[make_residence("Ash")]
    )


@pytest.fixture
def config(tmp_path) -> Path:
    return tmp_path / "reports.toml"


def test_list_command_prints_all_jobs_with_descriptions(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_readme_lists_all_jobs_except_step_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    job_names = [name for name, job in JOBS.items() if job.__module__ != steps.__name__]
    assert [name for name in job_names if f"| `{name}` |" not in readme] == []
