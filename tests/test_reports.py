"""Tests for both reports on handwritten rows and sample tables, including their physical plans."""

import json

import pytest

from bedledger.jobs.catalog import JOBS
from bedledger.plans.properties import live_property_report
from bedledger.sources.tables import PROPERTY_TABLES, read_tables
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    get_physical_plan,
    make_rule,
    table,
)


def test_live_property_report(spark):
    residences = [
        ("Ash", "Ash Core", "co-living", "MIXED", 10, 20, "m1"),
        ("Birch Dropped Wing", "Birch Core", "x", "MIXED", 1, 1, "m1"),
        ("Cedar", "Cedar Dropped", "x", "MIXED", 1, 1, "m1"),
        ("Elm", "Dropped Elm", "PREMIUM_PLUS", "FEMALE", 5, 9, "m2"),
        ("Fir dropped", "Fir Dropped ", "2BHK flat", "MALE", 3, None, "m9"),
        (None, "Gum Core", "x", "MIXED", 1, 1, "m1"),
        ("Hazel", None, "x", "MIXED", 1, 1, "m1"),
        ("Ivy", "Ivy Core", None, None, 0, 0, None),
        ("Juniper", "J", "student", "MIXED", 2, 4, "m3"),
    ]
    micromarkets = [
        ("m1", "Old Town", "c1"),
        ("m2", "Riverside", "c9"),
        ("m3", "Twin A", "c1"),
        ("m3", "Twin B", None),
        (None, "Keyless", "c1"),
    ]
    table_rows = (residences, micromarkets, [("c1", "Arden")])
    assert_same_rows(
        live_property_report(
            *[table(spark, *pair) for pair in zip(PROPERTY_TABLES, table_rows)]
        ),
        [
            (
                "Ash",
                "Ash Core",
                "Co-Living",
                "MIXED",
                10,
                20,
                "Old Town",
                "m1",
                "Arden",
            ),
            (
                "Elm",
                "Dropped Elm",
                "Premium_Plus",
                "FEMALE",
                5,
                9,
                "Riverside",
                "m2",
                None,
            ),
            (
                "Fir dropped",
                "Fir Dropped ",
                "2bhk Flat",
                "MALE",
                3,
                None,
                None,
                "m9",
                None,
            ),
            ("Ivy", "Ivy Core", None, None, 0, 0, None, None, None),
            ("Juniper", "J", "Student", "MIXED", 2, 4, "Twin A", "m3", "Arden"),
            ("Juniper", "J", "Student", "MIXED", 2, 4, "Twin B", "m3", None),
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "allocation_report",
        "allocation_report_decoded",
        "live_property_report",
        "rule_labels",
    ],
)
def test_job_matches_sql_on_sample_tables(spark, sample_folder, name):
    assert_same_rows(
        JOBS[name](spark, sample_folder), run_sql_definition(sample_folder, name)
    )


def test_property_report_pushes_down_filters_and_does_not_shuffle(spark, sample_folder):
    plan = get_physical_plan(
        live_property_report(*read_tables(spark, sample_folder, *PROPERTY_TABLES))
    )
    assert "Not(StringContains(residence_name,Dropped))" in plan
    assert "Not(StringEndsWith(core_residence_name,Dropped))" in plan
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_residence_allocation_joins_rules_without_shuffle(spark, sample_folder):
    plan = get_physical_plan(JOBS["residence_allocation"](spark, sample_folder))
    assert "Exchange hashpartitioning" not in plan
