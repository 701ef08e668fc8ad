"""Tests for matching rules to the property master, using small datasets with hand-computed results."""

from datetime import date

import pytest

from bedledger.plans import capacity, coverage
from bedledger.scratch import materialize
from tests.support import (
    assert_same_rows,
    make_change,
    make_residence,
    make_rule,
    table,
)


@pytest.fixture(scope="module")
def master(spark):
    residences = [
        make_residence("Ash", "m1", beds=10),
        make_residence("Elm", "m1", beds=20),
        make_residence("Fir", "m2", beds=40),
        make_residence("Ivy", "m3", beds=None),
        make_residence("Oak", "m3", beds=5),
        make_residence("Yew Dropped", "m3"),
    ]
    micromarkets = [
        ("m1", "Old Town", "c1"),
        ("m2", "Docks", "c1"),
        ("m3", "Heath", "c2"),
    ]
    return (
        table(spark, "residences", residences),
        table(spark, "micromarkets", micromarkets),
        table(spark, "cities", [("c1", "Arden"), ("c2", "Brill")]),
    )


@pytest.fixture(scope="module")
def rules(spark):
    versions = [
        make_rule(
            "1",
            "House",
            1,
            "Ash",
            "Yew Dropped",
            "oak",
            level="Residence",
            booking=["S21"],
        ),
        make_rule(
            "2",
            "District",
            2,
            "Old Town",
            level="Micromarket",
            booking=["Scholar", "Hydra"],
        ),
        make_rule("3", "Old city", 3, "Arden", "Nowhere"),
        make_rule(
            "4", "New city", 4, "Arden", "Bril", booking=["Scholar"], shares=(50.0,) * 4
        ),
        make_rule("5", "Zoned", 5, "Heath", level="Zone"),
    ]
    return table(spark, "allocation_rules", versions)


@pytest.fixture(scope="module")
def governed(rules, master):
    return materialize(coverage.match_residences_to_rules(rules, *master))


def test_rule_precedence_is_by_specificity_then_recency(governed):
    assert_same_rows(
        coverage.residence_allocation(governed).select("residence_name", "scc_name"),
        [
            ("Ash", "House"),
            ("Elm", "District"),
            ("Fir", "New city"),
            ("Ivy", None),
            ("Oak", None),
        ],
    )


def test_converts_percentages_to_allocated_beds(governed):
    assert_same_rows(
        coverage.compute_allocated_beds(governed).drop("city_name"),
        [("S21", 1, 10, 10.0), ("Scholar", 2, 60, 25.0), ("Hydra", 1, 20, 5.0)],
    )


def test_uncovered_count_includes_residences_beyond_per_city_limit(governed):
    largest_df = coverage.find_largest_uncovered(governed, per_city=1)
    assert_same_rows(largest_df, [("Brill", 1, "Oak", "m3", 5, 2, 2)])


def test_overridden_rule_covers_no_residences(rules, governed):
    assert_same_rows(
        coverage.compute_rule_coverage(rules, governed).drop("id", "location_type"),
        [
            ("House", 3, 100.0, 1, 10),
            ("District", 1, 50.0, 1, 20),
            ("Old city", 2, 0.0, 0, 0),
            ("New city", 2, 50.0, 1, 40),
            ("Zoned", 1, 0.0, 0, 0),
        ],
    )


def test_finds_unresolved_locations_and_suggests_names(spark, rules, master):
    inputs = (rules, table(spark, "denylist"), coverage.get_master_locations(*master))
    expected_unknown = [
        (location, "unknown_name") for location in ("oak", "Nowhere", "Bril")
    ]
    assert_same_rows(
        coverage.find_unresolved_locations(*inputs).select("location_name", "reason"),
        [("Yew Dropped", "not_live"), ("Heath", "unknown_type"), *expected_unknown],
    )
    assert_same_rows(
        coverage.suggest_location_names(*inputs).drop("location_type"),
        [("oak", "Oak", 0), ("Bril", "Brill", 1), ("Nowhere", None, None)],
    )


def test_residence_rename_breaks_rule_referencing_old_name(spark, rules, master):
    rename_changes = [
        make_change(1, 1, "DELETE", "Ash"),
        make_change(2, 1, "UPSERT", "Ash Court"),
    ]
    changes_df = table(
        spark,
        "residence_changes",
        [*rename_changes, make_change(3, 1, "DELETE", "Yew Dropped")],
    )
    broken_df = coverage.find_rules_broken_by_changes(
        rules, table(spark, "denylist"), master[0], changes_df
    )
    assert_same_rows(broken_df, [("Ash", "House", "deleted", 1)])


def test_daily_capacity_omits_city_while_it_has_no_live_residences(spark, master):
    changes = [
        make_change(1, 1.5, "noop", "Ash"),
        make_change(2, 4.5, "UPSERT", "Oak", "m3", beds=7),
        make_change(3, 2.5, "DELETE", "Ivy"),
        make_change(4, 2.5, "UPSERT", "Oak", "m1", beds=5),
    ]
    daily_df = capacity.compute_daily_live_capacity(
        *master, table(spark, "residence_changes", changes)
    )
    expected = {"Arden": {1: 70, 2: 75, 4: 70}, "Brill": {1: 5, 4: 7}}
    assert_same_rows(
        daily_df.select("report_day", "city_name", "beds"),
        [
            (date(2024, 1, day), city, beds[day])
            for city, beds in expected.items()
            for day in beds
        ],
    )
