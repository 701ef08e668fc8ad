"""Tests for the audits and rule history, using small datasets with hand-computed results."""

import pytest

from bedledger.plans import history, property_audits, relations, rule_audits
from tests.support import assert_same_rows, day, make_residence, make_rule, table


@pytest.fixture(scope="module")
def denylist(spark):
    return table(
        spark,
        "denylist",
        [("residence", "Blocked"), ("city", "Blocked"), ("city", "Z")],
    )


@pytest.fixture(scope="module")
def rules(spark):
    versions = [
        make_rule("1", "Alpha", 1, "North"),
        make_rule("2", "Beta", 2, "North"),
        *[make_rule("3", "Beta", 3, "East", "West")] * 2,
        make_rule("4", "Gamma", 4, "South"),
        make_rule("5", "Blocked", 5, "South"),
        make_rule("6", " blocked", 6, "West, East", shares=(100.0, 0.0, 0.0, 0.0)),
        make_rule("7", "BLOCKED", 7, "Pier", entitytypeenum="DRAFT"),
    ]
    return table(spark, "allocation_rules", versions)


def test_each_version_has_one_outcome_and_only_one_duplicate_is_published(
    rules, denylist
):
    assert_same_rows(
        rule_audits.classify_rule_outcomes(rules, denylist).select(
            "id", "fate", "winner_id"
        ),
        [
            ("1", "lost_location", "2"),
            ("2", "lost_name", "3"),
            ("3", "published", None),
            ("3", "lost_location", "3"),
            ("4", "lost_location", "5"),
            ("5", "denied", None),
            ("6", "published", None),
            ("7", "inactive", None),
        ],
    )


def test_finds_lost_conflicting_and_equivalent_locations(rules, denylist):
    expected_lost = [("North", "superseded", 2, day(2)), ("South", "denied", 2, day(5))]
    assert_same_rows(rule_audits.find_lost_locations(rules, denylist), expected_lost)
    expected_conflicts = [
        ("City", location, 2, 2, " blocked") for location in ("East", "West")
    ]
    assert_same_rows(
        rule_audits.find_location_conflicts(rules, denylist), expected_conflicts
    )
    assert_same_rows(
        rule_audits.find_equivalent_location_documents(rules), [("East, West", 2, 3, 2)]
    )


def test_reports_denylist_impact_and_near_misses(rules, denylist):
    expected_impact = [
        ("Blocked", "city, residence", 1, 1, 1, 1),
        ("Z", "city", 0, 0, 0, 0),
    ]
    assert_same_rows(
        rule_audits.compute_denylist_impact(rules, denylist), expected_impact
    )
    expected_near_misses = [
        (" blocked", "Blocked", 1, True),
        ("BLOCKED", "Blocked", 1, False),
    ]
    assert_same_rows(
        rule_audits.find_denylist_near_misses(rules, denylist), expected_near_misses
    )


def test_successor_chain_ends_at_rule_without_named_successor(spark):
    versions = [
        make_rule("1", "A", 1, "P"),
        make_rule("2", "B", 2, "P"),
        make_rule("3", "B", 3, location=None),
        make_rule("4", "C", 4, location=None),
        make_rule("5", "C", 5, "Q"),
        make_rule("6", None, 6, "Q"),
    ]
    assert_same_rows(
        relations.find_successors(table(spark, "allocation_rules", versions)),
        [("A", "B", "C", 2), ("B", "C", "C", 1), ("C", None, "C", 0)],
    )


def test_history_keeps_one_active_dated_version_per_timestamp(spark):
    versions_df = table(
        spark,
        "allocation_rules",
        [
            make_rule("1", None, 1, "P", "Q"),
            make_rule("2", None, 2, "A", shares=(99.0,) * 4),
            make_rule("2", None, 2, "Q", "P", shares=(None, 25.0, 25.0, 25.0)),
            make_rule("3", None, 3, "R", entitytypeenum="DELETED"),
            make_rule("4", None, None, "S"),
            make_rule("5", None, 5, "Q", shares=(None, 25.0, 25.0, 25.0)),
        ],
    )
    intervals_df = history.build_validity_intervals(versions_df).select(
        "version_number", "id", "valid_to"
    )
    assert_same_rows(intervals_df, [(1, "1", day(2)), (2, "2", day(5)), (3, "5", None)])
    percentage_changes_df = history.detect_percentage_changes(versions_df)
    assert_same_rows(
        percentage_changes_df, [(None, day(2), "Scholar", "2", 25.0, None)]
    )
    location_changes_df = history.detect_location_changes(versions_df).select(
        "id", "location_name", "movement"
    )
    assert_same_rows(
        location_changes_df,
        [("1", "P", "added"), ("1", "Q", "added"), ("5", "P", "removed")],
    )


def test_each_defect_is_reported_once_per_version(spark):
    versions = [
        make_rule(
            "sound",
            "A",
            1,
            "P",
            booking=["S21", "Hydra"],
            shares=(None, 0.0, 100.0, None),
        ),
        make_rule("", "", None, " , ", level="", entitytypeenum=" active"),
        make_rule(
            "2",
            "B",
            1,
            "P",
            booking=["x", "y", "Scholar"],
            shares=(None, -1.0, 101.0, 0.0),
        ),
    ]
    blank_rule_defects = [
        "no_id",
        "no_name",
        "undated",
        "status_spelling",
        "no_location",
        "no_location_type",
    ]
    allocation_defects = [
        "unknown_booking_label",
        "missing_percentage",
        "percentage_range",
    ]
    assert_same_rows(
        rule_audits.find_rule_defects(table(spark, "allocation_rules", versions))[
            "id", "problem"
        ],
        [("", defect) for defect in blank_rule_defects]
        + [("2", defect) for defect in allocation_defects],
    )


def test_reports_duplicate_and_orphaned_keys_with_affected_row_counts(spark):
    residences = [
        make_residence("A", "m1"),
        make_residence("B", None),
        make_residence("C Dropped", "m9"),
    ]
    micromarkets = [("m1", "One", "c1"), ("m1", "Uno", "c9"), (None, "Keyless", None)]
    violations_df = property_audits.check_hierarchy_integrity(
        table(spark, "residences", residences),
        table(spark, "micromarkets", micromarkets),
        table(spark, "cities", [("c1", "Arden")] * 2 + [(None, "Keyless")] * 2),
    )
    assert_same_rows(
        violations_df,
        [
            ("repeated_micromarket", "m1", 2, 3),
            ("repeated_city", "c1", 2, 2),
            ("unknown_micromarket", None, 1, 1),
            ("unknown_micromarket", "m9", 1, 0),
            ("unknown_city", "c9", 1, 1),
            ("unknown_city", None, 1, 0),
        ],
    )


def test_duplicate_residences_count_all_but_largest_bed_count_as_excess(spark):
    residences = [make_residence("Ash House")] * 2 + [
        make_residence(" ash  HOUSE", None, beds=50)
    ]
    residences += [
        make_residence("Elm"),
        make_residence("Elm", core_residence_name="Elm Dropped"),
    ]
    duplicates_df = property_audits.find_duplicate_residences(
        table(spark, "residences", residences)
    )
    assert_same_rows(duplicates_df, [("ash house", 3, 2, 1, 40)])
