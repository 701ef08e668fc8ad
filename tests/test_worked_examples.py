"""Tests of job output against hand-computed rows. Malformed documents and lines are synthetic."""

import pytest

from bedledger.jobs.catalog import JOBS
from tests.support import (
    assert_same_rows,
    make_change,
    day,
    make_feed_line,
    make_residence,
    make_rule,
    write_tables,
)

# Micromarket key m2 is duplicated, and two cities share a name.
GEOGRAPHY = {
    "micromarkets": [("m1", "North", "c1"), ("m2", "East", "c2"), ("m2", "West", None)],
    "cities": [("c1", "Arden"), ("c2", "Arden")],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: JOBS[name](
        spark, write_tables(tmp_path, **GEOGRAPHY | tables)
    )


def test_rollup_counts_join_fanout_and_distinguishes_null_keys_from_totals(run):
    residences = [
        make_residence("A", "m1", 1, None),
        make_residence("B", "m2", -1, 5),
        make_residence("C Dropped"),
    ]
    expected = [
        ("micromarket", "Arden", "m1", "North", 1, 1, 0),
        ("micromarket", "Arden", "m2", "East", 1, -1, 5),
        ("micromarket", None, "m2", "West", 1, -1, 5),
        ("city", "Arden", None, None, 2, 0, 5),
        ("city", None, None, None, 1, -1, 5),
        ("total", None, None, None, 3, -1, 10),
    ]
    assert_same_rows(run("capacity_rollup", residences=residences), expected)


def test_gender_is_trimmed_and_share_is_null_for_city_without_beds(run):
    residences = [
        make_residence("A", beds=6, estate_gender=" male "),
        make_residence("B", beds=3, estate_gender=None, residence_category="STUDENT"),
        make_residence("C", beds=3, residence_category=None),
        make_residence("D", "lost", beds=None),
    ]
    expected = [
        ("Arden", "Student", 6, 0, 0, 3, 0.75),
        ("Arden", None, 0, 0, 3, 0, 0.25),
        (None, "Student", 0, 0, 0, 0, None),
    ]
    assert_same_rows(run("capacity_by_gender", residences=residences), expected)


def test_category_spellings_are_grouped_by_title_case(run):
    spellings = [
        "PREMIUM_PLUS",
        "premium_plus",
        "premium_plus",
        "2BHK flat",
        "men's",
        "",
        None,
    ]
    residences = [
        make_residence("Dropped", residence_category=spelling) for spelling in spellings
    ]
    expected = [
        ("PREMIUM_PLUS", "Premium_Plus", 1, 2),
        ("premium_plus", "Premium_Plus", 2, 2),
        ("2BHK flat", "2bhk Flat", 1, 1),
        ("men's", "Men'S", 1, 1),
        ("", "", 1, 1),
        (None, None, 1, 1),
    ]
    assert_same_rows(run("category_spellings", residences=residences), expected)


def test_dropped_marker_audit_uses_first_matching_condition(run):
    expected = [
        ("Dropped", None, "null_name"),
        ("A Dropped B", "Dropped", "name_marked"),
        ("dropped", "Core Dropped", "core_marked"),
        ("A", "Core Dropped ", "kept_suspect"),
        ("DROPPED", "Core", "kept_suspect"),
    ]
    residences = [
        make_residence(name, core_residence_name=core_name)
        for name, core_name, _ in expected
    ]
    audit_df = run(
        "dropped_marker_audit", residences=[*residences, make_residence("Clean")]
    )
    assert_same_rows(audit_df.drop("micromarket_id", "bed_count"), expected)


def test_column_profile_distinguishes_null_from_empty_and_counts_code_points(run):
    residences = [
        make_residence(name, None) for name in ("", "\U0001f3e0é", "\U0001f3e0é", None)
    ]
    profile_rows = run("source_column_profile", residences=residences).collect()
    stats_by_column = {row[:2]: row[2:] for row in profile_rows}
    assert len(stats_by_column) == 23
    assert stats_by_column["residences", "residence_name"] == (4, 1, 2, 2, 2)
    assert stats_by_column["residences", "micromarket_id"] == (4, 4, 0, 0, None)
    assert stats_by_column["residences", "bed_count"] == (4, 0, 1, 4, None)
    assert stats_by_column["allocation_rules", "id"] == (0, 0, 0, 0, None)


def test_feed_rule_reallocates_beds_only_for_matching_residences(run):
    diff_df = run(
        "allocated_beds_diff",
        residences=[make_residence("A", beds=100), make_residence("B", beds=40)],
        allocation_rules=[
            make_rule(
                "1", "City", 1, "Arden", booking=["Scholar"], shares=(50, 0, 0, 0)
            )
        ],
        rule_feed=[
            make_feed_line(
                1,
                2,
                make_rule("2", "Own", 2, "B", level="Residence", booking=["Hydra"]),
            )
        ],
    )
    assert_same_rows(
        diff_df, [("Arden", "Scholar", 70.0, 50.0), ("Arden", "Hydra", 0.0, 10.0)]
    )


def test_latest_rule_per_location_considers_older_versions_and_ignores_denylisted_rules(
    run,
):
    rules = [
        make_rule("1", "A", 1, "P, Q"),
        make_rule("2", "A", 2, "Q", "R"),
        make_rule("3", "Denied", 3, "P"),
    ]
    rules += [
        make_rule("4", None, None, "R"),
        make_rule("5", "B", 0, "P", locationtype="[]"),
    ]
    latest_df = run(
        "latest_rule_per_place", allocation_rules=rules, denylist=[("city", "Denied")]
    )
    expected = [
        ("City", "P", "1"),
        ("City", "Q", "2"),
        ("City", "R", "4"),
        (None, "P", "5"),
    ]
    assert_same_rows(latest_df.select("location_type", "location_name", "id"), expected)


def test_json_shapes_report_label_counts_and_document_lengths(run):
    documents = [None, "", "[1", '["é","b"]', '["a"]', '[["a"],{}]', "null"]
    rules = [make_rule("1", "A", 1, location=document) for document in documents]
    shapes_df = run("label_document_shapes", allocation_rules=rules).filter(
        "column_name = 'location'"
    )
    expected = [
        ("missing", 1, 0, 0, None),
        ("malformed", 2, 0, 0, 2),
        ("string_array", 2, 3, 2, 9),
        ("mixed_array", 1, 1, 1, 10),
        ("scalar", 1, 0, 0, 4),
    ]
    assert_same_rows(shapes_df.drop("column_name"), expected)


def test_property_diff_counts_duplicates_and_ignores_changes_not_visible_in_report(run):
    residences = [
        make_residence("Twin"),
        make_residence("Twin"),
        make_residence("Same"),
        make_residence("Grown"),
    ]
    changes = [
        make_change(1, 1, "UPSERT", "Twin"),
        make_change(2, 1, "UPSERT", "Grown", beds=30),
    ]
    changes += [make_change(3, 1, "UPSERT", "Same", residence_category="STUDENT")]
    diff_df = run(
        "live_property_report_diff", residences=residences, residence_changes=changes
    )
    assert_same_rows(
        diff_df.select("residence_name", "bed_count", "old_count", "new_count"),
        [("Twin", 20, 2, 1), ("Grown", 20, 1, 0), ("Grown", 30, 0, 1)],
    )


def test_overlap_groups_are_transitive_across_levels_and_exclude_unnamed_rules(run):
    rules = [
        make_rule("1", "c", 1, "P", "Q"),
        make_rule("2", "a", 1, "Q", "R", level="Residence"),
    ]
    rules += [make_rule("3", "Z", 1, "R"), make_rule("4", None, 1, "R", "S")]
    rules += [make_rule("5", "Alone", 1, "S"), make_rule("6", "Nowhere", 1)]
    expected = [(name, "Z", 3, 3) for name in "caZ"]
    expected += [("Alone", "Alone", 1, 1), ("Nowhere", "Nowhere", 1, 0)]
    assert_same_rows(run("rule_overlap_groups", allocation_rules=rules), expected)


def test_live_upserts_are_emitted_once_and_never_retracted(run):
    first_change = make_change(1, 5, "UPSERT", "A", "m2")
    changes = [
        first_change,
        make_change(2, 6, "DELETE", "A"),
        make_change(3, 1, "UPSERT", "B", "lost"),
    ]
    changes += [
        make_change(4, 7, "UPSERT", "C Dropped"),
        make_change(5, 7, "upsert", "D"),
        first_change,
    ]
    updates_df = run("stream_live_property_updates", residence_changes=changes)
    assert_same_rows(
        updates_df.select(
            "change_id", "residence_category", "micromarket_name", "city_name"
        ),
        [
            (1, "Student", "East", "Arden"),
            (1, "Student", "West", None),
            (3, "Student", None, None),
        ],
    )


def test_version_is_late_only_when_delay_exceeds_one_day(run):
    payloads = [
        make_rule("1", "A", 2),
        make_rule("2", "A", 1.999),
        make_rule("3", "A", None),
    ]
    payloads += [make_rule("", "A", 1), "{"]
    lines = [
        make_feed_line(line_id, 3, payload) for line_id, payload in enumerate(payloads)
    ]
    hourly_health_df = run(
        "stream_feed_hourly_health", rule_feed=[*lines, make_feed_line(9, 2.52, None)]
    )
    assert_same_rows(hourly_health_df, [(day(3), 5, 2, 1, 1), (day(2.5), 1, 1, 0, 0)])


def test_feed_validates_known_fields_regardless_of_unknown_field_size(run):
    nested_array = "[" * 1500 + "]" * 1500
    long_number = "1" * 1100
    payloads = [
        f'{{"more":{nested_array},"id":"a"}}',
        f'{{"id":{long_number}}}',
        f'{{"id":"a","more":{nested_array}]}}',
    ]
    lines = [
        make_feed_line(line_id, 1, payload) for line_id, payload in enumerate(payloads)
    ]
    loaded_df = run("rule_feed_load", rule_feed=lines)
    assert_same_rows(
        loaded_df.select("line_id", "reject_reason", "id"),
        [(0, None, "a"), (1, "wrong_type", None), (2, "malformed", None)],
    )
