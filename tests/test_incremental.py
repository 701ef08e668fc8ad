from datetime import date
from pathlib import Path

from bedledger.incremental.allocation import IncrementalAllocation
from bedledger.incremental.backfill import MonthEndArchive
from bedledger.incremental.batches import iter_pending_batches, plan_batches
from bedledger.incremental.residences import CityReports, CityTotals, ResidenceMaster
from bedledger.plans.properties import build_residence_history
from bedledger.sinks.bucketed import BUCKET_ROWS_SETTING
from bedledger.sinks.snapshot import Snapshot
from tests.support import (
    assert_same_rows,
    make_change,
    day,
    make_feed_line,
    get_physical_plan,
    make_residence,
    make_rule,
    table,
)


def make_geography(spark, *city_names):
    city_numbers = range(1, len(city_names) + 1)
    return (
        table(
            spark,
            "micromarkets",
            [(f"m{n}", f"District {n}", f"c{n}") for n in city_numbers],
        ),
        table(
            spark,
            "cities",
            [(f"c{n}", name) for n, name in zip(city_numbers, city_names)],
        ),
    )


def test_batches_cover_pending_rows_exactly_once_including_late_arrivals(spark, target):
    ledger = Snapshot(spark, target)

    def plan_and_collect_batches(df, last_applied, batch_count):
        plan_batches(df, "id", "id", ledger, batch_count, after=last_applied)
        pending_batches = iter_pending_batches(df, ledger, last_applied)
        return [
            (sorted(row.id for row in batch_df.collect()), number)
            for batch_df, number in pending_batches
        ]

    assert plan_and_collect_batches(spark.range(1, 10), None, 3) == [
        ([1, 2, 3], 1),
        ([4, 5, 6], 2),
        ([7, 8, 9], 3),
    ]
    assert plan_and_collect_batches(spark.range(10), 2, 5) == [([7, 8, 9], 3), ([0], 4)]
    assert plan_and_collect_batches(spark.range(10), 4, 2) == []


def test_time_based_batches_are_ordered_by_arrival_time_not_id(spark, target):
    lines = [make_feed_line(-number, 1 + number / 7, None) for number in (0, 1, 5)]
    feed_df = table(spark, "rule_feed", lines)
    ledger = Snapshot(spark, target)
    plan_batches(feed_df, "line_id", "received_at", ledger, 2)
    (early_df, _), (late_df, _) = iter_pending_batches(feed_df, ledger, None)
    assert_same_rows(early_df, lines[:2])
    assert_same_rows(late_df, lines[2:])


def test_large_batch_is_prefiltered_before_shuffle(spark, as_if_large, target):
    df = spark.range(100)
    ledger = Snapshot(spark, target)
    plan_batches(df, "id", "id", ledger, 2)
    first_batch_df, _ = next(iter_pending_batches(df, ledger, None))
    plan = get_physical_plan(first_batch_df)
    assert (
        plan.index("SortMergeJoin")
        < plan.index("BroadcastHashJoin")
        < plan.index("Range")
    )
    assert_same_rows(first_batch_df, spark.range(50))


def test_rule_name_falls_back_to_another_location_and_respects_denylist(spark, target):
    def make_rules_df(*versions):
        return table(spark, "allocation_rules", versions)

    def read_published():
        return allocation.report.read().select("scc_name", "location_name")

    allocation = IncrementalAllocation(spark, target, table(spark, "denylist"))
    allocation.start_from(
        make_rules_df(make_rule("1", "A", 1, "Old"), make_rule("2", "A", 2, "New"))
    )
    batch_df = make_rules_df(
        make_rule("3", "B", 3, "New"), make_rule("4", "Late", 0, "Old")
    )
    allocation.merge(batch_df, position=1)
    assert_same_rows(read_published(), [("A", "Old"), ("B", "New")])

    commit = allocation.report.last_commit()
    allocation.merge(batch_df, position=1)
    assert allocation.report.last_commit() == commit

    IncrementalAllocation(
        spark, target, table(spark, "denylist", [("city", "B")])
    ).repair()
    assert_same_rows(read_published(), [("A", "Old")])


def test_name_keyed_state_copy_is_built_only_for_small_batches(
    spark, configure, as_if_large, target
):
    def merge_versions(*versions):
        allocation.merge(table(spark, "allocation_rules", versions))

    configure(BUCKET_ROWS_SETTING, 3)
    allocation = IncrementalAllocation(spark, target, table(spark, "denylist"))
    for updated_day, location in enumerate(["Old", "New"], 1):
        merge_versions(
            *[
                make_rule(location, f"Rule {n}", updated_day, f"{location} {n}")
                for n in range(8)
            ]
        )
    assert spark.read.parquet(*allocation.winners.folders()).count() == 16
    assert not Path(target, "winners_by_name").exists()

    merge_versions(make_rule("taker", "Rule 1", 3, "New 0"))
    assert Path(target, "winners_by_name").exists()
    merge_versions(make_rule("taker", "Rule 2", 3, "Old 0"))
    moved_rules = [("Rule 1", "New 0"), ("Rule 2", "Old 0")]
    published_df = allocation.report.read().select("scc_name", "location_name")
    assert_same_rows(
        published_df, moved_rules + [(f"Rule {n}", f"New {n}") for n in range(3, 8)]
    )


def test_merge_rewrites_only_affected_cities_and_ignores_stale_changes(spark, target):
    def merge_and_read_report(position, *changes):
        master.merge(table(spark, "residence_changes", changes), position)
        return reports.table.read().select("residence_name", "city_name")

    reports = CityReports(
        f"{target}/report", *make_geography(spark, "One", "Two", "Three", "Four")
    )
    master = ResidenceMaster(spark, f"{target}/master", [reports])
    residences = [
        make_residence("Ash", "m1"),
        make_residence("Ash", "m1"),
        make_residence("Elm", "m2"),
    ]
    master.start_from(
        table(spark, "residences", [*residences, make_residence("Fir", "m4")])
    )
    unaffected_files = reports.table.read_partitions({"Four"}).inputFiles()

    expected = [("Ash", "Three"), ("Fir", "Four")]
    after_move_df = merge_and_read_report(
        2, make_change(1, 5, "UPSERT", "Ash", "m3"), make_change(2, 5, "DELETE", "Elm")
    )
    assert_same_rows(after_move_df, expected)
    assert reports.table.partitions() == {"Three", "Four"}

    after_stale_df = merge_and_read_report(
        4, make_change(3, 4, "UPSERT", "Elm", "m4"), make_change(4, 4, "DELETE", "Ash")
    )
    assert_same_rows(after_stale_df, expected)
    assert reports.table.read_partitions({"Four"}).inputFiles() == unaffected_files

    commit = master.table.last_commit()
    merge_and_read_report(None, make_change(1, 5, "UPSERT", "Ash", "m3"))
    assert master.table.last_commit() == commit


def test_view_is_rebuilt_when_hierarchy_changes(spark, target):
    for city in ("Arden", "New Arden"):
        totals = CityTotals(f"{target}/totals", *make_geography(spark, city))
        master = ResidenceMaster(spark, f"{target}/master", [totals])
        master.start_from(
            table(spark, "residences", [make_residence("Ash", rooms=3, beds=None)])
        )
        assert_same_rows(totals.table.read(), [(city, 1, 3, 0)])


def test_delete_leaves_gap_in_residence_history(spark):
    changes = [make_change(1, 2, "UPSERT", "Ash"), make_change(2, 2, "DELETE", "Ash")]
    history_df = build_residence_history(
        table(spark, "residences", [make_residence("Ash")]),
        table(
            spark, "residence_changes", [*changes, make_change(3, 4, "UPSERT", "Ash")]
        ),
    )
    intervals_df = history_df.select("change_id", "valid_from", "valid_to")
    assert_same_rows(intervals_df, [(None, None, day(2)), (3, day(4), None)])


def test_rebuild_overwrites_only_requested_month(spark, target):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    history = [
        make_rule("1", "A", 31.9, "P"),
        make_rule("2", "B", 32, "P"),
        make_rule("3", "A", 70, "P"),
    ]
    archive = MonthEndArchive(spark, target, months_per_commit=2)
    denylist_df = table(spark, "denylist")
    archive.backfill(table(spark, "allocation_rules", history), denylist_df)
    archive.rebuild(
        table(spark, "allocation_rules", [make_rule("4", "C", None)]),
        denylist_df,
        [february],
    )
    archived_df = archive.table.read().select("report_month", "uuid")
    assert_same_rows(archived_df, [(january, "1"), (february, "4"), (march, "3")])


def test_backfill_rewrites_only_months_with_changed_inputs(spark, target):
    def backfill_and_get_rewritten_months(*versions):
        archive = MonthEndArchive(spark, target)
        existing_folders = set(archive.table.folders())
        archive.backfill(
            table(spark, "allocation_rules", versions), table(spark, "denylist")
        )
        new_folders = set(archive.table.folders()) - existing_folders
        return sorted(
            int(folder.split("partition=2024-")[1][:2]) for folder in new_folders
        )

    history = [
        make_rule("1", "A", 5, "P"),
        make_rule("2", "B", 40, "Q"),
        make_rule("3", "C", 70, "R"),
    ]
    late_version = make_rule("4", "D", 45, "S")
    assert backfill_and_get_rewritten_months(*history) == [1, 2, 3]
    assert backfill_and_get_rewritten_months(*reversed(history)) == []
    assert backfill_and_get_rewritten_months(*history, late_version) == [2, 3]
    assert backfill_and_get_rewritten_months(*history[:2], late_version) == []
    assert MonthEndArchive(spark, target).table.partitions() == {
        "2024-01-01",
        "2024-02-01",
    }


def test_backfill_writes_month_partitions_in_one_commit_without_sort_or_shuffle(
    spark, target, writes
):
    draft = make_rule("0", "A", 5, "P", entitytypeenum="DRAFT")
    history = [draft, make_rule("1", "A", 40, "P", "P"), make_rule("2", "B", 70, "Q")]
    archive = MonthEndArchive(spark, target)
    archive.backfill(
        table(spark, "allocation_rules", history), table(spark, "denylist")
    )
    plans_by_path = {path: plan for path, plan in writes if path.startswith(target)}
    assert (
        sorted(plans_by_path) == archive.table.folders()
        and archive.table.last_commit().number == 1
    )
    assert not any(
        "Sort" in plan or "Exchange" in plan for plan in plans_by_path.values()
    )
    february = date(2024, 2, 1)
    march = date(2024, 3, 1)
    expected = [(february, "1"), (march, "1")] * 2 + [(march, "2")]
    assert_same_rows(archive.table.read().select("report_month", "uuid"), expected)
