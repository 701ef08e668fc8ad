import random

from bedledger.jobs.comparisons import residence_identities
from tests.support import (
    assert_same_rows,
    make_change,
    day,
    run_sql_definition,
    make_residence,
    write_tables,
)


def numbered(*edits: tuple) -> list[dict]:
    return [make_change(change_id, *edit) for change_id, edit in enumerate(edits)]


def rename(
    change_day: float, old_name: str, new_name: str, micromarket: str | None
) -> list[tuple]:
    return [
        (change_day, "DELETE", old_name),
        (change_day, "UPSERT", new_name, micromarket),
    ]


def test_only_unambiguous_matches_are_treated_as_renames(spark, tmp_path):
    master_rows = [
        ("Zed", None),
        ("Zed", None),
        ("Twin 1", "t"),
        ("Twin 2", "t"),
        ("Moved", "m"),
    ]
    master_rows += [
        ("Split", "s1"),
        ("Split", "s2"),
        ("Edited", "e"),
        ("Late", "l"),
        (None, "n"),
    ]
    changes = numbered(
        *rename(1, "Zed", "Ash", None),
        *rename(2, "Ash", "Zed", None),
        *rename(3, "Zed", "Birch", None),
        *rename(4, "Twin 1", "Twin 3", "t"),
        (4, "DELETE", "Twin 2"),
        *rename(5, "Split", "East", "s1"),
        (5, "UPSERT", "West", "s2"),
        *rename(6, "Moved", "Elsewhere", "other"),
        *rename(7, "Edited", "Copy", "e"),
        (7, "UPSERT", "Edited", "e2"),
        (8, "DELETE", "Late"),
        (8.5, "UPSERT", "Later", "l"),
        *rename(9, "Unknown", "New", "n"),
    )
    residences = [make_residence(*row) for row in master_rows]
    folder = write_tables(
        tmp_path, residences=residences, residence_changes=changes[::-1] * 2
    )
    unlinked_names = [
        "Twin 1",
        "Twin 2",
        "Twin 3",
        "Split",
        "East",
        "West",
        "Moved",
        "Elsewhere",
    ]
    unlinked_names += ["Edited", "Copy", "Late", "Later", "New"]
    assert_same_rows(
        residence_identities(spark, folder),
        [
            ("Zed", "Zed", 3, "Birch", day(3)),
            ("Ash", "Zed", 3, "Zed", day(2)),
            ("Birch", "Zed", 3, None, None),
            *[(name, name, 1, None, None) for name in unlinked_names],
        ],
    )


def test_long_rename_chains_and_bulk_edits_match_sql_definition(
    spark, as_if_large, tmp_path
):
    rng = random.Random(5)
    edits = [
        edit
        for n in range(60)
        for edit in rename(n, f"Link {n}", f"Link {n + 1}", "chain")
    ]
    edits += [
        edit for n in range(40) for edit in rename(1, f"Old {n}", f"New {n}", "bulk")
    ]
    for _ in range(200):
        old_name, new_name = (f"House {rng.randrange(80)}" for _ in range(2))
        edits += rename(
            rng.randrange(90), old_name, new_name, rng.choice(["a", "b", None])
        )
    residences = [
        make_residence("Link 0", "chain"),
        *[make_residence(f"Old {n}", "bulk") for n in range(40)],
    ]
    folder = write_tables(
        tmp_path, residences=residences, residence_changes=numbered(*edits)
    )
    expected = run_sql_definition(folder, "residence_identities")
    assert {1, 2, 61} <= set(expected["name_count"].to_pylist())
    assert_same_rows(residence_identities(spark, folder), expected)
