"""Tests comparing sketches with exact results and models with their held-out baselines."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from bedledger.jobs.catalog import load_sql_definition
from bedledger.models import residences
from bedledger.models.anomalies import score_edits
from bedledger.models.profiles import cluster_profiles
from tests.support import make_residence, make_rule, run_sql, table


@pytest.fixture(scope="module", params=["sample_folder", "awkward_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def versions(folder) -> list[dict]:
    return run_sql(folder, load_sql_definition("shared/read_rules")).to_pylist()


@pytest.mark.parametrize("common", [0.0, 25.0])
@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_low_cardinality_allocations_each_get_own_cluster(spark, distinct, common):
    shares = [common] * 50 + [0.01, 0.02, 50.0, 100.0][: distinct - 1]
    rules = [
        make_rule("1", f"R{n}", 1, shares=(share,) * 4)
        for n, share in enumerate(shares)
    ]
    clusters_df = cluster_profiles(table(spark, "allocation_rules", rules))
    assert {row.profile for row in clusters_df.collect()} == set(range(distinct))


def test_predictions_do_not_leak_from_same_residence_or_its_duplicates(spark):
    typical_rows = [
        make_residence(f"House {n}", rooms=10 + n, beds=20 + 2 * n) for n in range(30)
    ]
    duplicates = [
        make_residence(name, rooms=500, beds=4500, residence_category="barn")
        for name in "Xx"
    ]
    residences_df = table(spark, "residences", typical_rows + duplicates * 20)
    is_duplicate = F.col("room_count") == 500
    bed_estimates = (
        residences.estimate_beds(residences_df).filter(is_duplicate).collect()
    )
    assert [row.estimated_beds for row in bed_estimates] == pytest.approx(
        [1000] * 40, rel=0.01
    )
    category_predictions = (
        residences.predict_categories(residences_df).filter(is_duplicate).collect()
    )
    assert {row.predicted_category for row in category_predictions} == {"Student"}


def test_injected_anomalies_score_above_held_out_normal_edits(spark):
    rng = random.Random(4)

    def make_edit(rule_id, updated_day, location_count=2, **overrides):
        share = rng.uniform(48, 52)
        defaults = {
            "booking": ["Scholar", "Hydra"],
            "shares": (share, 0.0, 100 - share, 0.0),
        }
        name = f"Rule {rng.randrange(20)}"
        locations = [f"P{n}" for n in range(location_count)]
        return make_rule(
            rule_id,
            name,
            updated_day + rng.uniform(0.4, 0.7),
            *locations,
            **defaults | overrides,
        )

    anomalies = [
        make_edit("percentage", 900, shares=(500.0, 0.0, 50.0, 0.0)),
        make_edit("percentage_shift", 900, shares=(0.0, 100.0, 0.0, 0.0)),
        make_edit("places", 900, location_count=200),
        make_edit("booking", 900, booking=["Scolar"]),
        make_edit("status", 900, entitytypeenum="ACTVE"),
    ]
    history_df = table(
        spark,
        "allocation_rules",
        [make_edit("old", updated_day) for updated_day in range(800)],
    )
    new_edits_df = table(
        spark,
        "allocation_rules",
        [make_edit("usual", 900) for _ in range(40)] + anomalies,
    )
    scored_rows = sorted(
        score_edits(history_df, new_edits_df).collect(), key=lambda row: -row.score
    )
    assert [row.needs_review for row in scored_rows] == [True] * 5 + [False] * 40
    assert all(row.id in row.main_reason for row in scored_rows[:5])
