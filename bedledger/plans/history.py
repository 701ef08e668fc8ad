"""Validity intervals and audit trails built from each rule's version history.

The history of a rule name consists of its active versions with a non-null timestamp, one per
timestamp. An automatic rule can account for a large share of all versions, so histories are
ordered with ``with_sequence``, which splits skewed partitions.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.operators.sequence import with_sequence
from bedledger.plans.rules import (
    PERCENTAGE_COLUMN_BY_LABEL,
    PERCENTAGE_COLUMNS,
    filter_active_rules,
    select_columns_through,
    get_latest_versions,
    distinct_locations,
)


def build_validity_intervals(rules: DataFrame) -> DataFrame:
    """Return each rule version with its validity interval. ``valid_to`` is exclusive."""
    versions = _build_version_history(
        rules, *PERCENTAGE_COLUMNS, following={"valid_to": "updatedat"}
    )
    valid_from = F.col("updatedat").alias("valid_from")
    return versions.select(
        "name", "version_number", "id", valid_from, "valid_to", *PERCENTAGE_COLUMNS
    )


def detect_percentage_changes(rules: DataFrame) -> DataFrame:
    """Return one row per version and percentage that differs from the previous version."""
    versions = _build_version_history(
        rules,
        *PERCENTAGE_COLUMNS,
        previous={f"old_{column}": column for column in PERCENTAGE_COLUMNS},
    )
    comparisons = [
        F.struct(
            F.lit(label).alias("booking_label"),
            F.col(f"old_{column}").alias("old_value"),
            F.col(column).alias("new_value"),
        )
        for label, column in PERCENTAGE_COLUMN_BY_LABEL.items()
    ]
    return (
        versions.filter(F.col("version_number") > 1)
        .select("name", "updatedat", "id", F.inline(F.array(*comparisons)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select("name", "updatedat", "booking_label", "id", "old_value", "new_value")
    )


def detect_location_changes(rules: DataFrame) -> DataFrame:
    """Return one row per version and location 'added' or 'removed' since the previous version."""
    versions = _build_version_history(
        rules, "location", previous={"old_location": "location"}
    )
    changed = versions.filter(~F.col("location").eqNullSafe(F.col("old_location")))
    parsed = changed.withColumns(
        {
            "new": distinct_locations(changed),
            "old": distinct_locations(changed, "old_location"),
        }
    )

    def diff_locations(left_column: str, right_column: str, change_type: str) -> Column:
        difference = F.array_except(left_column, right_column)
        return F.struct(difference.alias("moved"), F.lit(change_type).alias("movement"))

    diffs = F.array(
        diff_locations("new", "old", "added"), diff_locations("old", "new", "removed")
    )
    return parsed.select("name", "updatedat", "id", F.inline(diffs)).select(
        "name", "updatedat", F.explode("moved").alias("location_name"), "id", "movement"
    )


def _build_version_history(
    rules: DataFrame, *value_columns: str, **lag_lead_columns: Mapping[str, str]
) -> DataFrame:
    """Return numbered rule versions with ``value_columns``, which must be in schema order."""
    dated_rules = filter_active_rules(
        select_columns_through(rules, value_columns[-1])
    ).filter(F.col("updatedat").isNotNull())
    versions = get_latest_versions(dated_rules, "name", "updatedat").select(
        "name", "updatedat", "id", *value_columns
    )
    return with_sequence(
        versions,
        ["name"],
        ["updatedat"],
        number="version_number",
        sample_from=dated_rules,
        **lag_lead_columns,
    )
