"""Shared logic for the rule reports: version selection and label extraction.

An allocation rule divides the beds at some locations among booking types. Every save adds a
version to the history, and each version lists its locations and booking types in label documents.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions.labels import (
    extract_first_column_label,
    has_label,
    extract_column_labels,
    join_labels,
)
from bedledger.functions.text import tokenize_delimited
from bedledger.operators.joins import join_dimension
from bedledger.operators.latest import (
    Recency,
    deduplicate_by_key_sets,
    get_latest_per_key,
    with_recency_rank,
)
from bedledger.operators.relational import exclude_values, filter_equal, merge_denylists
from bedledger.operators.reshape import (
    LabelColumn,
    explode_delimited,
    with_label_columns,
)
from bedledger.schemas import RULES_SCHEMA

ACTIVE = "ACTIVE"

# Property hierarchy levels that a rule's location type can refer to.
CITY, MICROMARKET, RESIDENCE = LEVELS = ("City", "Micromarket", "Residence")

# Booking labels and their percentage columns. S21 is always allocated 100% of the beds.
FULL_SHARE_LABEL = "S21"
PERCENTAGE_COLUMN_BY_LABEL = {
    "Scholar": "scholardistributionpercentage",
    "Working Professional": "professionaldistributionpercentage",
    "Hydra": "hydradistributionpercentage",
    "Coaching": "coachingdistributionpercentage",
}
BOOKING_LABELS = (FULL_SHARE_LABEL, *PERCENTAGE_COLUMN_BY_LABEL)
PERCENTAGE_COLUMNS = tuple(PERCENTAGE_COLUMN_BY_LABEL.values())

# Report aliases for the four percentages, and the five report columns derived from booking labels.
REPORT_PERCENTAGE_COLUMNS = ("scholar_pct", "wp_pct", "hydra_pct", "coaching_pct")
BOOKING_COLUMNS = (
    LabelColumn("s21", "S21", constant="100%"),
    LabelColumn("scholar", "Scholar", value="scholar_pct"),
    LabelColumn("working_professional", "Working Professional", value="wp_pct"),
    LabelColumn("hydra", "Hydra", value="hydra_pct"),
    LabelColumn("coaching", "Coaching", value="coaching_pct"),
)

# Current rules are unique by name, so no further tie-breaker columns are needed.
CURRENT_RULE_RECENCY = Recency("updatedat", ("id", "name"))


def get_rule_recency(rules: DataFrame) -> Recency:
    """Order by ``updatedat``, breaking ties deterministically on other columns in schema order."""
    tie_breakers = [
        name
        for name in RULES_SCHEMA.names
        if name in rules.columns and name != "updatedat"
    ]
    return Recency("updatedat", tie_breakers)


def select_columns_through(rules: DataFrame, last_column: str) -> DataFrame:
    """Prune the rule columns after ``last_column`` so that they are neither read nor shuffled.

    The pruned columns only break ties between versions that are equal in all remaining columns.
    """
    return rules.drop(*RULES_SCHEMA.names[RULES_SCHEMA.names.index(last_column) + 1 :])


def filter_active_rules(rules: DataFrame) -> DataFrame:
    """Keep versions whose status is exactly ``ACTIVE``. Only these can supersede other versions."""
    return filter_equal(rules, "entitytypeenum", ACTIVE)


def get_latest_versions(rules: DataFrame, *keys: str) -> DataFrame:
    """Return the latest full row per key by ``get_rule_recency``, treating null as a key value."""
    return get_latest_per_key(rules, keys, get_rule_recency(rules))


def get_latest_active_per_name(rules: DataFrame) -> DataFrame:
    """Return the latest active version for each rule name."""
    return get_latest_versions(filter_active_rules(rules), "name")


def get_latest_active_per_location(rules: DataFrame) -> DataFrame:
    """Return the latest active version for each distinct location document."""
    return get_latest_versions(filter_active_rules(rules), "location")


def current_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate active versions by location document and then by name, keeping the latest."""
    return deduplicate_by_key_sets(
        filter_active_rules(rules), [["location"], ["name"]], get_rule_recency(rules)
    )


def get_published_rules(rules: DataFrame, denylist: DataFrame) -> DataFrame:
    """Return the current rules not on the denylist. Denylisted rules still supersede others."""
    return exclude_values(current_rules(rules), "name", denylist)


def with_denied_flag(rules: DataFrame, denylist: DataFrame) -> DataFrame:
    """Add a boolean ``denied`` column indicating whether the rule name is on the denylist."""
    denied_names = merge_denylists(denylist).withColumn("denied", F.lit(True))
    return join_dimension(rules, denied_names, "name", "name", ["denied"]).fillna(
        {"denied": False}
    )


def location_type(rules: DataFrame) -> Column:
    """Return the hierarchy level that a rule's locations refer to."""
    return extract_first_column_label(rules, "locationtype")


def location_text(rules: DataFrame, column_name: str = "location") -> Column:
    """Concatenate the location labels into a single string."""
    return join_labels(extract_column_labels(rules, column_name))


def location_tokens(rules: DataFrame, column_name: str = "location") -> Column:
    """Split the location labels on commas into trimmed, non-empty tokens, keeping duplicates."""
    return tokenize_delimited(location_text(rules, column_name))


def distinct_locations(rules: DataFrame, column_name: str = "location") -> Column:
    """Return ``location_tokens`` with duplicates removed."""
    return F.array_distinct(location_tokens(rules, column_name))


def booking_labels(rules: DataFrame) -> Column:
    """Return the booking types that a rule covers, without normalizing their spelling."""
    return extract_column_labels(rules, "bookingtype")


def report_percentages() -> list[Column]:
    """Return the four percentage columns aliased to their report names."""
    return [
        F.col(name).alias(alias)
        for name, alias in zip(
            PERCENTAGE_COLUMNS, REPORT_PERCENTAGE_COLUMNS, strict=True
        )
    ]


def booking_shares(labels_column: str) -> Column:
    """Build an array of (booking_label, percentage) for the known labels in ``labels_column``."""
    percentages = {FULL_SHARE_LABEL: F.lit(100.0)}
    percentages |= {
        label: F.col(name) for label, name in PERCENTAGE_COLUMN_BY_LABEL.items()
    }
    shares = [
        F.when(
            has_label(labels_column, label),
            F.struct(
                F.lit(label).alias("booking_label"), percentage.alias("percentage")
            ),
        )
        for label, percentage in percentages.items()
    ]
    return F.array_compact(F.array(*shares))


def has_unknown_label(labels_column: str) -> Column:
    """Check whether ``labels_column`` contains a booking label that has no report column."""
    return F.size(F.array_except(labels_column, F.lit(list(BOOKING_LABELS)))) > 0


def has_missing_percentage(labels_column: str) -> Column:
    """Check whether ``labels_column`` contains a booking label whose percentage is null."""
    checks = [
        has_label(labels_column, label) & F.isnull(name)
        for label, name in PERCENTAGE_COLUMN_BY_LABEL.items()
    ]
    return reduce(operator.or_, checks)


def rank_rule_versions(rules: DataFrame) -> DataFrame:
    """Rank the versions of each rule name, latest first."""
    pruned_df = select_columns_through(rules, "updatedat")
    ranked_df = with_recency_rank(pruned_df, ["name"], get_rule_recency(pruned_df))
    return ranked_df.select("name", "recency_rank", "id", "entitytypeenum", "updatedat")


def rule_labels(rules: DataFrame) -> DataFrame:
    """Extract the labels from each version's three documents, as arrays and as report strings."""
    labels_df = rules.select(
        "id",
        location_type(rules).alias("location_type"),
        extract_column_labels(rules, "location").alias("location_labels"),
        booking_labels(rules).alias("booking_labels"),
    )
    return labels_df.select(
        "id",
        "location_type",
        "location_labels",
        join_labels("location_labels").alias("location_text"),
        "booking_labels",
        join_labels("booking_labels").alias("booking_type"),
    )


def explode_rule_locations(rules: DataFrame) -> DataFrame:
    """Explode to one row per version and location token. A version with no tokens gets one ''."""
    locations_df = rules.select(
        "id", "name", "updatedat", location_text(rules).alias("location_name")
    )
    exploded_df = explode_delimited(
        locations_df, "location_name", number="piece_number"
    )
    return exploded_df.select(
        "id", "name", "updatedat", "piece_number", "location_name"
    )


def build_booking_label_matrix(rules: DataFrame) -> DataFrame:
    """Return each version's percentages, plus a column per booking label, set if it is present."""
    labels_df = rules.select(
        "id", *report_percentages(), booking_labels(rules).alias("labels")
    )
    return with_label_columns(labels_df, "labels", BOOKING_COLUMNS).drop("labels")
