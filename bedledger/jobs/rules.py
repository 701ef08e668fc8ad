"""Jobs that derive current rules, labels and change timelines from the rule history."""

from pyspark.sql import DataFrame, SparkSession

from bedledger.plans import history, rules
from bedledger.sources.tables import Source, read_repartitioned, read_table


def rule_recency_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the versions of each rule name from newest to oldest."""
    return rules.rank_rule_versions(
        read_table(spark, source, "allocation_rules", row_ids=True)
    )


def latest_rule_per_name(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest active version for each rule name."""
    return rules.get_latest_active_per_name(
        read_table(spark, source, "allocation_rules")
    )


def latest_rule_per_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest active version for each location document, without exploding it."""
    return rules.get_latest_active_per_location(
        read_table(spark, source, "allocation_rules")
    )


def current_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the history to the latest version per location, then per name."""
    return rules.current_rules(read_table(spark, source, "allocation_rules"))


def rule_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the labels from each rule version's JSON documents."""
    return rules.rule_labels(read_repartitioned(spark, source, "allocation_rules"))


def decoded_rule_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the labels from rule versions whose documents are stored as nested types."""
    return rules.rule_labels(read_table(spark, source, "decoded_rules"))


def rule_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each rule version into one row per location."""
    return rules.explode_rule_locations(
        read_repartitioned(spark, source, "allocation_rules")
    )


def booking_label_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Build a matrix of the booking types each rule version covers and their percentages."""
    return rules.build_booking_label_matrix(
        read_repartitioned(spark, source, "allocation_rules")
    )


def rule_validity_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Build validity intervals per rule name for point-in-time lookups."""
    return history.build_validity_intervals(
        read_table(spark, source, "allocation_rules")
    )


def percentage_changes(spark: SparkSession, source: Source) -> DataFrame:
    """List every change to any of a rule's four allocation percentages."""
    return history.detect_percentage_changes(
        read_table(spark, source, "allocation_rules")
    )


def rule_location_changes(spark: SparkSession, source: Source) -> DataFrame:
    """List every location added to or removed from a rule."""
    return history.detect_location_changes(
        read_table(spark, source, "allocation_rules")
    )
