"""Jobs that report bed capacity and allocation rule coverage."""

from pyspark.sql import DataFrame, SparkSession

from bedledger.operators.relational import stack
from bedledger.plans import capacity, coverage
from bedledger.plans.rules import get_latest_active_per_location, get_published_rules
from bedledger.scratch import materialize
from bedledger.sources.feed import get_accepted_lines, parse_rule_feed
from bedledger.sources.tables import (
    PROPERTY_TABLES,
    RULE_TABLES,
    Source,
    read_repartitioned,
    read_tables,
)


def capacity_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up live properties, rooms and beds by micromarket, by city and overall."""
    return capacity.capacity_rollup(*read_tables(spark, source, *PROPERTY_TABLES))


def capacity_by_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate live beds by city, category and gender."""
    return capacity.capacity_by_gender(*read_tables(spark, source, *PROPERTY_TABLES))


def latest_rule_per_place(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest rule for each individual location after exploding the location lists."""
    return coverage.latest_rule_per_place(*read_tables(spark, source, *RULE_TABLES))


def residence_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Match each live residence to its most specific allocation rule."""
    return coverage.residence_allocation(_load_governed_residences(spark, source))


def allocated_beds_by_city(spark: SparkSession, source: Source) -> DataFrame:
    """Convert allocation percentages to bed counts per city and booking type."""
    return coverage.compute_allocated_beds(_load_governed_residences(spark, source))


def allocated_beds_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Compare allocated beds per city and booking type before and after applying the rule feed."""
    rules, denylist, *property_tables = read_tables(
        spark, source, *RULE_TABLES, *PROPERTY_TABLES
    )
    latest_rules = materialize(get_latest_active_per_location(rules))
    feed_rules = get_accepted_lines(
        parse_rule_feed(read_repartitioned(spark, source, "rule_feed"))
    )
    before, after = (
        coverage.match_residences_to_rules(
            get_published_rules(versions, denylist), *property_tables
        )
        for versions in (latest_rules, stack(latest_rules, feed_rules))
    )
    return coverage.allocated_beds_diff(before, after)


def rule_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count the live residences and beds for which each published rule is the effective rule."""
    rules, denylist, *property_tables = read_tables(
        spark, source, *RULE_TABLES, *PROPERTY_TABLES
    )
    published = materialize(get_published_rules(rules, denylist))
    return coverage.compute_rule_coverage(
        published, coverage.match_residences_to_rules(published, *property_tables)
    )


def largest_uncovered_residences(spark: SparkSession, source: Source) -> DataFrame:
    """List each city's ten largest live residences with no matching rule."""
    return coverage.find_largest_uncovered(_load_governed_residences(spark, source))


def unresolved_locations(spark: SparkSession, source: Source) -> DataFrame:
    """List published locations with no matching live entry in the property master."""
    master_locations = coverage.get_master_locations(
        *read_tables(spark, source, *PROPERTY_TABLES)
    )
    return coverage.find_unresolved_locations(
        *read_tables(spark, source, *RULE_TABLES), master_locations
    )


def rules_broken_by_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Find published rules that reference a residence removed by the pending changes."""
    tables = read_tables(spark, source, *RULE_TABLES, "residences", "residence_changes")
    return coverage.find_rules_broken_by_changes(*tables)


def location_name_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a correction for each misspelled location in the allocation report."""
    master_locations = coverage.get_master_locations(
        *read_tables(spark, source, *PROPERTY_TABLES)
    )
    return coverage.suggest_location_names(
        *read_tables(spark, source, *RULE_TABLES), master_locations
    )


def _load_governed_residences(spark: SparkSession, source: Source) -> DataFrame:
    published = get_published_rules(*read_tables(spark, source, *RULE_TABLES))
    return coverage.match_residences_to_rules(
        published, *read_tables(spark, source, *PROPERTY_TABLES)
    )
