"""Jobs that build report diffs and point-in-time views."""

from pyspark.sql import DataFrame, SparkSession

from bedledger.incremental.backfill import MonthEndArchive
from bedledger.plans import allocation, capacity, identities, properties
from bedledger.scratch import resolve_output_dir
from bedledger.sources.feed import get_accepted_lines, parse_rule_feed
from bedledger.sources.tables import (
    PROPERTY_TABLES,
    RULE_TABLES,
    Source,
    read_validated_tables,
    read_repartitioned,
    read_tables,
)


def allocation_report_diff(spark: SparkSession, source: Source) -> DataFrame:
    """List the allocation report rows that the rule feed adds, removes or changes."""
    rules, denylist = read_tables(spark, source, *RULE_TABLES)
    parsed_feed = parse_rule_feed(read_repartitioned(spark, source, "rule_feed"))
    return allocation.report_diff(rules, get_accepted_lines(parsed_feed), denylist)


def live_property_report_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the live-property report before and after the pending changes."""
    tables = read_tables(spark, source, *PROPERTY_TABLES, "residence_changes")
    return properties.report_diff(*tables)


def residence_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build validity intervals from the master table and its changes for point-in-time lookups."""
    tables = read_tables(spark, source, "residences", "residence_changes")
    return properties.build_residence_history(*tables)


def residence_identities(spark: SparkSession, source: Source) -> DataFrame:
    """Detect renames in the change feed and resolve all names of a residence to one identity."""
    tables = read_tables(spark, source, "residences", "residence_changes")
    return identities.residence_identities(*tables)


def daily_live_capacity(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct each city's end-of-day live capacity for every day of the change feed."""
    tables = read_tables(spark, source, *PROPERTY_TABLES, "residence_changes")
    return capacity.compute_daily_live_capacity(*tables)


def allocation_month_end_backfill(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Backfill month-end snapshots of the allocation report, recomputing stale months."""
    archive = MonthEndArchive(spark, resolve_output_dir(spark, target))
    archive.backfill(*read_validated_tables(spark, source, *RULE_TABLES))
    return archive.table.read()
