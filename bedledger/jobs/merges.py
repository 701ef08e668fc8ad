"""Jobs that update stored tables incrementally. Reruns on the same target process only new data."""

from pyspark.sql import DataFrame, SparkSession

from bedledger.incremental.allocation import IncrementalAllocation
from bedledger.incremental.feed import FeedStore
from bedledger.incremental.history import RuleHistory
from bedledger.incremental.residences import CityReports, ResidenceMaster
from bedledger.scratch import resolve_output_dir
from bedledger.sources.tables import (
    PROPERTY_TABLES,
    RULE_TABLES,
    Source,
    read_validated_tables,
    read_repartitioned,
    require_tables,
    get_table_version,
)


def rule_feed_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load valid feed lines as rule versions and quarantine invalid ones."""
    require_tables(spark, source, "rule_feed")
    store = FeedStore(spark, resolve_output_dir(spark, target))
    store.load(read_repartitioned(spark, source, "rule_feed"))
    return store.outcomes()


def rule_history_compaction(
    spark: SparkSession, source: Source, target: str | None = None, loads: int = 3
) -> DataFrame:
    """Append the feed to the month-partitioned history, then compact the affected partitions."""
    (rules,) = read_validated_tables(spark, source, "allocation_rules")
    require_tables(spark, source, "rule_feed")
    version = get_table_version(spark, source, "allocation_rules")
    history = RuleHistory(spark, resolve_output_dir(spark, target), version)
    history.start_from(rules)
    history.catch_up(read_repartitioned(spark, source, "rule_feed"), loads)
    history.compact()
    return history.table.read()


def allocation_report_incremental(
    spark: SparkSession, source: Source, target: str | None = None, batches: int = 2
) -> DataFrame:
    """Publish the initial allocation report, then merge the rule feed into it in arrival order."""
    rules, denylist = read_validated_tables(spark, source, *RULE_TABLES)
    require_tables(spark, source, "rule_feed")
    version = get_table_version(spark, source, "allocation_rules")
    allocation = IncrementalAllocation(
        spark, resolve_output_dir(spark, target), denylist, version
    )
    allocation.start_from(rules)
    allocation.catch_up(read_repartitioned(spark, source, "rule_feed"), batches)
    return allocation.report.read()


def residence_master_merge(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply upserts and deletes to a stored copy of the residence master table."""
    residences, changes = read_validated_tables(
        spark, source, "residences", "residence_changes"
    )
    version = get_table_version(spark, source, "residences")
    master = ResidenceMaster(
        spark, resolve_output_dir(spark, target), residences_version=version
    )
    master.start_from(residences)
    master.merge(changes)
    return master.read()


def live_property_report_incremental(
    spark: SparkSession, source: Source, target: str | None = None, batches: int = 2
) -> DataFrame:
    """Publish the live-property report partitioned by city, then rewrite the changed partitions."""
    root = resolve_output_dir(spark, target)
    changes, residences, *geography = read_validated_tables(
        spark, source, "residence_changes", *PROPERTY_TABLES
    )
    reports = CityReports(f"{root}/report", *geography)
    version = get_table_version(spark, source, "residences")
    master = ResidenceMaster(spark, f"{root}/master", [reports], version)
    master.start_from(residences)
    master.catch_up(changes, batches)
    return reports.table.read()
