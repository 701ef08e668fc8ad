"""Jobs that publish a full refresh of the allocation and live-property reports."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession

from bedledger.plans import allocation, properties
from bedledger.refresh import describe_targets, publish_reports, refresh_reports
from bedledger.scratch import resolve_output_dir
from bedledger.settings import Settings
from bedledger.sinks.sheet import export_with_header
from bedledger.sinks.snapshot import Snapshot
from bedledger.sources.tables import (
    PROPERTY_TABLES,
    RULE_TABLES,
    Source,
    read_validated_tables,
)

log = logging.getLogger(__name__)


def allocation_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the current allocation percentages, one row per rule and location."""
    tables = read_validated_tables(spark, source, *RULE_TABLES)
    return _publish(allocation.allocation_report(*tables), target)


def allocation_report_decoded(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the allocation report from rules whose documents are stored as nested types."""
    tables = read_validated_tables(spark, source, "decoded_rules", "denylist")
    return _publish(allocation.allocation_report(*tables), target)


def live_property_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the residences that are not marked as dropped, with micromarket and city."""
    tables = read_validated_tables(spark, source, *PROPERTY_TABLES)
    return _publish(properties.live_property_report(*tables), target)


def refresh_all_reports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run: int | None = None,
) -> DataFrame:
    """Publish both reports under one root with a simulated restart, and summarize the targets.

    The run is interrupted after its first target and restarted, which demonstrates at negligible
    cost that publishing is resumable. Use ``refresh_reports`` for an uninterrupted run.
    """
    settings = Settings(source, resolve_output_dir(spark, target))
    run = time.time_ns() if run is None else run
    next(publish_reports(spark, settings, run=run))
    refresh_reports(spark, settings, run=run)
    return describe_targets(spark, settings)


def allocation_sheet_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the allocation report as CSV files with its spreadsheet column headers."""
    report = allocation.allocation_report(
        *read_validated_tables(spark, source, *RULE_TABLES)
    )
    sheet = allocation.with_sheet_headings(report)
    return (
        export_with_header(sheet, resolve_output_dir(spark, target))
        .read()
        .toDF(*report.columns)
    )


def live_property_sheet_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the live-property report as CSV files with a header."""
    report = properties.live_property_report(
        *read_validated_tables(spark, source, *PROPERTY_TABLES)
    )
    return export_with_header(report, resolve_output_dir(spark, target)).read()


def _publish(report: DataFrame, target: str | None) -> DataFrame:
    snapshot = Snapshot(
        report.sparkSession, resolve_output_dir(report.sparkSession, target)
    )
    row_count = snapshot.replace(report)
    log.info("published %d rows to %s", row_count, snapshot.path)
    return snapshot.read()
