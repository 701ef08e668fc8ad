"""Streaming jobs that process all available rows of a table, resuming from their target."""

from pyspark.sql import DataFrame, SparkSession

from bedledger.scratch import resolve_output_dir
from bedledger.session import clone_session
from bedledger.sources.tables import (
    PROPERTY_TABLES,
    Source,
    read_validated_tables,
    get_table_version,
)
from bedledger.streaming.base import StreamJob
from bedledger.streaming.feed import (
    HEALTH_STATE_PARTITIONS,
    FeedHealthStream,
    FeedIngestStream,
)
from bedledger.streaming.residences import CityCapacityStream, PropertyUpdateStream
from bedledger.streaming.rules import AllocationStream, EditSessionStream
from bedledger.streaming.sources import read_table_stream

DEFAULT_BATCHES = 3


def stream_allocation_report(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update the allocation report as rule versions arrive."""
    (denylist,) = read_validated_tables(spark, source, "denylist")
    job = AllocationStream(spark, resolve_output_dir(spark, target), denylist)
    return _process_pending_batches(job, source, "allocation_rules", batches)


def stream_rule_edit_sessions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Group incoming rule versions into edit sessions separated by gaps of over 30 minutes."""
    job = EditSessionStream(spark, resolve_output_dir(spark, target))
    return _process_pending_batches(job, source, "allocation_rules", batches)


def stream_rule_feed_dedup(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Ingest the raw feed, deduplicating redelivered rule versions."""
    job = FeedIngestStream(spark, resolve_output_dir(spark, target))
    return _process_pending_batches(job, source, "rule_feed", batches)


def stream_feed_hourly_health(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Count total, rejected, undated and late feed lines per hour."""
    job = FeedHealthStream(spark, resolve_output_dir(spark, target))
    stream_session = clone_session(
        spark, {"spark.sql.shuffle.partitions": str(HEALTH_STATE_PARTITIONS)}
    )
    return _process_pending_batches(job, source, "rule_feed", batches, stream_session)


def stream_live_property_updates(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Transform incoming upserts of live residences into live-property report rows."""
    geography = read_validated_tables(spark, source, "micromarkets", "cities")
    job = PropertyUpdateStream(spark, resolve_output_dir(spark, target), *geography)
    return _process_pending_batches(job, source, "residence_changes", batches)


def stream_city_capacity(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update live property, room and bed totals per city as residence changes arrive."""
    tables = read_validated_tables(spark, source, *PROPERTY_TABLES)
    version = get_table_version(spark, source, "residences")
    job = CityCapacityStream(spark, resolve_output_dir(spark, target), *tables, version)
    return _process_pending_batches(job, source, "residence_changes", batches)


def _process_pending_batches(
    job: StreamJob,
    source: Source,
    table: str,
    batches: int,
    spark: SparkSession | None = None,
) -> DataFrame:
    landing_dir = f"{job.root}/landing"
    return job.catch_up(
        read_table_stream(spark or job.spark, source, table, landing_dir, batches)
    )
