"""Streaming jobs that consume raw feed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedledger.functions.times import hour_start, minutes
from bedledger.incremental.feed import FeedStore
from bedledger.operators.identity import row_digest, filter_new_rows
from bedledger.operators.relational import stack
from bedledger.schemas import RULES_SCHEMA
from bedledger.scratch import ScratchDir
from bedledger.sinks.bucketed import BucketedSnapshot
from bedledger.sinks.snapshot import Snapshot
from bedledger.sources.feed import (
    get_accepted_lines,
    parse_rule_feed,
    get_rejected_lines,
)
from bedledger.streaming.base import StreamJob

# Deduplication state per stored version. Duplicates share a date, so only that date is scanned.
DEDUP_COLUMNS = ("digest", "updatedat")
# A version is late if it arrives more than this many minutes after it was saved.
LATE_AFTER_MINUTES = 24 * 60
# Hourly counts are pre-aggregated before the shuffle, so a few state stores suffice for any feed.
HEALTH_STATE_PARTITIONS = 2


class FeedIngestStream(StreamJob):
    """Stores deduplicated rule versions and quarantines rejected lines."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.lines = FeedStore(spark, f"{root}/lines")
        self.seen = BucketedSnapshot(
            spark, f"{root}/seen", F.col("updatedat").cast("date")
        )

    def set_up(self) -> None:
        if self.lines.table.exists() and not self.seen.exists():
            dedup_keys_df = self.lines.accepted("digest").select(*DEDUP_COLUMNS)
            self.seen.replace(dedup_keys_df, self.lines.table.position())

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_rule_feed(stream_df).withColumn("digest", row_digest(RULES_SCHEMA))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(self.spark) as scratch:
            parsed_df = scratch.table(batch_df)
            versions_df = scratch.table(
                get_accepted_lines(parsed_df, "digest").distinct()
            )
            if self.seen.exists():
                versions_df = filter_new_rows(
                    versions_df, self.seen.read_near(versions_df), ["digest"]
                )
            self.lines.append(
                stack(versions_df, get_rejected_lines(parsed_df)), batch_id
            )
            self.seen.append(versions_df.select(*DEDUP_COLUMNS), batch_id)

    def result(self) -> DataFrame:
        return self.lines.accepted()


class FeedHealthStream(StreamJob):
    """Counts total, rejected, undated and late lines per arrival hour.

    The state is only one row per hour, so it needs no watermark and is published in full. The
    stream's session has one state store per shuffle partition; see ``HEALTH_STATE_PARTITIONS``.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.hours = Snapshot(spark, f"{root}/hours")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_accepted = F.col("reject_reason").isNull()
        updated_at = F.col("updatedat")
        is_late = updated_at < F.col("received_at") - minutes(LATE_AFTER_MINUTES)
        return (
            parse_rule_feed(stream_df)
            .groupBy(hour_start("received_at").alias("hour_start"))
            .agg(
                F.count("*").alias("line_count"),
                F.count("reject_reason").alias("rejected_count"),
                F.count_if(is_accepted & updated_at.isNull()).alias("undated_count"),
                F.count_if(is_late).alias("late_count"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.replace(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()
