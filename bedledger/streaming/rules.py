"""Streaming jobs that consume rule versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedledger.incremental.allocation import IncrementalAllocation
from bedledger.operators.identity import row_hash, filter_new_rows
from bedledger.operators.relational import stack
from bedledger.plans.sessions import aggregate_edit_bursts, merge_sessions
from bedledger.schemas import RULES_SCHEMA
from bedledger.scratch import ScratchDir
from bedledger.sinks.bucketed import BucketedSnapshot
from bedledger.sinks.keyed import KeyedSnapshot
from bedledger.streaming.base import StreamJob

# Deduplication key for save events. The hash only needs to be unique per name and timestamp.
SAVE_EVENT_COLUMNS = ("content", "name", "updatedat")


class AllocationStream(StreamJob):
    """Incrementally updates the allocation report with each micro-batch."""

    def __init__(self, spark: SparkSession, root: str, denylist: DataFrame):
        super().__init__(spark, root)
        self.allocation = IncrementalAllocation(spark, root, denylist)

    def set_up(self) -> None:
        self.allocation.repair()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.allocation.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.allocation.report.read()


class EditSessionStream(StreamJob):
    """Sessionizes save events by rule name. A late event can merge two existing sessions.

    ``session_window`` would either drop events older than its watermark or emit every session
    after every batch. This job rewrites only the sessions for the rule names in the batch.
    """

    def __init__(self, spark: SparkSession, root: str, gap_minutes: int = 30):
        super().__init__(spark, root)
        self._gap = gap_minutes
        self.counted = BucketedSnapshot(
            spark, f"{root}/counted", F.col("updatedat").cast("date")
        )
        self.sessions = KeyedSnapshot(spark, f"{root}/sessions", "name")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        events_df = stream_df.filter(
            F.col("name").isNotNull() & F.col("updatedat").isNotNull()
        )
        return events_df.withColumn("content", row_hash(RULES_SCHEMA.names)).select(
            *SAVE_EVENT_COLUMNS, "entitytypeenum"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(self.spark) as scratch:
            events_df = scratch.table(batch_df.distinct())
            if self.counted.exists():
                events_df = scratch.table(
                    filter_new_rows(
                        events_df, self.counted.read_near(events_df), SAVE_EVENT_COLUMNS
                    )
                )
            if not self.sessions.has_applied(batch_id):
                self._extend_sessions(events_df, batch_id)
            self.counted.append(events_df.select(*SAVE_EVENT_COLUMNS), batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _extend_sessions(self, events_df: DataFrame, batch_id: int) -> None:
        bursts_df = aggregate_edit_bursts(events_df, self._gap)
        names_df = events_df.select("name").distinct()
        if self.sessions.exists():
            intervals_df = stack(bursts_df, self.sessions.read(matching=names_df))
            self.sessions.replace_keys(
                names_df, merge_sessions(intervals_df, self._gap), batch_id
            )
        else:
            self.sessions.replace(merge_sessions(bursts_df, self._gap), batch_id)
