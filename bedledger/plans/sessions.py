"""Sessionize rule edits by rule name, using an inactivity gap.

Edits are first pre-aggregated into tumbling windows as long as the gap. Such a window can't contain
a session boundary, and the number of windows per day is bounded, so the window function that
follows has small partitions even for a very frequently edited rule.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedledger.functions.times import minutes
from bedledger.plans.rules import ACTIVE


def aggregate_edit_bursts(edits: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate distinct, timestamped edits into intervals that each fall within one session."""
    return (
        edits.groupBy("name", F.window("updatedat", f"{gap_minutes} minutes"))
        .agg(
            F.min("updatedat").alias("first_edit"),
            F.max("updatedat").alias("last_edit"),
            F.count("*").alias("edit_count"),
            F.count_if(F.col("entitytypeenum") == ACTIVE).alias("active_count"),
        )
        .drop("window")
    )


def merge_sessions(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each rule name's intervals (bursts or sessions) at most ``gap_minutes`` apart."""
    window_spec = Window.partitionBy("name").orderBy("first_edit")
    previous_end = F.max("last_edit").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "breaks", F.col("first_edit") > previous_end + minutes(gap_minutes)
        )
        .withColumn("session", F.count_if("breaks").over(window_spec))
        .groupBy("name", "session")
        .agg(
            F.min("first_edit").alias("first_edit"),
            F.max("last_edit").alias("last_edit"),
            F.sum("edit_count").alias("edit_count"),
            F.sum("active_count").alias("active_count"),
        )
        .drop("session")
    )
