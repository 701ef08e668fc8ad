"""Rule history table, partitioned by month and loaded incrementally from the feed."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedledger.functions.columns import constant
from bedledger.functions.times import month_start
from bedledger.incremental.batches import iter_pending_batches, plan_batches
from bedledger.operators.identity import row_hash
from bedledger.operators.relational import stack
from bedledger.operators.skew import find_hot_keys
from bedledger.schemas import RULES_SCHEMA
from bedledger.sinks.partitioned import NULL_PARTITION, PartitionedSnapshot
from bedledger.sinks.snapshot import Snapshot
from bedledger.sources.feed import get_accepted_lines, parse_rule_feed

# Target rows per file. Larger months are split into multiple files, each written by one task.
VERSIONS_PER_FILE = 200_000


class RuleHistory:
    """Rule versions partitioned by ``edit_month``, the month of ``updatedat`` (null if undated).

    Loads are append-only, so the table may contain duplicates until ``compact`` runs. If
    ``rules_version`` changes, the table is rebuilt and all loads are replayed.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules_version: str | None = None
    ):
        self.table = PartitionedSnapshot(
            spark, f"{path}/versions", "edit_month", rules_version
        )
        self._ledger = Snapshot(spark, f"{path}/ledger")

    def start_from(self, rules_df: DataFrame) -> None:
        """Bootstrap the table from the deduplicated ``rules_df``, unless it is already current."""
        if not self.table.is_current():
            self.table.replace(self._in_files(_with_edit_month(rules_df)))

    def load(self, versions_df: DataFrame, batch_id: int | None = None) -> int:
        """Append ``versions_df`` unless ``batch_id`` was already applied. Return the row count."""
        rebalanced_df = _with_edit_month(versions_df).hint("rebalance", "edit_month")
        return self.table.append(rebalanced_df, batch_id, tidy=False)

    def catch_up(self, lines_df: DataFrame, num_batches: int) -> None:
        """Append new accepted feed lines in up to ``num_batches`` batches, split by arrival time."""
        plan_batches(lines_df, "line_id", "received_at", self._ledger, num_batches)
        for batch_df, batch_id in iter_pending_batches(
            lines_df, self._ledger, self.table.position()
        ):
            self.load(get_accepted_lines(parse_rule_feed(batch_df)), batch_id)

    def compact(self) -> set[str]:
        """Compact and deduplicate the partitions that loads have appended to.

        Return the names of those partitions. No other partition is read or written.
        """
        return self.table.compact_appended(self._in_files)

    def read_month(self, month: date | None) -> DataFrame:
        """Read only the partition containing the given date, or the null partition for None."""
        partition = month.replace(day=1).isoformat() if month else NULL_PARTITION
        return self.table.read_partitions([partition])

    def _in_files(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate the versions and repartition them into one task per output file.

        Duplicates hash to the same file, so a single shuffle both repartitions and deduplicates.
        """
        month = F.coalesce(F.col("edit_month").cast("string"), F.lit(NULL_PARTITION))
        file_ranges, num_files = {}, 0
        for partition, row_count in versions_df.groupBy(month).count().collect():
            file_ranges[partition] = {
                "first": num_files,
                "files": math.ceil(row_count / VERSIONS_PER_FILE),
            }
            num_files += file_ranges[partition]["files"]
        if hot_keys := find_hot_keys(versions_df, versions_df.columns):
            is_hot = hot_keys.contain(versions_df.columns)
            versions_df = stack(
                versions_df.filter(~is_hot), versions_df.filter(is_hot).distinct()
            )
        file_range = constant(
            file_ranges, "map<string, struct<first: int, files: int>>"
        )[month]
        file_id = file_range["first"] + F.pmod(
            row_hash(RULES_SCHEMA.names), file_range["files"]
        )
        return (
            versions_df.withColumn("_file", F.coalesce(file_id.cast("int"), F.lit(0)))
            .repartitionById(max(num_files, 1), "_file")
            .distinct()
            .drop("_file")
        )


def _with_edit_month(versions_df: DataFrame) -> DataFrame:
    return versions_df.select(
        month_start("updatedat").alias("edit_month"), *RULES_SCHEMA.names
    )
