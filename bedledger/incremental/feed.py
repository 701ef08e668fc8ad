"""Store accepted rule feed lines as typed rule versions and quarantine rejected ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedledger.operators.identity import filter_new_rows_by_id
from bedledger.schemas import RULES_SCHEMA
from bedledger.sinks.partitioned import PartitionedSnapshot
from bedledger.sources.feed import (
    get_accepted_lines,
    parse_rule_feed,
    get_rejected_lines,
)

ACCEPTED, QUARANTINE = "accepted", "quarantine"


class FeedStore:
    """The 'accepted' and 'quarantine' partitions at ``path``, written in one pass and one commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedSnapshot(spark, path, by="outcome")

    def load(self, lines_df: DataFrame) -> int:
        """Parse and append lines with a new ``line_id``. Return the number of rows written."""
        if self.table.exists():
            lines_df = filter_new_rows_by_id(lines_df, self.table.read(), "line_id")
        return self.append(parse_rule_feed(lines_df))

    def append(self, parsed_df: DataFrame, position: int | None = None) -> int:
        """Append lines that have already been parsed."""
        outcome = F.when(F.col("reject_reason").isNull(), ACCEPTED).otherwise(
            QUARANTINE
        )
        return self.table.append(parsed_df.withColumn("outcome", outcome), position)

    def accepted(self, *extra_cols: str) -> DataFrame:
        """Return the stored rule versions, preceded by any ``extra_cols`` from their feed lines."""
        return get_accepted_lines(self.table.read_partitions([ACCEPTED]), *extra_cols)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their payload and rejection reason."""
        return get_rejected_lines(self.table.read_partitions([QUARANTINE]))

    def outcomes(self) -> DataFrame:
        """Return one row per stored line, with either its rejection reason or its rule columns."""
        return self.table.read().select("line_id", "reject_reason", *RULES_SCHEMA.names)
