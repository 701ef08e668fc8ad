"""Base class for running streaming jobs and resuming them from a checkpoint."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bedledger.files import Files
from bedledger.sinks.snapshot import list_snapshots


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``root``.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Every table
    commits that ID with its rows, so no data is lost or duplicated.

    Duplicates and late rows can arrive at any time, so no watermark is used. Per-row state is
    therefore kept in tables rather than in executor state, where it would grow without bound.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def set_up(self) -> None:
        """Synchronize the tables with the static inputs. Runs on every start."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the prepared stream to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background, for example with ``processingTime="1 minute"``."""
        self._require_checkpoint()
        self.set_up()
        writer = self.prepare(stream_df).writeStream.outputMode(self.output_mode)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.foreachBatch(self.store).start(
            checkpointLocation=f"{self.root}/checkpoint"
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def _require_checkpoint(self) -> None:
        """Fail on a lost checkpoint: batch IDs would restart at 0 and the tables would skip them."""
        if Files(self.spark, self.root).exists("checkpoint"):
            return
        if any(
            table.position() is not None
            for table in list_snapshots(self.spark, self.root)
        ):
            raise FileNotFoundError(
                f"{self.root} has lost its checkpoint; start in a new folder"
            )
