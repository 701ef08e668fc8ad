"""Streaming jobs that consume change events for the residence master table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedledger.incremental.residences import CityTotals, ResidenceMaster
from bedledger.operators.identity import filter_new_rows_by_id
from bedledger.plans.properties import (
    UPSERT,
    live_property_report,
    filter_live_residences,
)
from bedledger.scratch import ScratchDir
from bedledger.sinks.snapshot import Snapshot
from bedledger.streaming.base import StreamJob


class PropertyUpdateStream(StreamJob):
    """Appends deduplicated upserts of live residences as live-property report rows."""

    def __init__(
        self, spark: SparkSession, root: str, micromarkets: DataFrame, cities: DataFrame
    ):
        super().__init__(spark, root)
        self._geography = (micromarkets, cities)
        self.updates = Snapshot(spark, f"{root}/updates")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_live_residences(stream_df.filter(F.col("op") == UPSERT))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(self.spark) as scratch:
            changes_df = scratch.table(batch_df.distinct())
            if self.updates.exists():
                # Every change yields at least one row, so the output doubles as deduplication state.
                changes_df = filter_new_rows_by_id(
                    changes_df, self.updates.read(), "change_id"
                )
            report_df = live_property_report(
                changes_df, *self._geography, "change_id", "changed_at"
            )
            self.updates.append(report_df, batch_id)

    def result(self) -> DataFrame:
        return self.updates.read()


class CityCapacityStream(StreamJob):
    """Maintains the master table and its live totals per city, bootstrapped from ``residences``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        residences: DataFrame,
        micromarkets: DataFrame,
        cities: DataFrame,
        residences_version: str | None = None,
    ):
        super().__init__(spark, root)
        self._residences = residences
        self.totals = CityTotals(f"{root}/totals", micromarkets, cities)
        self.master = ResidenceMaster(
            spark, f"{root}/master", [self.totals], residences_version
        )

    def set_up(self) -> None:
        self.master.start_from(self._residences)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.master.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.totals.table.read()
