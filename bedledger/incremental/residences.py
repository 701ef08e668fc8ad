"""The persisted residence master table and its incrementally maintained views."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedledger.incremental.batches import iter_pending_batches, plan_batches
from bedledger.operators.identity import content_checksum
from bedledger.operators.joins import balanced_join
from bedledger.operators.relational import stack
from bedledger.plans.capacity import (
    compute_city_capacity,
    capacity_measures,
    totals,
    aggregate_by_city,
)
from bedledger.plans.properties import (
    UPSERT,
    get_latest_changes,
    live_property_report,
    filter_live_residences,
    get_upserted_residences,
)
from bedledger.schemas import RESIDENCE_CHANGES_SCHEMA
from bedledger.scratch import ScratchDir
from bedledger.sinks.keyed import KeyedSnapshot
from bedledger.sinks.partitioned import PartitionedSnapshot
from bedledger.sinks.snapshot import Snapshot

NAME_COLUMN = "residence_name"


@dataclass(frozen=True)
class MasterUpdate:
    """The change set of one batch: the changed keys (``names``) and their rows before and after."""

    names: DataFrame
    before: DataFrame
    after: DataFrame
    position: int | None


class MasterView(Protocol):
    """A materialized view derived from the master table."""

    table: Snapshot

    def rows_of(self, residences: DataFrame) -> DataFrame: ...

    def update(self, update: MasterUpdate) -> None: ...


class ResidenceMaster:
    """Maintain the master table at ``path`` and keep its ``views`` in sync.

    Each row is stored as its latest change record, with deletes kept as tombstones, so that
    late-arriving changes can be detected as stale. Rows from the initial load are upserts with no
    timestamp, so any change supersedes them. They are reloaded when ``residences_version`` changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        views: Sequence[MasterView] = (),
        residences_version: str | None = None,
    ):
        self._spark, self._views = spark, views
        self.table = KeyedSnapshot(spark, path, NAME_COLUMN, basis=residences_version)
        self._ledger = Snapshot(spark, f"{self.table.path}_batches")

    def start_from(self, residences: DataFrame) -> None:
        """Initialize the master table unless it is up to date, and build missing or stale views."""
        is_current = self.table.is_current()
        position = self.table.position()
        master_rows = (
            self.table.read() if is_current else self._with_changes(residences)
        )
        for view in self._views:
            if not (is_current and view.table.is_current()):
                view.table.replace(
                    view.rows_of(get_upserted_residences(master_rows)), position
                )
        if not is_current:
            self.table.replace(master_rows, position)

    def read(self) -> DataFrame:
        return get_upserted_residences(self.table.read())

    def catch_up(self, changes: DataFrame, num_batches: int) -> None:
        """Merge the unapplied rows of an append-only change table, batched by ``change_id``."""
        last_position = self.table.position()
        plan_batches(
            changes,
            "change_id",
            "change_id",
            self._ledger,
            num_batches,
            after=last_position,
        )
        for batch, batch_id in iter_pending_batches(
            changes, self._ledger, last_position
        ):
            self.merge(batch, batch_id)

    def merge(self, changes: DataFrame, position: int | None = None) -> None:
        """Apply upserts and deletes, tolerating out-of-order and duplicate changes.

        The master is committed after its views. After an interruption, replay the same batch with
        the same ``position``: the merge is idempotent, and views that already applied it skip it.
        """
        if self.table.has_applied(position):
            return
        with ScratchDir(self._spark) as scratch:
            latest = scratch.table(
                get_latest_changes(changes).select(*RESIDENCE_CHANGES_SCHEMA.names)
            )
            existing = scratch.table(
                self.table.read(matching=latest.select(NAME_COLUMN))
            )
            new_changes, count = scratch.measured_table(
                _filter_newer_changes(latest, existing), F.count("*")
            )
            if count == 0 and position is None:
                return
            changed_keys = new_changes.select(NAME_COLUMN)
            before = balanced_join(
                get_upserted_residences(existing),
                changed_keys,
                [NAME_COLUMN],
                "left_semi",
            )
            update = MasterUpdate(
                changed_keys, before, get_upserted_residences(new_changes), position
            )
            for view in self._views:
                if not view.table.has_applied(position):
                    view.update(update)
            self.table.replace_keys(changed_keys, new_changes, position)

    def _with_changes(self, residences: DataFrame) -> DataFrame:
        """Union the stored changes with the ``residences`` that have no change record."""
        base_rows = residences.withColumn("op", F.lit(UPSERT)).to(
            RESIDENCE_CHANGES_SCHEMA
        )
        if not self.table.exists():
            return base_rows
        changes = self.table.read().dropna(subset="change_id")
        return stack(
            balanced_join(
                base_rows, changes.select(NAME_COLUMN), [NAME_COLUMN], "left_anti"
            ),
            changes,
        )


class CityReports:
    """The live-property report partitioned by city. Updates rewrite only affected partitions."""

    def __init__(self, path: str, micromarkets: DataFrame, cities: DataFrame):
        self._geography = (micromarkets, cities)
        geography_checksum = content_checksum(*self._geography)
        self.table = PartitionedSnapshot(
            cities.sparkSession, path, "city_name", geography_checksum
        )

    def rows_of(self, residences: DataFrame) -> DataFrame:
        return _rebalance_by_city(live_property_report(residences, *self._geography))

    def update(self, update: MasterUpdate) -> None:
        residences = stack(
            update.before, update.after.withColumn("enters", F.lit(True))
        )
        with ScratchDir(self.table.spark) as scratch:
            changed_rows, affected_partitions = scratch.measured_table(
                live_property_report(residences, *self._geography, "enters"),
                F.collect_set(self.table.partition_name()),
            )
            published = self.table.read_partitions(set(affected_partitions))
            unchanged_rows = balanced_join(
                published, update.names, [NAME_COLUMN], "left_anti"
            )
            rows = _rebalance_by_city(
                stack(changed_rows.filter("enters").drop("enters"), unchanged_rows)
            )
            self.table.replace_partitions(
                set(affected_partitions), rows, update.position
            )


class CityTotals:
    """Live property, room and bed totals per city, updated with each batch's deltas."""

    def __init__(self, path: str, micromarkets: DataFrame, cities: DataFrame):
        self._geography = (micromarkets, cities)
        self.table = Snapshot(
            cities.sparkSession, path, basis=content_checksum(*self._geography)
        )

    def rows_of(self, residences: DataFrame) -> DataFrame:
        return compute_city_capacity(residences, *self._geography)

    def update(self, update: MasterUpdate) -> None:
        deltas = stack(
            filter_live_residences(update.after).select(
                "micromarket_id", *capacity_measures()
            ),
            filter_live_residences(update.before).select(
                "micromarket_id", *capacity_measures(-1)
            ),
        )
        partial_totals = stack(
            self.table.read(), aggregate_by_city(deltas, *self._geography)
        )
        updated_totals = (
            partial_totals.groupBy("city_name")
            .agg(*totals())
            .filter(F.col("properties") > 0)
        )
        self.table.replace(updated_totals, update.position)


def _filter_newer_changes(changes: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop changes that are no newer than the stored version for the same residence name."""
    version = F.struct("changed_at", "change_id")
    applied = (
        existing.dropna(subset="change_id")
        .select(NAME_COLUMN, version)
        .toDF("_name", "_version")
    )
    is_stale = (F.col(NAME_COLUMN) == F.col("_name")) & (version <= F.col("_version"))
    return changes.join(applied, is_stale, "left_anti")


def _rebalance_by_city(df: DataFrame) -> DataFrame:
    """Rebalance so that a small city is written to one file and a large one is split across tasks."""
    return df.hint("rebalance", "city_name")
