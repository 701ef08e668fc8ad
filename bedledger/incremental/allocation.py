"""Update the allocation report incrementally by merging batches of rule versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedledger.incremental.batches import iter_pending_batches, plan_batches
from bedledger.operators.identity import content_checksum
from bedledger.operators.joins import join_on
from bedledger.operators.relational import exclude_values, stack
from bedledger.plans.allocation import report_rows
from bedledger.plans.rules import (
    get_latest_active_per_location,
    get_rule_recency,
    get_latest_versions,
)
from bedledger.schemas import RULES_SCHEMA
from bedledger.scratch import ScratchDir
from bedledger.sinks.keyed import KeyedSnapshot
from bedledger.sinks.snapshot import Snapshot
from bedledger.sources.feed import get_accepted_lines, parse_rule_feed


class IncrementalAllocation:
    """Maintain the published report under ``root`` and the state it is derived from.

    A superseded version can never become current again, so the state only stores the latest active
    version per location. Each batch reads only the buckets of the affected locations and names,
    and writes only the changes. Changing the denylist rebuilds the report from the state, and
    changing ``rules_version`` rebuilds the state from the history and the feed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        denylist: DataFrame,
        rules_version: str | None = None,
    ):
        self._spark = spark
        self._root = root
        self._denylist = denylist
        input_fingerprint = f"{content_checksum(denylist)} {rules_version}"
        self.winners = KeyedSnapshot(
            spark, f"{root}/location_winners", "location", basis=rules_version
        )
        self.report = KeyedSnapshot(
            spark, f"{root}/report", "scc_name", basis=input_fingerprint
        )
        self._ledger = Snapshot(spark, f"{root}/batches", basis=rules_version)

    def start_from(self, rules_df: DataFrame, position: int | None = None) -> None:
        """Bootstrap the state and report from the full history, unless they are already current."""
        if not self.winners.is_current():
            self.winners.replace(get_latest_active_per_location(rules_df), position)
        self.repair()

    def repair(self) -> None:
        """Rebuild the report from the state if it is missing or its inputs have changed."""
        if self.winners.exists() and not self.report.is_current():
            self.report.replace(self._rows_of(self.winners.read()))

    def catch_up(self, feed_df: DataFrame, num_batches: int) -> None:
        """Merge the unapplied lines of an append-only feed, batched by arrival time."""
        last_applied = self.winners.position()
        plan_batches(
            feed_df,
            "line_id",
            "received_at",
            self._ledger,
            num_batches,
            after=last_applied,
        )
        for batch_df, batch_id in iter_pending_batches(
            feed_df, self._ledger, last_applied
        ):
            self.merge(get_accepted_lines(parse_rule_feed(batch_df)), batch_id)

    def merge(self, versions_df: DataFrame, position: int | None = None) -> None:
        """Upsert rule versions, which may be out of order or duplicated, and record ``position``.

        The merge is idempotent because a replayed batch supersedes no stored version. The state
        is committed last, so after a failure between commits, the replay reads the old state and
        overwrites the same names in the report again.
        """
        if not self.winners.exists():
            self.start_from(versions_df, position)
            return
        self.repair()
        new_position = None if self.winners.has_applied(position) else position
        with ScratchDir(self._spark) as scratch:
            candidates_df = scratch.table(get_latest_active_per_location(versions_df))
            upserts_df, upsert_count = scratch.measured_table(
                self._takeovers(candidates_df), F.count("*")
            )
            if upsert_count or new_position is not None:
                self._hand_over(upserts_df, new_position, scratch)

    def _hand_over(
        self, upserts_df: DataFrame, position: int | None, scratch: ScratchDir
    ) -> None:
        # Only locations that already have a stored version have rows to delete.
        new_versions_df = upserts_df.select(*RULES_SCHEMA.names)
        updates_df = upserts_df.filter("displaces")
        superseded_df = updates_df.select("location", F.col("loser").alias("name"))
        locations_df = superseded_df.select("location")
        names_df = scratch.table(
            stack(new_versions_df, superseded_df).select("name").distinct()
        )
        name_index = self._winners_by_name(names_df)
        # A name superseded at one location may still be current at others, so read all its rows.
        existing_df = name_index.read(matching=names_df)
        unchanged_df = join_on(
            existing_df, locations_df, ["location"], "left_anti", nulls_match=True
        )
        report_df = self._rows_of(stack(new_versions_df, unchanged_df))
        self.report.replace_keys(names_df.toDF(self.report.key), report_df, position)
        if name_index is not self.winners:
            name_index.replace_keys(superseded_df, new_versions_df, position)
        self.winners.replace_keys(locations_df, new_versions_df, position)

    def _winners_by_name(self, names_df: DataFrame) -> KeyedSnapshot:
        """Return the state table to use for looking up ``names_df``.

        A secondary index, bucketed by name, is built for the first batch with fewer names than
        buckets and maintained from then on. Larger batches would scan most of it anyway. A replay
        after a failure may duplicate an index row, which doesn't affect any name's latest version.
        """
        state_commit = self.winners.last_commit()
        if state_commit.buckets == 1:
            return self.winners
        path = f"{self._root}/winners_by_name"
        basis = str(state_commit.generation)
        name_index = KeyedSnapshot(
            self._spark, path, "location", bucket_by="name", basis=basis
        )
        if not name_index.is_current():
            if names_df.count() >= state_commit.buckets:
                return self.winners
            name_index.replace(self.winners.read())
        return name_index

    def _takeovers(self, candidates_df: DataFrame) -> DataFrame:
        """Return the candidates whose location is new or has an older stored version.

        The ``displaces`` column flags updates, and ``loser`` is the superseded version's name.
        """
        existing_df = self.winners.read(matching=candidates_df.select("location"))
        recency = get_rule_recency(candidates_df).struct()
        existing_recency = F.col("holder")
        existing_df = existing_df.select("location", recency.alias("holder"))
        update_cols = [
            existing_recency.isNotNull().alias("displaces"),
            existing_recency["name"].alias("loser"),
        ]
        return (
            join_on(candidates_df, existing_df, ["location"], "left", nulls_match=True)
            .filter(existing_recency.isNull() | (recency > existing_recency))
            .select(*RULES_SCHEMA.names, *update_cols)
        )

    def _rows_of(self, state_df: DataFrame) -> DataFrame:
        return report_rows(
            exclude_values(
                get_latest_versions(state_df, "name"), "name", self._denylist
            )
        )
