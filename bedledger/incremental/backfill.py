"""Backfill an archive of month-end snapshots of the allocation report."""

import json
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedledger.functions.times import month_start
from bedledger.operators.identity import content_checksum, row_hash
from bedledger.operators.latest import MAX_PERIODS
from bedledger.plans.allocation import month_end_report, month_end_rows
from bedledger.scratch import ScratchDir
from bedledger.sinks.partitioned import PartitionedSnapshot


class MonthEndArchive:
    """A table at ``path`` with one partition per month, committed with a checksum of its inputs.

    Months are rebuilt and committed in batches of ``months_per_commit``, with one history scan per
    batch. Smaller batches lose less work on failure but scan the history more often.
    """

    def __init__(self, spark: SparkSession, path: str, months_per_commit: int = 36):
        if not 1 <= months_per_commit <= MAX_PERIODS:
            raise ValueError(f"months_per_commit must lie between 1 and {MAX_PERIODS}")
        self._step = months_per_commit
        self.table = PartitionedSnapshot(spark, path, "report_month")

    def backfill(self, rules_df: DataFrame, denylist: DataFrame) -> None:
        """Build months with new or changed inputs, and clear months no longer in the history."""
        expected = _compute_input_checksums(rules_df, denylist)
        stored = self._stored_checksums()
        stale_months = [
            month
            for month in expected | stored
            if expected.get(month) != stored.get(month)
        ]
        if stale_months or not self.table.exists():
            self._replace(rules_df, denylist, sorted(stale_months), expected)

    def rebuild(
        self, rules_df: DataFrame, denylist: DataFrame, months: Sequence[date]
    ) -> int:
        """Overwrite only ``months``, given as start dates. Return the number of rows written."""
        partitions = [month.isoformat() for month in months]
        checksums = dict.fromkeys(partitions, "") | _compute_input_checksums(
            rules_df, denylist
        )
        return self._replace(rules_df, denylist, partitions, checksums)

    def _stored_checksums(self) -> dict[str, str]:
        return json.loads(self.table.last_commit().basis or "{}")

    def _replace(
        self,
        rules_df: DataFrame,
        denylist: DataFrame,
        partitions: Sequence[str],
        checksums: Mapping[str, str],
    ) -> int:
        rows_written = 0
        for start in range(0, max(len(partitions), 1), self._step):
            batch = partitions[start : start + self._step]
            batch_checksums = {
                name: checksums[name] for name in batch if name in checksums
            }
            stored_checksums = self._stored_checksums()
            other_checksums = {
                name: checksum
                for name, checksum in stored_checksums.items()
                if name not in batch
            }
            self.table.basis = json.dumps(other_checksums | batch_checksums)
            months = sorted(map(date.fromisoformat, batch_checksums))
            rows_written += self._store(
                batch, months, month_end_rows(rules_df, denylist, months)
            )
        return rows_written

    def _store(
        self, partitions: Sequence[str], months: Sequence[date], df: DataFrame
    ) -> int:
        """Materialize ``df`` and write each month from it, to avoid sorting the per-month copies."""
        if not months:
            return self.table.replace_partitions(
                partitions, month_end_report(df, 0, None).limit(0)
            )
        with ScratchDir(self.table.spark) as scratch:
            df = scratch.table(df)
            reports = {
                str(month): month_end_report(df, index, month)
                for index, month in enumerate(months)
            }
            return self.table.replace_apart(partitions, reports)


def _compute_input_checksums(
    rules_df: DataFrame, denylist: DataFrame
) -> dict[str, str]:
    """Return a cumulative checksum of the report's inputs for each month in the history."""
    hash_sums_df = rules_df.groupBy(month_start("updatedat").cast("string")).agg(
        F.sum(row_hash(rules_df.columns).cast("decimal(28)"))
    )
    monthly_sums = {month: int(total) for month, total in hash_sums_df.collect()}
    running_sum = monthly_sums.pop(None, 0)
    denylist_checksum = content_checksum(denylist)
    checksums = {}
    for month in sorted(monthly_sums):
        running_sum += monthly_sums[month]
        checksums[month] = f"{running_sum} {denylist_checksum}"
    return checksums
