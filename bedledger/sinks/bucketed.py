"""A hash-bucketed snapshot, so that a small batch only has to read a few buckets."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedledger.functions.columns import ColumnOrName, column
from bedledger.sinks.partitioned import parse_partition_name, write_partitions
from bedledger.sinks.snapshot import Commit, Snapshot

# Session config key for the target number of rows per bucket.
BUCKET_ROWS_SETTING = "spark.bedledger.bucketRows"
DEFAULT_BUCKET_ROWS = 250_000
# A commit lists every folder, so the bucket count is capped. Past the cap, buckets grow in size.
MAX_BUCKETS = 2**14
# Counting rows reads every Parquet footer, so it is only done once every this many commits.
ROW_COUNT_COMMIT_INTERVAL = 25


class BucketedSnapshot(Snapshot):
    """A snapshot bucketed by the hash of ``by``, with separate folders for each bucket.

    A table starts with one bucket and is rebucketed when its buckets exceed twice their target
    size, which happens once each time its row count doubles.
    """

    def __init__(
        self, spark: SparkSession, path: str, by: ColumnOrName, basis: str | None = None
    ):
        super().__init__(spark, path, basis=basis)
        self._by = column(by)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read all rows from the buckets that the rows of ``df`` hash to."""
        commit = self._published()
        return self._scan(
            commit, self._folders_of(commit, self._buckets_of(commit, df))
        )

    def replace(self, df: DataFrame, position: int | None = None) -> int:
        row_count = super().replace(df, position)
        self._make_room(row_count)
        return row_count

    def append(
        self, df: DataFrame, position: int | None = None, tidy: bool = True
    ) -> int:
        row_count = super().append(df, position, tidy)
        self._make_room(row_count)
        return row_count

    def _blank(self) -> Commit:
        return replace(super()._blank(), buckets=self.last_commit().buckets)

    def _make_room(self, rows_written: int) -> None:
        """Rebucket the table if it has outgrown its current bucket count."""
        base = self.last_commit()
        should_count = base.number % ROW_COUNT_COMMIT_INTERVAL == 0
        row_count = (
            self._scan(base, base.folders).count() if should_count else rows_written
        )
        rows_per_bucket = int(
            self.spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS))
        )
        num_buckets = min(1 << (row_count // rows_per_bucket).bit_length(), MAX_BUCKETS)
        if (
            num_buckets > base.buckets
            and row_count > 2 * rows_per_bucket * base.buckets
        ):
            resized_base = replace(self._blank(), buckets=num_buckets)
            self._publish(resized_base, self._stored_rows(), [], base.position)

    def _stored_rows(self) -> DataFrame:
        return self.read()

    def _bucket(self, commit: Commit) -> Column:
        return F.pmod(F.xxhash64(self._by.cast("string")), F.lit(commit.buckets))

    def _buckets_of(self, commit: Commit, df: DataFrame) -> set[int]:
        if commit.buckets == 1:
            return {0}
        return {
            bucket_id
            for (bucket_id,) in df.select(self._bucket(commit)).distinct().collect()
        }

    def _folders_of(self, commit: Commit, bucket_ids: Collection[int]) -> list[str]:
        return [
            folder
            for folder in commit.folders
            if get_bucket_id(commit, folder) in bucket_ids
        ]

    def _write(
        self, base: Commit, df: DataFrame, write_id: str
    ) -> tuple[list[str], int]:
        if base.buckets == 1:
            return super()._write(base, df, write_id)
        return write_partitions(
            df, self._bucket(base), self.path, write_id, gather=True
        )


def get_bucket_id(commit: Commit, folder: str) -> int:
    """Return the bucket ID of one of a commit's folders."""
    return int(parse_partition_name(folder)) if commit.buckets > 1 else 0
