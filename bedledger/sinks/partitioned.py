"""A snapshot partitioned by a column, whose partitions can be overwritten individually."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bedledger.functions.columns import column
from bedledger.sinks.snapshot import (
    COMPRESSION_CODEC,
    DATA_DIR,
    Commit,
    Snapshot,
    parse_commit_number,
)

PARTITION_COLUMN = "partition"
NULL_PARTITION = "_null"


class PartitionedSnapshot(Snapshot):
    """A snapshot with the layout ``<target>/_data/partition=<name>/write=<id>/``.

    ``by`` should be a low-cardinality column, such as city or month. It is also stored in the data
    files, so its values round-trip regardless of file system restrictions on folder names. Each
    task writes one file for every partition value in its input.
    """

    def __init__(
        self, spark: SparkSession, path: str, by: str, basis: str | None = None
    ):
        super().__init__(spark, path, basis=basis)
        self.by = by

    def partition_name(self) -> Column:
        """Return the value itself if it is short and path-safe, otherwise a slug plus its hash."""
        value = column(self.by).cast("string")
        slug = F.left(F.regexp_replace(value, "[^A-Za-z0-9]+", "-"), F.lit(48))
        return (
            F.when(value.isNull(), NULL_PARTITION)
            .when(value.rlike(r"\A[A-Za-z0-9-]{1,48}\z"), value)
            .otherwise(F.concat_ws("_", slug, F.md5(value)))
        )

    def partitions(self) -> set[str]:
        """Return the names of the non-empty partitions."""
        return {parse_partition_name(folder) for folder in self.last_commit().folders}

    def read_partitions(self, names: Collection[str]) -> DataFrame:
        commit = self._published()
        return self._scan(
            commit, [f for f in commit.folders if parse_partition_name(f) in names]
        )

    def replace_partitions(
        self, names: Collection[str], df: DataFrame, position: int | None = None
    ) -> int:
        """Overwrite the named partitions with ``df``, clearing any that have no rows in it.

        Files in all other partitions are left untouched.
        """
        base = self.last_commit()
        retained_folders = [
            folder
            for folder in base.folders
            if parse_partition_name(folder) not in names
        ]
        return self._publish(base, df, retained_folders, position)

    def replace_apart(
        self, names: Collection[str], partition_dfs: Mapping[str, DataFrame]
    ) -> int:
        """Like ``replace_partitions``, but with one DataFrame per partition name (at least one).

        This runs a separate job for each partition, but tasks don't have to sort by partition.
        """

        def write_each_partition(write_id: str) -> tuple[list[str], int]:
            row_counts = {}
            for name, df in partition_dfs.items():
                if not df.isEmpty():
                    folder = _folder(name, write_id)
                    observation = Observation()
                    observed_df = df.observe(observation, F.count("*").alias("rows"))
                    self._save(observed_df, f"{self.path}/{folder}")
                    row_counts[folder] = observation.get["rows"]
            return sorted(row_counts), sum(row_counts.values())

        base = self.last_commit()
        retained_folders = [
            folder
            for folder in base.folders
            if parse_partition_name(folder) not in names
        ]
        return self._commit(
            base,
            next(iter(partition_dfs.values())).schema,
            write_each_partition,
            retained_folders,
            None,
        )

    def compact_appended(self, merge_fn: Callable[[DataFrame], DataFrame]) -> set[str]:
        """Rewrite the partitions modified since the last such compaction, applying ``merge_fn``.

        Returns their names. This is a single commit, so if it is interrupted they all stay pending.
        """
        base = self._published()
        last_compacted = max(base.generation, base.compaction)
        names = {
            parse_partition_name(folder)
            for folder in base.folders
            if parse_commit_number(folder) > last_compacted
        }
        if names:
            retained_folders = [
                folder
                for folder in base.folders
                if parse_partition_name(folder) not in names
            ]
            merged_df = merge_fn(self.read_partitions(names))
            self._publish(
                replace(base, compaction=base.number + 1),
                merged_df,
                retained_folders,
                None,
            )
        return names

    def _write(
        self, base: Commit, df: DataFrame, write_id: str
    ) -> tuple[list[str], int]:
        return write_partitions(df, self.partition_name(), self.path, write_id)


def write_partitions(
    df: DataFrame,
    partition_expr: Column,
    path: str,
    write_id: str,
    gather: bool = False,
) -> tuple[list[str], int]:
    """Write a new folder per value of ``partition_expr``. Return the folders and the row count.

    With ``gather``, rows are rebalanced so that a small partition produces one file while a large
    one is still split across tasks.
    """
    partitioned_df = df.withColumn(PARTITION_COLUMN, partition_expr)
    observation = Observation()
    (
        (
            partitioned_df.hint("rebalance", PARTITION_COLUMN)
            if gather
            else partitioned_df
        )
        .observe(
            observation,
            F.count("*").alias("rows"),
            F.collect_set(PARTITION_COLUMN).alias("names"),
        )
        .withColumn("write", F.lit(write_id))
        .write.partitionBy(PARTITION_COLUMN, "write")
        .parquet(f"{path}/{DATA_DIR}", mode="append", compression=COMPRESSION_CODEC)
    )
    row_count = observation.get["rows"]
    names = sorted(observation.get["names"])
    return [_folder(name, write_id) for name in names], row_count


def parse_partition_name(folder: str) -> str:
    return folder.split("/")[1].removeprefix(f"{PARTITION_COLUMN}=")


def _folder(name: str, write_id: str) -> str:
    return f"{DATA_DIR}/{PARTITION_COLUMN}={name}/write={write_id}"
