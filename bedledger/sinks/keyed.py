"""A merge-on-read table that replaces the rows of given keys without rewriting the rest."""

from collections import Counter
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedledger.functions.columns import column, constant
from bedledger.operators.joins import balanced_join, apply_bloom_filter
from bedledger.operators.relational import stack
from bedledger.sinks.bucketed import BucketedSnapshot, get_bucket_id
from bedledger.sinks.snapshot import Commit


class KeyedSnapshot(BucketedSnapshot):
    """Stores each bucket as a base layer plus up to ``max_patches`` patches before compacting it.

    A patch contains the new rows and one tombstone per replaced key, which masks that key's older
    rows at read time. A batch therefore reads only the affected buckets, and its write volume is
    proportional to its size. Rows are bucketed by the key, or by the lookup column ``bucket_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        max_patches: int = 16,
        basis: str | None = None,
        bucket_by: str | None = None,
    ):
        self.key = key
        self.max_patches = max_patches
        self.bucket_by = bucket_by or key
        super().__init__(spark, path, self.bucket_by, basis)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``matching``, which must be distinct."""
        commit = self._published()
        if matching is not None and self.bucket_by in matching.columns:
            return self._current(commit, self._buckets_of(commit, matching), matching)
        return self._current(commit, range(commit.buckets), matching)

    def replace(self, df: DataFrame, position: int | None = None) -> int:
        return super().replace(_with_layer_metadata(df, 0), position)

    def append(
        self, df: DataFrame, position: int | None = None, tidy: bool = True
    ) -> int:
        return super().append(
            _with_layer_metadata(df, self.last_commit().number), position, tidy=False
        )

    def replace_keys(
        self, keys: DataFrame, df: DataFrame, position: int | None = None
    ) -> None:
        """Delete all rows for the distinct ``keys``, which may include null, and insert ``df``.

        If ``bucket_by`` is set, ``keys`` must also include that column, with one row for each value
        found in a key's existing rows.
        """
        base = self._published()
        inserts = _with_layer_metadata(df, base.number)
        tombstones = _with_layer_metadata(keys, base.number, marker=True)
        layer_counts = Counter(get_bucket_id(base, folder) for folder in base.folders)
        buckets_to_compact = {
            bucket_id
            for bucket_id, count in layer_counts.items()
            if count > self.max_patches
        }
        if buckets_to_compact:
            existing_df = self._current(base, buckets_to_compact)
            replaced_keys = keys.select(column(self.key))
            unchanged_df = balanced_join(
                existing_df, replaced_keys, [self.key], "left_anti", nulls_match=True
            )
            is_compacted = constant(
                [bucket_id in buckets_to_compact for bucket_id in range(base.buckets)],
                "array<boolean>",
            )
            inserts = stack(inserts, _with_layer_metadata(unchanged_df, base.number))
            tombstones = tombstones.filter(~is_compacted[self._bucket(base)])
        retained_folders = self._folders_of(
            base, layer_counts.keys() - buckets_to_compact
        )
        self._make_room(
            self._publish(base, stack(inserts, tombstones), retained_folders, position)
        )

    def _stored_rows(self) -> DataFrame:
        return _with_layer_metadata(self.read(), 0)

    def _current(
        self,
        commit: Commit,
        bucket_ids: Collection[int],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        folders = self._folders_of(commit, bucket_ids)
        df = stored_df = self._scan(commit, folders).filter(~F.col("_marker"))
        null_safe_join = partial(balanced_join, nulls_match=True, sample_from=stored_df)
        if matching is not None:
            df = apply_bloom_filter(df, matching, matching.columns)
            df = null_safe_join(df, matching, matching.columns, "left_semi")
        base_folders = set(
            {
                get_bucket_id(commit, folder): folder for folder in reversed(folders)
            }.values()
        )
        if patch_folders := [
            folder for folder in folders if folder not in base_folders
        ]:
            tombstones = self._scan(commit, patch_folders).filter("_marker")
            replaced_keys = tombstones.select(
                column(self.key), F.col("_layer").alias("_replaced_in")
            )
            is_superseded = F.col("_layer") < F.col("_replaced_in")
            df = null_safe_join(
                df, replaced_keys, [self.key], "left_anti", condition=is_superseded
            )
        return df.drop("_layer", "_marker")


def _with_layer_metadata(df: DataFrame, layer: int, marker: bool = False) -> DataFrame:
    return df.withColumns({"_layer": F.lit(layer), "_marker": F.lit(marker)})
