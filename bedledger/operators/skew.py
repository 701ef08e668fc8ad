"""Data skew detection: find hot keys, which have too many rows for one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from bedledger.functions.columns import column, quoted

# Spark config key for the row count at which a key is considered hot.
HOT_ROWS_SETTING = "spark.bedledger.hotKeyRows"
DEFAULT_HOT_ROWS = 20_000
# Only the most frequent keys are split. Any other key accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
# The sampling fraction is chosen so that a key at the threshold is sampled about this many times.
HOT_KEY_SAMPLE_HITS = 20
SAMPLE_SEED = 7


def fingerprint(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns."""
    return F.xxhash64(*map(quoted, keys))


@dataclass(frozen=True)
class HotKeys:
    """Fingerprints of the hot keys, the key column types, and their estimated total row count.

    These only affect how work is partitioned. An inaccurate estimate does not change results.
    """

    fingerprints: Sequence[int]
    types: Sequence[DataType]
    rows: int

    def __bool__(self) -> bool:
        return bool(self.fingerprints)

    def contain(self, keys: Sequence[str]) -> Column:
        """Return a predicate matching rows with a hot key, even if the key column types differ."""
        cast_keys = [
            column(key).try_cast(data_type)
            for key, data_type in zip(keys, self.types, strict=True)
        ]
        return F.xxhash64(*cast_keys).isin(list(self.fingerprints))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate the hot keys by sampling, in a single job that reads only the key columns."""
    threshold = int(df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    fraction = min(1.0, HOT_KEY_SAMPLE_HITS / threshold)
    keys_df = df.select(*map(quoted, keys))
    top_keys = (
        keys_df.sample(fraction=fraction, seed=SAMPLE_SEED)
        .groupBy(fingerprint(keys).alias("fingerprint"))
        .agg(F.count("*").alias("hits"))
        .filter(F.col("hits") >= min(threshold, HOT_KEY_SAMPLE_HITS))
        .orderBy(F.desc("hits"), "fingerprint")
        .take(MAX_HOT_KEYS)
    )
    return HotKeys(
        fingerprints=[row.fingerprint for row in top_keys],
        types=[field.dataType for field in keys_df.schema],
        rows=int(sum(row.hits for row in top_keys) / fraction),
    )
