"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates lineage and survives executor loss. The result also has a known size and
a columnar layout, so the next step can prune columns and broadcast it if it is small enough.
"""

import tempfile
import uuid
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from bedledger.files import TemporaryFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bedledger-"))
    return sc.getCheckpointDir()


class ScratchDir:
    """A temporary directory for intermediate tables.

    It is deleted on exit when used as a context manager, otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
        self.path = self._folder.root

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard()

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def measured_table(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like ``table``, but also return an aggregate ``metric`` observed during the write."""
        observation = Observation()
        materialized_df = self.table(df.observe(observation, metric.alias("value")))
        return materialized_df, observation.get["value"]


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` until the application ends, so that it can be reused without recomputation."""
    return ScratchDir(df.sparkSession).table(df)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` or, for trial runs, a temporary directory deleted at application exit."""
    return output_dir or ScratchDir(spark).path
