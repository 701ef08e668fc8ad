"""Read source tables as streams."""

import math

from pyspark.sql import DataFrame, SparkSession

from bedledger.files import Files
from bedledger.schemas import TABLE_SCHEMAS
from bedledger.scratch import ScratchDir
from bedledger.sinks.snapshot import DATA_DIR, Snapshot
from bedledger.sources.tables import (
    FolderSource,
    Source,
    SourceError,
    resolve_table_source,
    read_validated_tables,
    get_table_version,
)

# Maximum number of files per micro-batch when processing a backlog.
MAX_FILES_PER_BATCH = 10_000
# A replayed batch is written as one file per core, unless files would have fewer rows than this.
MIN_ROWS_PER_FILE = 8_000


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` using the schema of table ``name``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest file.
    return (
        reader.option("maxFileAge", "36500d")
        .parquet(folder)
        .select(*TABLE_SCHEMAS[name].names)
    )


def read_table_stream(
    spark: SparkSession, source: Source, name: str, landing_path: str, num_batches: int
) -> DataFrame:
    """Stream a source table, delivering its current rows in about ``num_batches`` micro-batches.

    A folder of files is streamed in place, so later runs pick up newly added files. Any other
    table, such as a single file, is split into files under ``landing_path``, where each run appends
    the new rows. A stream can't retract rows, so rows deleted from such a table raise an error.
    """
    table_source = resolve_table_source(source, name)
    (source_df,) = read_validated_tables(spark, table_source, name)
    if (
        isinstance(table_source, FolderSource)
        and Files(spark, table_source.path_of(name)).is_folder()
    ):
        input_path = table_source.path_of(name)
        num_files = len(source_df.inputFiles())
    else:
        snapshot = Snapshot(
            spark, landing_path, basis=get_table_version(spark, table_source, name)
        )
        _land_new_rows(source_df, snapshot, num_batches)
        data_dir = f"{snapshot.path}/{DATA_DIR}"
        folder_names = [f.rpartition("/")[2] for f in snapshot.folders()]
        input_path = f"{data_dir}/{{{','.join(folder_names)}}}"
        num_files = len(
            Files(spark, data_dir).matching(f"{folder_names[-1]}/*.parquet")
        )
    files_per_batch = math.ceil(num_files / num_batches)
    return read_stream(
        spark, input_path, name, min(max(files_per_batch, 1), MAX_FILES_PER_BATCH)
    )


def _land_new_rows(df: DataFrame, snapshot: Snapshot, num_batches: int) -> None:
    if snapshot.is_current():
        return
    with ScratchDir(snapshot.spark) as scratch:
        if snapshot.exists():
            if not snapshot.read().exceptAll(df).isEmpty():
                raise SourceError(
                    f"rows in {snapshot.path} have left the source; use a new target"
                )
            df = scratch.table(df.exceptAll(snapshot.read()))
        rows_per_batch = df.count() / num_batches
        cores = snapshot.spark.sparkContext.defaultParallelism
        files_per_batch = min(cores, rows_per_batch // MIN_ROWS_PER_FILE) or 1
        snapshot.rows_per_file = math.ceil(rows_per_batch / files_per_batch)
        # The stream tracks files by name, so they must not be compacted.
        snapshot.append(df, tidy=False)
