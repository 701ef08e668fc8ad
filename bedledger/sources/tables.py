"""Read source tables from any supported backend using their declared schemas."""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedledger.files import escape_glob_path
from bedledger.functions.columns import constant
from bedledger.operators.identity import ROW_ID, content_checksum, with_row_id
from bedledger.schemas import DENYLIST_SCHEMA, TABLE_SCHEMAS
from bedledger.session import estimate_size_bytes
from bedledger.sources.warehouse import WarehouseSource

# Input tables for the allocation report and the live-property report.
RULE_TABLES = ("allocation_rules", "denylist")
PROPERTY_TABLES = ("residences", "micromarkets", "cities")

# (min, max) bytes per core for which repartitioning a table across idle cores is worthwhile.
REPARTITION_BYTES_PER_CORE = (32 * 1024, 32 * 1024 * 1024)


@dataclass(frozen=True)
class FolderSource:
    """A folder with one Parquet file or folder per table, named ``<table>.parquet`` by default."""

    path: str
    tables: Mapping[str, str] = field(default_factory=dict)

    def path_of(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{self.tables.get(name, name + '.parquet')}"

    def load(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path_of(name))


@dataclass(frozen=True)
class CatalogSource:
    """A database in the Spark catalog."""

    database: str
    tables: Mapping[str, str] = field(default_factory=dict)

    def load(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(f"{self.database}.{self.tables.get(name, name)}")


@dataclass(frozen=True)
class DenylistOverrideSource:
    """Wraps ``source`` and overrides its denylist with ``names``, keyed by level."""

    source: "Source"
    names: Mapping[str, Sequence[str]]

    def load(self, spark: SparkSession, name: str) -> DataFrame:
        entries = {
            (level, denied_name)
            for level, names in self.names.items()
            for denied_name in names
        }
        rows = [
            dict(zip(DENYLIST_SCHEMA.names, entry, strict=True))
            for entry in sorted(entries)
        ]
        denylist_array = constant(rows, f"array<{DENYLIST_SCHEMA.simpleString()}>")
        return spark.range(1, numPartitions=1).select(F.inline(denylist_array))


Source = (
    str
    | os.PathLike
    | FolderSource
    | CatalogSource
    | WarehouseSource
    | DenylistOverrideSource
)


class SourceError(ValueError):
    """Raised when a source table or one of its required columns is missing."""


def resolve_table_source(
    source: Source, name: str
) -> FolderSource | CatalogSource | WarehouseSource | DenylistOverrideSource:
    """Return the source that provides table ``name``. A plain path becomes a ``FolderSource``."""
    if isinstance(source, DenylistOverrideSource) and name != "denylist":
        return resolve_table_source(source.source, name)
    return (
        FolderSource(os.fspath(source))
        if isinstance(source, (str, os.PathLike))
        else source
    )


def read_table(
    spark: SparkSession, source: Source, name: str, row_ids: bool = False
) -> DataFrame:
    """Read a table with its declared schema. ``row_ids`` adds a stable ``ROW_ID`` column."""
    table_source = resolve_table_source(source, name)
    schema = TABLE_SCHEMAS[name]
    if not isinstance(table_source, FolderSource):
        cast_columns = [
            F.col(column.name).cast(column.dataType).alias(column.name)
            for column in schema
        ]
        df = table_source.load(spark, name).select(*cast_columns)
        return with_row_id(df) if row_ids else df

    df = spark.read.schema(schema).parquet(table_source.path_of(name))
    row_id_expr = f"struct(_metadata.row_index, xxhash64(_metadata.file_path) AS file) AS {ROW_ID}"
    # Select by name to exclude any extra columns added by partition discovery.
    return df.selectExpr(*schema.names, *([row_id_expr] if row_ids else []))


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read several tables with ``read_table`` and return them in the given order."""
    return [read_table(spark, source, name) for name in names]


def read_repartitioned(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table with enough parallelism for jobs that parse every row.

    A small table stored in a few files would use only a few cores, so it is repartitioned across
    all of them first. A large table already has enough input splits and is not shuffled.
    """
    df = read_table(spark, source, name)
    cores = spark.sparkContext.defaultParallelism
    min_bytes, max_bytes = REPARTITION_BYTES_PER_CORE
    if (
        min_bytes * cores <= estimate_size_bytes(df) <= max_bytes * cores
        and len(df.inputFiles()) < cores
    ):
        return df.repartition(cores)
    return df


def get_table_version(spark: SparkSession, source: Source, name: str) -> str:
    """Return a short checksum that changes whenever the table changes.

    File-based tables use file names, sizes and modification times, so no rows are read.
    """
    df = read_table(spark, source, name)
    if not (files := df.inputFiles()):
        return content_checksum(df)
    files_df = spark.read.format("binaryFile").load(
        [escape_glob_path(file) for file in files]
    )
    return content_checksum(files_df.drop("content"))


def require_tables(spark: SparkSession, source: Source, *names: str) -> None:
    """Raise ``SourceError`` unless every table exists and has all its declared columns.

    Parquet reads a missing column as nulls, so jobs that publish output validate before writing.
    """
    for name in names:
        try:
            actual_columns = {
                column.lower()
                for column in resolve_table_source(source, name)
                .load(spark, name)
                .columns
            }
        except AnalysisException as error:
            raise SourceError(f"table {name} can't be read: {error}") from error
        if missing := [
            column
            for column in TABLE_SCHEMAS[name].names
            if column not in actual_columns
        ]:
            raise SourceError(f"table {name} lacks the columns {', '.join(missing)}")


def read_validated_tables(
    spark: SparkSession, source: Source, *names: str
) -> list[DataFrame]:
    """Validate the tables with ``require_tables``, then read them."""
    require_tables(spark, source, *names)
    return read_tables(spark, source, *names)
