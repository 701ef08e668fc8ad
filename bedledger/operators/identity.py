"""Row IDs, row hashes and deduplication against previously stored rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from bedledger.functions.columns import column, quoted
from bedledger.operators.joins import join_on
from bedledger.operators.relational import stack
from bedledger.scratch import materialize

ROW_ID = "_row_id"

# JSON options that preserve microsecond precision in timestamps.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a ``ROW_ID`` that distinguishes exact duplicates and is stable across reads.

    Generated IDs are only stable once materialised. ``read_table(..., row_ids=True)`` avoids that
    write for Parquet tables, whose rows can already be identified by their location.
    """
    if ROW_ID in df.columns:
        return df
    return materialize(df.withColumn(ROW_ID, F.monotonically_increasing_id()))


def row_hash(col_names: Sequence[str]) -> Column:
    """Return a fast 64-bit hash that, unlike plain ``xxhash64``, is sensitive to null positions."""
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, col_names))
    return F.expr(f"xxhash64({hash_args})")


def row_digest(schema: StructType) -> Column:
    """Return a SHA-256 digest of the columns in ``schema``. Equal values give equal digests."""

    def canonicalize(field: StructField) -> Column:
        value = column(field.name)
        # Adding zero normalises -0.0 to 0.0; they compare equal but serialise differently.
        return (value + 0.0 if field.dataType == DoubleType() else value).alias(
            field.name
        )

    return F.unhex(
        F.sha2(
            F.to_json(F.struct(*map(canonicalize, schema)), LOSSLESS_JSON_OPTIONS), 256
        )
    )


def filter_new_rows(
    batch_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch_df`` whose distinct, non-null ``keys`` are not in ``stored_df``.

    The stored table is first semi-joined to the batch's keys, so a small batch never shuffles it.
    """
    existing_keys = join_on(
        stored_df.select(*keys), batch_df.select(*keys), keys, "left_semi"
    )
    return join_on(batch_df, existing_keys, keys, "left_anti")


def filter_new_rows_by_id(
    batch_df: DataFrame, stored_df: DataFrame, id_col: str
) -> DataFrame:
    """Apply ``filter_new_rows`` on an ID that increases with arrival order.

    Stored files outside the batch's ID range are skipped using their min/max statistics.
    """
    min_id, max_id = batch_df.agg(F.min(id_col), F.max(id_col)).first()
    return filter_new_rows(
        batch_df, stored_df.filter(column(id_col).between(min_id, max_id)), [id_col]
    )


def content_checksum(*dfs: DataFrame) -> str:
    """Return a short checksum of the DataFrames' contents, independent of row order."""
    hashes = [
        df.select(F.xxhash64(F.lit(index), row_hash(df.columns)).alias("hash"))
        for index, df in enumerate(dfs)
    ]
    return str(
        stack(*hashes).agg(F.sum(F.col("hash").cast("decimal(28)"))).first()[0] or 0
    )
