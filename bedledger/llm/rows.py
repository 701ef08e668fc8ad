"""Addressing, repeating and sampling the rows of tables in which any row may repeat."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedledger.functions.columns import ColumnOrName, column
from bedledger.operators.joins import join_on
from bedledger.scratch import ScratchDir, materialize
from bedledger.session import get_shuffle_partitions

# A task makes at most this many copies of one row.
COPIES_PER_TASK = 1000


def content_hash(df: DataFrame) -> Column:
    """A 64-bit hash of all columns, whatever their types."""
    values = [column(name).cast("string") for name in df.columns]
    return F.xxhash64(*values, *[value.isNull() for value in values])


def row_key(df: DataFrame, id_col: str) -> Column:
    """A short text that is equal for equal rows: the id and a hash of all columns."""
    return F.concat_ws(":", column(id_col).cast("string"), F.hex(content_hash(df)))


def with_copy_index(df: DataFrame) -> DataFrame:
    """Store ``df`` and add ``copy``, which counts equal rows from 0.

    That makes the rows unique and, unlike a generated id, is the same in any partitioning.
    """
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    counted, most = ScratchDir(df.sparkSession).measured_table(counted, F.max("copies"))
    return _expand_copies(counted, most)


def take_rows(df: DataFrame, id_col: str, wanted: DataFrame) -> DataFrame:
    """Whole rows of ``df``, each as often as ``wanted`` says.

    ``wanted`` has one row per ``row_key``: the ``key``, how many such rows are ``present`` in
    ``df``, and how many ``copies`` the result is to have. The rows are shuffled once at most,
    unless one is wanted so often that several tasks must copy it.
    """
    largest = F.struct(
        F.max("present").alias("present"), F.max("copies").alias("copies")
    )
    wanted, most = ScratchDir(df.sparkSession).measured_table(
        wanted.filter("copies > 0"), largest
    )
    rows = df.select(row_key(df, id_col).alias("key"), F.struct("*").alias("row"))
    if (most.present or 0) > 1:
        nth = F.row_number().over(Window.partitionBy("key").orderBy(F.length("key")))
        rows = rows.withColumn("nth", nth).filter("nth = 1")
    return _expand_copies(rows.join(wanted, "key"), most.copies).select("row.*")


def sample_per_label(
    df: DataFrame, value: ColumnOrName, label: ColumnOrName, per_label: int
) -> DataFrame:
    """At most ``per_label`` distinct (value, label) rows of each label, without nulls.

    Values are chosen by their hash, so the sample doesn't depend on the order of the rows. All but
    about twice the wanted number are dropped before the shuffle.
    """
    rows = df.select(
        column(value).alias("value"), column(label).alias("label")
    ).dropna()
    # Once stored, the counts have a known size and are broadcast if it is small.
    sizes = materialize(
        rows.groupBy("label").agg(F.approx_count_distinct("value").alias("size"))
    )
    draw = F.shiftrightunsigned(F.xxhash64("value"), 11) / 2.0**53
    return (
        join_on(rows, sizes, ["label"])
        .filter(draw * F.col("size") < 2 * per_label)
        .select("value", "label")
        .distinct()
        .withColumn(
            "nth",
            F.row_number().over(Window.partitionBy("label").orderBy(draw, "value")),
        )
        .filter(F.col("nth") <= per_label)
        .drop("nth")
    )


def _expand_copies(counted: DataFrame, most: int | None) -> DataFrame:
    """Turn a count of ``copies``, ``most`` at the greatest, into one row per ``copy``."""
    last = F.col("copies") - 1
    firsts = F.sequence(F.lit(0).cast("long"), last, F.lit(COPIES_PER_TASK))
    blocks = counted.withColumn("first", F.explode(firsts))
    if (most or 0) > COPIES_PER_TASK:
        blocks = blocks.repartition(get_shuffle_partitions(counted.sparkSession))
    numbers = F.sequence("first", F.least(F.col("first") + COPIES_PER_TASK - 1, last))
    return blocks.withColumn("copy", F.explode(numbers)).drop("copies", "first")
