"""Exact column statistics for several tables in one job."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from bedledger.functions.columns import column, sum_or_zero
from bedledger.operators.relational import stack


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null, distinct and top-value counts and the max string length for each column.

    Each table is scanned once. Values are pre-aggregated before the shuffle, so skew adds no cost.
    """
    all_fields = [(table, field) for table, df in tables.items() for field in df.schema]

    def unpivot_table(table: str) -> DataFrame:
        table_fields = [
            (index, field)
            for index, (table_name, field) in enumerate(all_fields)
            if table_name == table
        ]
        return tables[table].select(
            F.inline(F.array(*[_cell_struct(*entry) for entry in table_fields]))
        )

    value, frequency = F.col("value"), F.col("rows")
    value_counts = (
        stack(*map(unpivot_table, tables))
        .groupBy("number", "value")
        .agg(F.count("*").alias("rows"))
    )
    # Add a placeholder row per column so that the columns of empty tables appear in the result.
    placeholder_df = value_counts.sparkSession.range(
        len(all_fields), numPartitions=1
    ).toDF("number")

    def lookup_by_index(values: list) -> Column:
        return F.lit(values)[F.col("number")]

    is_string = lookup_by_index(
        [isinstance(field.dataType, StringType) for _, field in all_fields]
    )
    return (
        stack(value_counts, placeholder_df)
        .groupBy("number")
        .agg(
            lookup_by_index([table for table, _ in all_fields]).alias("table_name"),
            lookup_by_index([field.name for _, field in all_fields]).alias(
                "column_name"
            ),
            sum_or_zero(frequency).alias("row_count"),
            sum_or_zero(F.when(value.isNull(), frequency)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.when(value.isNotNull(), frequency).otherwise(0)).alias("top_count"),
            F.when(is_string, F.max(F.length(value))).alias("max_length"),
        )
        .drop("number")
    )


def _cell_struct(index: int, field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        # Adding zero normalises -0.0 to 0.0; they compare equal but cast to different strings.
        value = value + 0.0
    return F.struct(F.lit(index).alias("number"), value.cast("string").alias("value"))
