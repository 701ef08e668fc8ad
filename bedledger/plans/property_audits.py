"""Data quality checks on the property master that explain anomalies in the live-property report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedledger.functions.columns import first_matching_name, sum_or_zero
from bedledger.functions.text import normalize_text, title_case
from bedledger.operators.joins import join_dimension
from bedledger.operators.relational import stack
from bedledger.plans.properties import DROPPED_MARKER, is_live, filter_live_residences
from bedledger.schemas import RESIDENCES_SCHEMA
from bedledger.scratch import materialize


def category_spellings(residences: DataFrame) -> DataFrame:
    """List each raw category spelling, its title-cased form and how many spellings share it."""
    return (
        residences.groupBy("residence_category")
        .agg(
            title_case("residence_category").alias("title"),
            F.count("*").alias("row_count"),
        )
        .withColumn("spelling_count", F.count("*").over(Window.partitionBy("title")))
    )


def dropped_marker_audit(residences: DataFrame) -> DataFrame:
    """List residences excluded from the report, and those included despite a suspected marker."""
    name = F.col("residence_name")
    core_name = F.col("core_residence_name")
    marker_pattern = f"(?i){DROPPED_MARKER}"
    verdict = first_matching_name(
        {
            "null_name": name.isNull() | core_name.isNull(),
            "name_marked": name.contains(DROPPED_MARKER),
            "core_marked": core_name.endswith(DROPPED_MARKER),
            "kept_suspect": name.rlike(marker_pattern)
            | core_name.rlike(marker_pattern),
        }
    )
    return residences.select(
        name, core_name, "micromarket_id", "bed_count", verdict.alias("verdict")
    ).filter(F.col("verdict").isNotNull())


def find_duplicate_residences(residences: DataFrame) -> DataFrame:
    """Find duplicate live residence names, ignoring case and whitespace, and their surplus beds."""
    variants = (
        filter_live_residences(residences)
        .groupBy(*RESIDENCES_SCHEMA.names)
        .agg(F.count("*").alias("copies"), F.sum("bed_count").alias("beds"))
    )
    return (
        variants.groupBy(normalize_text("residence_name").alias("folded_name"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.count_distinct("micromarket_id").alias("micromarket_count"),
            (F.sum("beds") - F.max("bed_count")).alias("surplus_beds"),
        )
        .filter(F.col("row_count") > 1)
    )


def check_hierarchy_integrity(
    residences: DataFrame, micromarkets: DataFrame, cities: DataFrame
) -> DataFrame:
    """Find duplicate keys and orphaned foreign keys, with the number of report rows each affects.

    Duplicate keys multiply report rows, and orphaned keys leave them with null names. The counts
    are derived from the row counts per key, without building the report.
    """
    one = F.lit(1)
    city_counts = cities.groupBy("uuid").agg(F.count("*").alias("city_rows"))
    residence_counts = residences.groupBy("micromarket_id").agg(
        F.count("*").alias("homes"), F.count_if(is_live()).alias("live_homes")
    )
    micromarket_counts = micromarkets.groupBy("uuid", "city_id").agg(
        F.count("*").alias("links")
    )
    micromarket_counts = join_dimension(
        micromarket_counts, city_counts, "city_id", "uuid", ["city_rows"]
    )
    # One row per micromarket key and city key; the full outer join keeps unmatched keys of both sides.
    joined_counts = materialize(
        residence_counts.join(
            micromarket_counts, F.col("micromarket_id") == F.col("uuid"), "full"
        )
    )
    report_row_count = (
        F.col("live_homes") * F.coalesce("links", one) * F.coalesce("city_rows", one)
    )

    per_micromarket = joined_counts.groupBy(
        F.coalesce("micromarket_id", "uuid").alias("key_value")
    ).agg(
        F.max("homes").alias("referring_rows"),
        F.sum(F.when(F.col("uuid").isNotNull(), F.col("links"))).alias("defining_rows"),
        sum_or_zero(report_row_count).alias("report_rows"),
    )
    per_city = (
        stack(
            joined_counts.dropna(subset="links"),
            city_counts.withColumnRenamed("uuid", "city_id"),
        )
        .groupBy(F.col("city_id").alias("key_value"))
        .agg(
            F.sum("links").alias("referring_rows"),
            F.max(F.when(F.col("city_id").isNotNull(), F.col("city_rows"))).alias(
                "defining_rows"
            ),
            sum_or_zero(report_row_count).alias("report_rows"),
        )
    )
    return stack(
        _find_key_violations(per_micromarket, "micromarket"),
        _find_key_violations(per_city, "city"),
    )


def _find_key_violations(key_counts: DataFrame, level: str) -> DataFrame:
    parent_row_count = F.col("defining_rows")
    problem = first_matching_name(
        {
            f"repeated_{level}": parent_row_count > 1,
            f"unknown_{level}": parent_row_count.isNull()
            & F.col("referring_rows").isNotNull(),
        }
    )
    return key_counts.select(
        problem.alias("problem"),
        "key_value",
        F.coalesce(parent_row_count, "referring_rows").alias("source_rows"),
        "report_rows",
    ).filter(F.col("problem").isNotNull())
