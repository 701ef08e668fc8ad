"""The live-property report, and how changes to the residence master affect it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions.text import lacks_substring, lacks_suffix, title_case
from bedledger.operators.joins import LookupStep, balanced_join, join_hierarchy
from bedledger.operators.latest import Recency, get_latest_per_key
from bedledger.operators.relational import filter_all, stack
from bedledger.operators.sequence import with_sequence
from bedledger.schemas import RESIDENCES_SCHEMA

# Soft-delete marker: appears anywhere in residence_name or as a suffix of core_residence_name.
DROPPED_MARKER = "Dropped"

UPSERT, DELETE = "UPSERT", "DELETE"
CHANGE_RECENCY = Recency("changed_at", ("change_id",), undated_wins=False)

# Recognized values of estate_gender.
GENDERS = ("MALE", "FEMALE", "MIXED")


def is_live() -> Column:
    """Return a predicate for residences not marked as dropped. A null in either name fails it."""
    return lacks_substring("residence_name", DROPPED_MARKER) & lacks_suffix(
        "core_residence_name", DROPPED_MARKER
    )


def filter_live_residences(residences: DataFrame) -> DataFrame:
    """Keep the residence or change records that satisfy ``is_live``."""
    return residences.filter(is_live())


def gender_group() -> Column:
    """Trim and uppercase ``estate_gender``, mapping values outside ``GENDERS`` to 'OTHER'."""
    gender = F.upper(F.trim("estate_gender"))
    return F.when(gender.isin(*GENDERS), gender).otherwise("OTHER")


def with_geography(
    df: DataFrame, micromarkets: DataFrame, cities: DataFrame, *, skewed: bool = True
) -> DataFrame:
    """Add ``micromarket_name`` and ``city_name`` by looking up ``micromarket_id``.

    Pass ``skewed=False`` if ``df`` is already aggregated per micromarket.
    """
    steps = [
        LookupStep(
            micromarkets, "micromarket_id", "uuid", ["micromarket_name", "city_id"]
        ),
        LookupStep(cities, "city_id", "uuid", ["city_name"]),
    ]
    return join_hierarchy(df, steps, skewed=skewed).drop("city_id")


def live_property_report(
    residences: DataFrame,
    micromarkets: DataFrame,
    cities: DataFrame,
    *extra_columns: str
) -> DataFrame:
    """Return the live residences with their micromarket and city.

    Any ``extra_columns`` come first in the output. ``residences`` may be a streaming DataFrame.
    """
    return with_geography(
        filter_live_residences(residences), micromarkets, cities
    ).select(
        *extra_columns,
        "residence_name",
        "core_residence_name",
        title_case("residence_category").alias("residence_category"),
        F.col("estate_gender").alias("gender"),
        "room_count",
        "bed_count",
        "micromarket_name",
        "micromarket_id",
        "city_name",
    )


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep the upserts and deletes that have a non-null ``residence_name``."""
    return filter_all(
        changes, F.col("op").isin(UPSERT, DELETE), F.col("residence_name").isNotNull()
    )


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Keep the last valid change for each residence name and timestamp."""
    return get_latest_per_key(
        filter_valid_changes(changes), ["residence_name", "changed_at"], CHANGE_RECENCY
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per residence name by event time, not arrival order."""
    return get_latest_per_key(
        filter_valid_changes(changes), ["residence_name"], CHANGE_RECENCY
    )


def get_upserted_residences(changes: DataFrame) -> DataFrame:
    """Return the upserts in ``changes``, projected to the residence schema."""
    return changes.filter(F.col("op") == UPSERT).select(*RESIDENCES_SCHEMA.names)


def build_residence_history(residences: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: each residence version with its change ID and validity interval.

    ``valid_from`` is null for the rows of ``residences``. ``valid_to`` is exclusive and null for
    current versions. Only the last change for each name and timestamp is applied.
    """
    valid_changes = filter_valid_changes(changes)
    versions = with_sequence(
        deduplicate_changes(changes),
        ["residence_name"],
        ["changed_at"],
        number="version",
        following={"valid_to": "changed_at"},
        sample_from=valid_changes,
    )
    first_changes = valid_changes.groupBy("residence_name").agg(
        F.min("changed_at").alias("valid_to")
    )
    initial_versions = balanced_join(
        residences, first_changes, ["residence_name"], "left"
    )
    return stack(initial_versions, versions.filter(F.col("op") == UPSERT)).select(
        *RESIDENCES_SCHEMA.names,
        "change_id",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def report_diff(
    residences: DataFrame,
    micromarkets: DataFrame,
    cities: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Return the report rows whose occurrence count differs after applying ``changes``.

    Rows of unchanged names would cancel out, so the report is built only for changed names.
    """
    changed_names = filter_valid_changes(changes).select("residence_name").distinct()
    before = balanced_join(residences, changed_names, ["residence_name"], "left_semi")
    after = get_upserted_residences(get_latest_changes(changes))
    combined = stack(
        before.withColumn("is_new", F.lit(False)),
        after.withColumn("is_new", F.lit(True)),
    )
    report = live_property_report(combined, micromarkets, cities, "is_new")
    return (
        report.groupBy(*report.drop("is_new").columns)
        .agg(
            F.count_if(~F.col("is_new")).alias("old_count"),
            F.count_if("is_new").alias("new_count"),
        )
        .filter(F.col("old_count") != F.col("new_count"))
    )
