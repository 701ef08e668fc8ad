"""The individual steps of the two reports, each exposed as a standalone job over a full table.

To debug a report, run a step in isolation and inspect its effect on the data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedledger.functions import documents, labels, text
from bedledger.operators import joins, relational
from bedledger.plans.properties import (
    DROPPED_MARKER,
    filter_live_residences,
    with_geography,
)
from bedledger.plans.rules import (
    BOOKING_COLUMNS,
    FULL_SHARE_LABEL,
    PERCENTAGE_COLUMN_BY_LABEL,
    filter_active_rules,
)
from bedledger.scratch import ScratchDir
from bedledger.sinks.snapshot import read_snapshot, write_snapshot
from bedledger.sources.tables import (
    PROPERTY_TABLES,
    RULE_TABLES,
    Source,
    read_repartitioned,
    read_table,
    read_tables,
)


def scan_table(spark: SparkSession, source: Source) -> DataFrame:
    """Read the rule history with its declared schema."""
    return read_table(spark, source, "allocation_rules")


def project_rename(spark: SparkSession, source: Source) -> DataFrame:
    """Select the published rule columns, aliased to their spreadsheet headers."""
    outputs = {
        "uuid": "id",
        "scc_name": "name",
        "scholar%": "scholardistributionpercentage",
        "wp%": "professionaldistributionpercentage",
        "hydra%": "hydradistributionpercentage",
        "coaching%": "coachingdistributionpercentage",
    }
    return relational.project(read_table(spark, source, "allocation_rules"), outputs)


def filter_equals(spark: SparkSession, source: Source) -> DataFrame:
    """Keep rule versions whose status is exactly ACTIVE."""
    return filter_active_rules(read_table(spark, source, "allocation_rules"))


def filter_not_contains(spark: SparkSession, source: Source) -> DataFrame:
    """Keep residences whose name does not contain the dropped marker."""
    residences = read_table(spark, source, "residences")
    return residences.filter(text.lacks_substring("residence_name", DROPPED_MARKER))


def filter_not_suffix(spark: SparkSession, source: Source) -> DataFrame:
    """Keep residences whose ``core_residence_name`` does not end with the dropped marker."""
    residences = read_table(spark, source, "residences")
    return residences.filter(text.lacks_suffix("core_residence_name", DROPPED_MARKER))


def filter_conjunction(spark: SparkSession, source: Source) -> DataFrame:
    """Keep residences that pass both dropped-marker filters."""
    return filter_live_residences(read_table(spark, source, "residences"))


def filter_denylist(spark: SparkSession, source: Source) -> DataFrame:
    """Keep rule versions whose name is not on the denylist, including those with a null name."""
    rules, denylist = read_tables(spark, source, *RULE_TABLES)
    return relational.exclude_values(rules, "name", denylist)


def union_denylists(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the denylists of all levels and count the rule versions for each denylisted name."""
    rules, denylist = read_tables(spark, source, *RULE_TABLES)
    denied_names = relational.merge_denylists(denylist)
    counts = rules.join(denylist, "name", "left_semi").groupBy("name").count()
    joined = denied_names.join(counts, "name", "left")
    return joined.select("name", F.coalesce("count", F.lit(0)).alias("rule_rows"))


def join_left_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Left join residences to their micromarkets, keeping unmatched residences."""
    residences, micromarkets = read_tables(spark, source, "residences", "micromarkets")
    lookup_columns = ["micromarket_name", "city_id"]
    return joins.join_dimension(
        residences, micromarkets, "micromarket_id", "uuid", lookup_columns
    )


def join_left_hierarchy(spark: SparkSession, source: Source) -> DataFrame:
    """Left join residences to their micromarkets, then to each micromarket's city."""
    return with_geography(*read_tables(spark, source, *PROPERTY_TABLES))


def json_parse_tolerant(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each location document and return its JSON type, tolerating malformed input."""
    return _project_rules(
        spark,
        source,
        kind=documents.json_type_of(documents.parse_json_document("location")),
    )


def json_first_label(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each rule version's location type: the first label in ``locationtype``."""
    return _project_rules(
        spark, source, location_type=labels.first_label("locationtype")
    )


def json_collect_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Extract all labels from each rule version's location document."""
    return _project_rules(spark, source, location_labels=labels.labels("location"))


def nested_collect_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Extract all labels from location documents already stored as nested types."""
    rules = read_table(spark, source, "decoded_rules")
    return rules.select(
        "id", labels.extract_column_labels(rules, "location").alias("location_labels")
    )


def labels_to_text(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate each rule version's booking labels into a single string."""
    return _project_rules(
        spark, source, booking_type=labels.join_labels(labels.labels("bookingtype"))
    )


def label_membership(spark: SparkSession, source: Source) -> DataFrame:
    """Flag which of the five booking labels each rule version has."""
    label_flags = {
        column.name: labels.has_label("labels", column.label)
        for column in BOOKING_COLUMNS
    }
    return _with_booking_labels(spark, source, **label_flags)


def flag_if_label(spark: SparkSession, source: Source) -> DataFrame:
    """Return '100%' for rule versions with the full-share label, and '-' otherwise."""
    flag = labels.flag_if_label("labels", FULL_SHARE_LABEL, "100%")
    return _with_booking_labels(spark, source, s21=flag)


def value_if_label(spark: SparkSession, source: Source) -> DataFrame:
    """Return the scholar percentage for rule versions with the Scholar label, and '-' otherwise."""
    value = labels.value_if_label(
        "labels", "Scholar", PERCENTAGE_COLUMN_BY_LABEL["Scholar"]
    )
    return _with_booking_labels(spark, source, scholar=value)


def split_delimited(spark: SparkSession, source: Source) -> DataFrame:
    """Split each rule version's concatenated location labels on commas."""
    return _project_rules(spark, source, tokens=_location_tokens())


def trim_drop_blank(spark: SparkSession, source: Source) -> DataFrame:
    """Trim each rule version's location tokens and drop the empty ones."""
    return _project_rules(spark, source, tokens=text.clean_tokens(_location_tokens()))


def default_if_empty(spark: SparkSession, source: Source) -> DataFrame:
    """Default to a single empty string for rule versions with no remaining location tokens."""
    return _project_rules(
        spark, source, tokens=text.or_default(text.clean_tokens(_location_tokens()))
    )


def title_case(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each residence's category to title case."""
    category = text.title_case("residence_category").alias("residence_category")
    return read_table(spark, source, "residences").select("residence_name", category)


def sink_snapshot_overwrite(spark: SparkSession, source: Source) -> DataFrame:
    """Write a snapshot of all residences, overwrite it with the live ones, and read it back."""
    residences = read_table(spark, source, "residences")
    root = ScratchDir(spark).path
    write_snapshot(residences, root, "residences")
    write_snapshot(filter_live_residences(residences), root, "residences")
    return read_snapshot(spark, root, "residences")


def count_written_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Write the live residences and return the row count observed during the write."""
    live_residences = filter_live_residences(read_table(spark, source, "residences"))
    row_count = write_snapshot(live_residences, ScratchDir(spark).path, "residences")
    return spark.range(1).select(F.lit(row_count).cast("long").alias("row_count"))


def _project_rules(spark: SparkSession, source: Source, **outputs: Column) -> DataFrame:
    rules = read_repartitioned(spark, source, "allocation_rules")
    return relational.project(rules, {"id": "id", **outputs})


def _with_booking_labels(
    spark: SparkSession, source: Source, **outputs: Column
) -> DataFrame:
    rules = read_repartitioned(spark, source, "allocation_rules")
    rules_with_labels = rules.withColumn("labels", labels.labels("bookingtype"))
    return relational.project(rules_with_labels, {"id": "id", **outputs})


def _location_tokens() -> Column:
    return text.split_text(labels.join_labels(labels.labels("location")))
