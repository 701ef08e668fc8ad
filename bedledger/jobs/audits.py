"""Audit jobs that explain the two reports and run data quality checks on their sources."""

from pyspark.sql import DataFrame, SparkSession

from bedledger.operators.profile import profile_columns
from bedledger.plans import property_audits, relations, rule_audits, sheets
from bedledger.plans.allocation import allocation_report
from bedledger.plans.properties import live_property_report
from bedledger.sources.tables import (
    PROPERTY_TABLES,
    RULE_TABLES,
    Source,
    read_repartitioned,
    read_table,
    read_tables,
)


def rule_fate_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each rule version by why it is included in or excluded from the allocation report."""
    rules = read_table(spark, source, "allocation_rules", row_ids=True)
    return rule_audits.classify_rule_outcomes(
        rules, read_table(spark, source, "denylist")
    )


def lost_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Find locations referenced by active rules but missing from the allocation report."""
    return rule_audits.find_lost_locations(*read_tables(spark, source, *RULE_TABLES))


def location_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find locations covered by multiple published rules and flag whether the rules conflict."""
    return rule_audits.find_location_conflicts(
        *read_tables(spark, source, *RULE_TABLES)
    )


def denylist_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Report what each denylisted name excludes, directly and by superseding allowed rules."""
    return rule_audits.compute_denylist_impact(
        *read_tables(spark, source, *RULE_TABLES)
    )


def denylist_near_misses(spark: SparkSession, source: Source) -> DataFrame:
    """Find rule names that differ from a denylist entry only in case or whitespace."""
    return rule_audits.find_denylist_near_misses(
        *read_tables(spark, source, *RULE_TABLES)
    )


def equivalent_location_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Find location documents that differ as text but reference the same locations."""
    return rule_audits.find_equivalent_location_documents(
        read_table(spark, source, "allocation_rules")
    )


def rule_validation(spark: SparkSession, source: Source) -> DataFrame:
    """List defects in rule versions that the report would propagate or silently ignore."""
    return rule_audits.find_rule_defects(
        read_repartitioned(spark, source, "allocation_rules")
    )


def label_document_shapes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the JSON shapes in the three document columns to detect schema drift."""
    return rule_audits.count_document_shapes(
        read_table(spark, source, "allocation_rules")
    )


def rule_overlap_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group published rules that overlap, directly or transitively."""
    return relations.group_overlapping_rules(*read_tables(spark, source, *RULE_TABLES))


def similar_rule_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of published rules that cover nearly the same locations."""
    return relations.find_similar_rules(*read_tables(spark, source, *RULE_TABLES))


def rule_successors(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each rule name to its final successor by following which rule took over its location."""
    return relations.find_successors(read_table(spark, source, "allocation_rules"))


def category_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Map each raw spelling of a residence category to its published form."""
    return property_audits.category_spellings(read_table(spark, source, "residences"))


def hierarchy_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate and orphaned keys in the property hierarchy, and the rows they affect."""
    return property_audits.check_hierarchy_integrity(
        *read_tables(spark, source, *PROPERTY_TABLES)
    )


def dropped_marker_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report why residences are excluded, and which appear dropped but still pass the filter."""
    return property_audits.dropped_marker_audit(read_table(spark, source, "residences"))


def duplicate_residences(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate live residences and the extra beds they contribute."""
    return property_audits.find_duplicate_residences(
        read_table(spark, source, "residences")
    )


def sheet_cell_risks(spark: SparkSession, source: Source) -> DataFrame:
    """Count report cells that a spreadsheet would evaluate, truncate or display misleadingly."""
    reports = {
        "allocation": allocation_report(*read_tables(spark, source, *RULE_TABLES)),
        "live_properties": live_property_report(
            *read_tables(spark, source, *PROPERTY_TABLES)
        ),
    }
    return sheets.audit_cell_risks(reports)


def source_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each source column for nulls, duplicate values, skew and long strings."""
    table_names = ("allocation_rules", *PROPERTY_TABLES)
    return profile_columns(
        {name: read_table(spark, source, name) for name in table_names}
    )
