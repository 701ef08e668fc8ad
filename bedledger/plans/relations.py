"""Relationships between rules: overlaps, near-duplicates and successor chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.functions.columns import sum_or_zero
from bedledger.operators.graph import find_terminal_nodes, connected_components
from bedledger.operators.joins import balanced_join
from bedledger.operators.similarity import find_similar_pairs
from bedledger.plans.rules import (
    filter_active_rules,
    select_columns_through,
    get_latest_versions,
    distinct_locations,
    get_published_rules,
)
from bedledger.scratch import materialize


def group_overlapping_rules(rules: DataFrame, denylist: DataFrame) -> DataFrame:
    """Group the named published rules that share locations, directly or transitively.

    Each rule is linked only to the anchor (the smallest rule name) of each of its locations, so a
    location with n rules produces n edges rather than n squared.
    """
    locations_by_rule = _get_locations_by_rule(rules, denylist)
    rule_locations = materialize(
        locations_by_rule.select("name", F.explode_outer("places").alias("place"))
    )
    non_null_locations = rule_locations.dropna(subset="place")
    anchors = non_null_locations.groupBy("place").agg(F.min("name").alias("anchor"))
    edges = balanced_join(non_null_locations, anchors, ["place"])
    components = connected_components(edges.select("name", "anchor").toDF("a", "b"))

    # Attribute each location to its anchor rule so that it is counted once per group.
    location_counts = anchors.groupBy("anchor").count().toDF("name", "places")
    members = materialize(
        rule_locations.select("name")
        .distinct()
        .join(location_counts, "name", "left")
        .join(components.toDF("name", "component"), "name", "left")
        .withColumn("component", F.coalesce("component", "name"))
    )
    groups = members.groupBy("component").agg(
        F.min("name").alias("group_name"),
        F.count("*").alias("group_size"),
        sum_or_zero("places").alias("place_count"),
    )
    return balanced_join(members.drop("places"), groups, ["component"]).drop(
        "component"
    )


def find_similar_rules(
    rules: DataFrame, denylist: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of named published rules whose location similarity is at least ``threshold``."""
    pairs = find_similar_pairs(
        _get_locations_by_rule(rules, denylist), "name", "places", threshold
    )
    return pairs.toDF("name_a", "name_b", "shared_places", "similarity")


def find_successors(rules: DataFrame) -> DataFrame:
    """Return each active rule name with its direct successor and the end of its successor chain.

    The successor is the rule that superseded it on the location document of its latest version.
    """
    active_rules = filter_active_rules(select_columns_through(rules, "location"))
    latest_by_name = get_latest_versions(
        active_rules.filter(F.col("name").isNotNull()), "name"
    )
    latest_by_location = get_latest_versions(active_rules, "location")
    joined = balanced_join(
        latest_by_name.select("name", "location"),
        latest_by_location.select("location", F.col("name").alias("holder")),
        ["location"],
        nulls_match=True,
        sample_from=active_rules,
    )
    successors = materialize(
        joined.select("name", F.nullif("holder", "name").alias("successor"))
    )
    terminal_nodes = find_terminal_nodes(
        successors.dropna(subset="successor").toDF("node", "next")
    )
    return successors.join(
        terminal_nodes.withColumnRenamed("node", "name"), "name", "left"
    ).select(
        "name",
        "successor",
        F.coalesce("end", "name").alias("final_name"),
        F.coalesce("hops", F.lit(0)).cast("int").alias("hops"),
    )


def _get_locations_by_rule(rules: DataFrame, denylist: DataFrame) -> DataFrame:
    published_rules = get_published_rules(
        select_columns_through(rules, "location"), denylist
    ).dropna(subset="name")
    return published_rules.select(
        "name", distinct_locations(published_rules).alias("places")
    )
