"""Where rules meet the property master: which reach a residence, and which point nowhere."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedledger.functions.columns import first_matching_name, sum_or_zero
from bedledger.functions.labels import join_labels
from bedledger.operators.joins import balanced_join, join_on
from bedledger.operators.latest import get_latest_per_key
from bedledger.operators.relational import exclude_values, stack
from bedledger.operators.sequence import with_sequence
from bedledger.operators.spelling import find_nearest_spellings
from bedledger.plans.properties import (
    DELETE,
    get_latest_changes,
    is_live,
    filter_live_residences,
)
from bedledger.plans.rules import (
    CITY,
    LEVELS,
    MICROMARKET,
    CURRENT_RULE_RECENCY,
    PERCENTAGE_COLUMNS,
    RESIDENCE,
    filter_active_rules,
    booking_labels,
    booking_shares,
    select_columns_through,
    location_type,
    get_latest_versions,
    distinct_locations,
    get_published_rules,
    report_percentages,
)
from bedledger.scratch import materialize

LOCATION_KEY = ("location_type", "location_name")


def explode_typed_locations(rules: DataFrame, *kept: str) -> DataFrame:
    """One row per rule and place: ``PLACE`` and the ``kept`` columns of the rule."""
    typed = rules.select(location_type(rules).alias("location_type"), "location", *kept)
    return typed.select(
        "location_type",
        F.explode(distinct_locations(typed)).alias("location_name"),
        *kept,
    )


def latest_rule_per_place(rules: DataFrame, denylist: DataFrame) -> DataFrame:
    """For each single place, the newest active, permitted version that names it."""
    permitted = exclude_values(filter_active_rules(rules), "name", denylist)
    documents = ["location", "locationtype"]
    shown = ["id", "name", "updatedat", *PERCENTAGE_COLUMNS]
    # Ties go on to the documents, which are too long to copy to each of their places. Their rank
    # among the versions that tie so far stands in for them.
    candidates = with_sequence(
        get_latest_versions(permitted, *documents).select(*shown, *documents),
        CURRENT_RULE_RECENCY.columns(),
        documents,
        number="document_rank",
        sample_from=permitted,
    )
    mentions = explode_typed_locations(candidates, *shown, "document_rank")
    newest = CURRENT_RULE_RECENCY.then("document_rank", *PERCENTAGE_COLUMNS)
    return get_latest_per_key(mentions, LOCATION_KEY, newest).drop("document_rank")


def match_residences_to_rules(
    published: DataFrame,
    residences: DataFrame,
    micromarkets: DataFrame,
    cities: DataFrame,
) -> DataFrame:
    """The rows of the live-property report, each with the columns of its most specific rule.

    A rule for the residence goes before one for its micromarket, and that before one for its city;
    within a level the newest wins. Without a rule ``location_type`` is null. City and micromarket
    rules are attached to the hierarchy, so residences are never shuffled by city.
    """
    labelled = published.withColumn("labels", booking_labels(published))
    content = ["id", "name", *PERCENTAGE_COLUMNS, "labels"]
    mentions = explode_typed_locations(labelled, "updatedat", *content)
    governing = materialize(
        get_latest_per_key(mentions, LOCATION_KEY, CURRENT_RULE_RECENCY)
    )

    def with_rule(entries: DataFrame, level: str, key: str) -> DataFrame:
        rule = F.struct("location_type", *content).alias(f"{level.lower()}_rule")
        own = governing.filter(F.col("location_type") == level)
        return balanced_join(
            entries, own.select(own.location_name.alias(key), rule), [key], "left"
        )

    live = filter_live_residences(residences).select(
        "residence_name", "micromarket_id", "bed_count"
    )
    districts = balanced_join(
        with_rule(micromarkets, MICROMARKET, "micromarket_name"),
        with_rule(cities, CITY, "city_name").withColumnRenamed("uuid", "city_id"),
        ["city_id"],
        "left",
        sample_from=micromarkets,
    ).select(
        F.col("uuid").alias("micromarket_id"),
        "micromarket_name",
        "city_name",
        F.coalesce("micromarket_rule", "city_rule").alias("inherited_rule"),
    )
    # A join has no usable size, but a stored table has, and is broadcast if it is small.
    homes = with_rule(live, RESIDENCE, "residence_name")
    districts = materialize(districts)
    rows = balanced_join(homes, districts, ["micromarket_id"], "left", sample_from=live)
    return rows.withColumn(
        "rule", F.coalesce("residence_rule", "inherited_rule")
    ).select(
        "residence_name",
        "micromarket_id",
        "micromarket_name",
        "city_name",
        "bed_count",
        "rule.*",
    )


def residence_allocation(governed: DataFrame) -> DataFrame:
    """``governed_residences`` with the rule's columns named as in the allocation report."""
    return governed.select(
        "residence_name",
        "micromarket_id",
        "micromarket_name",
        "city_name",
        "bed_count",
        "location_type",
        F.col("id").alias("uuid"),
        F.col("name").alias("scc_name"),
        *report_percentages(),
        join_labels("labels").alias("booking_type"),
    )


def compute_allocated_beds(governed: DataFrame) -> DataFrame:
    """Beds per city and booking label, as the rules of ``governed_residences`` divide them."""
    shares = governed.select(
        "city_name", "bed_count", F.inline(booking_shares("labels"))
    )
    beds, percentage = (
        F.coalesce(name, F.lit(0)) for name in ("bed_count", "percentage")
    )
    return shares.groupBy("city_name", "booking_label").agg(
        F.count("*").alias("properties"),
        sum_or_zero("bed_count").alias("beds"),
        F.sum(beds * percentage / 100).alias("allocated_beds"),
    )


def allocated_beds_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """The ``allocated_beds`` of two sets of ``governed_residences`` side by side."""
    old, new = (
        compute_allocated_beds(governed).withColumnRenamed("allocated_beds", name)
        for governed, name in ((before, "old_beds"), (after, "new_beds"))
    )
    sums = [sum_or_zero(name).alias(name) for name in ("old_beds", "new_beds")]
    return stack(old, new).groupBy("city_name", "booking_label").agg(*sums)


def compute_rule_coverage(published: DataFrame, governed: DataFrame) -> DataFrame:
    """Each published rule with the ``governed_residences`` and beds that it ends up governing.

    A rule without properties has no effect. ``offered_pct`` adds up the shares of its booking
    labels, so under 100 it leaves beds to nobody.
    """
    reached = (
        governed.filter(F.col("location_type").isNotNull())
        .groupBy("name")
        .agg(F.count("*").alias("properties"), F.sum("bed_count").alias("beds"))
    )
    shares = F.array_compact(booking_shares("labels")["percentage"])
    described = published.withColumn("labels", booking_labels(published)).select(
        "name",
        "id",
        location_type(published).alias("location_type"),
        F.size(distinct_locations(published)).alias("place_count"),
        F.aggregate(shares, F.lit(0.0), lambda total, share: total + share).alias(
            "offered_pct"
        ),
    )
    joined = join_on(described, reached, ["name"], "left", nulls_match=True)
    return joined.fillna(0, ["properties", "beds"])


def find_largest_uncovered(governed: DataFrame, per_city: int = 10) -> DataFrame:
    """Each city's largest ``governed_residences`` without a rule, with the size of its gap."""
    shown = ["residence_name", "micromarket_id", "bed_count"]
    uncovered = F.col("location_type").isNull().alias("uncovered")
    rows = materialize(governed.select("city_name", *shown, uncovered))
    gaps = rows.groupBy("city_name").agg(
        F.count_if("uncovered").alias("uncovered_rows"), F.count("*").alias("city_rows")
    )
    by_size = Window.partitionBy("city_name").orderBy(
        F.desc_nulls_last("bed_count"),
        F.asc_nulls_last("residence_name"),
        F.asc_nulls_last("micromarket_id"),
    )
    # With the filter right after the window, every task keeps only its own top rows per city
    # before the shuffle.
    largest = (
        rows.filter("uncovered")
        .withColumn("size_rank", F.row_number().over(by_size))
        .filter(F.col("size_rank") <= per_city)
        .select("city_name", "size_rank", *shown)
    )
    return join_on(largest, gaps, ["city_name"], nulls_match=True)


def get_master_locations(
    residences: DataFrame, micromarkets: DataFrame, cities: DataFrame
) -> DataFrame:
    """Every name in the property master as a ``PLACE``, with whether it is ``live``."""

    def names(df: DataFrame, level: str, name: str, live: Column) -> DataFrame:
        return df.select(F.lit(level), name, live).toDF(*LOCATION_KEY, "live")

    return stack(
        names(cities, CITY, "city_name", F.lit(True)),
        names(micromarkets, MICROMARKET, "micromarket_name", F.lit(True)),
        names(residences, RESIDENCE, "residence_name", is_live().eqNullSafe(True)),
    )


def find_unresolved_locations(
    rules: DataFrame, denylist: DataFrame, master: DataFrame
) -> DataFrame:
    """The published places that are no live entry of ``master_names``, and why.

    Both sides are counted in one aggregate, so repeats on either side never meet in a join.
    """
    published = get_published_rules(
        select_columns_through(rules, "locationtype"), denylist
    )
    mentions = explode_typed_locations(published).withColumn("in_rule", F.lit(True))
    reason = first_matching_name(
        {
            "not_live": F.col("live").isNotNull(),
            "unknown_name": F.col("location_type").isin(*LEVELS),
        },
        otherwise="unknown_type",
    )
    return (
        stack(mentions, master)
        .groupBy(*LOCATION_KEY)
        .agg(F.count("in_rule").alias("rule_count"), F.bool_or("live").alias("live"))
        .filter((F.col("rule_count") > 0) & ~F.col("live").eqNullSafe(True))
        .select(*LOCATION_KEY, reason.alias("reason"), "rule_count")
    )


def find_rules_broken_by_changes(
    rules: DataFrame, denylist: DataFrame, residences: DataFrame, changes: DataFrame
) -> DataFrame:
    """The published rules that name a live residence which ``changes`` would take away.

    One row per rule and residence, with the deciding change and whether it leaves the residence
    'deleted' or 'not_live'. A rename counts as a delete, since the rule keeps the old name.
    """
    deleted = F.col("op") == DELETE
    live_names = filter_live_residences(residences).select("residence_name").distinct()
    leaving = (
        get_latest_changes(changes)
        .filter(deleted | ~is_live().eqNullSafe(True))
        .join(live_names, "residence_name", "left_semi")
        .select(
            F.col("residence_name").alias("location_name"),
            first_matching_name({"deleted": deleted}, otherwise="not_live").alias(
                "reason"
            ),
            "change_id",
        )
    )
    published = get_published_rules(
        select_columns_through(rules, "locationtype"), denylist
    )
    mentions = explode_typed_locations(published, "name").filter(
        F.col("location_type") == RESIDENCE
    )
    return balanced_join(
        mentions.drop("location_type"), materialize(leaving), ["location_name"]
    )


def suggest_location_names(
    rules: DataFrame, denylist: DataFrame, master: DataFrame
) -> DataFrame:
    """For each unknown place, the name of its level in ``master_names`` within two edits."""
    unresolved = find_unresolved_locations(rules, denylist, master)
    return find_nearest_spellings(
        unresolved.filter(F.col("reason") == "unknown_name"), master, *LOCATION_KEY
    )
