"""Audits that explain what the allocation report shows, hides and lets through."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions.columns import (
    all_matching_names,
    first_matching_name,
    sum_or_zero,
)
from bedledger.functions.documents import document_shape
from bedledger.functions.labels import extract_column_labels
from bedledger.functions.text import normalize_text, or_default
from bedledger.operators.identity import ROW_ID, with_row_id
from bedledger.operators.joins import balanced_join
from bedledger.operators.latest import get_latest_per_key
from bedledger.operators.relational import exclude_values, merge_denylists, stack
from bedledger.plans.rules import (
    ACTIVE,
    CURRENT_RULE_RECENCY,
    PERCENTAGE_COLUMNS,
    filter_active_rules,
    booking_labels,
    select_columns_through,
    current_rules,
    has_unknown_label,
    has_missing_percentage,
    location_type,
    get_rule_recency,
    get_latest_versions,
    location_tokens,
    distinct_locations,
    get_published_rules,
    with_denied_flag,
)
from bedledger.scratch import materialize


def classify_rule_outcomes(rules: DataFrame, denylist: DataFrame) -> DataFrame:
    """Every version with the step that removed it from the report, and who beat it there.

    The fate is 'inactive', 'lost_location', 'lost_name', 'denied' or 'published'. Winners are
    found by aggregation and joined back to their rivals, with hot names and locations salted.
    """
    rules = with_row_id(rules)
    shown = ["id", "name", "updatedat"]
    recency = get_rule_recency(rules).then(ROW_ID)
    active = filter_active_rules(rules)

    def contest(rivals: DataFrame, winners: DataFrame, key: str) -> DataFrame:
        winner = winners.select(key, F.struct("id", "name", ROW_ID).alias("winner"))
        entrants = rivals.select(*dict.fromkeys([key, *shown, ROW_ID]))
        return balanced_join(entrants, winner, [key], nulls_match=True)

    lost = F.col(ROW_ID) != F.col("winner")[ROW_ID]

    def with_fate(contested: DataFrame, fate: Column) -> DataFrame:
        return contested.select(
            *shown,
            fate.alias("fate"),
            F.when(lost, F.col("winner.id")).alias("winner_id"),
            F.when(lost, F.col("winner.name")).alias("winner_name"),
        )

    holders = materialize(get_latest_per_key(active, ["location"], recency))
    for_location = contest(active, holders, "location")
    for_name = contest(holders, get_latest_per_key(holders, ["name"], recency), "name")
    final_fate = first_matching_name(
        {"lost_name": lost, "denied": F.col("denied")}, otherwise="published"
    )
    inactive = rules.filter(~F.col("entitytypeenum").eqNullSafe(ACTIVE))
    return stack(
        with_fate(for_location.filter(lost), F.lit("lost_location")),
        with_fate(with_denied_flag(for_name, denylist), final_fate),
        inactive.select(*shown, F.lit("inactive").alias("fate")),
    )


def find_lost_locations(rules: DataFrame, denylist: DataFrame) -> DataFrame:
    """Places that active versions name but no published rule does: 'denied' or 'superseded'."""
    rules = select_columns_through(rules, "location")
    current = with_denied_flag(current_rules(rules), denylist).select(
        "location", "denied"
    )
    documents = stack(_get_active_documents(rules), current)
    reason = first_matching_name({"denied": F.col("denied")}, otherwise="superseded")
    return (
        documents.withColumn("location_name", F.explode(distinct_locations(documents)))
        .groupBy("location_name")
        .agg(
            F.bool_and("denied").alias("denied"),
            F.sum("active_rows").alias("active_rows"),
            F.max("last_updatedat").alias("last_updatedat"),
        )
        .filter(F.col("denied").isNull() | F.col("denied"))
        .select(
            "location_name", reason.alias("reason"), "active_rows", "last_updatedat"
        )
    )


def find_equivalent_location_documents(rules: DataFrame) -> DataFrame:
    """Sets of places that are written as several texts, which don't displace each other."""
    rules = select_columns_through(rules, "location")
    current = current_rules(rules).select("location", F.lit(True).alias("is_current"))
    documents = stack(_get_active_documents(rules), current)
    place_set = F.array_join(F.sort_array(distinct_locations(documents)), ", ")
    return (
        documents.groupBy(place_set.alias("places")).agg(
            F.count("active_rows").alias("document_count"),
            F.sum("active_rows").alias("active_rows"),
            F.count("is_current").alias("current_count"),
        )
        # One condition, so that the test for no places isn't pushed down into a second parse.
        .filter(F.least(F.col("document_count") - 1, F.length("places")) > 0)
    )


def find_location_conflicts(rules: DataFrame, denylist: DataFrame) -> DataFrame:
    """Locations listed under several published rules, and how many different splits they give."""
    published = get_published_rules(rules, denylist)
    typed = published.withColumn("location_type", location_type(published))
    per_split = (
        typed.withColumn("location_name", F.explode(distinct_locations(typed)))
        .groupBy("location_name", "location_type", *PERCENTAGE_COLUMNS)
        .agg(
            F.count("*").alias("rules"),
            F.max(CURRENT_RULE_RECENCY.struct()).alias("newest"),
        )
    )
    return (
        per_split.groupBy("location_name", "location_type")
        .agg(
            F.sum("rules").alias("rule_count"),
            F.count("*").alias("split_count"),
            F.max("newest")["name"].alias("newest_rule"),
        )
        .filter(F.col("rule_count") > 1)
        .select(
            "location_type", "location_name", "rule_count", "split_count", "newest_rule"
        )
    )


def compute_denylist_impact(rules: DataFrame, denylist: DataFrame) -> DataFrame:
    """What each denied name removes from the report, and how many permitted names it displaces."""
    rules = select_columns_through(rules, "location")
    denied = rules.join(denylist, "name", "left_semi").groupBy("name", "location")
    entries = materialize(denied.agg(F.count("*").alias("rule_rows")))
    contests = materialize(
        get_latest_versions(_get_competing_versions(rules, entries), "location", "name")
    )
    holders = get_latest_versions(contests, "location").join(
        denylist, "name", "left_semi"
    )
    removed = get_latest_versions(holders, "name")
    permitted = exclude_values(contests, "name", denylist)
    rivals = permitted.select("location", F.col("name").alias("rival")).dropna(
        subset="rival"
    )
    won = holders.select("location", "name")
    shadowed = balanced_join(rivals, won, ["location"], nulls_match=True)

    one = F.lit(1)
    evidence = stack(
        denylist.select("name", "level"),
        entries.select("name", "rule_rows"),
        removed.select(
            "name", F.size(or_default(location_tokens(removed))).alias("removed_rows")
        ),
        holders.select("name", one.alias("locations_won")),
        shadowed.select("name", "rival")
        .distinct()
        .select("name", one.alias("shadowed_names")),
    )
    counts = ("rule_rows", "removed_rows", "locations_won", "shadowed_names")
    return evidence.groupBy("name").agg(
        F.array_join(F.sort_array(F.collect_set("level")), ", ").alias("levels"),
        *[sum_or_zero(count).alias(count) for count in counts],
    )


def find_denylist_near_misses(rules: DataFrame, denylist: DataFrame) -> DataFrame:
    """Rule names that differ from a denied name only in case or white space."""
    rules = select_columns_through(rules, "location")
    denied = merge_denylists(denylist).toDF("denied_name")
    entries = materialize(
        exclude_values(rules, "name", denylist)
        .join(denied, normalize_text("name") == normalize_text("denied_name"))
        .groupBy("name", "denied_name", "location")
        .count()
    )
    # A name is current exactly if it wins some location.
    winners = (
        get_latest_versions(_get_competing_versions(rules, entries), "location")
        .select("name")
        .distinct()
    )
    return (
        entries.groupBy("name", "denied_name")
        .agg(F.sum("count").alias("rule_rows"))
        .join(winners.withColumn("published", F.lit(True)), "name", "left")
        .fillna({"published": False})
    )


def find_rule_defects(rules: DataFrame) -> DataFrame:
    """One row per version and defect that the report would pass on or swallow."""

    def is_blank(text: Column) -> Column:
        return F.coalesce(text, F.lit("")) == ""

    status = F.col("entitytypeenum")
    problems = {
        "no_id": is_blank(F.col("id")),
        "no_name": is_blank(F.col("name")),
        "undated": F.col("updatedat").isNull(),
        "status_spelling": (status != ACTIVE) & (F.upper(F.trim(status)) == ACTIVE),
        "no_location": F.size(location_tokens(rules)) == 0,
        "no_location_type": is_blank(location_type(rules)),
        "unknown_booking_label": has_unknown_label("labels"),
        "missing_percentage": has_missing_percentage("labels"),
        # NaN sorts above every number, so it is out of range too.
        "percentage_range": (F.least(*PERCENTAGE_COLUMNS) < 0)
        | (F.greatest(*PERCENTAGE_COLUMNS) > 100),
    }
    labelled = rules.withColumn("labels", booking_labels(rules))
    problem = F.explode(all_matching_names(problems)).alias("problem")
    return labelled.select("id", "name", "updatedat", problem)


def count_document_shapes(rules: DataFrame) -> DataFrame:
    """How often each JSON shape occurs in the three document columns.

    Documents repeat a lot, so they are counted first and each distinct text is parsed once.
    """
    documents = (
        rules.unpivot(
            [], ["location", "locationtype", "bookingtype"], "column_name", "document"
        )
        .groupBy("column_name", "document")
        .agg(F.count("*").alias("rows"))
    )
    described = documents.select(
        "column_name",
        "rows",
        document_shape("document").alias("shape"),
        F.size(extract_column_labels(documents, "document")).alias("labels"),
        F.length("document").alias("length"),
    )
    return described.groupBy("column_name", "shape").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.col("rows") * F.col("labels")).alias("label_count"),
        F.max("labels").alias("max_labels"),
        F.max("length").alias("max_length"),
    )


def _get_competing_versions(rules: DataFrame, entries: DataFrame) -> DataFrame:
    """The active versions on the locations of ``entries``, so that no others are shuffled."""
    locations = entries.select("location").distinct()
    active = filter_active_rules(rules)
    return balanced_join(active, locations, ["location"], "left_semi", nulls_match=True)


def _get_active_documents(rules: DataFrame) -> DataFrame:
    """The distinct location documents of active versions, so that each is parsed once."""
    return (
        filter_active_rules(rules)
        .groupBy("location")
        .agg(
            F.count("*").alias("active_rows"),
            F.max("updatedat").alias("last_updatedat"),
        )
    )
