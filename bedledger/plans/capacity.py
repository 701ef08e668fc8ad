"""Capacity totals for live properties, rooms and beds.

Residences are pre-aggregated by micromarket id before being joined to the geography hierarchy, so
the joins process one row per micromarket regardless of how many residences it has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedledger.functions.columns import constant, first_matching_name, sum_or_zero
from bedledger.functions.text import title_case
from bedledger.operators.joins import balanced_join
from bedledger.operators.latest import get_latest_per_key
from bedledger.operators.relational import stack
from bedledger.plans.properties import (
    GENDERS,
    CHANGE_RECENCY,
    UPSERT,
    gender_group,
    filter_live_residences,
    filter_valid_changes,
    with_geography,
)

MEASURES = ("properties", "rooms", "beds")


def capacity_measures(sign: Column | int = 1) -> list[Column]:
    """Return one residence's contribution to each measure, negated if ``sign`` is -1."""
    values = (F.lit(1), F.col("room_count"), F.col("bed_count"))
    return [
        (v.cast("long") * sign).alias(name)
        for name, v in zip(MEASURES, values, strict=True)
    ]


def totals() -> list[Column]:
    """Return a sum aggregate for each of the ``MEASURES``, treating null as 0."""
    return [sum_or_zero(name).alias(name) for name in MEASURES]


def aggregate_by_city(
    measures_df: DataFrame, micromarkets_df: DataFrame, cities_df: DataFrame, *keys: str
) -> DataFrame:
    """Sum measures keyed by ``micromarket_id`` per city name and any additional ``keys``."""
    micromarket_totals_df = measures_df.groupBy("micromarket_id", *keys).agg(*totals())
    enriched_df = with_geography(
        micromarket_totals_df, micromarkets_df, cities_df, skewed=False
    )
    return enriched_df.groupBy("city_name", *keys).agg(*totals())


def compute_city_capacity(
    residences_df: DataFrame, micromarkets_df: DataFrame, cities_df: DataFrame
) -> DataFrame:
    """Return the live-property report totals per city name."""
    measures_df = filter_live_residences(residences_df).select(
        "micromarket_id", *capacity_measures()
    )
    return aggregate_by_city(measures_df, micromarkets_df, cities_df)


def capacity_rollup(
    residences_df: DataFrame, micromarkets_df: DataFrame, cities_df: DataFrame
) -> DataFrame:
    """Roll up capacity to the 'micromarket', 'city' and 'total' grains."""
    measures_df = filter_live_residences(residences_df).select(
        "micromarket_id", *capacity_measures()
    )
    micromarket_totals_df = measures_df.groupBy("micromarket_id").agg(*totals())
    enriched_df = with_geography(
        micromarket_totals_df, micromarkets_df, cities_df, skewed=False
    )
    keys = ["city_name", "micromarket_id", "micromarket_name"]
    grain_conditions = {
        "total": F.grouping("city_name") == 1,
        "city": F.grouping("micromarket_id") == 1,
    }
    # Grouping sets return no rows for empty input, so add a placeholder row to keep the grand total.
    placeholder_df = enriched_df.sparkSession.range(1, numPartitions=1).drop("id")
    return (
        stack(enriched_df, placeholder_df)
        .groupingSets([keys, ["city_name"], []], *keys)
        .agg(
            first_matching_name(grain_conditions, otherwise="micromarket").alias(
                "grain"
            ),
            *totals(),
        )
        .filter((F.col("properties") > 0) | (F.col("grain") == "total"))
        .select("grain", *keys, *MEASURES)
    )


def capacity_by_gender(
    residences_df: DataFrame, micromarkets_df: DataFrame, cities_df: DataFrame
) -> DataFrame:
    """Pivot live beds by gender per city and category, adding the category's share of city beds."""
    gender_columns = {
        f"{gender.lower()}_beds": gender for gender in (*GENDERS, "OTHER")
    }
    micromarket_totals_df = (
        filter_live_residences(residences_df)
        .groupBy("micromarket_id", "residence_category", "estate_gender")
        .agg(F.sum("bed_count").alias("beds"))
    )
    raw_category_totals_df = (
        with_geography(micromarket_totals_df, micromarkets_df, cities_df, skewed=False)
        .groupBy("city_name", "residence_category", "estate_gender")
        .agg(F.sum("beds").alias("beds"))
    )
    normalized_category = title_case("residence_category").alias("residence_category")
    pivoted_df = raw_category_totals_df.groupBy("city_name", normalized_category).agg(
        *[
            sum_or_zero(F.when(gender_group() == gender, F.col("beds"))).alias(name)
            for name, gender in gender_columns.items()
        ],
        sum_or_zero("beds").alias("beds"),
    )
    city_beds = F.sum("beds").over(Window.partitionBy("city_name"))
    return pivoted_df.withColumn("city_share", F.try_divide("beds", city_beds)).drop(
        "beds"
    )


def compute_daily_live_capacity(
    residences_df: DataFrame,
    micromarkets_df: DataFrame,
    cities_df: DataFrame,
    changes_df: DataFrame,
) -> DataFrame:
    """Return each city's end-of-day totals for every date in the change log.

    To avoid rebuilding the master table for each day, every version of a residence emits a positive
    delta on its start date and a negative delta on its end date. The totals are running sums of
    those deltas.
    """
    change_date = F.col("changed_at").cast("date")
    change_dates = sorted(
        day for (day,) in changes_df.select(change_date).dropna().distinct().collect()
    )
    report_dates = constant(change_dates, "array<date>")

    valid_changes_df = filter_valid_changes(changes_df).withColumn(
        "begins", change_date
    )
    end_of_day_df = get_latest_per_key(
        valid_changes_df, ["residence_name", "begins"], CHANGE_RECENCY
    ).withColumn(
        "ends",
        F.lead("begins").over(Window.partitionBy("residence_name").orderBy("begins")),
    )
    first_changes_df = valid_changes_df.groupBy("residence_name").agg(
        F.min("begins").alias("ends")
    )
    capacity_cols = ["residence_name", "micromarket_id", "room_count", "bed_count"]
    initial_versions_df = balanced_join(
        filter_live_residences(residences_df).select(*capacity_cols),
        first_changes_df,
        ["residence_name"],
        "left",
    )
    versions_df = stack(
        initial_versions_df.withColumn("begins", F.get(report_dates, 0)),
        filter_live_residences(end_of_day_df.filter(F.col("op") == UPSERT)).select(
            *capacity_cols, "begins", "ends"
        ),
    )

    sign = F.when(F.col("edge") == "begins", 1).otherwise(-1)
    deltas_df = (
        versions_df.unpivot(capacity_cols, ["begins", "ends"], "edge", "day")
        .filter(F.col("day").isNotNull())
        .select("micromarket_id", "day", *capacity_measures(sign))
    )
    city_window = Window.partitionBy("city_name").orderBy("day")
    running_totals_df = (
        aggregate_by_city(deltas_df, micromarkets_df, cities_df, "day")
        .withColumns({name: F.sum(name).over(city_window) for name in MEASURES})
        .withColumn("until", F.lead("day").over(city_window))
    )
    effective_dates = F.filter(
        report_dates,
        lambda d: (d >= F.col("day"))
        & (F.col("until").isNull() | (d < F.col("until"))),
    )
    return running_totals_df.filter(F.col("properties") > 0).select(
        F.explode(effective_dates).alias("report_day"), "city_name", *MEASURES
    )
