"""Imputation of missing bed counts and categories in the residence master data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions.text import WORD_CHARS, normalize_text, title_case
from bedledger.models.crossfit import cross_fit
from bedledger.operators.identity import row_hash
from bedledger.plans.properties import gender_group
from bedledger.schemas import RESIDENCES_SCHEMA

# Ratio between consecutive edges of the log-scale bins.
ROOM_BIN_FACTOR = 1.6
OCCUPANCY_BIN_FACTOR = 1.15


@dataclass(frozen=True)
class EvaluationResult:
    """Held-out scores of a model and a naive baseline. Both are None if no rows are labelled."""

    metric: str
    model: float | None
    baseline: float | None


def estimate_beds(residences: DataFrame) -> DataFrame:
    """Compute ``estimated_beds`` for each residence with rooms, from its rooms, category and gender.

    The estimate is the room count times the median beds per room of the normalised category. The
    median is robust to mistyped counts. Missing or rare categories fall back to gender and size.
    """
    normalized_category = F.nullif(
        F.lower(F.regexp_replace("residence_category", f"[^{WORD_CHARS}]", "")),
        F.lit(""),
    )
    features_df = (
        residences.filter(F.col("room_count") > 0)
        .withColumns(
            {
                "gender": gender_group(),
                "size": _log_bin(F.col("room_count"), ROOM_BIN_FACTOR),
            }
        )
        .withColumn(
            "kind", F.coalesce(normalized_category, F.concat_ws("/", "gender", "size"))
        )
    )
    predicted_df = cross_fit(
        features_df,
        identity=_residence_key(),
        content=row_hash(RESIDENCES_SCHEMA.names),
        # The rounded log preserves the median and has only a few thousand possible values.
        label=F.round(F.log(_beds_per_room()), 2),
        contexts=[["kind"], ["gender", "size"]],
        estimate=lambda label, count: F.percentile(label, 0.5, count),
        min_support=5,
    )
    estimated_beds = F.col("room_count") * F.exp(F.coalesce("prediction", F.lit(0.0)))
    return predicted_df.withColumn("estimated_beds", estimated_beds).select(
        "residence_name",
        "residence_category",
        "room_count",
        "bed_count",
        "estimated_beds",
    )


def evaluate_bed_estimates(estimates: DataFrame) -> EvaluationResult:
    """Compute the mean absolute error of the model and of a global beds-per-room baseline."""
    labelled_df = estimates.filter(F.col("bed_count") > 0)
    global_ratio = labelled_df.agg(F.sum("bed_count") / F.sum("room_count")).scalar()
    errors = labelled_df.agg(
        F.avg(F.abs(F.col("bed_count") - F.col("estimated_beds"))),
        F.avg(F.abs(F.col("bed_count") - F.col("room_count") * global_ratio)),
    )
    return EvaluationResult("mean absolute error", *errors.first())


def predict_categories(residences: DataFrame) -> DataFrame:
    """Return ``predicted_category`` and the title-cased ``known_category`` for each residence.

    The prediction is the most frequent category among residences with similar beds per room, a
    similar size and the same gender.
    """
    features_df = residences.withColumns(
        {
            "known_category": title_case(F.nullif("residence_category", F.lit(""))),
            "occupancy": _log_bin(_beds_per_room(), OCCUPANCY_BIN_FACTOR),
            "size": _log_bin(F.col("room_count"), ROOM_BIN_FACTOR),
            "gender": gender_group(),
        }
    )
    predicted_df = cross_fit(
        features_df,
        identity=_residence_key(),
        content=row_hash(RESIDENCES_SCHEMA.names),
        label=F.col("known_category"),
        contexts=[
            ["occupancy", "size", "gender"],
            ["occupancy", "size"],
            ["occupancy"],
        ],
        estimate=lambda label, count: F.max_by(label, F.struct(count, label)),
        min_support=4,
    )
    category = F.col("prediction").alias("predicted_category")
    return predicted_df.select(
        "residence_name", "room_count", "bed_count", "known_category", category
    )


def evaluate_category_predictions(predictions: DataFrame) -> EvaluationResult:
    """Compute the accuracy of the model and of a majority-class baseline."""
    num_correct = F.count_if(F.col("predicted_category") == F.col("known_category"))
    category_counts = (
        predictions.groupBy("known_category")
        .agg(F.count("known_category").alias("rows"), num_correct.alias("correct"))
        .filter(F.col("rows") > 0)
    )
    accuracies = category_counts.agg(
        F.sum("correct") / F.sum("rows"), F.max("rows") / F.sum("rows")
    )
    return EvaluationResult("accuracy", *accuracies.first())


def _residence_key() -> Column:
    """Build a key shared by duplicate listings of a residence, even if spelling or counts differ.

    Rows without a name share a key only if they are exact duplicates.
    """
    name = F.nullif(normalize_text("residence_name"), F.lit(""))
    return F.struct(
        name, "micromarket_id", F.when(name.isNull(), row_hash(RESIDENCES_SCHEMA.names))
    )


def _beds_per_room() -> Column:
    """Return beds per room, or null unless both counts are positive."""
    rooms = F.col("room_count")
    beds = F.col("bed_count")
    return F.when((rooms > 0) & (beds > 0), beds / rooms)


def _log_bin(value: Column, base: float) -> Column:
    return F.coalesce(F.floor(F.log(base, value)).cast("string"), F.lit("unknown"))
