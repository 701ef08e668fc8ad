"""Anomaly detection for new rule versions, based on the distribution of historical edits.

Each edit is described by a few low-cardinality categorical features. Its score is the surprisal of
those values in bits, summed over the features (the histogram-based outlier score of Goldstein and
Dengel, 2012), so every score can be reported with its top contributing feature.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions.columns import constant, first_matching_name
from bedledger.operators.joins import balanced_join
from bedledger.operators.sequence import with_sequence
from bedledger.plans.rules import (
    ACTIVE,
    LEVELS,
    PERCENTAGE_COLUMNS,
    booking_labels,
    has_unknown_label,
    has_missing_percentage,
    location_type,
    location_tokens,
)
from bedledger.scratch import materialize

# Statuses available in the rule editor.
STATUSES = (ACTIVE, "INACTIVE", "DRAFT", "DELETED")


@dataclass(frozen=True)
class TraitCounts:
    """Edit counts per feature value. Holds a few dozen entries regardless of history size."""

    counts: Mapping[str, Mapping[str, int]]

    @classmethod
    def of(cls, counts_df: DataFrame) -> "TraitCounts":
        """Build the histograms from a DataFrame with one column per feature and an edit ``count``."""
        counts = {feature: {} for feature in counts_df.columns if feature != "count"}
        unpivoted_df = counts_df.unpivot(
            "count", list(counts), "trait", "value"
        ).dropna()
        for feature, value, num_edits in (
            unpivoted_df.groupBy("trait", "value").sum("count").collect()
        ):
            counts[feature][value] = num_edits
        return cls(counts)

    def surprise(self, feature: str) -> Column:
        """Return the surprisal in bits relative to the most frequent value, or 0 for nulls."""
        counts = self.counts[feature]
        unseen_bits = math.log2(max(counts.values(), default=0) + 1)
        bits_by_value = {
            value: unseen_bits - math.log2(num_edits + 1)
            for value, num_edits in counts.items()
        }
        known_bits = constant(bits_by_value, "map<string,double>")[F.col(feature)]
        return F.when(F.col(feature).isNull(), 0.0).otherwise(
            F.coalesce(known_bits, F.lit(unseen_bits))
        )

    def with_score(self, edits: DataFrame) -> DataFrame:
        """Add ``score`` and ``main_reason`` to a DataFrame that has the feature columns."""
        bits_by_feature = {feature: self.surprise(feature) for feature in self.counts}
        reasons = [
            F.struct(
                bits.alias("bits"),
                F.concat(F.lit(f"{feature}: "), feature).alias("text"),
            )
            for feature, bits in bits_by_feature.items()
        ]
        main_reason = F.when(F.col("score") > 0, F.greatest(*reasons)["text"])
        return edits.withColumn("score", sum(bits_by_feature.values())).withColumn(
            "main_reason", main_reason
        )


def score_edits(
    history: DataFrame, new_versions: DataFrame, flag_share: float = 0.01
) -> DataFrame:
    """Add ``score``, ``main_reason`` and ``needs_review`` to ``new_versions``.

    Each version is compared with the latest timestamped version of the same name in ``history``. It
    needs review if its score exceeds the ``1 - flag_share`` quantile of historical edit scores.
    """
    states = materialize(
        _with_state(history)
        .groupBy("name", "updatedat")
        .agg(F.max("state").alias("state"))
    )
    past_edits = with_sequence(
        states, ["name"], ["updatedat"], number="version", previous={"before": "state"}
    )
    features = _build_edit_features()
    # The number of feature value combinations is bounded, regardless of history size.
    counts_df = materialize(past_edits.withColumns(features).groupBy(*features).count())
    model = TraitCounts.of(counts_df)
    score_quantile = F.percentile("score", 1 - flag_share, F.col("count"))
    threshold = model.with_score(counts_df).agg(score_quantile).first()[0] or 0.0

    latest_states = states.groupBy("name").agg(
        F.max_by("state", "updatedat").alias("before")
    )
    new_edits = balanced_join(
        materialize(_with_state(new_versions)), latest_states, ["name"], "left"
    )
    needs_review = (F.col("score") > threshold).alias("needs_review")
    return model.with_score(new_edits.withColumns(features)).select(
        *new_versions.columns, "score", "main_reason", needs_review
    )


def _with_state(versions: DataFrame) -> DataFrame:
    """Add a ``state`` struct with the fields the features need, excluding the raw documents."""
    status = F.col("entitytypeenum")
    booking = first_matching_name(
        {
            "none": F.size("labels") == 0,
            "label without percentage": has_missing_percentage("labels"),
            "unknown label": has_unknown_label("labels"),
        },
        otherwise="known labels",
    )
    state = F.struct(
        F.when(status.isin(*STATUSES), status).otherwise("other").alias("status"),
        F.when(F.col("level").isin(*LEVELS), F.col("level"))
        .otherwise("other")
        .alias("level"),
        booking.alias("booking"),
        F.size(location_tokens(versions)).alias("places"),
        *PERCENTAGE_COLUMNS,
    )
    parsed_cols = {"labels": booking_labels(versions), "level": location_type(versions)}
    return versions.withColumns(parsed_cols).select(
        *versions.columns, state.alias("state")
    )


def _build_edit_features() -> dict[str, Column]:
    """Build features for the edit from ``before`` to ``state``. Deltas are null for a first version."""
    state, before = F.col("state"), F.col("before")
    percentages = [state[name] for name in PERCENTAGE_COLUMNS]
    sum_deviation = F.abs(sum(percentages) - 100)
    percentage_status = first_matching_name(
        {
            "out of range": (F.least(*percentages) < 0)
            | (F.greatest(*percentages) > 100),
            "incomplete": sum_deviation.isNull(),
            "sum to 100": sum_deviation < 0.1,
            "sum near 100": sum_deviation <= 15,
        },
        otherwise="sum far from 100",
    )
    max_delta = F.greatest(
        *[F.abs(state[name] - before[name]) for name in PERCENTAGE_COLUMNS]
    )
    return {
        "status": state["status"],
        "level": state["level"],
        "booking": state["booking"],
        "percentages": percentage_status,
        "places": _bucketize(state["places"], (0, 8, 32, 128)),
        "hour_saved": F.coalesce(
            _bucketize(F.hour("updatedat"), (3, 7, 11, 15, 19)), F.lit("undated")
        ),
        "percentage_shift": _bucketize(max_delta, (10, 25, 50)),
        "change_in_places": _bucketize(
            F.abs(state["places"] - before["places"]), (2, 8, 32)
        ),
    }


def _bucketize(value: Column, bounds: tuple[int, ...]) -> Column:
    buckets = {f"up to {bounds[0]}": value <= bounds[0]}
    buckets |= {
        f"over {low}, up to {high}": value <= high for low, high in pairwise(bounds)
    }
    return first_matching_name(buckets | {f"over {bounds[-1]}": value.isNotNull()})
