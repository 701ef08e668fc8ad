"""Out-of-fold predictions from label frequency tables.

All folds are trained in a single aggregation, and no row is predicted by a model that was trained
on it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.operators.joins import balanced_join
from bedledger.scratch import materialize

NUM_FOLDS = 5


def cross_fit(
    df: DataFrame,
    *,
    identity: Column,
    content: Column,
    label: Column,
    contexts: Sequence[Sequence[str]],
    estimate: Callable[[Column, Column], Column],
    min_support: int,
) -> DataFrame:
    """Add an out-of-fold ``prediction`` of ``label``. Unlabelled rows are excluded from training.

    Rows with the same ``identity`` share a fold, so a row's duplicates cannot leak into its
    training data. ``contexts`` lists sets of feature columns, most specific first. Each row uses
    the first context with at least ``min_support`` matching labelled rows in the other folds,
    backing off to all labelled rows in those folds. ``estimate`` aggregates the distinct labels of
    those rows and their counts into a prediction. If the other folds have no labels, the label of a
    row with different ``content`` is used. The prediction is therefore null only if no row is
    labelled other than the row itself and its duplicates.
    """
    backoff_levels = [*contexts, []]
    context_ids = [
        F.xxhash64(F.lit(level), *cols) for level, cols in enumerate(backoff_levels)
    ]
    df = df.withColumn("_fold", F.pmod(F.hash(identity), F.lit(NUM_FOLDS)))
    feature_cols = sorted({name for cols in contexts for name in cols})
    label_counts = (
        df.groupBy("_fold", *feature_cols, label.alias("_label"))
        .count()
        .dropna(subset="_label")
    )

    other_folds = F.array_remove(F.lit(list(range(NUM_FOLDS))), F.col("_fold"))
    model_df = materialize(
        label_counts.withColumn("_fold", F.explode(other_folds))
        .withColumn("_context", F.explode(F.array(*context_ids)))
        .groupBy("_fold", "_context", "_label")
        .agg(F.sum("count").alias("count"))
        .groupBy("_fold", "_context")
        .agg(
            estimate(F.col("_label"), F.col("count")).alias("_estimate"),
            F.sum("count").alias("support"),
        )
        .filter(
            (F.col("support") >= min_support) | (F.col("_context") == context_ids[-1])
        )
        .drop("support")
    )

    predicted_df = df.withColumn("prediction", F.lit(None))
    for context_id in context_ids:
        joined_df = balanced_join(
            predicted_df.withColumn("_context", context_id),
            model_df,
            ["_fold", "_context"],
            "left",
            sample_from=df.withColumn("_context", context_id),
        )
        prediction = F.coalesce("prediction", "_estimate")
        predicted_df = joined_df.withColumn("prediction", prediction).drop(
            "_context", "_estimate"
        )
    prediction = F.coalesce("prediction", _label_from_other_row(df, content, label))
    return predicted_df.withColumn("prediction", prediction).drop("_fold")


def _label_from_other_row(df: DataFrame, content: Column, label: Column) -> Column:
    """Return the label of a row with different ``content``, or null if there is none.

    Checking the min and max labelled rows is enough: if they differ, no row can duplicate both.
    """
    example = F.when(label.isNotNull(), F.struct(content, label))
    examples = filter(None, df.agg(F.min(example), F.max(example)).first())
    return F.coalesce(
        *[
            F.when(content != other_content, other_label)
            for other_content, other_label in examples
        ],
        F.lit(None),
    )
