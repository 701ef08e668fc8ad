"""Entity resolution for residences across renames.

The residence master has no ID column, and the change feed represents a rename as a delete and an
upsert with the same timestamp.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.operators.graph import connected_components
from bedledger.operators.joins import balanced_join
from bedledger.operators.relational import stack
from bedledger.plans.properties import (
    DELETE,
    deduplicate_changes,
    build_residence_history,
)
from bedledger.schemas import RESIDENCES_SCHEMA
from bedledger.scratch import materialize

NAME_COLUMN = "residence_name"
ATTRIBUTE_COLUMNS = [name for name in RESIDENCES_SCHEMA.names if name != NAME_COLUMN]


def detect_renames(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return (residence_name, renamed_at, renamed_to) from ``build_residence_history`` output.

    A deleted name matches another name whose validity interval starts at the same timestamp with
    identical attributes. Only one-to-one matches count as renames. Candidates are counted rather
    than joined pairwise, so a bulk edit of residences with identical attributes scales linearly.
    """
    attributes = F.struct(*ATTRIBUTE_COLUMNS).alias("traits")
    match_keys = ["renamed_at", "traits"]

    def select_boundaries(timestamp_column: str) -> DataFrame:
        return history.dropna(subset=timestamp_column).select(
            NAME_COLUMN, F.col(timestamp_column).alias("renamed_at"), attributes
        )

    deletes = deduplicate_changes(
        changes.select(NAME_COLUMN, "changed_at", "change_id", "op")
    )
    deletes = deletes.filter(F.col("op") == DELETE).selectExpr(
        NAME_COLUMN, "changed_at AS renamed_at"
    )
    closed_intervals = balanced_join(
        select_boundaries("valid_to"), deletes, deletes.columns, "left_semi"
    )
    deleted_residences = materialize(closed_intervals.distinct())
    matches = materialize(
        stack(
            deleted_residences,
            select_boundaries("valid_from").withColumnRenamed(
                NAME_COLUMN, "renamed_to"
            ),
        )
        .groupBy(*match_keys)
        .agg(
            F.count(NAME_COLUMN).alias("old_names"),
            F.count("renamed_to").alias("new_names"),
            F.min("renamed_to").alias("renamed_to"),
        )
        .filter("old_names > 0 AND new_names > 0")
    )
    # Deleting a name with several master rows closes several intervals, each of which may match.
    is_one_to_one = (F.sum("new_names") == 1) & (F.max("old_names") == 1)
    return (
        balanced_join(deleted_residences, matches, match_keys)
        .groupBy(NAME_COLUMN, "renamed_at")
        .agg(F.when(is_one_to_one, F.min("renamed_to")).alias("renamed_to"))
        .dropna(subset="renamed_to")
    )


def residence_identities(residences: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per current or former residence name, with its identity and latest rename.

    An identity is a connected component of the rename graph. Its canonical name, ``first_name``,
    is the one with the earliest ``valid_from``. Names from the master sort first, and ties go to
    the lexicographically smallest name.
    """
    history = materialize(
        build_residence_history(residences.dropna(subset=NAME_COLUMN), changes)
    )
    renames = materialize(detect_renames(history, changes))
    names = history.groupBy(NAME_COLUMN).agg(
        F.when(F.every(F.col("valid_from").isNotNull()), F.min("valid_from")).alias(
            "since"
        )
    )
    latest_renames = renames.groupBy(NAME_COLUMN).agg(
        F.max_by("renamed_to", "renamed_at").alias("renamed_to"),
        F.max("renamed_at").alias("renamed_at"),
    )
    components = connected_components(
        renames.select(NAME_COLUMN, "renamed_to").toDF("a", "b")
    )
    members = materialize(
        components.toDF(NAME_COLUMN, "component")
        .join(names, NAME_COLUMN)
        .join(latest_renames, NAME_COLUMN, "left")
    )
    identities = members.groupBy("component").agg(
        F.min(F.struct("since", NAME_COLUMN))[NAME_COLUMN].alias("first_name"),
        F.count("*").alias("name_count"),
    )
    resolved_names = balanced_join(members.drop("since"), identities, ["component"])
    return names.join(resolved_names, NAME_COLUMN, "left").select(
        NAME_COLUMN,
        F.coalesce("first_name", NAME_COLUMN).alias("first_name"),
        F.coalesce("name_count", F.lit(1)).alias("name_count"),
        "renamed_to",
        "renamed_at",
    )
