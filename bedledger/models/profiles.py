"""K-means clustering of the percentage splits in published rules."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.operators.relational import filter_all
from bedledger.plans.rules import PERCENTAGE_COLUMNS
from bedledger.scratch import ScratchDir

CENTER_COLUMNS = (
    "center_scholar",
    "center_professional",
    "center_hydra",
    "center_coaching",
)


def cluster_profiles(
    published_df: DataFrame, num_profiles: int = 5, restarts: int = 3
) -> DataFrame:
    """Assign each rule with four valid percentages to the nearest of ``num_profiles`` centres.

    K-means can converge to a poor local optimum, so the best of ``restarts`` runs is used. Profiles
    are numbered in the sort order of their centres.
    """
    valid_df = filter_all(
        published_df, *[F.col(name).between(0, 100) for name in PERCENTAGE_COLUMNS]
    )
    points, num_points = ScratchDir(published_df.sparkSession).measured_table(
        valid_df.select("name", *PERCENTAGE_COLUMNS), F.count("*")
    )
    centers = _fit_centers(points, num_profiles, restarts) if num_points else []

    def score_center(center: Column, index: Column) -> Column:
        squared_diffs = [
            (F.col(name) - center[axis]) ** 2
            for axis, name in enumerate(PERCENTAGE_COLUMNS)
        ]
        return F.struct(
            sum(squared_diffs).alias("cost"),
            index.alias("profile"),
            center.alias("center"),
        )

    nearest = F.array_min(
        F.transform(F.lit(centers).cast("array<array<double>>"), score_center)
    )
    return points.withColumn("nearest", nearest).select(
        "name",
        "nearest.profile",
        *[
            F.col("nearest.center")[axis].alias(name)
            for axis, name in enumerate(CENTER_COLUMNS)
        ],
    )


def _fit_centers(
    points: DataFrame, num_profiles: int, restarts: int
) -> list[list[float]]:
    vectors = points.select(
        array_to_vector(F.array(*PERCENTAGE_COLUMNS)).alias("features")
    )
    # One initialisation step per cluster reaches every distinct point even when there are few,
    # and only the row solver handles fewer points than clusters.
    kmeans = KMeans(
        k=num_profiles, initSteps=num_profiles, solver="row", maxIter=100, tol=0.1
    )
    models = [kmeans.fit(vectors, {kmeans.seed: seed}) for seed in range(restarts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(center.tolist() for center in best_model.clusterCenters())
