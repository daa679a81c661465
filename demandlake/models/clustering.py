"""Cabinet clustering: cluster the feature rows, then assign each cabinet by majority vote of its rows."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.models.mixture import Mixture, fit_mixture
from demandlake.models.training import K_MEANS_SOLVER, repartition_deterministically
from demandlake.operators.cabinet_features import FEATURE_KEYS
from demandlake.operators.purchases import CLUSTER_COLUMN
from demandlake.scratch import materialize
from demandlake.session import run_in_parallel

METHODS = ("mixture", "nearest_centre")


class FeatureSpace:
    """Materialized output of ``assemble_cluster_vectors``, reusable across clustering runs."""

    def __init__(self, vectors_df: DataFrame):
        self.rows = materialize(vectors_df)
        self.spark, self.n_rows = vectors_df.sparkSession, self.rows.count()

    def assign(self, method: str, n_clusters: int, seed: int) -> DataFrame:
        """Return the feature rows with their assigned cluster in a ``prediction`` column."""
        if method not in METHODS:
            raise ValueError(
                f"unknown clustering method {method!r}; choose from {', '.join(METHODS)}"
            )
        if not self.n_rows:
            return self.rows.withColumn("prediction", F.lit(0))
        if method == "nearest_centre":
            return self.fit_centres(n_clusters, seed).transform(self.rows)
        mixture = self.fit_mixture(n_clusters, seed)
        return self.rows.withColumn(
            "prediction", mixture.likeliest(vector_to_array("features"))
        )

    def fit_centres(self, n_clusters: int, seed: int) -> KMeansModel:
        k_means = KMeans(k=n_clusters, seed=seed, solver=K_MEANS_SOLVER)
        return k_means.fit(
            repartition_deterministically(self.rows, FEATURE_KEYS, self.n_rows)
        )

    def fit_mixture(self, n_clusters: int, seed: int) -> Mixture:
        """Fit a mixture initialized from k-means, with ``n_clusters`` components unless there are fewer distinct rows."""
        centroids = np.array(self.fit_centres(n_clusters, seed).clusterCenters())
        return fit_mixture(
            self.rows.select(vector_to_array("features").alias("point")), centroids
        )


def vote(assignments_df: DataFrame, n_clusters: int) -> DataFrame:
    """Count each cabinet's rows per cluster as ``votes`` and pick the top cluster, breaking ties by lowest index."""
    votes = F.array(
        [
            F.count_if(F.col("prediction") == cluster_id)
            for cluster_id in range(n_clusters)
        ]
    )
    top_cluster = F.expr("int(array_position(votes, array_max(votes)) - 1)")
    votes_df = assignments_df.groupBy("device_name").agg(
        F.count("*").alias("feature_rows"), votes.alias("votes")
    )
    return votes_df.select(
        "device_name", top_cluster.alias(CLUSTER_COLUMN), "feature_rows", "votes"
    )


def _evaluate_clustering(
    space: FeatureSpace, method: str, n_clusters: int, seed: int
) -> dict:
    assignments_df = materialize(space.assign(method, n_clusters, seed))
    cluster_stats = (
        vote(assignments_df, n_clusters)
        .groupBy(CLUSTER_COLUMN)
        .agg(F.count("*"), F.sum(F.array_max("votes")))
        .collect()
    )
    sizes = [n_cabinets for _, n_cabinets, _ in cluster_stats]
    return {
        "method": method,
        "n_clusters": n_clusters,
        "clusters_used": len(sizes),
        "smallest_cluster": min(sizes, default=0),
        "largest_cluster": max(sizes, default=0),
        "vote_agreement": (
            sum(n_top_votes for *_, n_top_votes in cluster_stats) / space.n_rows
            if sizes
            else None
        ),
        "silhouette": (
            ClusteringEvaluator().evaluate(assignments_df) if len(sizes) > 1 else None
        ),
    }


def compare_clusterings(
    space: FeatureSpace, counts: Sequence[int] = (2, 3, 4, 5), seed: int = 0
) -> DataFrame:
    """Return one row of evaluation metrics per method and number of clusters.

    Cluster sizes are cabinet counts. ``vote_agreement`` is the fraction of feature rows assigned to their cabinet's
    cluster, and ``silhouette`` measures how well the rows are separated. The best clustering has the highest
    silhouette among those with at least one cabinet in every cluster.
    """
    trials = [
        partial(_evaluate_clustering, space, method, n_clusters, seed)
        for method in METHODS
        for n_clusters in counts
    ]
    results = run_in_parallel(space.spark, trials)
    valid_results = [
        result for result in results if result["clusters_used"] == result["n_clusters"]
    ]
    best = max(valid_results, key=lambda result: result["silhouette"], default=None)
    schema = (
        "method string, n_clusters int, clusters_used int, smallest_cluster bigint, largest_cluster bigint, "
        "vote_agreement double, silhouette double, is_best boolean"
    )
    return space.spark.createDataFrame(
        [{**result, "is_best": result is best} for result in results], schema
    )
