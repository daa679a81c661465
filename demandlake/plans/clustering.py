"""The clustering job: group cabinets by location, segment, product mix, sales and age."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from demandlake.models.clustering import FeatureSpace, vote
from demandlake.operators.cabinet_features import (
    BEST_SELLER_SHARE,
    build_cluster_features,
    assemble_cluster_vectors,
)
from demandlake.operators.prepare import START_DATE
from demandlake.operators.purchases import CLUSTER_COLUMN, filter_valid_purchases
from demandlake.plans.inputs import load_prepared_transactions
from demandlake.scratch import materialize
from demandlake.sources.sinks import publish_csv, read_published
from demandlake.sources.tables import TableSource


@dataclass(frozen=True)
class ClusterSettings:
    start_date: date = START_DATE
    organizations: Sequence[str] | None = None
    best_seller_share: float = BEST_SELLER_SHARE
    method: str = "mixture"
    n_clusters: int = 3
    seed: int = 0


def build_feature_space(
    purchases: DataFrame, best_seller_share: float = BEST_SELLER_SHARE
) -> FeatureSpace:
    return FeatureSpace(
        assemble_cluster_vectors(build_cluster_features(purchases, best_seller_share))
    )


def cluster_cabinets(
    purchases: DataFrame, output_dir: str, settings: ClusterSettings = ClusterSettings()
) -> DataFrame:
    """Return each cabinet's cluster assignment and votes, and publish the mapping as ``cluster_map``."""
    feature_space = build_feature_space(purchases, settings.best_seller_share)
    clusters = materialize(
        vote(
            feature_space.assign(settings.method, settings.n_clusters, settings.seed),
            settings.n_clusters,
        )
    )
    publish_csv(
        clusters.select("device_name", CLUSTER_COLUMN), output_dir, "cluster_map"
    )
    return clusters


def read_cluster_map(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the published cabinet-to-cluster mapping with the schema the recommender expects."""
    return read_published(
        spark, output_dir, "cluster_map", f"device_name string, {CLUSTER_COLUMN} int"
    )


def run(
    spark: SparkSession,
    data: TableSource,
    output_dir: str,
    settings: ClusterSettings = ClusterSettings(),
) -> DataFrame:
    """Group the cabinets into clusters and publish the map."""
    transactions = load_prepared_transactions(
        spark, data, settings.start_date, settings.organizations
    )
    return cluster_cabinets(filter_valid_purchases(transactions), output_dir, settings)
