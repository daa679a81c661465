"""Cabinet clustering queries."""

from pyspark.sql import DataFrame, SparkSession

from demandlake.models.clustering import compare_clusterings
from demandlake.operators import cabinet_features
from demandlake.operators.purchases import filter_valid_purchases
from demandlake.plans import clustering
from demandlake.plans.inputs import load_prepared_transactions
from demandlake.scratch import output_path
from demandlake.sources.tables import read_transactions


def top_products_per_cabinet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30% of barcodes by revenue in each cabinet."""
    return cabinet_features.get_best_sellers(
        filter_valid_purchases(read_transactions(spark, data_dir))
    )


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build price, sales and cabinet age features for each cabinet's best sellers."""
    return cabinet_features.build_cluster_features(
        filter_valid_purchases(read_transactions(spark, data_dir))
    )


def cluster_features_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply min-max scaling, ordinal encoding and one-hot encoding to the cluster features."""
    return cabinet_features.encode_cluster_features(cluster_features(spark, data_dir))


def cabinet_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cabinet to one of three clusters, using a Gaussian mixture over its encoded features."""
    return clustering.run(spark, data_dir, output_path(spark, "clusters"))


def cluster_count_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cluster sizes and separation for Gaussian mixture and centroid-based clustering with 2 to 5 clusters."""
    return compare_clusterings(
        clustering.build_feature_space(
            filter_valid_purchases(load_prepared_transactions(spark, data_dir))
        )
    )
