"""Market segmentation jobs based on clustering the listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.draws import SEED
from forecourt.operators import clusters, eligibility
from forecourt.operators.clusters import (
    ALL_FEATURES,
    NUMBERS,
    SEGMENT_LABELS,
    TOLERANCE,
)
from forecourt.operators.eligibility import PRICE_FLOOR
from forecourt.sources.scratch import staged
from forecourt.sources.warehouse import Warehouse, read_listings


def cluster_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = ALL_FEATURES,
) -> DataFrame:
    """Publish the feature vectors for clustering and return their contents as scalar columns."""
    listings = _listings(spark, data_dir)
    encoded = clusters.FeatureSpace.learn(listings, features).encode(listings)
    vectors = encoded.drop(*[name for name in listings.columns if name != "listing_id"])
    return (
        Warehouse(spark, output_dir)
        .publish("cluster_features", vectors)
        .drop("features")
    )


def cluster_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Cluster listings into five segments by price and engine size, and export the assignments."""
    clustered = clusters.assign_clusters(
        _listings(spark, data_dir), tolerance=tolerance
    )
    assignments = clustered.select("listing_id", "title", *NUMBERS, "cluster")
    Warehouse(spark, output_dir).export("cluster_assignments", assignments)
    return assignments


def cluster_listings_mixed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = ALL_FEATURES,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Cluster listings by price, engine size, city and transmission, and export the assignments."""
    clustered = clusters.assign_clusters(
        _listings(spark, data_dir), features, tolerance=tolerance
    )
    assignments = clustered.select("listing_id", *features, "cluster")
    Warehouse(spark, output_dir).export("mixed_cluster_assignments", assignments)
    return assignments


def cluster_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = NUMBERS,
    labels: Sequence[str] = SEGMENT_LABELS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute and export each cluster's size, means, and most common fuel and city."""
    clustered = clusters.assign_clusters(
        _listings(spark, data_dir), features, tolerance=tolerance
    )
    summary = staged(clusters.cluster_summary(clustered, labels))
    Warehouse(spark, output_dir).export("cluster_summary", summary)
    return summary


def cluster_profile_all_prices(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Cluster all complete listings with no price floor, and profile the clusters."""
    clustered = clusters.assign_clusters(
        _listings(spark, data_dir, price_floor=None), seed=seed
    )
    return clusters.profile_clusters(clustered).drop("titled_listings", "top_city")


def cluster_count_sweep(spark: SparkSession, data_dir: str, most: int = 8) -> DataFrame:
    """Measure within-cluster dispersion for 2 to ``most`` clusters to check if five are enough."""
    return clusters.sweep_cluster_counts(_listings(spark, data_dir), range(2, most + 1))


def sample_listings(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = SEED
) -> DataFrame:
    """Return a random sample of listings with their cluster assignments."""
    clustered = clusters.assign_clusters(_listings(spark, data_dir))
    output_columns = (
        "title",
        *NUMBERS,
        "fuel",
        "transmission",
        "city",
        "time_to_sell",
        "cluster",
    )
    return clusters.sample_listings(
        clustered.select("listing_id", *output_columns), size, seed
    )


def _listings(
    spark: SparkSession, data_dir: str, price_floor: float | None = PRICE_FLOOR
) -> DataFrame:
    requirements = eligibility.CLUSTERS_REQUIREMENTS.with_floor(price_floor)
    return eligibility.filter_eligible(read_listings(spark, data_dir), requirements)
