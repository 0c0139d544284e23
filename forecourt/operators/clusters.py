"""Market segmentation using k-means clustering."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    get,
    grouping,
    lit,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from forecourt.functions.draws import SEED, seeded_uniform
from forecourt.functions.numbers import round_even
from forecourt.operators.features import VectorLayout, repartition_for_fitting
from forecourt.schemas import BIGINT, DOUBLE, INT, schema
from forecourt.session import run_concurrently
from forecourt.sources.scratch import checkpoint_dataframe
from forecourt.sources.tables import empty_dataframe

log = logging.getLogger(__name__)

NUMBERS = ("price", "engine")
CATEGORIES = ("city", "transmission")
ALL_FEATURES = NUMBERS + CATEGORIES

SEGMENTS = 5

# Default segment labels, indexed by cluster ID.
SEGMENT_LABELS = (
    "Budget Hatchbacks",
    "Hybrid Sedans",
    "Premium SUVs",
    "Midrange Sedans",
    "Compact Imports",
)

# K-means only finds a local optimum, so run it with several seeds and keep the best result.
RESTARTS = 3

# A run converges when every centroid moves less than this many standard deviations. The iteration
# limit is only a safeguard against non-convergence; reaching it logs a warning.
TOLERANCE = 1e-4
MAX_ITERATIONS = 1_000

SWEEP = schema(
    k=INT, listings=BIGINT, total_ss=DOUBLE, within_ss=DOUBLE, explained=DOUBLE
)


@dataclass(frozen=True)
class FeatureSpace:
    """Encodes listings as feature vectors.

    Numeric features are standardized to mean 0 and population standard deviation 1. Categorical
    features are one-hot encoded with the first category dropped.
    """

    features: Sequence[str]
    scales: dict[str, tuple[float, float]]
    layout: VectorLayout

    @classmethod
    def learn(
        cls, listings: DataFrame, features: Sequence[str] = NUMBERS
    ) -> "FeatureSpace":
        """Fit the encoding on ``listings``. Requires at least two ``features``, all non-null."""
        if len(set(features)) < 2 or not set(features) <= set(ALL_FEATURES):
            raise ValueError(f"choose at least two of {ALL_FEATURES}, not {features}")
        numeric_cols = [name for name in NUMBERS if name in features]
        categorical_cols = [name for name in CATEGORIES if name in features]
        z_score_cols = [f"{name}_z" for name in numeric_cols]
        scales, layout = run_concurrently(
            listings.sparkSession,
            partial(_compute_scaling_stats, listings, numeric_cols),
            partial(
                VectorLayout.learn,
                listings,
                z_score_cols,
                categorical_cols,
                drop_first=True,
            ),
        )
        return cls(numeric_cols + categorical_cols, scales, layout)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add a ``<name>_z`` z-score per numeric feature and the ``VectorLayout.encode`` columns."""
        z_scores = {
            f"{name}_z": (col(name) - lit(mean)) / (stddev or 1.0)
            for name, (mean, stddev) in self.scales.items()
        }
        return self.layout.encode(rows.withColumns(z_scores))


@dataclass(frozen=True)
class _KMeansFit:
    """A fitted k-means model and its non-empty cluster IDs, sorted by mean price."""

    model: KMeansModel
    by_price: list[int]

    def assign(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        cluster = array_position(lit(self.by_price), col("prediction")).cast("int") - 1
        return (
            self.model.transform(encoded_df)
            .withColumn(output_col, cluster)
            .drop("prediction")
        )


def assign_clusters(
    listings: DataFrame,
    features: Sequence[str] = NUMBERS,
    k: int = SEGMENTS,
    seed: int = SEED,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add a ``cluster`` column, numbered from 0 in ascending order of mean price."""
    feature_space = FeatureSpace.learn(listings, features)
    points, point_count = _build_weighted_points(listings, feature_space)
    if point_count < 2:
        return listings.withColumn("cluster", lit(0))
    fit = _fit_best_kmeans(points, min(k, point_count), seed, tolerance)
    return fit.assign(feature_space.encode(listings), "cluster").select(
        *listings.columns, "cluster"
    )


def sweep_cluster_counts(
    listings: DataFrame,
    counts: Iterable[int] = range(2, 9),
    seed: int = SEED,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute the within-cluster sum of squares of price and engine size for each cluster count."""
    feature_space = FeatureSpace.learn(listings)
    points, point_count = _build_weighted_points(listings, feature_space)
    counts = [k for k in counts if k <= point_count]
    if not counts:
        return empty_dataframe(listings.sparkSession, SWEEP)
    fit_tasks = [partial(_fit_best_kmeans, points, k, seed, tolerance) for k in counts]
    fits = run_concurrently(listings.sparkSession, *fit_tasks)
    assignments = feature_space.encode(listings)
    cluster_cols = [str(k) for k in counts]
    for name, fit in zip(cluster_cols, fits):
        assignments = fit.assign(assignments, name)

    z_score_cols = feature_space.layout.numbers
    cluster_size = count("*")
    cluster_stats = (
        assignments.unpivot(z_score_cols, cluster_cols, "k", "cluster")
        .groupBy(col("k").cast("int"), "cluster")
        .agg(
            cluster_size.alias("size"),
            (cluster_size * sum(var_pop(name) for name in z_score_cols)).alias(
                "within"
            ),
            (cluster_size * sum(avg(name) ** 2 for name in z_score_cols)).alias(
                "between"
            ),
        )
    )
    totals = cluster_stats.groupBy("k").agg(
        F.sum("size").alias("listings"),
        F.sum(col("within") + col("between")).alias("total_ss"),
        F.sum("within").alias("within_ss"),
    )
    return totals.withColumn("explained", 1 - try_divide("within_ss", "total_ss"))


def profile_clusters(assignments: DataFrame) -> DataFrame:
    """Return each cluster's size, means and most common fuel and city, breaking ties by name."""
    metrics = {
        "listings": count("*"),
        "titled_listings": count("title"),
        **{f"avg_{name}": avg(name) for name in ("price", "engine", "time_to_sell")},
    }
    # Grouping sets compute the cluster totals and the per-fuel and per-city counts in one pass.
    grouping_sets = [["cluster"], ["cluster", "fuel"], ["cluster", "city"]]
    aggregates = assignments.groupingSets(grouping_sets, "cluster", "fuel", "city").agg(
        *[metric.alias(name) for name, metric in metrics.items()],
        *[(grouping(name) == 0).alias(f"by_{name}") for name in ("fuel", "city")],
    )
    is_cluster_total = ~col("by_fuel") & ~col("by_city")
    most_common = [
        F.min(when(col(f"by_{name}"), struct(-col("listings"), name)))[name]
        for name in ("fuel", "city")
    ]
    cluster_metrics = [F.max(when(is_cluster_total, col(name))) for name in metrics]
    profile = aggregates.groupBy("cluster").agg(*cluster_metrics, *most_common)
    return profile.toDF("cluster", *metrics, "top_fuel", "top_city")


def cluster_summary(
    assignments: DataFrame, labels: Sequence[str] = SEGMENT_LABELS
) -> DataFrame:
    """Format ``profile_clusters`` as a labelled, rounded report that counts only titled listings."""
    return (
        profile_clusters(assignments)
        .select(
            "cluster",
            get(lit(list(labels)), "cluster").alias("cluster_label"),
            col("titled_listings").alias("listings"),
            round_even(col("avg_price"), 0).try_cast("bigint").alias("avg_price"),
            round_even(col("avg_engine"), 1).alias("avg_engine"),
            round_even(col("avg_time_to_sell"), 1).alias("avg_time_to_sell"),
            "top_fuel",
            "top_city",
        )
        .orderBy("cluster")
    )


def sample_listings(listings: DataFrame, size: int = 5, seed: int = SEED) -> DataFrame:
    """Sample ``size`` listings uniformly without replacement."""
    sort_key = seeded_uniform(col("listing_id"), "sample", seed)
    return listings.orderBy(sort_key, "listing_id").limit(size)


def _compute_scaling_stats(
    rows: DataFrame, names: Sequence[str]
) -> dict[str, tuple[float, float]]:
    def mean_and_stddev(name: str) -> Column:
        # Use a constant column's exact value as its mean to avoid floating-point summation error.
        mean = when(F.min(name) == F.max(name), F.min(name)).otherwise(avg(name))
        return struct(mean, stddev_pop(name)).alias(name)

    return rows.select(*map(mean_and_stddev, names)).first().asDict() if names else {}


def _build_weighted_points(
    listings: DataFrame, feature_space: FeatureSpace
) -> tuple[DataFrame, int]:
    """Return the distinct feature vectors, with listing counts as ``weight``, and their number.

    Asking prices and engine sizes repeat often, so there are far fewer points than listings, and
    weighted k-means on those points optimizes the same objective.
    """
    points = checkpoint_dataframe(
        listings.groupBy(*feature_space.features).agg(
            count("*").alias("weight"), F.sum("price").alias("price_total")
        )
    )
    point_count = points.count()
    return (
        repartition_for_fitting(
            feature_space.encode(points), feature_space.features, point_count
        ),
        point_count,
    )


def _fit_best_kmeans(
    points: DataFrame, k: int, seed: int, tolerance: float
) -> _KMeansFit:
    """Run k-means several times and return the lowest-cost fit with no empty clusters."""

    def fit_model(attempt: int, init_steps: int = 2) -> KMeansModel:
        estimator = KMeans(
            k=k, weightCol="weight", maxIter=MAX_ITERATIONS, tol=tolerance
        )
        model = estimator.setSeed(seed + attempt).setInitSteps(init_steps).fit(points)
        if model.summary.numIter >= MAX_ITERATIONS:
            log.warning(
                "k-means with k=%d has not converged in %d iterations",
                k,
                MAX_ITERATIONS,
            )
        return model

    models = run_concurrently(
        points.sparkSession,
        *[partial(fit_model, attempt) for attempt in range(RESTARTS)],
    )
    for model in sorted(models, key=lambda model: round(model.summary.trainingCost, 6)):
        fit = _summarize_fit(model, points)
        if len(fit.by_price) == k:
            return fit
    # Retry with more init steps: each extreme outlier can consume one, leaving too few centroids.
    return _summarize_fit(fit_model(RESTARTS, init_steps=2 * k), points)


def _summarize_fit(model: KMeansModel, points: DataFrame) -> _KMeansFit:
    mean_price = (F.sum("price_total") / F.sum("weight")).alias("price")
    clusters = model.transform(points).groupBy("prediction").agg(mean_price).collect()
    clusters.sort(key=lambda cluster: (cluster.price, cluster.prediction))
    return _KMeansFit(model, [cluster.prediction for cluster in clusters])
