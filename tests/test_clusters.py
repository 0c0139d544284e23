"""Tests for market segmentation, against a reference k-means implementation in NumPy."""

import numpy as np
import pandas as pd
import pytest

from forecourt.operators import clusters, eligibility
from forecourt.plans import segments
from forecourt.sources.warehouse import read_listings
from tests.support import read_export, listings, to_sorted_tuples


def build_feature_matrix(pdf: pd.DataFrame, categorical_cols=()) -> np.ndarray:
    numeric = pdf[["price", "engine"]]
    one_hot = [pd.get_dummies(pdf[name], drop_first=True) for name in categorical_cols]
    return np.hstack(
        [(numeric - numeric.mean()) / numeric.std(ddof=0), *one_hot]
    ).astype(float)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (points**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1)
    return np.maximum(squared_norms - 2 * points @ centroids.T, 0)


def compute_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            min_distances = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=min_distances / min_distances.sum())]
            )
        for _ in range(40):
            centroids = compute_centroids(
                points, squared_distances(points, centroids).argmin(axis=1)
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def assert_good_clusters(pdf: pd.DataFrame, categorical_cols=()) -> None:
    points = build_feature_matrix(pdf, categorical_cols)
    labels = pdf.cluster.to_numpy()
    assert sorted(set(labels)) == [0, 1, 2, 3, 4]
    assert pdf.groupby("cluster").price.mean().is_monotonic_increasing
    assert (
        pdf.groupby(["price", "engine", *categorical_cols]).cluster.nunique().max() == 1
    )
    distances = squared_distances(points, compute_centroids(points, labels))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert distances[np.arange(len(pdf)), labels].sum() <= 1.15 * best_kmeans_cost(
        points, 5
    )


@pytest.fixture(scope="module")
def usable(spark, medium):
    return eligibility.filter_eligible(
        read_listings(spark, medium), eligibility.CLUSTERS_REQUIREMENTS
    )


@pytest.fixture(scope="module")
def assigned(usable) -> pd.DataFrame:
    return clusters.assign_clusters(usable.repartition(5)).toPandas()


def test_clusters_are_near_optimal_and_independent_of_row_order(
    spark, medium, assigned, tmp_path
):
    assert_good_clusters(assigned)
    rerun_df = segments.cluster_listings(spark, medium, tmp_path)
    assert to_sorted_tuples(rerun_df) == to_sorted_tuples(
        assigned[rerun_df.columns].itertuples(index=False)
    )
    assert len(read_export(spark, tmp_path, "cluster_assignments")) == len(assigned)


def test_clusters_on_all_features(spark, rough):
    clustered_pdf = segments.cluster_listings_mixed(spark, rough).toPandas()
    assert_good_clusters(clustered_pdf, ["city", "transmission"])


def test_summary_matches_cluster_assignments(spark, medium, assigned):
    summary = segments.cluster_summary(spark, medium).orderBy("cluster").collect()
    for row, (cluster_id, members) in zip(
        summary, assigned.groupby("cluster"), strict=True
    ):
        assert row[:3] == (
            cluster_id,
            clusters.SEGMENT_LABELS[cluster_id],
            members.title.count(),
        )
        assert row.avg_price == round(members.price.mean())
        assert row[4:6] == (
            round(members.engine.mean(), 1),
            round(members.time_to_sell.mean(), 1),
        )
        assert row[6:] == (members.fuel.mode()[0], members.city.mode()[0])


def test_profile_includes_listings_below_price_floor(spark, small):
    requirements = eligibility.CLUSTERS_REQUIREMENTS.with_floor(None)
    prices = (
        eligibility.filter_eligible(read_listings(spark, small), requirements)
        .toPandas()
        .price
    )
    profile_pdf = (
        segments.cluster_profile_all_prices(spark, small).orderBy("cluster").toPandas()
    )
    assert prices.min() < 100_000 and profile_pdf.listings.sum() == len(prices)
    assert np.average(
        profile_pdf.avg_price, weights=profile_pdf.listings
    ) == pytest.approx(prices.mean())
    assert profile_pdf.avg_price.is_monotonic_increasing


def test_sweep_cost_is_near_optimal_for_each_k(spark, medium, assigned):
    points = build_feature_matrix(assigned)
    sweep = to_sorted_tuples(segments.cluster_count_sweep(spark, medium))
    assert [row[0] for row in sweep] == [2, 3, 4, 5, 6, 7, 8]
    for k, count, total_ss, within_ss, explained in sweep:
        assert (count, total_ss) == (len(points), pytest.approx((points**2).sum()))
        assert within_ss == pytest.approx(best_kmeans_cost(points, k), rel=0.15)
        assert explained == pytest.approx(1 - within_ss / total_ss)


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_clusters_few_well_separated_points(spark, distinct):
    prices = [1e6 * 1_000.0**exponent for exponent in range(distinct)]
    listings_df = listings(
        spark, [{"price": price, "engine": 0.1} for price in prices + prices[:1] * 500]
    )
    cluster_ids = [
        row.cluster
        for row in clusters.assign_clusters(listings_df).orderBy("price").collect()
    ]
    assert cluster_ids == sorted(cluster_ids) and set(cluster_ids) == set(
        range(min(distinct, 5))
    )


def test_warns_only_when_kmeans_does_not_converge(spark, caplog, monkeypatch):
    listings_df = listings(
        spark, [{"price": 1e6 + n * n, "engine": 1e3 + n % 7} for n in range(200)]
    )
    clusters.assign_clusters(listings_df)
    assert "converged" not in caplog.text
    monkeypatch.setattr(clusters, "MAX_ITERATIONS", 1)
    clusters.assign_clusters(listings_df)
    assert "has not converged" in caplog.text


def test_sweep_caps_k_at_distinct_point_count(spark):
    listings_df = listings(spark, [{"price": price} for price in (1e6, 1e6, 2e6, 9e6)])
    sweep = clusters.sweep_cluster_counts(listings_df).orderBy("k").collect()
    assert [(row.k, row.total_ss) for row in sweep] == [(2, 4), (3, 4)]
    assert sweep[0].within_ss == pytest.approx(2 / 3 / np.var([1, 1, 2, 9]))
    assert sweep[1].explained == pytest.approx(1)


def test_one_hot_encoding_drops_first_category(spark):
    listings_df = listings(
        spark, [{"price": 1e6, "city": "b"}, {"price": 3e6, "city": "B"}] * 2
    )
    encoded_df = clusters.FeatureSpace.learn(listings_df, clusters.ALL_FEATURES).encode(
        listings_df
    )
    vectors = {tuple(row.features.toArray()) for row in encoded_df.collect()}
    assert vectors == {(-1, 0, 1), (1, 0, 0)}
    categorical_df = clusters.assign_clusters(listings_df, ["city", "transmission"])
    assert set(to_sorted_tuples(categorical_df.select("city", "cluster"))) == {
        ("b", 0),
        ("B", 1),
    }
    identical_df = clusters.assign_clusters(
        listings(spark, [{}, {}]), ["city", "transmission"]
    )
    assert to_sorted_tuples(identical_df.select("cluster")) == [(0,), (0,)]


@pytest.mark.parametrize(
    "features", [["price"], ["price", "price"], ["price", "mileage"]]
)
def test_requires_two_distinct_supported_features(usable, features):
    with pytest.raises(ValueError, match="at least two"):
        clusters.assign_clusters(usable, features)


def test_sample_depends_only_on_seed(spark, medium, usable, assigned):
    sample = dict(
        to_sorted_tuples(
            segments.sample_listings(spark, medium).select("listing_id", "cluster")
        )
    )
    assert len(sample) == 5
    assert sample.items() <= dict(zip(assigned.listing_id, assigned.cluster)).items()
    for seed in (42, 43):
        sampled_rows = clusters.sample_listings(
            usable.repartition(3), seed=seed
        ).collect()
        assert ({row.listing_id for row in sampled_rows} == set(sample)) == (seed == 42)
