"""Tests for the binned random forest used on large tables, against MLlib and known labels."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql.functions import avg, desc

from forecourt.operators import binned_forest, sell_time_model
from forecourt.operators.binned_forest import BinnedForest, ForestParams
from forecourt.operators.sell_time_model import SellTimeModel
from tests.support import listings, to_sorted_tuples

FEATURE_COLUMNS = ["x", "y", "same"]


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    monkeypatch.setattr(binned_forest, "BLOCK_ROWS", 500)
    monkeypatch.setattr(binned_forest, "SLICE_BLOCKS", 3)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    x = rng.random(3_000)
    y = rng.integers(0, 7, 3_000).astype(float)
    label = np.sin(6 * x) * y + rng.normal(size=3_000)
    columns = {"id": range(3_000), "x": x, "y": y, "same": 1.0, "label": label}
    return spark.createDataFrame(pd.DataFrame(columns))


def collect_predictions(model, df) -> list[float]:
    return [
        row[1]
        for row in sorted(model.transform(df).select("id", "prediction").collect())
    ]


def traverse_tree(tree, bins) -> np.ndarray:
    nodes = np.zeros(bins.shape[1], int)
    for _ in range(tree.depth):
        nodes = tree.left[nodes] + (
            bins[tree.input[nodes], range(len(nodes))] > tree.cut[nodes]
        )
    return nodes


def test_single_tree_without_bootstrap_matches_mllib(rows, monkeypatch):
    monkeypatch.setattr(binned_forest, "_TIMES_DRAWN", np.ones(1 << 16, np.uint8))
    forest = BinnedForest.fit(
        rows, FEATURE_COLUMNS, "label", ForestParams(1, 5, 300, 60), 42
    )
    features_df = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform(rows)
    mllib_tree = DecisionTreeRegressor(
        maxDepth=5, maxBins=300, minInstancesPerNode=60
    ).fit(features_df)
    assert collect_predictions(forest, rows) == pytest.approx(
        collect_predictions(mllib_tree, features_df)
    )


def test_only_smaller_sibling_is_aggregated_from_rows(rows, monkeypatch):
    monkeypatch.setattr(binned_forest, "_TIMES_DRAWN", np.ones(1 << 16, np.uint8))
    original_next_splits = binned_forest._next_splits
    levels = []

    def spy_next_splits(slices, parents, trees, aggregated_nodes, *args):
        levels.append((trees[0], aggregated_nodes[0]))
        return original_next_splits(slices, parents, trees, aggregated_nodes, *args)

    monkeypatch.setattr(binned_forest, "_next_splits", spy_next_splits)
    forest = BinnedForest.fit(rows, FEATURE_COLUMNS, "label", ForestParams(1, 10), 42)
    predictions_pdf = forest.transform(rows).toPandas()
    bins = binned_forest._bin_features(
        [predictions_pdf[name] for name in FEATURE_COLUMNS], forest.edges
    )
    assert len(levels) == 10
    for tree, aggregated_nodes in levels[1:]:
        node_sizes = np.bincount(traverse_tree(tree, bins))[tree.first_open :]
        assert (
            node_sizes[aggregated_nodes].tolist()
            == node_sizes.reshape(-1, 2).min(1).tolist()
        )
    leaf_means = predictions_pdf.groupby(traverse_tree(forest.trees[0], bins))[
        "label"
    ].transform("mean")
    assert predictions_pdf["prediction"].tolist() == pytest.approx(leaf_means.tolist())


@pytest.mark.parametrize("count", [1, 64, 1_001])
def test_bitset_traversal_matches_naive_traversal(count):
    rng = np.random.default_rng(count)
    no_cut = np.int32([binned_forest._NO_CUT])
    trees = [binned_forest._Tree(np.intp([0]), no_cut, np.intp([0]), np.zeros(1))]
    for _ in range(11):
        nodes = np.arange(trees[-1].first_open, len(trees[-1].left))
        nodes = nodes[nodes % 7 != 5]
        features, thresholds = (rng.integers(0, high, len(nodes)) for high in (20, 300))
        splits = {
            "node": nodes,
            "input": features,
            "cut": thresholds,
            "below": thresholds,
            "above": thresholds,
        }
        trees.append(trees[-1].grown(pa.table(splits)))
    bins = rng.integers(0, 300, (20, count), np.uint16)
    actual = [
        get_leaves(np.arange(count))
        for get_leaves in binned_forest._TreeTraversal(trees).through(bins)
    ]
    assert np.array_equal(actual, [traverse_tree(tree, bins) for tree in trees])


def test_bootstrap_varies_by_tree_and_is_independent_of_row_order(rows):
    forest, reordered_forest = (
        BinnedForest.fit(df, FEATURE_COLUMNS, "label", ForestParams(3, 2), 42)
        for df in (rows, rows.orderBy(desc("x")).repartition(3))
    )
    assert collect_predictions(forest, rows) == collect_predictions(
        reordered_forest, rows
    )
    assert len({tree.mean.tobytes() for tree in forest.trees}) == 3
    bootstrap_weights = binned_forest._TIMES_DRAWN
    assert (bootstrap_weights.mean(), bootstrap_weights.var()) == pytest.approx(
        (1, 1), abs=1e-3
    )


def test_constant_feature_predicts_label_mean(spark, rows, tmp_path):
    BinnedForest.fit(rows, ["same"], "label", ForestParams(2, 3), 42).save(
        spark, str(tmp_path)
    )
    label_mean = rows.select(avg("label")).first()[0]
    loaded_forest = BinnedForest.load(spark, str(tmp_path))
    assert collect_predictions(loaded_forest, rows) == pytest.approx(
        [label_mean] * 3_000
    )


def test_large_training_set_uses_binned_forest_and_model_round_trips(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sell_time_model, "MAX_MLLIB_ROWS", 100)
    monkeypatch.setattr(RandomForestRegressor, "fit", None)
    cars = [
        {"price": price, "city": city, "time_to_sell": price / 1e5 + delay}
        for price in (1e6, 3e6)
        for city, delay in (("Osk", 0), ("Ulm", 50))
    ]
    model = SellTimeModel.train(
        listings(spark, cars * 250), ForestParams(trees=4, depth=3)
    )
    model.save(str(tmp_path))
    scoring_df = listings(spark, [*cars, {"price": None, "city": "Unseen"}])
    *known, unseen = model.predict(scoring_df).orderBy("listing_id").collect()
    assert [row.predicted_days for row in known] == pytest.approx([10, 60, 30, 80])
    assert unseen.imputed and 10 <= unseen.predicted_days <= 80
    loaded_model = SellTimeModel.load(spark, str(tmp_path))
    assert to_sorted_tuples(loaded_model.predict(scoring_df)) == to_sorted_tuples(
        model.predict(scoring_df)
    )
