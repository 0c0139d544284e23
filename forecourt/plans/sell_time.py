"""Training, evaluation and scoring jobs for the sell-time model.

The model is saved under ``output_dir``. If that is not set, jobs in the same Spark application
share a saved model until the listings' input files change. The ``title`` and ``city`` arguments
filter only the listings to score, never the training data.
"""

import logging
from collections.abc import Sequence
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.operators import (
    eligibility,
    lifecycle,
    markdowns,
    model_markdowns,
    sell_time_model,
)
from forecourt.operators.eligibility import filter_eligible, filter_by_values
from forecourt.operators.markdowns import TARGET_DAYS
from forecourt.operators.model_markdowns import DEFAULT_COST, MODEL_MARKDOWNS, Predictor
from forecourt.operators.sell_time_model import ForestParams, SellTimeModel
from forecourt.plans.ledger import read_comparisons
from forecourt.session import run_concurrently
from forecourt.sources import files
from forecourt.sources.scratch import get_application_dir
from forecourt.sources.tables import repartition_for_parallelism
from forecourt.sources.warehouse import Warehouse, read_listings

log = logging.getLogger(__name__)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the listings eligible for training to a deterministic 80/20 train/test split."""
    split = sell_time_model.train_test_split(read_listings(spark, data_dir))
    return split.select("listing_id", "is_test")


def sell_time_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish imputed, one-hot feature vectors and return their contents as scalar columns."""
    encoded = sell_time_model.build_one_hot_features(read_listings(spark, data_dir))
    slot_columns = [f"{name}_slot" for name in sell_time_model.CATEGORIES]
    vectors = encoded.select(
        "listing_id", *sell_time_model.NUMBERS, *slot_columns, "width", "features"
    )
    return (
        Warehouse(spark, output_dir)
        .publish("sell_time_features", vectors)
        .drop("features")
    )


def train_sell_time_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depth: int = ForestParams.depth,
    bins: int = ForestParams.bins,
    min_rows_per_leaf: int = ForestParams.min_rows_per_leaf,
) -> DataFrame:
    """Train, evaluate and save the sell-time model, and return its train and test predictions."""
    listings = read_listings(spark, data_dir)
    params = ForestParams(depth=depth, bins=bins, min_rows_per_leaf=min_rows_per_leaf)
    predict = retrain_model(get_model_warehouse(listings, output_dir), listings, params)
    predictions = predict(
        sell_time_model.train_test_split(repartition_for_parallelism(listings))
    )
    return predictions.select("listing_id", "is_test", "time_to_sell", "predicted_days")


def sell_time_r2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the model's R-squared on the training and test sets."""
    listings, predict = _load_listings_and_predictor(spark, data_dir, output_dir)
    return sell_time_model.compute_r_squared(
        predict(sell_time_model.train_test_split(listings))
    )


def sell_time_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure model drift as the prediction error on the sales observed by each later crawl.

    Listings stored with a time to sell are excluded, as they may be in the training set.
    """
    listings = read_listings(spark, data_dir)
    predict = saved_predictor(get_model_warehouse(listings, output_dir), listings)
    sales = lifecycle.get_observed_sales(read_comparisons(spark, data_dir))
    training_ids = filter_eligible(listings, eligibility.TRAINING_REQUIREMENTS).select(
        "listing_id"
    )
    unseen_sales = filter_eligible(sales, eligibility.PRICE_REQUIREMENTS).join(
        training_ids, "listing_id", "left_anti"
    )
    return sell_time_model.compute_errors_by_snapshot(predict(unseen_sales))


def score_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the saved model and predict days to sell for every listing."""
    listings, predict = _load_listings_and_predictor(spark, data_dir, output_dir)
    return predict(listings).select("listing_id", "imputed", "predicted_days")


def model_markdown_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cost: float = DEFAULT_COST,
    steps: Sequence[float] = MODEL_MARKDOWNS,
    title: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """Compute each title's mean predicted sell time and mean margin at each markdown level."""
    listings, predict = _load_listings_and_predictor(spark, data_dir, output_dir)
    filtered_listings = filter_by_values(listings, title=title, city=city)
    return model_markdowns.model_markdown_curve(filtered_listings, predict, cost, steps)


def model_markdown_advice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cost: float = DEFAULT_COST,
    steps: Sequence[float] = MODEL_MARKDOWNS,
    target_days: float = TARGET_DAYS,
    min_margin: float | None = None,
    title: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """Recommend the highest-margin markdown per title that is predicted to meet ``target_days``."""
    curve = model_markdown_curve(spark, data_dir, output_dir, cost, steps, title, city)
    return markdowns.recommend_markdown(curve, target_days, min_margin)


def unsold_stock_markdowns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_days: float = TARGET_DAYS,
    title: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """Find the smallest markdown predicted to sell each unsold listing within ``target_days``."""
    listings, predict = _load_listings_and_predictor(spark, data_dir, output_dir)
    filtered_listings = filter_by_values(listings, title=title, city=city)
    return model_markdowns.recommend_unsold_markdowns(
        filtered_listings, predict, target_days
    )


def retrain_model(
    warehouse: Warehouse, listings: DataFrame, params: ForestParams = ForestParams()
) -> Predictor:
    """Fit the model on the training split of ``listings`` and overwrite the saved model.

    The test-set R-squared is logged and published to the ``sell_time_accuracy`` table.
    """
    split = sell_time_model.train_test_split(listings)
    model = SellTimeModel.train(split.filter(~col("is_test")), params)
    if model is None:
        log.warning("no listing is fit for training, so there is no sell-time model")
        return _predict_empty
    metrics = sell_time_model.compute_r_squared(model.predict(split.filter("is_test")))
    test_metrics = metrics.filter(col("split") == "test")
    _, metrics_row = run_concurrently(
        warehouse.spark,
        lambda: warehouse.sell_time_model.publish(model.save, replaces=True),
        lambda: warehouse.publish("sell_time_accuracy", test_metrics).first(),
    )
    log.info(
        "sell-time model: R-squared %s on %d held-out listings",
        metrics_row.r2,
        metrics_row.listings,
    )
    return model.predict


def saved_predictor(warehouse: Warehouse, listings: DataFrame) -> Predictor:
    """Return the saved model's predictor, first training on ``listings`` if no model exists."""
    if not warehouse.sell_time_model.exists():
        retrain_model(warehouse, listings)
    saved_versions = warehouse.sell_time_model.current()
    if not saved_versions:
        return _predict_empty
    return SellTimeModel.load(warehouse.spark, saved_versions[-1].path).predict


def get_model_warehouse(listings: DataFrame, output_dir: str | None) -> Warehouse:
    """Return the model's warehouse: ``output_dir``, or a path keyed by a hash of the input files."""
    spark = listings.sparkSession
    if output_dir:
        return Warehouse(spark, output_dir)
    # Tables change by adding or removing files. Only single-file tables are overwritten in place.
    paths = sorted(listings.inputFiles())
    file_state = (
        files.list_file_stats(spark, unquote(paths[0])) if len(paths) == 1 else paths
    )
    fingerprint = sha256(repr(file_state).encode()).hexdigest()[:16]
    return Warehouse(spark, f"{get_application_dir(spark)}/model-{fingerprint}")


def _load_listings_and_predictor(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, Predictor]:
    listings = read_listings(spark, data_dir)
    predict = saved_predictor(get_model_warehouse(listings, output_dir), listings)
    return repartition_for_parallelism(listings), predict


def _predict_empty(listings: DataFrame) -> DataFrame:
    return listings.withColumns(
        {"imputed": lit(False), "predicted_days": lit(0.0)}
    ).limit(0)
