"""Random forest model that predicts a listing's days to sell."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
    try_divide,
    var_pop,
    when,
)

from forecourt.functions.draws import SEED, seeded_uniform
from forecourt.functions.numbers import finite_or_null
from forecourt.operators import eligibility
from forecourt.operators.binned_forest import BinnedForest, ForestParams
from forecourt.operators.eligibility import filter_eligible
from forecourt.operators.features import (
    VectorLayout,
    exact_medians,
    repartition_for_fitting,
    with_category_values,
)
from forecourt.operators.joins import join_lookup
from forecourt.session import run_concurrently
from forecourt.sources import files
from forecourt.sources.scratch import staged

NUMBERS = ("price", "engine", "mileage", "model_year")
CATEGORIES = ("city", "transmission")
LABEL = "time_to_sell"

TEST_SHARE = 0.2

# Target-encoding smoothing: a pseudo-count of listings at the global mean, which regularizes rare
# categories.
CATEGORY_PRIOR = 50

# Number of folds for out-of-fold target encoding. Each fold is encoded from the others' labels.
FOLDS = 5

# Ratio between consecutive log-scale price bins. MLlib's default quantile bins would be wider than
# any markdown for the cheapest and most expensive cars.
PRICE_STEP = 1.05

# MLlib needs about 1 KB per training row. Above this row count, the same kind of forest is trained
# on packed rows with BinnedForest.
MAX_MLLIB_ROWS = 200_000

_INPUTS = [f"{name}_input" for name in (*NUMBERS, *CATEGORIES)]


def train_test_split(
    listings: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Return training-eligible listings with a deterministic ``is_test`` flag keyed on their ID."""
    is_test = seeded_uniform(col("listing_id"), "split", seed) < test_fraction
    return filter_eligible(listings, eligibility.TRAINING_REQUIREMENTS).withColumn(
        "is_test", is_test
    )


def build_one_hot_features(listings: DataFrame) -> DataFrame:
    """Build all listings' feature vectors, fitting medians and categories on the eligible ones."""
    train_df = filter_eligible(listings, eligibility.TRAINING_REQUIREMENTS)
    medians, layout = run_concurrently(
        listings.sparkSession,
        partial(exact_medians, train_df, NUMBERS),
        partial(VectorLayout.learn, train_df, NUMBERS, CATEGORIES, drop_first=False),
    )
    return layout.encode(listings.withColumns(_impute_with_medians(medians)))


@dataclass(frozen=True)
class SellTimeModel:
    """A fitted random forest and its feature preprocessing state.

    Categories are target-encoded as an ``effect``: the smoothed difference between their mean time
    to sell and the global mean. This matches how a regression tree orders categories for splits
    and keeps the model at six features, whereas one-hot encoding would slow it down with every new
    spelling of a city. Training uses out-of-fold encodings, since a rare spelling would otherwise
    leak the listing's own label.
    """

    forest: RandomForestRegressionModel | BinnedForest
    effects: DataFrame
    medians: dict[str, float]
    label_range: tuple[float, float]

    @classmethod
    def train(
        cls,
        train_df: DataFrame,
        params: ForestParams = ForestParams(),
        seed: int = SEED,
    ) -> "SellTimeModel | None":
        """Fit on all of ``train_df``, or return None if empty. Features and label must be non-null."""
        fold = floor(FOLDS * seeded_uniform(col("listing_id"), "fold", seed)).alias(
            "fold"
        )
        train_df = staged(
            train_df.select("listing_id", fold, *NUMBERS, *CATEGORIES, LABEL)
        )
        row_count, label_mean, *label_range = train_df.select(
            count("*"), avg(LABEL), F.min(LABEL), F.max(LABEL)
        ).first()
        if not row_count:
            return None
        effects, effects_by_fold = _fit_target_encoding(train_df, label_mean)
        regressor = RandomForestRegressor(
            labelCol=LABEL,
            numTrees=params.trees,
            maxDepth=params.depth,
            maxBins=params.bins,
            minInstancesPerNode=params.min_rows_per_leaf,
            featureSubsetStrategy="all",
            cacheNodeIds=True,
            maxMemoryInMB=_histogram_memory_mb(train_df.sparkSession),
            seed=seed,
        )

        def fit_forest() -> RandomForestRegressionModel | BinnedForest:
            encoded = train_df
            for name in CATEGORIES:
                lookup = effects_by_fold.filter(col("feature") == name).drop("feature")
                encoded = join_lookup(
                    encoded, lookup.toDF(name, "fold", f"{name}_effect"), [name, "fold"]
                )
            examples = _add_features(encoded, dict.fromkeys(NUMBERS))
            if row_count > MAX_MLLIB_ROWS:
                examples = examples.select(
                    "listing_id", *_INPUTS, col(LABEL).cast("double")
                )
                return BinnedForest.fit(staged(examples), _INPUTS, LABEL, params, seed)
            examples = examples.select("listing_id", "features", LABEL)
            return regressor.fit(
                repartition_for_fitting(examples, ["listing_id"], row_count)
            )

        forest, medians = run_concurrently(
            train_df.sparkSession, fit_forest, partial(exact_medians, train_df, NUMBERS)
        )
        return cls(forest, effects, medians, tuple(label_range))

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add ``predicted_days`` and an ``imputed`` flag for rows with a median-imputed feature."""
        min_days, max_days = map(lit, self.label_range)
        clipped_days = greatest(min_days, least(max_days, col("prediction")))
        missing_flags = [
            finite_or_null(col(name).cast("double")).isNull() for name in NUMBERS
        ]
        encoded = with_category_values(listings, self.effects, CATEGORIES, "effect")
        return self.forest.transform(_add_features(encoded, self.medians)).select(
            *listings.columns,
            greatest(*missing_flags).alias("imputed"),
            clipped_days.alias("predicted_days"),
        )

    def save(self, path: str) -> None:
        """Write the model and its preprocessing state to a new directory."""
        spark = self.effects.sparkSession
        stats = spark.range(1, numPartitions=1).select(
            struct(*[lit(self.medians[name]).alias(name) for name in NUMBERS]).alias(
                "medians"
            ),
            lit(list(self.label_range)).alias("label_range"),
        )
        if isinstance(self.forest, BinnedForest):
            save_forest = partial(self.forest.save, spark, f"{path}/binned_forest")
        else:
            save_forest = partial(self.forest.save, f"{path}/forest")
        run_concurrently(
            spark,
            save_forest,
            partial(self.effects.write.parquet, f"{path}/effects"),
            partial(stats.write.parquet, f"{path}/numbers"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SellTimeModel":
        """Load a model written by ``save``."""
        if files.exists(spark, f"{path}/binned_forest"):
            load_forest = partial(BinnedForest.load, spark, f"{path}/binned_forest")
        else:
            load_forest = partial(RandomForestRegressionModel.load, f"{path}/forest")
        forest, effects, stats = run_concurrently(
            spark,
            load_forest,
            lambda: spark.read.parquet(f"{path}/effects"),
            lambda: spark.read.parquet(f"{path}/numbers").first(),
        )
        return cls(forest, effects, stats.medians.asDict(), tuple(stats.label_range))


def compute_r_squared(predictions: DataFrame) -> DataFrame:
    """Return SSE, SST and R-squared for the "test" and "train" splits, even if a split is empty."""

    def aggregate_split(split: str, in_split: Column) -> Column:
        label = when(in_split, col(LABEL))
        error = label - col("predicted_days")
        return struct(
            lit(split).alias("split"),
            count(label).alias("listings"),
            coalesce(F.sum(error * error), lit(0.0)).alias("sse"),
            coalesce(var_pop(label) * count(label), lit(0.0)).alias("sst"),
        )

    split_metrics = array(
        aggregate_split("test", col("is_test")),
        aggregate_split("train", ~col("is_test")),
    )
    splits = predictions.agg(split_metrics.alias("splits")).select(inline("splits"))
    return splits.withColumn("r2", 1 - try_divide("sse", "sst"))


def compute_errors_by_snapshot(scored_sales: DataFrame) -> DataFrame:
    """Return error metrics for each snapshot's sales. Positive ``bias`` means overpredicted days."""
    error = col("predicted_days") - col(LABEL)
    return scored_sales.groupBy("as_of").agg(
        count("*").alias("sales"),
        avg(LABEL).alias("avg_time_to_sell"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        (1 - try_divide(avg(error * error), var_pop(LABEL))).alias("r2"),
    )


def _impute_with_medians(medians: dict[str, float | None]) -> dict[str, Column]:
    return {
        name: coalesce(
            finite_or_null(col(name).cast("double")), lit(median).cast("double")
        )
        for name, median in medians.items()
    }


def _fit_target_encoding(
    train_df: DataFrame, label_mean: float
) -> tuple[DataFrame, DataFrame]:
    """Return each category's target encoding over all rows, and its out-of-fold encodings."""
    category_window = Window.partitionBy("feature", "value")
    residual_sum = F.sum("excess").over(category_window)
    smoothed_count = F.sum("count").over(category_window) + CATEGORY_PRIOR
    out_of_fold = (residual_sum - col("excess")) / (smoothed_count - col("count"))
    fold_stats = staged(
        train_df.unpivot(["fold", LABEL], list(CATEGORIES), "feature", "value")
        .groupBy("feature", "value", "fold")
        .agg(F.sum(col(LABEL) - label_mean).alias("excess"), count("*").alias("count"))
        .withColumns(
            {
                "effect": F.round(residual_sum / smoothed_count, 6),
                "outside": F.round(out_of_fold, 6),
            }
        )
    )
    effects = fold_stats.select("feature", "value", "effect").distinct()
    return effects, fold_stats.select("feature", "value", "fold", "outside")


def _histogram_memory_mb(spark: SparkSession) -> int:
    """Return the histogram memory budget: a quarter of the per-task heap, up to MLlib's default.

    A larger budget lets a task aggregate more nodes at once, so each tree level takes fewer passes.
    """
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local":
        heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
        task_slots = sc.defaultParallelism
    else:
        heap_bytes = sc._jsc.getConf().getSizeAsBytes("spark.executor.memory", "1g")
        task_slots = int(spark.conf.get("spark.executor.cores", "8"))
    return min(max((heap_bytes >> 20) // task_slots // 4, 16), 256)


def _add_features(listings: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Assemble the ``features`` vector. Null and unseen categories are encoded as zero."""
    feature_exprs = _impute_with_medians(medians) | {
        name: coalesce(col(f"{name}_effect"), lit(0.0)) for name in CATEGORIES
    }
    feature_exprs["price"] = floor(
        log(PRICE_STEP, greatest(feature_exprs["price"], lit(1.0)))
    )
    input_cols = {
        f"{name}_input": expr.cast("double") for name, expr in feature_exprs.items()
    }
    prepared = listings.withColumns(input_cols)
    return VectorAssembler(inputCols=_INPUTS, outputCol="features").transform(prepared)
