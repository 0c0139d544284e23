"""Evaluate markdowns with the sell-time model, scoring all price scenarios in one pass."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct, when

from forecourt.operators import eligibility
from forecourt.operators.eligibility import filter_eligible, impute_cost_basis
from forecourt.operators.lifecycle import filter_unsold
from forecourt.operators.markdowns import (
    TARGET_DAYS,
    explode_markdowns,
    price_multiplier,
)

# Candidate markdowns in percent, and the default cost used when the dealer does not provide one.
MODEL_MARKDOWNS = (0, 5, 10, 15)
DEFAULT_COST = 100_000.0

Predictor = Callable[[DataFrame], DataFrame]


def model_markdown_curve(
    listings: DataFrame,
    predict: Predictor,
    cost: float = DEFAULT_COST,
    markdowns: Sequence[float] = MODEL_MARKDOWNS,
) -> DataFrame:
    """Return the mean predicted sell time and margin (percent of cost) per title and markdown."""
    if cost <= 0:
        raise ValueError(f"the cost must be positive, not {cost}")
    eligible = filter_eligible(
        listings, eligibility.TRAINING_REQUIREMENTS.with_floor(None).plus("title")
    )
    return (
        predict(_apply_markdowns(eligible, markdowns))
        .groupBy("title", "markdown_pct")
        .agg(
            count("*").alias("listings"),
            avg("predicted_days").alias("avg_sell_time"),
            avg(100 * (col("price") - cost) / cost).alias("avg_margin"),
        )
    )


def recommend_unsold_markdowns(
    listings: DataFrame,
    predict: Predictor,
    target_days: float = TARGET_DAYS,
    markdowns: Sequence[float] = MODEL_MARKDOWNS,
) -> DataFrame:
    """Return the smallest markdown predicted to sell each unsold listing within ``target_days``.

    The recommendation columns are null if no markdown meets the target. ``margin_pct`` is a
    percentage of the cost.
    """
    unsold = filter_unsold(
        filter_eligible(impute_cost_basis(listings), eligibility.PRICE_REQUIREMENTS)
    )
    predicted_days = col("predicted_days")
    cost = col("cost_basis")
    recommendation = struct(
        "markdown_pct",
        col("price").alias("new_price"),
        predicted_days,
        when(cost > 0, 100 * (col("price") - cost) / cost).alias("margin_pct"),
    )
    return (
        predict(
            _apply_markdowns(
                unsold.withColumn("asking_price", col("price")), [0, *markdowns]
            )
        )
        .groupBy("listing_id", col("asking_price").alias("price"))
        .agg(
            F.max(when(col("markdown_pct") == 0, predicted_days)).alias("current_days"),
            F.min(when(predicted_days <= target_days, recommendation)).alias("advice"),
        )
        .select("listing_id", "price", "current_days", "advice.*")
    )


def _apply_markdowns(listings: DataFrame, markdowns: Sequence[float]) -> DataFrame:
    return explode_markdowns(listings, markdowns).withColumn(
        "price", col("price") * price_multiplier()
    )
