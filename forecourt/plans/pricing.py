"""Pricing jobs: price statistics, price sensitivity and markdown recommendations.

The optional ``title`` and ``city`` arguments filter the listings at read time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import comparables, markdowns, market, sensitivity
from forecourt.operators.eligibility import filter_by_values
from forecourt.operators.markdowns import CURVE_MARKDOWNS, TARGET_DAYS
from forecourt.sources.scratch import staged
from forecourt.sources.warehouse import Warehouse, read_listings


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate low, median and high prices and the median sell time per model."""
    return market.compute_price_quantiles(read_listings(spark, data_dir))


def comparable_prices(
    spark: SparkSession,
    data_dir: str,
    count: int = comparables.NUM_COMPARABLES,
    title: str | None = None,
) -> DataFrame:
    """Compare each unsold listing's price with the sold cars of its model nearest in mileage."""
    listings = filter_by_values(read_listings(spark, data_dir), title=title)
    return comparables.comparable_prices(listings, count)


def eligible_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments used for price sensitivity, with their size, means and slope."""
    return sensitivity.get_eligible_segments(read_listings(spark, data_dir))


def top_segments(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the largest model and fuel segments available for price sensitivity analysis."""
    return sensitivity.top_segments(read_listings(spark, data_dir), places)


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each model's days to sell change when its price falls or rises by 5%."""
    return sensitivity.price_sensitivity(read_listings(spark, data_dir))


def price_sensitivity_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price sensitivity per city, falling back to fuel segments if it has too few models."""
    return sensitivity.price_sensitivity(
        read_listings(spark, data_dir), within=["city"]
    )


def sensitivity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot price sensitivity to one column per price change, for use in a heat map."""
    return sensitivity.sensitivity_matrix(read_listings(spark, data_dir))


def markdown_scenarios(
    spark: SparkSession,
    data_dir: str,
    title: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """Simulate each listing's price, sell time, profit and margin at five markdown levels."""
    listings = filter_by_values(read_listings(spark, data_dir), title=title, city=city)
    return markdowns.build_markdown_scenarios(listings)


def best_markdown_per_title(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_days: float = TARGET_DAYS,
    title: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """Select and export each model's highest-margin scenario that sells within ``target_days``."""
    scenarios = markdown_scenarios(spark, data_dir, title, city)
    best_scenarios = staged(
        markdowns.select_best_scenario_per_title(scenarios, target_days)
    )
    Warehouse(spark, output_dir).export("best_markdowns", best_scenarios)
    return best_scenarios


def markdown_curve(
    spark: SparkSession,
    data_dir: str,
    steps: Sequence[float] = CURVE_MARKDOWNS,
    title: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """Compute each model's mean sell time and mean margin at each markdown level."""
    listings = filter_by_values(read_listings(spark, data_dir), title=title, city=city)
    return markdowns.compute_markdown_curve(listings, steps)


def recommend_markdown(
    spark: SparkSession,
    data_dir: str,
    steps: Sequence[float] = CURVE_MARKDOWNS,
    target_days: float = TARGET_DAYS,
    min_margin: float | None = None,
    title: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """Recommend the markdown per model that meets ``target_days`` at the highest mean margin."""
    curve = markdown_curve(spark, data_dir, steps, title, city)
    return markdowns.recommend_markdown(curve, target_days, min_margin)
