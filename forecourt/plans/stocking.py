"""Stocking jobs: sell-speed rankings, demand forecasts and inventory recommendations per city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from forecourt.operators import inventory, sell_speed
from forecourt.operators.sell_speed import TOP_MOVERS
from forecourt.sources.warehouse import read_listings


def monthly_sell_speed(
    spark: SparkSession, data_dir: str, by_city: bool = False, min_listings: int = 1
) -> DataFrame:
    """Compute the mean time to sell and the listing count per model and posting month."""
    return sell_speed.compute_monthly_sell_speed(
        read_listings(spark, data_dir), by_city, min_listings
    )


def fast_movers(
    spark: SparkSession, data_dir: str, top_n: int = TOP_MOVERS, min_listings: int = 1
) -> DataFrame:
    """Rank the models that sold fastest in each month."""
    speeds = monthly_sell_speed(spark, data_dir, min_listings=min_listings)
    return sell_speed.rank_fastest(speeds, top_n)


def fast_movers_by_city(
    spark: SparkSession, data_dir: str, top_n: int = TOP_MOVERS, min_listings: int = 1
) -> DataFrame:
    """Rank the models that sold fastest in each city and month."""
    speeds = monthly_sell_speed(
        spark, data_dir, by_city=True, min_listings=min_listings
    )
    return sell_speed.rank_fastest(speeds, top_n)


def sell_speed_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fast-mover groups that meet each minimum group size."""
    return sell_speed.count_groups_by_min_size(read_listings(spark, data_dir))


def fastest_titles_trend(
    spark: SparkSession, data_dir: str, titles: int = 5
) -> DataFrame:
    """Compute the monthly mean time to sell for the fastest-selling models."""
    return sell_speed.fastest_titles_trend(read_listings(spark, data_dir), titles)


def sell_time_by_title(
    spark: SparkSession, data_dir: str, page_size: int = 30
) -> DataFrame:
    """Compute each model's mean time to sell, paginated in title order."""
    return sell_speed.sell_time_by_title(read_listings(spark, data_dir), page_size)


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings per city, model and posting month."""
    return inventory.count_monthly_demand(read_listings(spark, data_dir))


def combo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the (city, model) pairs that have enough listings to estimate demand."""
    return inventory.combo_coverage(read_listings(spark, data_dir))


def popular_combos(
    spark: SparkSession, data_dir: str, min_listings: int = 3
) -> DataFrame:
    """Return the most frequently listed (city, model) pairs."""
    return inventory.get_popular_combos(read_listings(spark, data_dir), min_listings)


def demand_forecast(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    """Forecast next month's listing count for each city and model."""
    return inventory.forecast_demand(read_listings(spark, data_dir), horizon)


def demand_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the demand forecast against a naive last-value baseline."""
    return inventory.backtest_demand_forecast(read_listings(spark, data_dir))


def stock_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each city and model for stocking by a weighted sum of forecast demand and turnover."""
    scores = inventory.compute_stock_scores(demand_forecast(spark, data_dir))
    return scores.orderBy("city", desc_nulls_last("stock_score"), "model")


def top_inventory_picks(
    spark: SparkSession, data_dir: str, picks: int = 5
) -> DataFrame:
    """Select the models with the highest stock scores in each city."""
    return inventory.select_top_picks(
        inventory.compute_stock_scores(demand_forecast(spark, data_dir)), picks
    )
