"""Stocking recommendations based on forecast demand and turnover per model and city."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    lag,
    row_number,
    struct,
    try_divide,
    when,
)

from forecourt.functions.dates import truncate_to_month
from forecourt.functions.numbers import round_even, snap_to_zero
from forecourt.operators import eligibility
from forecourt.operators.eligibility import Needs, filter_eligible
from forecourt.operators.ranking import top_n_per_group

# Weights of the two stock score components.
DEMAND_WEIGHT = 0.6
TURNOVER_WEIGHT = 0.4

# A linear fit requires at least two points.
MIN_MONTHS = 2

_CITY_TITLE_KEYS = ("city", "title")


def count_monthly_demand(listings: DataFrame) -> DataFrame:
    """Count listings per city, title and posting month."""
    return _index_monthly_counts(listings).select(
        *_CITY_TITLE_KEYS, "month", "listing_count"
    )


def combo_coverage(listings: DataFrame) -> DataFrame:
    """Count city-title pairs: in total, with at least five listings, and with fewer."""
    return (
        filter_eligible(listings, eligibility.INVENTORY_REQUIREMENTS)
        .groupBy(*_CITY_TITLE_KEYS)
        .count()
        .agg(
            F.count("*").alias("combos"),
            count_if(col("count") >= 5).alias("combos_5_or_more"),
            count_if(col("count") < 5).alias("combos_under_5"),
        )
    )


def get_popular_combos(listings: DataFrame, min_listings: int = 3) -> DataFrame:
    """Return city-title pairs with at least ``min_listings`` listings, by descending count."""
    return (
        filter_eligible(listings, Needs(_CITY_TITLE_KEYS))
        .groupBy(*_CITY_TITLE_KEYS)
        .agg(F.count("*").alias("listings"))
        .filter(col("listings") >= min_listings)
        .orderBy(desc("listings"))
    )


def forecast_demand(
    listings: DataFrame, horizon: int = 1, min_months: int = MIN_MONTHS
) -> DataFrame:
    """Extrapolate the linear trend of each city-title pair's monthly counts by ``horizon`` months.

    Months without listings are skipped, not counted as zero.
    """
    num_months = F.count("*")
    count = col("listing_count")
    demand = _extrapolate_linear_trend(
        num_months, F.sum(count), F.sum(col("position") * count), horizon
    )
    avg_time_to_sell = try_divide(F.sum("days_total"), F.sum("days_known"))
    return (
        _index_monthly_counts(listings)
        .groupBy(*_CITY_TITLE_KEYS)
        .agg(
            num_months.cast("int").alias("observed_months"),
            demand.alias("forecasted_demand"),
            round_even(avg_time_to_sell, 1).alias("avg_time_to_sell"),
        )
        .filter(col("observed_months") >= min_months)
        .withColumnRenamed("title", "model")
    )


def backtest_demand_forecast(listings: DataFrame) -> DataFrame:
    """Compute the MAE of the demand forecast and of a last-value baseline per city and month.

    Running sums fit each month's trend on the preceding months in a single pass.
    """
    month_window = Window.partitionBy(*_CITY_TITLE_KEYS).orderBy("month")
    preceding_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    position = col("position")
    count = col("listing_count")
    sum_y = F.sum(count).over(preceding_window)
    sum_xy = F.sum(position * count).over(preceding_window)
    forecast = _extrapolate_linear_trend(position, sum_y, sum_xy)
    errors = _index_monthly_counts(listings).withColumns(
        {
            "error": F.abs(forecast - count),
            "naive_error": F.abs(lag(count).over(month_window) - count),
        }
    )
    return (
        errors.filter(position >= MIN_MONTHS)
        .groupBy("city", "month")
        .agg(
            F.count("*").alias("forecasts"),
            snap_to_zero(avg("error")).alias("mae"),
            snap_to_zero(avg("naive_error")).alias("naive_mae"),
        )
    )


def compute_stock_scores(forecast: DataFrame) -> DataFrame:
    """Score each ``forecast_demand`` row, normalizing by the global max demand and time to sell."""
    demand = col("forecasted_demand")
    avg_time_to_sell = col("avg_time_to_sell")
    max_values = forecast.select(
        struct(F.max(demand).alias("demand"), F.max(avg_time_to_sell).alias("days"))
    )
    component_scores = forecast.withColumn("highest", max_values.scalar()).select(
        "city",
        "model",
        demand,
        avg_time_to_sell,
        try_divide(demand, col("highest.demand")).alias("demand_score"),
        (1 - try_divide(avg_time_to_sell, col("highest.days"))).alias("turnover_score"),
    )
    score = DEMAND_WEIGHT * col("demand_score") + TURNOVER_WEIGHT * col(
        "turnover_score"
    )
    return component_scores.withColumn("stock_score", round_even(score, 3))


def select_top_picks(scores: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each city's top rows from ``compute_stock_scores``, breaking ties by model name."""
    order_by = [desc_nulls_last("stock_score"), "model"]
    return top_n_per_group(scores, ["city"], order_by, top_n, "pick").select(
        "city", "pick", "model", "forecasted_demand", "avg_time_to_sell", "stock_score"
    )


def _index_monthly_counts(listings: DataFrame) -> DataFrame:
    """Aggregate by city, title and month, with a zero-based ``position`` over observed months."""
    position = (
        row_number().over(Window.partitionBy(*_CITY_TITLE_KEYS).orderBy("month")) - 1
    )
    return (
        filter_eligible(listings, eligibility.INVENTORY_REQUIREMENTS)
        .groupBy(
            *_CITY_TITLE_KEYS, truncate_to_month(col("date_posted")).alias("month")
        )
        .agg(
            F.count("*").alias("listing_count"),
            F.sum("time_to_sell").alias("days_total"),
            F.count("time_to_sell").alias("days_known"),
        )
        .withColumn("position", position.cast("bigint"))
    )


def _extrapolate_linear_trend(
    n: Column, sum_y: Column, sum_xy: Column, horizon: int = 1
) -> Column:
    """Extrapolate the least-squares fit of counts y at x = 0 to n - 1 by ``horizon`` steps.

    These x values make the fit a ratio of integers, so it doesn't depend on summation order.
    A single count is carried forward, and negative results are clamped to zero.
    """
    scaled_variance = n * n - 1.0
    trend_term = 3.0 * (2 * sum_xy - (n - 1) * sum_y) * (n + 2 * horizon - 1)
    prediction = coalesce(
        try_divide(sum_y * scaled_variance + trend_term, n * scaled_variance),
        sum_y.cast("double"),
    )
    return when(prediction < 1e-9, 0.0).otherwise(prediction)
