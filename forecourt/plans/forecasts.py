"""Weekly supply and price aggregates and forecasts per city.

If ``city`` is given, only that city's listings are read and only its series are fitted.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import forecast, market
from forecourt.operators.eligibility import PRICE_FLOOR, filter_by_values
from forecourt.operators.forecast import HORIZON_WEEKS
from forecourt.sources.warehouse import read_listings


def weekly_market(
    spark: SparkSession, data_dir: str, city: str | None = None
) -> DataFrame:
    """Return each city's weekly supply and mean asking price, ordered by week."""
    return _load_weekly_market(spark, data_dir, city).orderBy("week", "city")


def weekly_forecast(
    spark: SparkSession,
    data_dir: str,
    weeks: int = HORIZON_WEEKS,
    city: str | None = None,
) -> DataFrame:
    """Forecast each city's weekly supply and mean price, with 80% prediction intervals."""
    return forecast.forecast_seasonal(_load_weekly_series(spark, data_dir, city), weeks)


def weekly_price_forecast(
    spark: SparkSession,
    data_dir: str,
    weeks: int = HORIZON_WEEKS,
    city: str | None = None,
) -> DataFrame:
    """Forecast each city's weekly mean price without applying the price floor."""
    prices = forecast.build_weekly_series(
        _load_weekly_market(spark, data_dir, city, price_floor=None), ["avg_price"]
    )
    return forecast.forecast_seasonal(prices, weeks, min_weeks=10).drop("metric")


def weekly_trend_forecast(
    spark: SparkSession,
    data_dir: str,
    weeks: int = HORIZON_WEEKS,
    city: str | None = None,
) -> DataFrame:
    """Forecast each city's weekly supply and mean price with a linear trend."""
    return forecast.forecast_linear_trend(
        _load_weekly_series(spark, data_dir, city), weeks
    )


def weekly_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    weeks: int = HORIZON_WEEKS,
    city: str | None = None,
) -> DataFrame:
    """Backtest the forecast on each city's last weeks against a naive last-value baseline."""
    return forecast.backtest_forecast(_load_weekly_series(spark, data_dir, city), weeks)


def weekly_forecast_components(
    spark: SparkSession, data_dir: str, city: str | None = None
) -> DataFrame:
    """Decompose each city's series into trend, seasonality and residual, and find changepoints."""
    return forecast.decompose_series(_load_weekly_series(spark, data_dir, city))


def _load_weekly_market(
    spark: SparkSession,
    data_dir: str,
    city: str | None,
    price_floor: float | None = PRICE_FLOOR,
) -> DataFrame:
    return market.weekly_market(
        filter_by_values(read_listings(spark, data_dir), city=city), price_floor
    )


def _load_weekly_series(
    spark: SparkSession, data_dir: str, city: str | None
) -> DataFrame:
    return forecast.build_weekly_series(_load_weekly_market(spark, data_dir, city))
