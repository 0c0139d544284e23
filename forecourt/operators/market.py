"""Market-wide aggregations of supply and asking prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    last,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from forecourt.functions.dates import truncate_to_week
from forecourt.functions.text import city_name
from forecourt.operators import eligibility
from forecourt.operators.eligibility import PRICE_FLOOR, filter_eligible
from forecourt.operators.joins import join_lookup
from forecourt.operators.ranking import add_row_numbers

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Distinct counts are exact up to 2**13 values, with a standard error of about 1% above that.
SKETCH_SIZE_LOG2 = 13


def weekly_market(
    listings: DataFrame, price_floor: float | None = PRICE_FLOOR
) -> DataFrame:
    """Compute listing count and mean price per posting week and city. Supports streaming input."""
    return (
        filter_eligible(
            listings, eligibility.FORECAST_REQUIREMENTS.with_floor(price_floor)
        )
        .groupBy(truncate_to_week(col("date_posted")).alias("week"), "city")
        .agg(count("*").alias("listings"), avg("price").alias("avg_price"))
    )


def join_weekly_market_with_fuel(
    listings: DataFrame, fuel_prices: DataFrame
) -> DataFrame:
    """Aggregate listings by week and fuel type, and join the fuel prices as of that Monday.

    ``fuel_prices`` must have one row per ``effective_date``.
    """
    weekly = (
        filter_eligible(
            listings, eligibility.PRICE_REQUIREMENTS.plus("date_posted", "fuel")
        )
        .groupBy(truncate_to_week(col("date_posted")).alias("week"), "fuel")
        .agg(
            count("*").alias("listings"),
            avg("price").alias("avg_price"),
            avg("time_to_sell").alias("avg_time_to_sell"),
        )
    )
    weeks = weekly.select("week").distinct()
    return join_lookup(weekly, _forward_fill_prices(weeks, fuel_prices), ["week"])


def _forward_fill_prices(weeks: DataFrame, fuel_prices: DataFrame) -> DataFrame:
    """Forward-fill fuel prices to each week. The window has at most two rows per calendar day."""
    price_changes = fuel_prices.select(
        col("effective_date").alias("day"), struct(*fuel_prices.columns).alias("prices")
    )
    timeline = price_changes.unionByName(
        weeks.withColumn("day", col("week")), allowMissingColumns=True
    )
    effective_prices = last("prices", ignorenulls=True).over(Window.orderBy("day"))
    return (
        timeline.select("week", effective_prices.alias("prices"))
        .filter(col("week").isNotNull())
        .select("week", "prices.*")
    )


def distinct_choices(listings: DataFrame) -> DataFrame:
    """Return the distinct titles and cities, numbered in code point order within each ``kind``."""
    choices = (
        listings.unpivot([], ["title", "city"], "kind", "choice").dropna().distinct()
    )
    return add_row_numbers(choices, ["kind"], ["choice"], "choice_no")


def compute_price_quantiles(listings: DataFrame) -> DataFrame:
    """Compute approximate p10, p50 and p90 prices and median time to sell for each title."""
    quantiles = (
        filter_eligible(listings, eligibility.PRICE_REQUIREMENTS.plus("title"))
        .groupBy("title")
        .agg(
            count("*").alias("listings"),
            percentile_approx("price", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias(
                "prices"
            ),
            percentile_approx("time_to_sell", 0.5, QUANTILE_ACCURACY).alias("days_p50"),
        )
    )
    price_cols = [
        col("prices")[i].alias(f"price_p{pct}") for i, pct in enumerate((10, 50, 90))
    ]
    return quantiles.select("title", "listings", *price_cols, "days_p50")


def estimate_distinct_listings(cards: DataFrame) -> DataFrame:
    """Count observations and estimate distinct listings and titles per crawl week and city.

    A theta sketch keeps the smallest hashes, so duplicates and row order don't affect the estimate.
    """

    def estimate_distinct(column: str):
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return theta_sketch_estimate(theta_sketch_agg(hashed, SKETCH_SIZE_LOG2))

    return (
        cards.filter(col("listing_id").isNotNull())
        .groupBy(
            truncate_to_week(col("as_of")).alias("week"),
            city_name(col("city")).alias("city"),
        )
        .agg(
            count("*").alias("sightings"),
            estimate_distinct("listing_id").alias("adverts"),
            estimate_distinct("title").alias("titles"),
        )
    )
