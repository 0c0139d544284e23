"""Data preparation steps for the stored listings, each exposed as a table for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.functions.draws import SEED
from forecourt.functions.numbers import finite_or_null
from forecourt.functions.text import city_name
from forecourt.operators import eligibility, market
from forecourt.operators.eligibility import filter_eligible, impute_time_to_sell
from forecourt.sources.warehouse import read_listings


def valid_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which analyses each listing is eligible for."""
    return eligibility.compute_eligibility_flags(read_listings(spark, data_dir))


def normalize_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each listing's city name to its canonical spelling."""
    city = col("city")
    return read_listings(spark, data_dir).select(
        "listing_id", city.alias("raw_city"), city_name(city).alias("city")
    )


def fill_sell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing times to sell with deterministic whole days, and flag the imputed rows."""
    return read_listings(spark, data_dir).select(
        "listing_id",
        finite_or_null(col("time_to_sell")).isNull().alias("filled"),
        impute_time_to_sell(eligibility.FAST_MOVER_FILL_DAYS).alias(
            "days_for_fast_movers"
        ),
        impute_time_to_sell(eligibility.SENSITIVITY_FILL_DAYS).alias(
            "days_for_sensitivity"
        ),
    )


def fill_cost_basis(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Impute each listing's dealer cost from its price, as for a table with no cost data."""
    eligible = filter_eligible(
        read_listings(spark, data_dir), eligibility.MARKDOWN_REQUIREMENTS
    )
    return eligibility.impute_cost_basis(eligible.select("listing_id", "price"), seed)


def distinct_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct titles and cities for dashboard filters."""
    return market.distinct_choices(read_listings(spark, data_dir))
