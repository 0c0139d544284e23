"""Crawl quality and market reports built from the snapshot history."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import (
    cleaning,
    crawl_health,
    history,
    lifecycle,
    market,
    sell_speed,
)
from forecourt.plans.ledger import read_comparisons
from forecourt.sources.tables import read_table


def snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit crawls for empty, late or truncated data and missing IDs, which cause false sales."""
    crawl_runs = read_table(spark, data_dir, "crawl_runs")
    return crawl_health.snapshot_health(_read_cards(spark, data_dir), crawl_runs)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scraped values by field, text pattern and parsing outcome."""
    return cleaning.cleaning_audit(_read_cards(spark, data_dir))


def market_flow_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, still-present and sold listings per city and snapshot."""
    return lifecycle.market_flow_by_city(read_comparisons(spark, data_dir))


def returned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find false sales: listings that disappeared, were marked as sold, and later reappeared."""
    master = read_table(spark, data_dir, "listing_master", optional=True)
    return lifecycle.returned_listings(_read_cards(spark, data_dir), master)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price decreases and increases between snapshots."""
    return lifecycle.price_changes(_read_cards(spark, data_dir))


def markdown_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed sell time at each markdown level with the heuristic estimate."""
    return history.markdown_effect(_read_cards(spark, data_dir))


def sell_time_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's survival curve (share unsold by day), censoring unsold listings."""
    return history.sell_time_survival(read_comparisons(spark, data_dir))


def fast_movers_from_snapshots(
    spark: SparkSession, data_dir: str, top_n: int = sell_speed.TOP_MOVERS
) -> DataFrame:
    """Rank each month's fastest-selling models using the sales observed in the snapshots."""
    sales = lifecycle.get_observed_sales(read_comparisons(spark, data_dir))
    return sell_speed.rank_fastest(sell_speed.compute_monthly_sell_speed(sales), top_n)


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of listings and models per city and week."""
    return market.estimate_distinct_listings(_read_cards(spark, data_dir))


def _read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_snapshots")
