"""Dealer briefing that combines stock recommendations, markdowns and market forecasts."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from forecourt.operators import forecast, inventory, markdowns, market, model_markdowns
from forecourt.operators.eligibility import filter_by_values
from forecourt.operators.joins import join_lookup
from forecourt.plans.market_database import read_database_listings
from forecourt.plans.sell_time import get_model_warehouse, saved_predictor
from forecourt.session import run_concurrently
from forecourt.sources.database import Database
from forecourt.sources.scratch import staged
from forecourt.sources.tables import repartition_for_parallelism
from forecourt.sources.warehouse import read_listings


def dealer_briefing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    city: str | None = None,
    title: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Return each city's top stock picks with recommended markdowns and a market outlook.

    Each pick includes the rule-based markdown, the saved model's markdown, and its city's forecast
    for the final week of the horizon; unavailable values are null. ``city`` and ``title`` filter
    the full result, and forecasts and markdowns are computed only for the matching rows.
    If ``database`` is given, listings are read from it instead of ``data_dir``.
    """
    if database:
        listings = read_database_listings(spark, database)
    else:
        listings = read_listings(spark, data_dir)
    # Scores are normalized by the maximum across all cities, so filter only after scoring.
    all_picks = inventory.select_top_picks(
        inventory.compute_stock_scores(inventory.forecast_demand(listings))
    )
    picks, predict = run_concurrently(
        spark,
        partial(staged, filter_by_values(all_picks, city=city, model=title)),
        partial(saved_predictor, get_model_warehouse(listings, output_dir), listings),
    )
    titles = picks.select(col("model").alias("title")).distinct()
    picked_listings = join_lookup(
        repartition_for_parallelism(filter_by_values(listings, title=title)),
        titles,
        ["title"],
        "left_semi",
    )
    rule_markdowns = markdowns.recommend_markdown(
        markdowns.compute_markdown_curve(picked_listings)
    ).select(
        col("title").alias("model"),
        col("markdown_pct").alias("rule_markdown_pct"),
        col("avg_margin").alias("rule_margin"),
    )
    forest_curve = model_markdowns.model_markdown_curve(picked_listings, predict)
    forest_markdowns = markdowns.recommend_markdown(forest_curve).select(
        col("title").alias("model"),
        col("markdown_pct").alias("forest_markdown_pct"),
        col("avg_sell_time").alias("forest_sell_time"),
    )
    briefing = picks.select("city", "pick", "model", "stock_score")
    for lookup in (
        rule_markdowns,
        forest_markdowns,
        _build_market_outlook(filter_by_values(listings, city=city)),
    ):
        briefing = join_lookup(briefing, lookup, lookup.columns[:1])
    return briefing


def _build_market_outlook(listings: DataFrame) -> DataFrame:
    def get_final_forecast(metric: str) -> Column:
        return max_by("yhat", when(col("metric") == metric, col("ds")))

    weekly_forecast = forecast.forecast_seasonal(
        forecast.build_weekly_series(market.weekly_market(listings))
    )
    return weekly_forecast.groupBy("city").agg(
        F.max("ds").alias("outlook_week"),
        get_final_forecast("listings").alias("outlook_listings"),
        get_final_forecast("avg_price").alias("outlook_price"),
    )
