"""Markdown simulation using the heuristic that time to sell scales with the square of the price."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, explode, lit

from forecourt.functions.numbers import round_for_comparison, snap_to_zero
from forecourt.operators import eligibility
from forecourt.operators.eligibility import filter_eligible, impute_cost_basis
from forecourt.operators.ranking import first_per_key

# Markdown percentages to simulate for per-listing scenarios and per-title curves.
SCENARIO_MARKDOWNS = (0, 5, 10, 15, 20)
CURVE_MARKDOWNS = (0, 3, 6, 9, 12, 15)

# The dealer's target time to sell, in days.
TARGET_DAYS = 30


def explode_markdowns(df: DataFrame, markdowns: Sequence[float]) -> DataFrame:
    """Explode each row into one row per distinct ``markdown_pct``."""
    if not markdowns or not all(0 <= markdown < 100 for markdown in markdowns):
        raise ValueError(
            f"markdowns are percentages from 0 to below 100, not {markdowns}"
        )
    return df.withColumn("markdown_pct", explode(lit(sorted(set(markdowns)))))


def price_multiplier() -> Column:
    """Return the fraction of the price remaining after applying ``markdown_pct``."""
    return 1 - col("markdown_pct") / 100


def build_markdown_scenarios(
    listings: DataFrame, markdowns: Sequence[float] = SCENARIO_MARKDOWNS
) -> DataFrame:
    """Simulate each listing's price, sell time, profit and margin (share of price) per markdown."""
    new_price = col("price") * price_multiplier()
    profit = snap_to_zero(new_price - col("cost_basis"), 1e-6)
    eligible_listings = filter_eligible(
        impute_cost_basis(listings), eligibility.MARKDOWN_REQUIREMENTS
    )
    return explode_markdowns(eligible_listings, markdowns).select(
        "listing_id",
        "markdown_pct",
        "title",
        col("price").alias("original_price"),
        new_price.alias("new_price"),
        (col("time_to_sell") * price_multiplier() * price_multiplier()).alias(
            "simulated_sell_time"
        ),
        profit.alias("profit"),
        (profit / new_price).alias("margin"),
    )


def select_best_scenario_per_title(
    scenarios: DataFrame, target_days: float = TARGET_DAYS
) -> DataFrame:
    """Return each title's highest-margin scenario that sells within ``target_days``."""
    is_within_target = round_for_comparison(col("simulated_sell_time")) <= target_days
    order_by = [
        round_for_comparison(col("margin")).desc(),
        "listing_id",
        "markdown_pct",
    ]
    candidates = scenarios.dropna(subset=["title", "margin"]).filter(is_within_target)
    other_cols = [name for name in scenarios.columns if name != "title"]
    return first_per_key(candidates, ["title"], order_by).select("title", *other_cols)


def compute_markdown_curve(
    listings: DataFrame, markdowns: Sequence[float] = CURVE_MARKDOWNS
) -> DataFrame:
    """Compute each title's mean sell time and mean margin (percent of price) at each markdown.

    Both means factor into a listing-dependent term and a markdown-dependent term, so the listings
    are aggregated only once, regardless of the number of markdowns.
    """
    title_means = (
        filter_eligible(impute_cost_basis(listings), eligibility.COMPLETE_REQUIREMENTS)
        .groupBy("title")
        .agg(
            avg("time_to_sell").alias("days"),
            avg(col("cost_basis") / col("price")).alias("cost_share"),
        )
    )
    return explode_markdowns(title_means, markdowns).select(
        "title",
        "markdown_pct",
        snap_to_zero(col("days") * price_multiplier() * price_multiplier()).alias(
            "avg_sell_time"
        ),
        snap_to_zero(100 * (1 - col("cost_share") / price_multiplier())).alias(
            "avg_margin"
        ),
    )


def recommend_markdown(
    curve: DataFrame, target_days: float = TARGET_DAYS, min_margin: float | None = None
) -> DataFrame:
    """Return each title's markdown with the highest mean margin that sells within ``target_days``.

    The margin may be negative unless ``min_margin`` is given. Titles with no match are dropped.
    """
    margin = round_for_comparison(col("avg_margin"))
    candidates = curve.filter(round_for_comparison(col("avg_sell_time")) <= target_days)
    if min_margin is not None:
        candidates = candidates.filter(margin >= min_margin)
    recommendations = first_per_key(
        candidates, ["title"], [margin.desc(), "markdown_pct"]
    )
    return recommendations.select(
        "title", "markdown_pct", "avg_sell_time", "avg_margin"
    )
