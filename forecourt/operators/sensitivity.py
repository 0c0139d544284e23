"""Sensitivity of time to sell to the asking price."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    regr_slope,
    struct,
    when,
)

from forecourt.functions.numbers import round_even
from forecourt.operators import eligibility
from forecourt.operators.eligibility import filter_eligible, impute_time_to_sell
from forecourt.operators.joins import join_lookup
from forecourt.operators.ranking import top_n_per_group
from forecourt.sources.scratch import staged

# Price change scenarios, in percent.
PRICE_CHANGES = (-5, 0, 5)

# Minimum listings per segment. If fewer than MIN_TITLES titles qualify, segment by fuel instead.
MIN_LISTINGS = 2
MIN_TITLES = 3


def get_eligible_segments(listings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the eligible segments, each with a least-squares fit of time to sell on price.

    Segments by title, falling back to fuel if too few titles have enough listings, or to engine
    size if there is no fuel column. With ``within``, such as ``["city"]``, the segment column is
    chosen per group. ``slope`` is null if a segment has only one distinct price.
    """
    segments = staged(
        _aggregate_segments(listings, within).filter(col("listings") >= MIN_LISTINGS)
    )
    has_enough_titles = count_if(col("segment_by") == "title") >= MIN_TITLES
    segmentation = segments.groupBy(*within).agg(
        when(has_enough_titles, "title")
        .otherwise(_fallback_segment_column(listings))
        .alias("segment_by")
    )
    if within:
        return join_lookup(segments, segmentation, [*within, "segment_by"], "left_semi")
    return segments.filter(col("segment_by") == segmentation.scalar())


def price_sensitivity(
    listings: DataFrame,
    within: Sequence[str] = (),
    pct_changes: Sequence[int] = PRICE_CHANGES,
) -> DataFrame:
    """Predict each segment's days to sell for each percentage change to its mean price."""
    scenarios = [
        struct(
            lit(f"{pct_change}%").alias("price_change"),
            _predict_days(pct_change).alias("predicted_days_to_sell"),
        )
        for pct_change in pct_changes
    ]
    fitted_segments = get_eligible_segments(listings, within).filter(
        col("slope").isNotNull()
    )
    return fitted_segments.select(
        *within, "segment_by", "segment", inline(array(*scenarios))
    )


def sensitivity_matrix(
    listings: DataFrame, pct_changes: Sequence[int] = PRICE_CHANGES
) -> DataFrame:
    """Return ``price_sensitivity`` in wide format for a heat map, one column per price change."""
    fitted_segments = get_eligible_segments(listings).filter(col("slope").isNotNull())
    scenario_cols = [
        _predict_days(pct_change).alias(_column_name(pct_change))
        for pct_change in pct_changes
    ]
    return fitted_segments.select("segment_by", "segment", *scenario_cols)


def top_segments(listings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` title segments and the ``top_n`` fuel segments by listing count."""
    order_by = [desc("listings"), "segment"]
    largest = top_n_per_group(
        _aggregate_segments(listings, ()), ["segment_by"], order_by, top_n, "place"
    )
    return largest.select("segment_by", "place", "segment", "listings")


def _aggregate_segments(listings: DataFrame, within: Sequence[str]) -> DataFrame:
    """Aggregate the listings by title and by the fallback segment column in one pass."""
    segment_cols = [
        col(name).cast("string")
        for name in ("title", _fallback_segment_column(listings))
    ]
    return (
        filter_eligible(listings, eligibility.SENSITIVITY_REQUIREMENTS.plus(*within))
        .withColumn("days", impute_time_to_sell(eligibility.SENSITIVITY_FILL_DAYS))
        .unpivot([*within, "price", "days"], segment_cols, "segment_by", "segment")
        .filter(col("segment").isNotNull())
        .groupBy(*within, "segment_by", "segment")
        .agg(
            count("*").alias("listings"),
            avg("price").alias("avg_price"),
            avg("days").alias("avg_time_to_sell"),
            when(F.min("price") < F.max("price"), regr_slope("days", "price")).alias(
                "slope"
            ),
        )
    )


def _fallback_segment_column(listings: DataFrame) -> str:
    return "fuel" if "fuel" in listings.columns else "engine"


def _predict_days(pct_change: int) -> Column:
    """Predict days to sell. No intercept is needed, as the fit passes through the means."""
    days_delta = col("slope") * col("avg_price") * (pct_change / 100)
    return round_even(col("avg_time_to_sell") + days_delta, 2)


def _column_name(pct_change: int) -> str:
    if pct_change == 0:
        return "days_base"
    return f"days_{'plus' if pct_change > 0 else 'minus'}_{abs(pct_change)}"
