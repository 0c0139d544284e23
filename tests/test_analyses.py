"""Tests for the stocking and pricing analyses, using hand-computable examples."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from forecourt.operators import (
    eligibility,
    inventory,
    markdowns,
    market,
    sell_speed,
    sensitivity,
)
from forecourt.plans import forecasts, preparation, pricing, snapshot_reports, stocking
from forecourt.plans.expressions_sql import LISTINGS, normalize_city_name
from tests.support import assert_same_rows, make_df, listings, run_sql, to_sorted_tuples


def make_monthly_listings(counts_by_month: dict[int, int], **overrides) -> list[dict]:
    return [
        {"date_posted": datetime(2024, month, 15), **overrides}
        for month, count in counts_by_month.items()
        for _ in range(count)
    ]


def test_price_filter_excludes_floor_and_non_finite_values(spark):
    prices = [100_000.0, 100_001.0, float("nan"), float("inf"), None]
    listings_df = listings(spark, [{"price": price} for price in prices])
    eligible_df = eligibility.filter_eligible(
        listings_df, eligibility.PRICE_REQUIREMENTS
    )
    assert to_sorted_tuples(eligible_df.select("price")) == [(100_001,)]


def test_tied_means_share_a_rank(spark):
    sell_times = [
        ("a", 0.3),
        ("b", 0.1 + 0.2),
        ("c", 7),
        ("d", 9),
        ("e", 11),
        ("e", 11),
        (None, 0),
    ]
    listings_df = listings(
        spark, [{"title": title, "time_to_sell": days} for title, days in sell_times]
    )
    ranked_df = sell_speed.rank_fastest(
        sell_speed.compute_monthly_sell_speed(listings_df)
    )
    assert to_sorted_tuples(ranked_df.select("model_trim", "rank")) == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
        ("d", 3),
    ]
    ranked_df = sell_speed.rank_fastest(
        sell_speed.compute_monthly_sell_speed(listings_df, min_listings=2)
    )
    assert to_sorted_tuples(ranked_df.select("model_trim", "rank")) == [("e", 1)]


def test_sensitivity_falls_back_to_fuel_and_skips_constant_price_segments(spark):
    points = [(1e6, 10), (2e6, 20), (3e6, 36)]
    rows = [{"price": price, "time_to_sell": days} for price, days in points]
    rows += [{"fuel": "CNG", "title": "Mehran", "price": 0.1}] * 3
    assert to_sorted_tuples(sensitivity.price_sensitivity(listings(spark, rows))) == [
        ("fuel", "Petrol", "-5%", 20.7),
        ("fuel", "Petrol", "0%", 22.0),
        ("fuel", "Petrol", "5%", 23.3),
    ]


def test_sensitivity_falls_back_to_engine_without_fuel_column(spark):
    listings_df = listings(spark, [{}, {}, {"engine": 660.0}]).drop("fuel")
    segments_df = sensitivity.get_eligible_segments(listings_df).select(
        "segment_by", "segment", "listings"
    )
    assert to_sorted_tuples(segments_df) == [("engine", "1000.0", 2)]


def test_demand_forecast_skips_missing_months_and_is_non_negative(spark):
    listings_df = listings(
        spark,
        make_monthly_listings({1: 1, 2: 2, 6: 3}, title="rising")
        + make_monthly_listings({1: 5, 2: 1}, title="falling")
        + make_monthly_listings({1: 9}, title="once"),
    )
    columns = ["model", "forecasted_demand"]
    next_month_df = inventory.forecast_demand(listings_df)
    assert to_sorted_tuples(next_month_df.select(columns)) == [
        ("falling", 0),
        ("rising", 4),
    ]
    three_month_df = inventory.forecast_demand(listings_df, horizon=3, min_months=1)
    assert to_sorted_tuples(three_month_df.select(columns)) == [
        ("falling", 0),
        ("once", 9),
        ("rising", 6),
    ]


def test_stock_scores_are_normalized_by_global_maxima(spark):
    forecast_df = make_df(
        spark,
        "city string, model string, forecasted_demand double, avg_time_to_sell double",
        [("Osk", "a", 4.0, 10.0), ("Varn", "a", 1.0, None), ("Varn", "b", 2.0, 20.0)],
    )
    picks_df = inventory.select_top_picks(inventory.compute_stock_scores(forecast_df))
    assert to_sorted_tuples(
        picks_df.select("city", "pick", "model", "stock_score")
    ) == [
        ("Osk", 1, "a", 0.8),
        ("Varn", 1, "b", 0.3),
        ("Varn", 2, "a", None),
    ]


def test_selects_smallest_markdown_that_meets_target(spark):
    listings_df = listings(
        spark, [{"price": 1e6, "cost_basis": 850_000, "time_to_sell": 36}]
    )
    best_df = markdowns.select_best_scenario_per_title(
        markdowns.build_markdown_scenarios(listings_df)
    )
    result_df = best_df.select("markdown_pct", "simulated_sell_time", "margin")
    assert_same_rows(result_df, [(10, 29.16, 1 / 18)])
    curve_df = markdowns.compute_markdown_curve(listings_df)
    assert_same_rows(
        markdowns.recommend_markdown(curve_df), [("Alto", 9, 29.8116, 600 / 91)]
    )
    assert markdowns.recommend_markdown(curve_df, min_margin=7).isEmpty()
    assert markdowns.recommend_markdown(curve_df, target_days=20).isEmpty()
    with pytest.raises(ValueError, match="percentages"):
        markdowns.compute_markdown_curve(listings_df, [100])


def test_cost_basis_is_imputed_only_when_column_is_missing(spark, medium):
    listings_df = listings(spark, [{"cost_basis": None}])
    assert eligibility.impute_cost_basis(listings_df) is listings_df
    assert (
        markdowns.build_markdown_scenarios(listings_df.drop("cost_basis"))
        .dropna()
        .count()
        == 5
    )

    costs_pdf = preparation.fill_cost_basis(spark, medium).toPandas()
    bucket_shares = (
        (costs_pdf.cost_basis / costs_pdf.price - 0.85) // 0.01
    ).value_counts(normalize=True)
    assert sorted(bucket_shares.index) == list(range(10))
    assert (bucket_shares - 0.1).abs().max() < 0.015


def test_fuel_prices_apply_from_effective_date(spark):
    listings_df = listings(
        spark, [{"date_posted": datetime(2024, 1, day)} for day in (7, 8, 15, 22)]
    )
    fuel_prices_df = make_df(
        spark,
        "effective_date date, premier_euro_5 double",
        [(date(2024, 1, 8), 250.0), (date(2024, 1, 16), None)],
    )
    weekly_rows = (
        market.join_weekly_market_with_fuel(listings_df, fuel_prices_df)
        .orderBy("week")
        .collect()
    )
    assert [row.premier_euro_5 for row in weekly_rows] == [None, 250, 250, None]


def test_reports_are_sorted_as_documented(spark, small):
    listing_counts = [
        row.listings for row in stocking.popular_combos(spark, small).collect()
    ]
    assert listing_counts == sorted(listing_counts, reverse=True)
    weeks = [row.week for row in forecasts.weekly_market(spark, small).collect()]
    assert weeks == sorted(weeks)
    sort_keys = [
        (row.city, row.stock_score is None, -(row.stock_score or 0))
        for row in stocking.stock_scores(spark, small).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_approx_price_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    exact_sql = f"""
        SELECT title, list(price ORDER BY price),
            list(time_to_sell ORDER BY time_to_sell) FILTER (time_to_sell IS NOT NULL)
        FROM {LISTINGS} WHERE price > 100000 AND title IS NOT NULL GROUP BY title"""
    quantiles = to_sorted_tuples(pricing.approx_price_quantiles(spark, data_dir))
    for row, (title, prices, days) in zip(
        quantiles, to_sorted_tuples(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert row[:2] == (title, len(prices))
        for estimate, percentile, values in zip(
            row[2:], (10, 50, 90, 50), [prices] * 3 + [days]
        ):
            values = values or [None]
            min_rank = (percentile - 1) * len(values) // 100
            max_rank = (percentile + 1) * len(values) / 100
            assert estimate in values[max(min_rank - 1, 0) : math.ceil(max_rank)]


def test_small_distinct_counts_are_exact(spark, data_dir):
    exact_sql = f"""
        SELECT date_trunc('week', as_of)::DATE, {normalize_city_name("city")}, count(*),
            count(DISTINCT listing_id), count(DISTINCT title)
        FROM listing_snapshots WHERE listing_id IS NOT NULL GROUP BY 1, 2"""
    estimates_df = snapshot_reports.approx_distinct_listings(spark, data_dir)
    assert_same_rows(estimates_df, run_sql(data_dir, exact_sql))


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    snapshots_df = spark.range(200_000, numPartitions=1).select(
        lit("2025-01-01").cast("timestamp_ntz").alias("as_of"),
        lit("Varn").alias("city"),
        col("id").alias("listing_id"),
        (col("id") % 30_000).cast("string").alias("title"),
    )
    baseline = market.estimate_distinct_listings(snapshots_df).first()
    duplicated = market.estimate_distinct_listings(
        snapshots_df.union(snapshots_df).repartition(5)
    ).first()
    assert (baseline.adverts, baseline.titles) == (
        duplicated.adverts,
        duplicated.titles,
    )
    assert (baseline.adverts, baseline.titles) == pytest.approx(
        (200_000, 30_000), rel=0.04
    )
