"""Tests for the weekly forecasts, using synthetic signals and held-out weeks."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.functions.trend import fit_series
from forecourt.operators import forecast
from forecourt.plans import forecasts, forecasts_sql
from tests.support import assert_same_rows, make_df, run_sql

FIRST_MONDAY = date(2022, 1, 3)


def make_series_df(spark, values_by_week: dict[int, float]):
    rows = [
        ("Varn", "listings", FIRST_MONDAY + timedelta(weeks=week), float(value))
        for week, value in values_by_week.items()
    ]
    return make_df(spark, "city string, metric string, ds date, observed double", rows)


def linear_fit_sse(weeks, values) -> float:
    return float(
        ((np.polynomial.Polynomial.fit(weeks, values, 1)(weeks) - values) ** 2).sum()
    )


def make_trend_and_seasonality(weeks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    trend = 200 + weeks - 3 * np.maximum(weeks - 90, 0)
    return trend, 25 * np.sin(2 * np.pi * weeks * 7 / 365.25)


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(0, 400), st.integers(0, 10**7), min_size=8, max_size=150
    )
)
def test_fit_is_no_worse_than_linear_regression(points):
    weeks, values = np.array(sorted(points.items()), dtype=float).T
    fit = fit_series(np.r_[weeks, weeks[-1] + np.arange(1, 13)], values)
    assert np.isfinite(fit).all() and (fit.half_width >= 0).all()
    sse = (((fit.trend + fit.season)[: len(values)] - values) ** 2).sum()
    assert sse <= 1.000001 * linear_fit_sse(weeks, values) + 1e-6


def test_constant_and_linear_series_are_extrapolated_exactly():
    weeks = np.arange(130.0)
    assert (fit_series(weeks, np.full(118, 4.1e6)).trend == 4.1e6).all()
    fit = fit_series(weeks, 5 + 2 * weeks[:118])
    assert fit.trend + fit.season == pytest.approx(5 + 2 * weeks)


def test_seasonality_requires_two_years_of_history():
    weeks = np.arange(100.0)
    assert not fit_series(weeks, sum(make_trend_and_seasonality(weeks))).season.any()


def test_recovers_synthetic_changepoint_and_seasonality(spark):
    trend, seasonality = make_trend_and_seasonality(np.arange(168))
    noise = np.random.default_rng(0).normal(0, 2, 156)
    history_df = make_series_df(
        spark, dict(enumerate((trend + seasonality)[:156] + noise))
    )

    future_pdf = (
        forecast.forecast_seasonal(history_df)
        .where("is_future")
        .orderBy("ds")
        .toPandas()
    )
    assert future_pdf.yhat.to_numpy() == pytest.approx(
        (trend + seasonality)[156:], abs=4
    )

    components = forecast.decompose_series(history_df).orderBy("ds").toPandas()
    assert np.allclose(
        components.trend + components.season + components.remainder, components.observed
    )
    assert components.season.to_numpy() == pytest.approx(seasonality[:156], abs=3)
    assert list(components.trend_per_week.iloc[[0, -1]]) == pytest.approx(
        [1, -2], abs=0.15
    )
    assert (
        abs(components.slope_change.idxmin() - 90) <= 3
        and 1 <= components.is_turn.sum() <= 3
    )


@pytest.mark.parametrize(
    ("length", "turn"), [(156, 140), (19, 9), (400, 11), (400, 390)]
)
def test_detects_changepoint_at_any_position(length, turn):
    weeks = np.arange(length)
    seasonality = make_trend_and_seasonality(weeks)[1] * (length > 104)
    noise = np.random.default_rng(0).normal(0, 1.5, length)
    fit = fit_series(
        weeks, 2_000 + weeks - 3 * np.maximum(weeks - turn, 0) + seasonality + noise
    )
    assert list(np.flatnonzero(fit.turn)) == pytest.approx([turn], abs=3)


def test_partial_last_week_is_not_a_changepoint():
    counts = np.random.default_rng(0).poisson(300, 156)
    assert not fit_series(np.arange(156), np.r_[counts[:-1], 40.0]).turn.any()


def test_prediction_intervals_maintain_coverage_as_counts_grow():
    rng = np.random.default_rng(0)
    weeks = np.arange(168)
    covered = []
    for _ in range(60):
        counts = rng.poisson(2 + weeks / 2).astype(float)
        fit = fit_series(weeks, counts[:156])
        covered.append(
            (np.abs(counts - fit.trend - fit.season) <= fit.half_width)[156:]
        )
    assert 0.75 <= np.mean(covered) <= 0.87


@pytest.mark.parametrize(
    ("job", "min_weeks"),
    [(forecasts.weekly_forecast, 8), (forecasts.weekly_price_forecast, 10)],
)
def test_forecasts_fit_history_and_have_twelve_week_horizon(
    spark, data_dir, job, min_weeks
):
    result_pdf = job(spark, data_dir).toPandas().sort_values("ds")
    result_pdf["metric"] = result_pdf.get("metric", "avg_price")
    assert (
        (result_pdf.yhat_lower <= result_pdf.yhat)
        & (result_pdf.yhat <= result_pdf.yhat_upper)
    ).all()
    non_constant_histories = []
    for _, series in result_pdf.groupby(["city", "metric"]):
        history, future = series[~series.is_future], series[series.is_future]
        assert len(history) >= min_weeks and future.observed.isna().all()
        assert list(future.ds) == [
            history.ds.max() + timedelta(weeks=n) for n in range(1, 13)
        ]
        baseline_sse = linear_fit_sse(
            history.ds.map(date.toordinal).to_numpy(), history.observed.to_numpy()
        )
        assert (
            (history.yhat - history.observed) ** 2
        ).sum() <= 1.000001 * baseline_sse + 1e-6
        if history.observed.nunique() > 1:
            non_constant_histories.append(history)
    for _, history in pd.concat(non_constant_histories).groupby("metric"):
        assert (
            0.75
            <= history.observed.between(history.yhat_lower, history.yhat_upper).mean()
            <= 0.9
        )


def test_forecast_history_matches_weekly_market(spark, medium):
    expected_sql = f"""
        SELECT city, week, listings::DOUBLE, avg_price FROM ({forecasts_sql.WEEKLY_MARKET})
        QUALIFY count(*) OVER (PARTITION BY city) >= 8"""
    history_df = forecasts.weekly_forecast(spark, medium).where("NOT is_future")
    weekly_df = (
        history_df.groupBy("city", "ds")
        .pivot("metric", list(forecast.METRICS))
        .sum("observed")
    )
    assert_same_rows(weekly_df, run_sql(medium, expected_sql))


def test_backtest_holds_out_last_twelve_calendar_weeks(spark, data_dir):
    expected_sql = f"""
        WITH weeks AS (
            SELECT *, max(week) OVER (PARTITION BY city) - week < 84 AS held_out
            FROM ({forecasts_sql.WEEKLY_MARKET}))
        SELECT city, week, avg_price, arg_max(avg_price, week) FILTER (NOT held_out) OVER by_city
        FROM weeks
        WINDOW by_city AS (PARTITION BY city)
        QUALIFY held_out AND count(*) FILTER (NOT held_out) OVER by_city >= 8"""
    prices_df = forecasts.weekly_forecast_backtest(spark, data_dir).where(
        "metric = 'avg_price'"
    )
    assert_same_rows(
        prices_df.select("city", "ds", "observed", "naive"),
        run_sql(data_dir, expected_sql),
    )


@pytest.mark.parametrize("tables", ["medium", "large"])
def test_forecast_outperforms_naive_baseline_on_held_out_weeks(spark, request, tables):
    backtest_df = forecasts.weekly_forecast_backtest(
        spark, request.getfixturevalue(tables)
    )
    for _, group in backtest_df.toPandas().groupby("metric"):
        assert (group.yhat - group.observed).abs().mean() < (
            group.naive - group.observed
        ).abs().mean()
        assert 0.7 <= group.covered.mean() <= 0.9


def test_backtest_does_not_leak_held_out_data(spark):
    history = {week: week % 3 for week in range(0, 16, 2)}
    results = [
        forecast.backtest_forecast(
            make_series_df(spark, history | {15: value, 26: value})
        )
        .orderBy("ds")
        .toPandas()
        for value in (1, 1_000)
    ]
    unaffected_cols = ["ds", "naive", "yhat", "yhat_lower", "yhat_upper"]
    assert results[0][unaffected_cols].equals(results[1][unaffected_cols])
    assert list(results[0].naive) == [2, 2] and not results[1].covered.any()
    assert forecast.backtest_forecast(
        make_series_df(spark, history | {25: 1})
    ).isEmpty()
