"""Tests that the dealer briefing matches the outputs of the jobs it combines."""

from uuid import uuid4

import pytest
from pyspark.sql.functions import first

from forecourt.plans import forecasts, pricing, sell_time, stocking
from forecourt.plans.briefing import dealer_briefing
from forecourt.schemas import LISTING_SCHEMA
from tests.support import assert_same_rows, to_sorted_tuples


@pytest.fixture(scope="module")
def briefing(spark, small):
    return dealer_briefing(spark, small).collect()


def test_briefing_joins_individual_job_outputs(spark, small, briefing):
    rule_markdowns = {
        row[0]: (row[1], row[3])
        for row in pricing.recommend_markdown(spark, small).collect()
    }
    model_markdowns = {
        row[0]: row[1:3]
        for row in sell_time.model_markdown_advice(spark, small).collect()
    }
    weekly_forecast = forecasts.weekly_forecast(spark, small).groupBy("city", "ds")
    weekly_forecast = (
        weekly_forecast.pivot("metric", ["listings", "avg_price"])
        .agg(first("yhat"))
        .orderBy("ds")
    )
    forecast_by_city = {row.city: row[1:] for row in weekly_forecast.collect()}
    expected = [
        (pick.city, pick.pick, pick.model, pick.stock_score)
        + rule_markdowns.get(pick.model, (None,) * 2)
        + model_markdowns.get(pick.model, (None,) * 2)
        + forecast_by_city.get(pick.city, (None,) * 3)
        for pick in stocking.top_inventory_picks(spark, small).collect()
    ]
    assert_same_rows(briefing, expected)
