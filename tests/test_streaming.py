"""Tests that streaming jobs match batch results regardless of batching, late rows or restarts."""

from collections import Counter
from datetime import datetime

import pytest

from forecourt.operators import cleaning, eligibility
from forecourt.plans.sell_time import saved_predictor
from forecourt.schemas import PAGE_CARD_SCHEMA
from forecourt.sources.tables import read_table
from forecourt.sources.warehouse import Warehouse, read_listings
from forecourt.streaming import crawls, crawls_sql, market, market_sql
from tests import brute_force
from tests.support import (
    assert_same_rows,
    append_input_file,
    read_input_rows,
    run_sql,
    stopping_before_publishing,
    to_sorted_tuples,
)


@pytest.fixture
def run_roughly(spark, rough, tmp_path):
    """Return a runner that streams out-of-order input as three files, failing once mid-batch."""

    def run(job, source: str, stop_at: str):
        for name in {"listing_master", "used_cars"} - {source}:
            append_input_file(tmp_path, name, read_input_rows(rough, name))
        rows = read_input_rows(rough, source)
        append_input_file(tmp_path, source, rows[0::3])
        job(spark, tmp_path, tmp_path)
        append_input_file(tmp_path, source, rows[1::3])
        append_input_file(tmp_path, source, rows[2::3])
        with stopping_before_publishing(stop_at):
            job(spark, tmp_path, tmp_path, files_per_batch=1)
        return job(spark, tmp_path, tmp_path, files_per_batch=1)

    return run


@pytest.mark.parametrize(
    ("job", "source", "stop_at", "statements"),
    [
        (
            crawls.incremental_listings,
            "listing_snapshots",
            "exports/master",
            crawls_sql,
        ),
        (
            crawls.stream_first_sightings,
            "listing_snapshots",
            "tables/first_sightings",
            crawls_sql,
        ),
        (
            market.stream_weekly_market,
            "used_cars",
            "tables/live_weekly_market",
            market_sql,
        ),
        (market.stream_fast_movers, "used_cars", "tables/live_fast_movers", market_sql),
    ],
)
def test_stream_matches_reference_sql(
    run_roughly, rough, job, source, stop_at, statements
):
    expected = run_sql(rough, getattr(statements, job.__name__.upper()))
    assert_same_rows(run_roughly(job, source, stop_at), expected)


def test_late_arriving_card_retracts_false_sale(spark, tmp_path):
    def make_card(day: int, listing_id: int) -> dict:
        return {
            "as_of": datetime(2025, 5, day),
            "row_no": listing_id,
            "listing_id": listing_id,
        }

    def run_and_get_listing_state():
        state_df = crawls.incremental_listings(spark, tmp_path, tmp_path).filter(
            "listing_id = 2"
        )
        return to_sorted_tuples(state_df.select("status", "date_posted", "times_sold"))

    on_time_cards = [
        make_card(1, 1),
        make_card(1, 2),
        make_card(2, 1),
        make_card(3, 1),
        make_card(3, 2),
    ]
    append_input_file(tmp_path, "listing_snapshots", on_time_cards)
    assert run_and_get_listing_state() == [("new", datetime(2025, 5, 3), 1)]
    comparisons_table = Warehouse(spark, tmp_path).comparisons
    first_partition = min(comparisons_table.folders().items())

    append_input_file(tmp_path, "listing_snapshots", [make_card(2, 2)])
    assert run_and_get_listing_state() == [("present", datetime(2025, 5, 1), 0)]
    assert min(comparisons_table.folders().items()) == first_partition


def test_stream_listing_cards_writes_cards_and_crawl_metrics(
    spark, run_roughly, rough, tmp_path
):
    metrics_df = run_roughly(
        crawls.stream_listing_cards, "result_pages", "tables/crawl_accounts"
    )
    pages = read_input_rows(rough, "result_pages")
    expected_counts = {}
    for page in pages:
        cards = brute_force.cards([page])
        expected_counts.setdefault(
            (page["as_of"], page["body_type"]), Counter()
        ).update(
            pages=1,
            pages_without_cards=int(not cards),
            cards=len(cards),
            bad_id_cards=len(cards) - len(brute_force.extract_valid_cards([page])),
            untitled_cards=sum(card["title"] is None for card in cards),
        )
    assert_same_rows(
        metrics_df,
        [(*key, *counts.values()) for key, counts in expected_counts.items()],
    )
    stored_df = Warehouse(spark, tmp_path).table("page_cards", PAGE_CARD_SCHEMA).read()
    assert_same_rows(stored_df, map(dict.values, brute_force.cards(pages)))


def test_streaming_scores_match_batch_scores(spark, run_roughly, rough, tmp_path):
    scores_df = run_roughly(
        crawls.stream_sell_time_scores, "listing_snapshots", "tables/sell_time_scores"
    )
    predict = saved_predictor(Warehouse(spark, tmp_path), read_listings(spark, rough))
    cards_df = cleaning.keyed(read_table(spark, rough, "listing_snapshots")).distinct()
    eligible_df = eligibility.filter_eligible(
        cleaning.parse_cards(cards_df), eligibility.PRICE_REQUIREMENTS
    )
    assert_same_rows(scores_df, predict(eligible_df).select(scores_df.columns))
    assert len(Warehouse(spark, tmp_path).sell_time_model.versions()) == 1


def test_cards_are_parsed_before_filtering_and_scoring(spark, tmp_path, monkeypatch):
    captured_plans = []

    def fake_predict(cards_df):
        captured_plans.append(cards_df._jdf.queryExecution().optimizedPlan().toString())
        return cards_df.withColumn("predicted_days", cards_df["mileage"])

    monkeypatch.setattr(crawls, "saved_predictor", lambda *_: fake_predict)
    as_of = datetime(2025, 1, 1)
    card = {
        "as_of": as_of,
        "row_no": 1,
        "listing_id": 7,
        "price": "PKR 200,000",
        "mileage": "5 km",
    }
    invalid_cards = [
        card | {"row_no": 2, "price": "2 lacs"},
        card | {"row_no": 3, "listing_id": None},
    ]
    append_input_file(tmp_path, "listing_snapshots", [card, card, *invalid_cards])
    append_input_file(tmp_path, "used_cars", [{"listing_id": 1}])
    scores_df = crawls.stream_sell_time_scores(spark, str(tmp_path))
    assert to_sorted_tuples(scores_df) == [(as_of, 1, 7, 200_000.0, 5.0)]
    assert len(captured_plans) == 1 and "regexp_replace" not in captured_plans[0]
