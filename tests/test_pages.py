"""Tests for parsing stored HTML pages. All pages defined here are synthetic."""

import random
import sys
from datetime import datetime

import pytest
from forecourt.operators import crawl_chains
from forecourt.plans import stored_pages
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_export,
    read_input_rows,
    table,
    to_sorted_tuples,
)

CRAWL_TIME = datetime(2025, 1, 1)
BASE_URL = "https://cars.example"


def make_result_pages(spark, html_by_path: dict[str, str | None]):
    rows = [
        {"page_id": i, "as_of": CRAWL_TIME, "url": f"{BASE_URL}/{path}", "html": html}
        for i, (path, html) in enumerate(html_by_path.items())
    ]
    return rows, table(spark, "result_pages", rows)


def make_start_page(paths) -> str:
    items = "".join(f'<li><a title="Any" href="/{path}">x</a></li>' for path in paths)
    return f'<div id="browesBTSlider"><ul class="browse-listing">{items}</ul></div>'


def make_next_link(path) -> str:
    return f'<a rel="next" href="/{path}">Next</a>'


def test_listing_cards(spark, data_dir):
    expected = brute_force.cards(read_input_rows(data_dir, "result_pages"))
    assert_same_rows(
        stored_pages.listing_cards(spark, data_dir), map(dict.values, expected)
    )


def test_page_links(spark, data_dir):
    inputs = read_input_rows(data_dir, "result_pages"), read_input_rows(
        data_dir, "portal_pages"
    )
    assert_same_rows(
        stored_pages.page_links(spark, data_dir), brute_force.page_links(*inputs)
    )


def test_new_car_specs(spark, data_dir, tmp_path):
    expected = brute_force.new_car_specs(read_input_rows(data_dir, "model_pages"))
    assert_same_rows(stored_pages.new_car_specs(spark, data_dir, tmp_path), expected)
    assert len(read_export(spark, tmp_path, "new_car_specs")) == len(expected)


def test_crawl_page_chains(spark, data_dir):
    expected = brute_force.trace_page_chains(read_input_rows(data_dir, "result_pages"))
    assert_same_rows(stored_pages.crawl_page_chains(spark, data_dir), expected)


def test_query_parameters_are_not_decoded_as_html_entities(spark):
    second_path = "p?page=2&region=north&currency=pkr&copy=1"
    third_path = "p?a=1&b=<&c=©"
    html_by_path = {
        "": make_start_page(["p"]),
        "p": make_next_link(second_path),
        third_path: "The end",
    }
    pages_df = make_result_pages(
        spark, html_by_path | {second_path: make_next_link("p?a=1&amp;b=&#60;&c=&copy")}
    )[1]
    chain_df = crawl_chains.crawl_page_chains(pages_df).select("step", "ending")
    assert to_sorted_tuples(chain_df) == [(1, None), (2, None), (3, "last_page")]


def test_page_chain_termination_reasons(spark):
    html_by_path = {
        "": make_start_page(["about", "self", "dead", "absent", "blank", "dead"]),
        "about": '<a class="more-link" href="/one">All</a>',
        "one": make_next_link("two"),
        "two": '<a rel="next nofollow" href="/one">x</a>',
        "self": make_next_link("self"),
        "dead": make_next_link("absent"),
        "blank": None,
    }
    chains_df = crawl_chains.crawl_page_chains(
        make_result_pages(spark, html_by_path)[1]
    )
    assert to_sorted_tuples(chains_df.select("start_url", "step", "ending")) == [
        (f"{BASE_URL}/about", 1, None),
        (f"{BASE_URL}/about", 2, "last_page"),
        (f"{BASE_URL}/blank", 1, "last_page"),
        (f"{BASE_URL}/dead", 1, "missing_page"),
        (f"{BASE_URL}/self", 1, "loop"),
    ]


@pytest.mark.parametrize(
    ("shuffled", "block_size"), [(False, 10_000), (False, 7), (True, 100)]
)
def test_long_page_chains_with_merges_and_cycles(spark, shuffled, block_size):
    rng = random.Random(block_size)
    page_order = rng.sample(range(600), 600) if shuffled else range(600)
    html_by_path = {
        n: make_next_link(n + 1 if rng.random() < 0.99 else rng.randrange(600))
        for n in page_order
    }
    rows, pages_df = make_result_pages(
        spark, html_by_path | {"": make_start_page(rng.sample(range(600), 12))}
    )
    chains_df = crawl_chains.crawl_page_chains(pages_df, block_size)
    assert_same_rows(chains_df, brute_force.trace_page_chains(rows))
