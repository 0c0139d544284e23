"""Tests that run jobs on small inputs and check them against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from forecourt.jobs import discover_jobs
from forecourt.plans import listing_loads, listing_loads_sql
from forecourt.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    append_input_file,
    read_export,
    make_listing_rows,
    read_input_rows,
    run_cases_concurrently,
    run_sql,
)

JAN, FEB, MAR, MAY = (date(2024, month, 1) for month in (1, 2, 3, 5))


def may_datetime(day: int) -> datetime:
    return datetime(2024, 5, day)


def make_posted_listings(month: date, count: int = 1, **values) -> list[dict]:
    return [{"date_posted": datetime(2024, month.month, 9), **values}] * count


def make_linear_listings(title: str, city: str = "Varn") -> list[dict]:
    """Return two listings with a slope of 20 days to sell per million, centred on (2M, 30 days)."""
    points = [(1e6, 10.0), (3e6, 50.0)]
    return [
        {"title": title, "city": city, "price": p, "time_to_sell": days}
        for p, days in points
    ]


def make_card(
    day: int,
    row_no: int,
    listing_id: int | None,
    price: str = "PKR 1,000,000",
    **values,
) -> dict:
    defaults = {
        "as_of": may_datetime(day),
        "landed_at": may_datetime(day),
        "title": "Alto",
        "city": "Varn",
    }
    return defaults | {
        "row_no": row_no,
        "listing_id": listing_id,
        "price": price,
        **values,
    }


# Listing 1 is marked down, then sold. Listing 2 is missing from one snapshot, then reappears.
# Listing 3 is only in the master, so the first snapshot marks it sold. The day 3 crawl has no
# listing IDs, and the day 4 crawl is empty.
CRAWL_TABLES = {
    "crawl_runs": [{"as_of": may_datetime(day)} for day in (1, 2, 3, 4, 5)],
    "listing_master": [
        {"row_no": 1, "listing_id": 3, "title": "Alto", "date_posted": "2024-04-27"},
        {"row_no": 2, "date_posted": "NaT", "last_updated": "1.5 days ago"},
        {"row_no": 3},
    ],
    "listing_snapshots": [
        make_card(1, 1, 1),
        make_card(1, 2, 2, city=" VARN"),
        make_card(1, 2, 2, city=" VARN"),
        make_card(2, 1, 1, "PKR 900,000", landed_at=may_datetime(4)),
        make_card(2, 2, 1, "PKR 5 lacs"),
        make_card(3, 1, None, "Call"),
        make_card(5, 1, 2),
    ],
}

CRAWL_CASES = {
    "backfill_date_posted": [
        (1, 3, datetime(2024, 4, 27), False),
        (2, None, datetime(2024, 4, 29, 12), True),
        (3, None, None, False),
    ],
    "snapshot_health": [
        (may_datetime(1), "accepted", 3, 2, 0, 2, 0, None),
        (may_datetime(2), "accepted", 2, 2, 0, 1, 1, 0.5),
        (may_datetime(3), "keyless", 1, 1, 1, 0, 0, None),
        (may_datetime(4), "empty", 0, 0, 0, 0, 0, None),
        (may_datetime(5), "accepted", 1, 1, 0, 1, 0, 1.0),
    ],
    "cleaning_audit": [
        ("price", "PKR 9,9,9", "read", 4, "PKR 1,000,000"),
        ("price", "PKR 9,9", "read", 1, "PKR 900,000"),
        ("price", "PKR 9 lacs", "below_floor", 1, "PKR 5 lacs"),
        ("price", "Call", "unreadable", 1, "Call"),
        *[
            (name, None, "missing", 7, None)
            for name in ("mileage", "engine", "model_year")
        ],
        ("last_updated", None, "missing", 7, None),
    ],
    "market_flow_by_city": [
        (may_datetime(1), "Unknown", 0, 0, 1, 4.0),
        (may_datetime(1), "Varn", 2, 0, 0, None),
        (may_datetime(2), "Varn", 0, 1, 1, 1.0),
        (may_datetime(5), "Varn", 1, 0, 1, 4.0),
    ],
    "returned_listings": [(2, may_datetime(2), may_datetime(5), 1)],
    "price_changes": [(1, may_datetime(2), may_datetime(1), 1e6, 9e5, -10.0)],
    "fast_movers_from_snapshots": [
        (date(2024, 4, 1), "Alto", 4.0, 1, 1),
        (MAY, "Alto", 4.0, 1, 1),
    ],
    "markdown_effect": [(0, 2, 0, 2.0, None, None), (10, 1, 1, 3.0, 3.0, None)],
    "sell_time_survival": [("Alto", 4, 2, 2, 0.0)],
    "listing_history": [
        (*version, "Alto", price, None, None, None, None, city, None)
        for *version, price, city in [
            (1, 1, may_datetime(1), may_datetime(2), "changed", 1e6, "Varn"),
            (1, 2, may_datetime(2), may_datetime(5), "vanished", 9e5, "Varn"),
            (2, 1, may_datetime(1), may_datetime(2), "vanished", 1e6, " VARN"),
            (2, 2, may_datetime(5), None, None, 1e6, "Varn"),
        ]
    ],
}

# Maps each job name to (per-row overrides of the default listing, expected rows).
LISTING_CASES = {
    "fast_movers_by_city": (
        # The null time_to_sell of listing 0 is imputed as 42 days.
        [
            {"time_to_sell": None},
            {"city": " VARN\t"},
            {"title": "Mira"},
            {"city": None},
        ],
        [
            ("Varn", JAN, "Mira", 20.0, 1, 1),
            ("Varn", JAN, "Alto", 31.0, 2, 2),
            ("Unknown", JAN, "Alto", 20.0, 1, 1),
        ],
    ),
    "valid_listings": (
        [{"city": ""}, {"price": 1e5}, {"mileage": float("nan")}]
        + [{"date_posted": None, "fuel": None}],
        [
            (0, True, True, True, True, True, True, True),
            (1, True, True, True, False, False, False, False),
            (2, True, True, True, True, True, False, True),
            (3, False, True, False, False, False, True, True),
        ],
    ),
    "distinct_choices": (
        [{"title": "alto"}, {"title": "Mira", "city": None}, {"city": "Varn "}, {}],
        [("title", "Alto", 1), ("title", "Mira", 2), ("title", "alto", 3)]
        + [("city", "Varn", 1), ("city", "Varn ", 2)],
    ),
    "sell_speed_group_counts": (
        [
            {},
            {"city": "varn"},
            {"city": "Osk"},
            *make_posted_listings(FEB),
            {"title": None},
        ],
        [
            (False, threshold, 2, remaining)
            for threshold, remaining in enumerate([2, 1, 1] + [0] * 7, 1)
        ]
        + [
            (True, threshold, 3, remaining)
            for threshold, remaining in enumerate([3, 1] + [0] * 8, 1)
        ],
    ),
    "fastest_titles_trend": (
        [
            *make_posted_listings(JAN, 3, time_to_sell=2.0),
            *make_posted_listings(FEB, time_to_sell=6.0),
        ]
        + [
            *make_posted_listings(MAR, time_to_sell=0.0),
            *({"title": title} for title in "EDCBA"),
        ],
        [
            ("Alto", JAN, 2.0, 4.0),
            ("Alto", FEB, 6.0, 4.0),
            *((t, JAN, 20.0, 20.0) for t in "ABCD"),
        ],
    ),
    "sell_time_by_title": (
        [
            {},
            {"time_to_sell": 5.0},
            {"price": 9.0},
            *({"title": f"Z{n:02}"} for n in range(2, 32)),
        ],
        [
            ("Alto", 12.5, 1, 1),
            *((f"Z{n:02}", 20.0, n, 1 + (n == 31)) for n in range(2, 32)),
        ],
    ),
    "combo_coverage": (
        [{}] * 5 + [{"city": "varn"}] * 4 + [{"title": None}],
        [(2, 1, 1)],
    ),
    "demand_forecast_backtest": (
        # Monthly counts of 1 and 3 extrapolate to 5; counts of 3 and 1 give a forecast of 0.
        [
            *make_posted_listings(JAN),
            *make_posted_listings(FEB, 3),
            *make_posted_listings(MAY, 2),
        ]
        + [
            *make_posted_listings(JAN, 3, title="Mira"),
            *make_posted_listings(MAR, title="Mira"),
            *make_posted_listings(MAY, title="Mira"),
        ],
        [("Varn", MAY, 2, 2.0, 0.5)],
    ),
    "top_segments": (
        [
            {"title": "Mira"},
            {"title": "Mira", "price": 1.0},
            {"fuel": None},
            {"price": None},
        ],
        [("title", 1, "Mira", 2), ("title", 2, "Alto", 1), ("fuel", 1, "Petrol", 2)],
    ),
    "price_sensitivity_by_city": (
        [
            *make_linear_listings("A"),
            *[{"title": "B"}, {"title": "C"}] * 2,
            *make_linear_listings("A", "Osk"),
        ],
        [
            (*segment, change, days)
            for segment in [("Varn", "title", "A"), ("Osk", "fuel", "Petrol")]
            for change, days in [("-5%", 28.0), ("0%", 30.0), ("5%", 32.0)]
        ],
    ),
    "sensitivity_matrix": (
        make_linear_listings("A") + make_linear_listings("B"),
        [("fuel", "Petrol", 28.0, 30.0, 32.0)],
    ),
    "weekly_trend_forecast": (
        [
            {
                "date_posted": datetime(2024, 1, 3) + timedelta(weeks=week),
                "price": 1e6 + 1e4 * week,
            }
            for week in (0, 1, 2, 3, 4, 5, 6, 9)
        ],
        [
            ("Varn", metric, JAN + timedelta(weeks=9 + horizon), horizon, value)
            for horizon in range(1, 13)
            for metric, value in [
                ("listings", 1.0),
                ("avg_price", 1.09e6 + 1e4 * horizon),
            ]
        ],
    ),
    "comparable_prices": (
        # Sold listings 2-7 have mileages of 20-70 km. The two furthest tie; the higher ID is kept.
        [{"status": None, "mileage": 45.0}, {"status": "new", "title": "Mira"}]
        + [
            {"mileage": 10.0 * n, "price": n * 1e5, "time_to_sell": float(n)}
            for n in range(2, 8)
        ],
        [(0, 1e6, 5, 5, 5e5, 2.0, 5.0), (1, 1e6, 0, None, None, None, None)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def check_case(name: str) -> None:
        overrides, expected = LISTING_CASES.get(name) or ([], CRAWL_CASES[name])
        for table, rows in (
            CRAWL_TABLES | {"used_cars": make_listing_rows(overrides)}
        ).items():
            append_input_file(root / name, table, rows)
        assert_same_rows(discover_jobs()[name](spark, root / name), expected)

    return run_cases_concurrently(request, check_case)


@pytest.mark.parametrize("case", [*CRAWL_CASES, *LISTING_CASES])
def test_worked_example(results, case):
    results[case].result()


def test_out_of_order_incremental_history_matches_full_load(spark, rough, tmp_path):
    cards = sorted(
        read_input_rows(rough, "listing_snapshots"), key=lambda card: card["as_of"]
    )
    midpoint = len(cards) // 2
    for batch in (cards[:midpoint], cards[midpoint::2], cards[midpoint + 1 :: 2]):
        append_input_file(tmp_path, "listing_snapshots", batch)
        history_df = listing_loads.listing_history(spark, tmp_path, tmp_path)
        assert_same_rows(
            history_df, run_sql(tmp_path, listing_loads_sql.LISTING_HISTORY)
        )


@pytest.fixture
def run_on_two_cars(spark, tmp_path):
    expensive_listing = {
        "title": "Surf",
        "price": 3e6,
        "engine": 3e3,
        "city": "Osk",
        "time_to_sell": 40.0,
    }
    append_input_file(tmp_path, "used_cars", make_listing_rows([{}, expensive_listing]))
    report = {
        "doc_id": 1,
        "doc_kind": "pdf",
        "published_at": may_datetime(1),
        "grid_no": 1,
    }
    rows = [{"row_no": 1, "cells": ["Year"]}, {"row_no": 2, "cells": ["2024"]}]
    append_input_file(tmp_path, "report_grids", [report | row for row in rows])
    return lambda name: discover_jobs()[name](spark, tmp_path, tmp_path)


@pytest.mark.parametrize(
    ("job", "export", "columns", "expected"),
    [
        (
            "best_markdown_per_title",
            "best_markdowns",
            "title markdown_pct",
            ["Alto 0", "Surf 15"],
        ),
        ("cluster_summary", "cluster_summary", "cluster top_city", ["0 Varn", "1 Osk"]),
        (
            "cluster_listings_mixed",
            "mixed_cluster_assignments",
            "city cluster",
            ["Osk 1", "Varn 0"],
        ),
        ("report_grid", "report_grid", "header value", ["Year 2024"]),
    ],
)
def test_export_round_trip(
    spark, tmp_path, run_on_two_cars, job, export, columns, expected
):
    result_df = run_on_two_cars(job)
    rows = read_export(spark, tmp_path, export)
    assert list(rows[0]) == result_df.columns
    assert (
        sorted(" ".join(row[name] for name in columns.split()) for row in rows)
        == expected
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        ("cluster_features", [[-1, -1, 1], [1, 1, 0]]),
        (
            "sell_time_features",
            [[1e6, 1e3, 5e4, 2019, 0, 1, 1], [3e6, 3e3, 5e4, 2019, 1, 0, 1]],
        ),
    ],
)
def test_feature_vectors_round_trip(spark, tmp_path, run_on_two_cars, job, expected):
    run_on_two_cars(job)
    stored_rows = Warehouse(spark, tmp_path).read(job).orderBy("listing_id").collect()
    assert [list(row.features.toArray()) for row in stored_rows] == expected
