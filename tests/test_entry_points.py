"""Tests for the daily run, the analysis refresh and the CLI."""

from collections import Counter
from datetime import datetime
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from forecourt import cli
from forecourt.jobs import discover_jobs
from forecourt.plans import feeds_sql, listing_loads_sql, stocking_sql
from forecourt.plans.daily import daily_market_run
from forecourt.plans.refresh import refresh_all_analyses
from forecourt.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    SCHEMAS,
    assert_same_rows,
    append_input_file,
    read_input_rows,
    run_sql,
    stopping_before_publishing,
    to_sorted_tuples,
)


def expected_daily_outcomes(data_dir: str) -> list[tuple]:
    def read_as_of(name: str, as_of: datetime) -> list[dict]:
        return [
            row for row in read_input_rows(data_dir, name) if row["fetched_at"] <= as_of
        ]

    def is_trainable(row: dict) -> bool:
        numeric_values = map(
            row.get, ("price", "engine", "mileage", "model_year", "time_to_sell")
        )
        values = [
            *map(brute_force.finite, numeric_values),
            row["city"],
            row["transmission"],
        ]
        return None not in values and row["price"] > 100_000

    run_times = sorted(row["as_of"] for row in read_input_rows(data_dir, "crawl_runs"))
    snapshot_rows = [
        row
        for row in read_input_rows(data_dir, "listing_snapshots")
        if row["as_of"] in run_times
    ]
    comparisons = brute_force.comparisons(
        snapshot_rows, read_input_rows(data_dir, "listing_master")
    )
    existing = read_input_rows(data_dir, "used_cars")
    inserted = brute_force.inserted(comparisons, existing)
    accepted_runs = {row["as_of"] for row in comparisons}
    insert_counts = Counter(row["as_of"] for row in inserted)

    def get_feed_row_counts(as_of: datetime) -> dict[str, int]:
        """Return the expected table row count after this run for each scheduled feed."""
        if as_of.day in (14, 28):
            inputs = read_input_rows(data_dir, "fuel_archive"), read_as_of(
                "fuel_pages", as_of
            )
            return {"fuel": len(brute_force.fuel_prices(*inputs))}
        if (as_of.month, as_of.day) != (1, 1):
            return {}
        published_sql = f"(FROM report_grids WHERE published_at <= '{as_of}')"
        production_sql = feeds_sql.INGEST_PRODUCTION_REPORTS.replace(
            "report_grids", published_sql
        )
        inputs = read_as_of("portal_pages", as_of), read_as_of(
            "registration_files", as_of
        )
        return {
            "production": run_sql(data_dir, production_sql).num_rows,
            "registrations": len(brute_force.registrations(*inputs)),
        }

    outcomes = [
        (run_times[-1], "train", "done", sum(map(is_trainable, existing + inserted)))
    ]
    loaded_counts = Counter()
    for as_of in run_times:
        outcomes.append(
            (
                as_of,
                "listings",
                "done" if as_of in accepted_runs else "rejected",
                insert_counts[as_of],
            )
        )
        for task, row_count in get_feed_row_counts(as_of).items():
            outcomes.append((as_of, task, "done", row_count - loaded_counts[task]))
            loaded_counts[task] = row_count
    return outcomes


def test_daily_run_backfills_and_is_idempotent(spark, small, tmp_path):
    assert_same_rows(
        daily_market_run(spark, small, tmp_path), expected_daily_outcomes(small)
    )
    assert Warehouse(spark, tmp_path).sell_time_model.exists()
    written_paths = set(tmp_path.rglob("*"))
    assert_same_rows(
        daily_market_run(spark, small, tmp_path), expected_daily_outcomes(small)
    )
    assert set(tmp_path.rglob("*")) == written_paths


def test_daily_run_is_incremental_and_resumes_after_failure(spark, rough, tmp_path):
    first_batch_df = daily_market_run(spark, rough, tmp_path, last_day="2024-12-31")
    assert {row.as_of.year for row in first_batch_df.collect()} == {2024}
    with stopping_before_publishing("task_log"):
        daily_market_run(spark, rough, tmp_path)
    assert_same_rows(
        daily_market_run(spark, rough, tmp_path), expected_daily_outcomes(rough)
    )


def test_late_arriving_snapshot_rows_produce_same_state_as_single_run(
    spark, small, tmp_path
):
    for name in set(SCHEMAS) - {"listing_snapshots"}:
        append_input_file(tmp_path, name, read_input_rows(small, name))
    snapshot_rows = read_input_rows(small, "listing_snapshots")
    most_delayed_arrival = max(
        snapshot_rows, key=lambda row: row["landed_at"] - row["as_of"]
    )["landed_at"]
    median_arrival = sorted(row["landed_at"] for row in snapshot_rows)[
        len(snapshot_rows) // 2
    ]
    for start, end in pairwise(
        [datetime.min, *sorted({most_delayed_arrival, median_arrival}), datetime.max]
    ):
        append_input_file(
            tmp_path,
            "listing_snapshots",
            [r for r in snapshot_rows if start <= r["landed_at"] < end],
        )
        outcomes_df = daily_market_run(spark, tmp_path, tmp_path / "out")

    assert_same_rows(outcomes_df, expected_daily_outcomes(small))
    warehouse = Warehouse(spark, tmp_path / "out")
    assert_same_rows(
        warehouse.comparisons.read(), run_sql(small, listing_loads_sql.SNAPSHOT_DIFF)
    )
    inserted_df = (
        warehouse.listings.read().filter("added_at IS NOT NULL").drop("cost_basis")
    )
    assert_same_rows(inserted_df, run_sql(small, listing_loads_sql.INSERT_IF_ABSENT))


def test_late_arriving_snapshot_row_retracts_incorrect_insert(spark, tmp_path):
    days = [datetime(2025, 5, day) for day in (1, 2)]
    append_input_file(tmp_path, "crawl_runs", [{"as_of": day} for day in days])
    append_input_file(tmp_path, "used_cars", [])
    append_input_file(tmp_path, "listing_master", [{"row_no": 1, "listing_id": 7}])
    for batch, expected in [([(0, 1), (1, 7)], [(1,), (7,)]), ([(0, 7)], [(1,)])]:
        rows = [
            {"as_of": days[day], "row_no": key, "listing_id": key} for day, key in batch
        ]
        append_input_file(tmp_path, "listing_snapshots", rows)
        daily_market_run(spark, tmp_path, tmp_path)
        assert (
            to_sorted_tuples(
                Warehouse(spark, tmp_path).listings.read().select("listing_id")
            )
            == expected
        )


@pytest.mark.parametrize("damaged", ["part-0.parquet", "part-1.parquet"])
def test_truncated_fuel_file_is_rejected_and_training_still_runs(
    spark, small, tmp_path, damaged
):
    append_input_file(tmp_path, "crawl_runs", [{"as_of": datetime(2025, 5, 14)}])
    for name in ("used_cars", "listing_snapshots"):
        append_input_file(tmp_path, name, [])
    for offset in range(2):
        append_input_file(
            tmp_path, "fuel_pages", read_input_rows(small, "fuel_pages")[offset::2]
        )
    path = tmp_path / "fuel_pages.parquet" / damaged
    path.write_bytes(path.read_bytes()[:500])
    assert to_sorted_tuples(
        daily_market_run(spark, tmp_path).select("task", "outcome")
    ) == [
        ("fuel", "rejected"),
        ("listings", "rejected"),
        ("train", "done"),
    ]


def test_rejected_feed_does_not_block_other_tasks(spark, tmp_path):
    new_year = datetime(2025, 1, 1, 2)
    unscheduled = datetime(2024, 12, 31)
    append_input_file(tmp_path, "crawl_runs", [{"as_of": new_year}])
    append_input_file(tmp_path, "used_cars", [])
    append_input_file(tmp_path, "report_grids", [])
    snapshot_rows = [
        {"as_of": new_year, "listing_id": 1},
        {"as_of": unscheduled, "listing_id": 2},
    ]
    append_input_file(
        tmp_path, "listing_snapshots", [row | {"row_no": 1} for row in snapshot_rows]
    )
    assert to_sorted_tuples(daily_market_run(spark, tmp_path).drop("as_of")) == [
        ("listings", "done", 1),
        ("production", "done", 0),
        ("registrations", "rejected", 0),
        ("train", "done", 0),
    ]


def test_refresh_output_matches_standalone_jobs(spark, small, tmp_path):
    with stopping_before_publishing("tables/fast_movers"):
        refresh_all_analyses(spark, small, tmp_path, only="fast_movers")
    row_counts = dict(to_sorted_tuples(refresh_all_analyses(spark, small, tmp_path)))
    assert len(row_counts) == 6
    for name, count in row_counts.items():
        expected_df = discover_jobs()[name](spark, small)
        published_df = Warehouse(spark, tmp_path).read(name)
        assert_same_rows(published_df, expected_df)
        assert published_df.count() == count > 0
    rerun_df = refresh_all_analyses(spark, small, tmp_path, only="fast_movers")
    assert to_sorted_tuples(rerun_df) == [("fast_movers", row_counts["fast_movers"])]


def test_refresh_rejects_unknown_analysis(spark, small):
    with pytest.raises(ValueError, match="fast_movers"):
        refresh_all_analyses(spark, small, only="slow_movers")


def test_cli_passes_options_and_saves_result(spark, small, tmp_path):
    cli.main(["fast_movers", small, "--top-n", "1", "--save", str(tmp_path / "result")])
    expected = run_sql(small, f"FROM ({stocking_sql.FAST_MOVERS}) WHERE rank = 1")
    assert_same_rows(pq.read_table(tmp_path / "result"), expected)


def test_cli_reports_missing_table(spark, tmp_path):
    with pytest.raises(SystemExit, match="there is no table"):
        cli.main(["fast_movers", str(tmp_path)])


def test_every_job_has_help(capsys):
    for args in ([], *([name] for name in discover_jobs())):
        with pytest.raises(SystemExit, match="0"):
            cli.main([*args, "--help"])
    assert "--output-dir" in capsys.readouterr().out
