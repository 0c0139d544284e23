"""Tests for the listing load jobs and the state they persist between runs."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from forecourt.errors import InvalidInputError, MissingTable
from forecourt.plans import listing_loads, listing_loads_sql, stocking
from forecourt.plans.ledger import load_initial_master, read_comparisons
from forecourt.schemas import ADVERT_SCHEMA, COMPARISON_SCHEMA
from forecourt.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    append_input_file,
    read_export,
    read_quarantine,
    read_input_rows,
    run_sql,
    stopping_before_publishing,
    to_sorted_tuples,
)


def may_datetime(day: int, hour: int = 12) -> datetime:
    return datetime(2025, 5, day, hour)


def make_snapshot(day: int, *listing_ids: int | None, **values) -> list[dict]:
    return [
        {"as_of": may_datetime(day), "row_no": i, "listing_id": listing_id, **values}
        for i, listing_id in enumerate(listing_ids)
    ]


def expected_stored_listings(data_dir) -> list[tuple]:
    cards = brute_force.extract_valid_cards(read_input_rows(data_dir, "result_pages"))
    comparisons = brute_force.comparisons(
        cards, read_input_rows(data_dir, "listing_master")
    )
    existing_rows = read_input_rows(data_dir, "used_cars")
    inserted_rows = [
        list(row.values()) for row in brute_force.inserted(comparisons, existing_rows)
    ]
    return [(*row.values(), None) for row in existing_rows] + [
        (*row[1:], None, row[0]) for row in inserted_rows
    ]


def test_snapshot_diff_classifies_new_present_and_sold(spark, tmp_path):
    master_rows = [
        {
            "row_no": 1,
            "listing_id": 1,
            "date_posted": "2025-05-01",
            "price": "900000.0",
        },
        {
            "row_no": 2,
            "listing_id": 2,
            "date_posted": "2025-05-01",
            "price": "800000.0",
        },
        {"row_no": 3, "listing_id": 4, "date_posted": "NaT"},
        {"row_no": 4, "listing_id": 5},
    ]
    append_input_file(tmp_path, "listing_master", master_rows)
    append_input_file(
        tmp_path,
        "listing_snapshots",
        make_snapshot(6, 1, 3, 5, last_updated="3 days ago"),
    )
    diff_df = listing_loads.snapshot_diff(spark, tmp_path, tmp_path)
    actual_df = diff_df.select(
        "listing_id", "status", "date_posted", "price", "time_to_sell"
    )
    assert to_sorted_tuples(actual_df) == [
        (1, "present", may_datetime(1, 0), None, None),
        (2, "sold", may_datetime(1, 0), 800000, 5.5),
        (3, "new", may_datetime(3), None, None),
        (4, "sold", None, None, None),
        (5, "present", None, None, None),
    ]
    assert {row["listing_id"] for row in read_export(spark, tmp_path, "master")} == {
        "1",
        "3",
        "5",
    }


def test_snapshot_without_ids_is_rejected_and_missing_master_is_treated_as_empty(
    spark, tmp_path
):
    cards = (
        make_snapshot(1, 1, 2, None)
        + make_snapshot(2, None)
        + make_snapshot(3, 1)
        + make_snapshot(4, 1, 2)
    )
    append_input_file(tmp_path, "listing_snapshots", cards)
    diff_df = listing_loads.snapshot_diff(spark, tmp_path, tmp_path).filter(
        "listing_id = 2"
    )
    assert to_sorted_tuples(diff_df.select("as_of", "status", "date_posted")) == [
        (may_datetime(1), "new", may_datetime(1)),
        (may_datetime(3), "sold", may_datetime(1)),
        (may_datetime(4), "new", may_datetime(4)),
    ]
    quarantined_rows = read_quarantine(tmp_path, "keyless_cards")
    rejected_by_snapshot = {
        row["as_of"]: row["snapshot_rejected"] for row in quarantined_rows
    }
    assert rejected_by_snapshot == {may_datetime(1): False, may_datetime(2): True}


def test_incremental_diff_with_late_rows_matches_reference(spark, rough, tmp_path):
    cards = read_input_rows(rough, "listing_snapshots")
    master_rows = read_input_rows(rough, "listing_master")
    append_input_file(tmp_path, "listing_master", master_rows)
    december, january = (
        [c for c in cards if c["as_of"].year == year] for year in (2024, 2025)
    )
    for batch in (december, january[3:], january[:3], []):
        append_input_file(tmp_path, "listing_snapshots", batch)
        diff_df = listing_loads.snapshot_diff(spark, tmp_path, tmp_path)
    assert_same_rows(
        diff_df, map(dict.values, brute_force.comparisons(cards, master_rows))
    )


def test_backfill_requires_all_later_snapshots(spark, tmp_path):
    append_input_file(tmp_path / "later", "listing_snapshots", make_snapshot(2, 1))
    append_input_file(tmp_path / "earlier", "listing_snapshots", make_snapshot(1, 1))
    listing_loads.snapshot_diff(spark, tmp_path / "later", tmp_path)
    with pytest.raises(InvalidInputError, match="all later snapshots"):
        listing_loads.snapshot_diff(spark, tmp_path / "earlier", tmp_path)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (listing_loads.snapshot_diff, "listing_snapshots"),
        (listing_loads.conform_master, "listing_master"),
    ],
)
def test_missing_id_column_raises(spark, tmp_path, job, name):
    pq.write_table(
        make_arrow_table(name, [{}]).drop_columns("listing_id"),
        tmp_path / f"{name}.parquet",
    )
    with pytest.raises(InvalidInputError, match="lacks listing_id"):
        job(spark, tmp_path)


def test_master_rows_without_an_id_are_quarantined(spark, tmp_path):
    append_input_file(
        tmp_path, "listing_master", [{"row_no": 1}, {"row_no": 2, "listing_id": 7}]
    )
    assert listing_loads.conform_master(spark, tmp_path, tmp_path).count() == 1
    assert [
        row["row_no"] for row in read_quarantine(tmp_path, "keyless_master_rows")
    ] == [1]


def test_active_listings_export_can_be_loaded_as_master(spark, rough, tmp_path):
    active_df = listing_loads.active_listings(spark, rough, tmp_path)
    export = Warehouse(spark, tmp_path).exports("active_listings").current()[0]
    columns = [*ADVERT_SCHEMA.names, "status"]
    master_df = load_initial_master(spark, rough, export.path)
    assert to_sorted_tuples(master_df.select(columns)) == to_sorted_tuples(
        active_df.select(columns)
    )


def test_bootstrap_master(spark, data_dir, tmp_path):
    pages = read_input_rows(data_dir, "result_pages")
    expected = {}
    for card in brute_force.extract_valid_cards(pages):
        midnight = datetime.combine(card["as_of"], datetime.min.time())
        values = brute_force.cast_card(card) | {
            "price": brute_force.parse_amount(card["price"], "0123456789.-"),
            "mileage": brute_force.parse_amount(card["mileage"], "0123456789"),
            "engine": brute_force.parse_amount(card["engine"], "0123456789"),
            "date_posted": brute_force.parse_posted_at(card["last_updated"], midnight),
        }
        key = card["as_of"], card["listing_id"]
        expected.setdefault(key, (*key, *values.values(), "present", None))
    assert_same_rows(
        listing_loads.bootstrap_master(spark, data_dir, tmp_path), expected.values()
    )
    assert len(read_export(spark, tmp_path, "page_cards")) == len(
        brute_force.cards(pages)
    )

    master_files = Warehouse(spark, tmp_path).snapshot_files(
        "starting_masters", COMPARISON_SCHEMA
    )
    as_of, (path,) = max(master_files.folders().items())
    latest_crawl_rows = [row[1:] for row in expected.values() if row[0] == as_of]
    assert_same_rows(load_initial_master(spark, data_dir, path), latest_crawl_rows)


def test_ingest_listing_pages(spark, medium, tmp_path):
    stored_df = listing_loads.ingest_listing_pages(spark, medium, tmp_path)
    assert_same_rows(stored_df, expected_stored_listings(medium))
    pages = read_input_rows(medium, "result_pages")
    valid_cards = brute_force.extract_valid_cards(pages)
    quarantined_cards = read_quarantine(tmp_path, "cards_with_bad_ids")
    assert len(read_export(spark, tmp_path, "page_cards")) == len(valid_cards) + len(
        quarantined_cards
    )
    comparisons = brute_force.comparisons(
        valid_cards, read_input_rows(medium, "listing_master")
    )
    assert len(read_export(spark, tmp_path, "comparisons")) == len(comparisons)


def test_ingest_listing_pages_recovers_from_failure_at_each_step(
    spark, rough, tmp_path
):
    for step in ("tables/comparisons", "tables/listings", "exports/master"):
        with stopping_before_publishing(step):
            listing_loads.ingest_listing_pages(spark, rough, tmp_path)
    for _ in range(2):
        stored_df = listing_loads.ingest_listing_pages(spark, rough, tmp_path)
        assert_same_rows(stored_df, expected_stored_listings(rough))


def test_crawl_without_valid_cards_is_rejected(spark, tmp_path):
    page = {
        "page_id": 1,
        "as_of": may_datetime(1),
        "url": "https://cars.example/",
        "html": "<h1>Busy</h1>",
    }
    append_input_file(tmp_path, "result_pages", [page])
    unsold_listing = {"row_no": 1, "listing_id": 1, "date_posted": "2025-04-01"}
    append_input_file(tmp_path, "listing_master", [unsold_listing])
    append_input_file(tmp_path, "used_cars", [])
    assert listing_loads.ingest_listing_pages(spark, tmp_path, tmp_path).isEmpty()
    assert read_quarantine(tmp_path, "rejected_crawls") == [{"as_of": may_datetime(1)}]


def test_insert_if_absent_preserves_existing_rows_and_is_idempotent(
    spark, small, tmp_path
):
    with pytest.raises(MissingTable):
        listing_loads.store_new_listings(
            Warehouse(spark, tmp_path), read_comparisons(spark, small)
        )
    inserted_rows = to_sorted_tuples(
        listing_loads.insert_if_absent(spark, small, tmp_path)
    )
    assert inserted_rows == to_sorted_tuples(
        listing_loads.insert_if_absent(spark, small, tmp_path)
    )
    original_df = (
        Warehouse(spark, tmp_path)
        .listings.read()
        .filter("added_at IS NULL")
        .drop("added_at")
    )
    assert_same_rows(original_df, map(dict.values, read_input_rows(small, "used_cars")))


def test_analysis_jobs_can_read_listings_from_output_dir(spark, tmp_path):
    append_input_file(tmp_path, "used_cars", [])
    append_input_file(
        tmp_path,
        "listing_snapshots",
        make_snapshot(1, 1, title="Alto") + make_snapshot(5, 2),
    )
    listing_loads.upsert_listing_status(spark, tmp_path, tmp_path / "out")
    fast_movers_df = stocking.fast_movers(spark, tmp_path / "out")
    assert to_sorted_tuples(fast_movers_df) == [
        (may_datetime(1).date(), "Alto", 4, 1, 1)
    ]


def test_database_timestamps_are_preserved_across_dst_transitions(spark, tmp_path):
    timestamps = [
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 11, 5, 5, 57, 14, 464_705),
    ]
    rows = [
        {"listing_id": i, "date_posted": ts} for i, ts in enumerate([*timestamps, None])
    ]
    append_input_file(tmp_path, "used_cars", rows)
    jvm_timezone = spark._jvm.java.util.TimeZone
    original_timezone = jvm_timezone.getDefault()
    jvm_timezone.setDefault(jvm_timezone.getTimeZone("America/New_York"))
    try:
        actual = to_sorted_tuples(listing_loads.database_listing_scan(spark, tmp_path))
    finally:
        jvm_timezone.setDefault(original_timezone)
    assert [row[-2] for row in actual] == timestamps


def test_interrupted_upsert_leaves_table_unchanged(spark, small, tmp_path):
    cards = read_input_rows(small, "listing_snapshots")
    output_dir = tmp_path / "out"
    latest_as_of = max(card["as_of"] for card in cards)
    for name in ("used_cars", "listing_master"):
        append_input_file(tmp_path, name, read_input_rows(small, name))
    append_input_file(
        tmp_path,
        "listing_snapshots",
        [card for card in cards if card["as_of"] < latest_as_of],
    )
    merged_df = listing_loads.upsert_listing_status(spark, tmp_path, output_dir).drop(
        "merge_action"
    )

    append_input_file(
        tmp_path,
        "listing_snapshots",
        [card for card in cards if card["as_of"] == latest_as_of],
    )
    with stopping_before_publishing("tables/listings"):
        listing_loads.upsert_listing_status(spark, tmp_path, output_dir)
    assert_same_rows(
        Warehouse(spark, output_dir).listings.read().drop("added_at"), merged_df
    )

    expected = run_sql(small, listing_loads_sql.UPSERT_LISTING_STATUS).drop_columns(
        "merge_action"
    )
    for _ in range(2):
        rerun_df = listing_loads.upsert_listing_status(spark, tmp_path, output_dir)
        assert_same_rows(rerun_df.drop("merge_action"), expected)
    assert rerun_df.filter("merge_action = 'inserted'").isEmpty()


def test_incremental_upsert_skips_old_partitions_and_writes_only_affected_listings(
    spark, tmp_path
):
    append_input_file(
        tmp_path, "used_cars", [{"listing_id": listing_id} for listing_id in range(100)]
    )
    append_input_file(
        tmp_path, "listing_snapshots", make_snapshot(1, 1, 2) + make_snapshot(2, 2, 3)
    )
    listing_loads.upsert_listing_status(spark, tmp_path, tmp_path)
    (first_partition,) = (tmp_path / "tables/comparisons").glob("*/period=20250501*")
    for path in first_partition.glob("*.parquet"):
        path.write_text("spoiled for the test, so that opening it fails")

    append_input_file(tmp_path, "listing_snapshots", make_snapshot(3, 3, 200))
    merged_df = listing_loads.upsert_listing_status(spark, tmp_path, tmp_path)
    assert to_sorted_tuples(
        merged_df.select("listing_id", "status", "merge_action").dropna()
    ) == [
        (1, "sold", "kept"),
        (2, "sold", "updated"),
        (200, "new", "inserted"),
        (3, "present", "updated"),
    ]
    listings_table = Warehouse(spark, tmp_path).listings
    assert listings_table.read(listings_table.current()[-1:]).count() == 3
