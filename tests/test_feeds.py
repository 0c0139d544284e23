"""Tests for the fuel, production and registration feeds. Malformed inputs are synthetic."""

import csv
import io
import random
from collections import Counter
from datetime import date, datetime
from itertools import product

import pytest

from forecourt.errors import MissingTable
from forecourt.plans import feeds, feeds_sql
from forecourt.sources.tables import read_table
from forecourt.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    assert_same_rows,
    append_input_file,
    read_export,
    read_quarantine,
    read_input_rows,
    run_sql,
    stopping_before_publishing,
    table,
    to_sorted_tuples,
)

PETROL, DIESEL = brute_force.FUELS


def make_price_page(page_id: int, day: int, *rows: tuple[str, ...]) -> dict:
    rows_html = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    table_html = f"<table class=uk-table><tbody>{rows_html}</tbody></table>"
    html = f"<section class=accordSec>{table_html}</section>"
    metadata = {"page_id": page_id, "fetched_at": datetime(2025, 3, day), "url": "u"}
    return metadata | {"page_kind": "current", "html": html}


def make_grid_rows(
    doc_id: int, grid_name: str | None, *rows: list, grid_no: int = 1
) -> list[dict]:
    metadata = {
        "doc_id": doc_id,
        "doc_kind": "workbook" if grid_name else "pdf",
        "published_at": datetime(2024, 1, doc_id),
        "grid_no": grid_no,
        "grid_name": grid_name,
    }
    return [
        metadata | {"row_no": row_no, "cells": cells}
        for row_no, cells in enumerate(rows, 1)
    ]


def report(doc_id: int, *units: str) -> list[dict]:
    header = ["Year", "PASSENGER CARS", "", "Jul", "Aug"]
    return make_grid_rows(doc_id, None, header, ["2023", "Alto", "Sale", *units])


def make_csv_text(*rows: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows([brute_force.REGISTRATION_HEADER, *rows])
    return buffer.getvalue()


def test_fuel_quotes(spark, data_dir, tmp_path):
    expected = [
        (page["page_id"], quote_no, page["fetched_at"], *quote)
        for page in read_input_rows(data_dir, "fuel_pages")
        for quote_no, quote in enumerate(brute_force.extract_price_quotes(page), 1)
    ]
    assert_same_rows(feeds.fuel_quotes(spark, data_dir, tmp_path), expected)
    assert len(read_export(spark, tmp_path, "fuel_quotes")) == len(expected)


def test_fuel_load_is_idempotent(spark, data_dir, tmp_path):
    inputs = read_input_rows(data_dir, "fuel_archive"), read_input_rows(
        data_dir, "fuel_pages"
    )
    for _ in range(2):
        loaded_df = feeds.ingest_fuel_prices(spark, data_dir, tmp_path)
        assert_same_rows(loaded_df, brute_force.fuel_prices(*inputs))


def test_fuel_load_without_archive_quarantines_invalid_pages(spark, tmp_path):
    pages = [
        make_price_page(
            1, 6, (PETROL, "Rs.1/Ltr"), (DIESEL,), (PETROL, " Rs. 2.5 /Ltr")
        ),
        make_price_page(2, 6, (PETROL, "3"), (DIESEL, "4")),
        make_price_page(3, 7, (PETROL, "3"), (DIESEL, "soon")),
        make_price_page(4, 8, (PETROL.lower(), "3")),
        make_price_page(5, 9) | {"html": "<h1>Busy</h1>"},
        make_price_page(6, 9) | {"html": None},
    ]
    append_input_file(tmp_path, "fuel_pages", pages)
    loaded_df = feeds.ingest_fuel_prices(spark, tmp_path, tmp_path)
    assert to_sorted_tuples(loaded_df) == [(date(2025, 3, 6), 2.5, None)]
    date_labels = [
        row["effective_date"] for row in read_export(spark, tmp_path, "fuel_archive")
    ]
    assert date_labels == ["Effective From: March 06, 2025"] * 2
    reasons = {
        row["page_id"]: row["reason"] for row in read_quarantine(tmp_path, "fuel_pages")
    }
    assert reasons == {
        3: "bad_price",
        4: "no_known_fuel",
        5: "no_price_table",
        6: "no_html",
    }


def test_fuel_history_export_can_seed_fuel_load(spark, data_dir, tmp_path):
    pages = read_input_rows(data_dir, "fuel_pages")
    history = sorted(brute_force.build_fuel_history(pages))
    assert_same_rows(feeds.fuel_price_history(spark, data_dir, tmp_path), history)

    columns = ("row_no", "effective_date", "premier_euro_5", "hi_cetane_diesel_euro_5")
    archive = [
        dict(zip(columns, (row_no, row[2], *row[4:])))
        for row_no, row in enumerate(history)
    ]
    export = Warehouse(spark, tmp_path).exports("fuel_price_history").current()[0]
    loaded_df = feeds.ingest_fuel_prices(spark, data_dir, archive_file=export.path)
    assert_same_rows(loaded_df, brute_force.fuel_prices(archive, pages))


def test_union_year_sheets_selects_by_name_and_drops_empty_rows_and_columns(
    spark, tmp_path
):
    sheet = [["title"], [], ["A", "B"], ["1", None, ""], [None, None], ["note"]]
    sheet_names = ["2014-15", "2015-16", "2016–2017", "Summary", "2017-18\n"]
    rows = [
        row
        for i, name in enumerate(sheet_names, 1)
        for row in make_grid_rows(1, name, *sheet, grid_no=i)
    ]
    append_input_file(
        tmp_path, "report_grids", rows + make_grid_rows(2, "2013-14", *sheet)
    )
    cells_df = feeds.union_year_sheets(spark, tmp_path, tmp_path, footer_rows=1)
    assert to_sorted_tuples(
        cells_df.select("start_year", "row_no", "col_no", "header", "value")
    ) == [
        (year, 4, *cell)
        for year in (2015, 2016)
        for cell in [(1, "A", "1"), (3, None, "")]
    ]
    assert read_quarantine(tmp_path, "workbooks") == [
        {"doc_id": 2, "latest_year": 2013}
    ]
    assert len(read_export(spark, tmp_path, "year_sheets")) == 4


@pytest.mark.parametrize(
    "job",
    [
        feeds.report_grid,
        feeds.union_year_sheets,
        feeds.workbook_production,
        feeds.ingest_production_reports,
        feeds.merge_production_revisions,
    ],
)
def test_grid_jobs_match_reference_sql_on_random_grids(spark, tmp_path, job):
    rng = random.Random(0)
    cell_values = [
        None,
        None,
        None,
        "",
        "Sale",
        "Sale",
        "Prod.",
        "Jul",
        "Jul",
        "2020",
        " 2021",
    ]
    rows = []
    for doc_id, grid_no in product(range(1, 300), (1, 2, 5)):
        cell_rows = [
            rng.choices(cell_values, k=rng.randrange(8)) or None for _ in range(9)
        ]
        sheet = make_grid_rows(
            1, rng.choice([None, "2019-20"]), *cell_rows, grid_no=grid_no
        )
        rows += [row | {"doc_id": doc_id} for row in rng.choices(sheet, k=8)]
    append_input_file(tmp_path, "report_grids", rows)
    expected = run_sql(tmp_path, getattr(feeds_sql, job.__name__.upper()))
    assert expected.num_rows
    assert_same_rows(job(spark, tmp_path), expected)


def test_reports_load_exactly_once_after_failure(spark, tmp_path):
    append_input_file(tmp_path, "report_grids", report(1, "1", "2"))
    with stopping_before_publishing("exports/production", times_passed=1):
        feeds.ingest_production_reports(spark, tmp_path, tmp_path)
    append_input_file(tmp_path, "report_grids", report(2, "3", "4"))
    loaded_df = feeds.ingest_production_reports(spark, tmp_path, tmp_path)
    assert to_sorted_tuples(loaded_df.select("doc_id", "units")) == [
        (1, 1),
        (1, 2),
        (2, 3),
        (2, 4),
    ]
    assert len(read_export(spark, tmp_path, "production")) == 4


@pytest.mark.parametrize(
    "job", [feeds.ingest_production_reports, feeds.merge_production_revisions]
)
@pytest.mark.parametrize(
    "late", [slice(2, 5), slice(0, 1)], ids=["end late", "labels late"]
)
def test_report_split_across_batches_matches_full_load(spark, tmp_path, job, late):
    rows = make_grid_rows(
        1,
        None,
        ["Year", "", "", "Jul"],
        ["2024", "Alto", "Sale", "1"],
        ["Year", "", "", "Aug", "Sep"],
        ["2024", "Alto", "Sale", "2", "3"],
        ["2024", "Mira", "Sale", "4", "5"],
    )
    for batch in ([row for row in rows if row not in rows[late]], rows[late]):
        append_input_file(tmp_path, "report_grids", batch)
        loaded_df = job(spark, tmp_path, tmp_path)
    assert_same_rows(
        loaded_df, run_sql(tmp_path, getattr(feeds_sql, job.__name__.upper()))
    )


def test_price_page_is_parsed_only_once(spark, tmp_path):
    append_input_file(
        tmp_path / "first", "fuel_pages", [make_price_page(1, 1, (PETROL, "250"))]
    )
    feeds.ingest_fuel_prices(spark, tmp_path / "first", tmp_path)
    pages = [
        make_price_page(1, 1, (PETROL, "999")),
        make_price_page(2, 2, (PETROL, "260")),
    ]
    append_input_file(tmp_path / "second", "fuel_pages", pages)
    feeds.ingest_fuel_prices(spark, tmp_path / "second", tmp_path)
    archive = read_export(spark, tmp_path, "fuel_archive")
    assert sorted(row["premier_euro_5"] for row in archive) == ["250.0", "260.0"]


def test_revisions_merge_out_of_order_and_after_failure(spark, tmp_path):
    append_input_file(tmp_path, "report_grids", report(2, "20", "-"))
    feeds.merge_production_revisions(spark, tmp_path, tmp_path)
    append_input_file(tmp_path, "report_grids", report(1, "10", "11"))
    with stopping_before_publishing("production_figures"):
        feeds.merge_production_revisions(spark, tmp_path, tmp_path)
    for _ in range(2):
        merged_df = feeds.merge_production_revisions(spark, tmp_path, tmp_path)
        assert to_sorted_tuples(
            merged_df.select("month", "units", "doc_id", "documents")
        ) == [
            ("Aug", 11, 1, 1),
            ("Jul", 20, 2, 2),
        ]


def test_registration_load_is_idempotent(spark, data_dir, tmp_path):
    inputs = read_input_rows(data_dir, "portal_pages"), read_input_rows(
        data_dir, "registration_files"
    )
    expected = brute_force.registrations(*inputs)
    for _ in range(2):
        assert_same_rows(
            feeds.ingest_registrations(spark, data_dir, tmp_path), expected
        )
        assert len(read_export(spark, tmp_path, "registrations")) == len(expected)


def test_registration_load_quarantines_invalid_inputs_with_reasons(spark, tmp_path):
    valid_row = ["Varn", "9,000", *["1000.0"] * 8, ""]
    csv_texts = [
        make_csv_text(valid_row),
        None,
        "",
        make_csv_text(["Varn", *"-" * 10], valid_row[1:]),
        make_csv_text(valid_row, ["Osk", *["1" * 19] * 10]),
        make_csv_text(),
    ]
    metadata = {"fetched_at": datetime(2024, 1, 1)}
    files = [
        metadata
        | {"file_id": n, "url": f"https://data.example/{n}.csv", "csv_text": text}
        for n, text in enumerate(csv_texts)
    ]
    hrefs = [*(f"{n}.csv" for n in range(7)), "7.CSV"]
    pages = [
        metadata
        | {"page_id": n, "url": "https://data.example/"}
        | {"html": f'<div class="resource-actions"><a href="{href}">Download</a></div>'}
        for n, href in enumerate(hrefs)
    ]
    append_input_file(tmp_path, "registration_files", files)
    append_input_file(tmp_path, "portal_pages", pages)
    loaded_df = feeds.ingest_registrations(spark, tmp_path, tmp_path)
    assert to_sorted_tuples(loaded_df) == [(0, 1, "Varn", 9000, *[1000] * 8, None)]
    reasons = {
        row["file_id"]: row["reason"]
        for row in read_quarantine(tmp_path, "registration_files")
    }
    assert reasons == {1: "no_text", 2: "bad_header", 3: "bad_shape", 4: "bad_count"}
    reasons = {
        row["page_id"]: row["reason"]
        for row in read_quarantine(tmp_path, "portal_pages")
    }
    assert reasons == {6: "no_file", 7: "no_link"}


def test_registration_file_audit(spark, data_dir):
    expected = []
    for file in read_input_rows(data_dir, "registration_files"):
        status, rows = brute_force.parse_registration_file(file["csv_text"])
        mismatch_count = sum(
            None not in row[1:] and row[1] != sum(row[2:]) for row in rows
        )
        counts = (len(rows), mismatch_count) if status == "ok" else (None, None)
        expected.append((file["file_id"], status, *counts))
    assert_same_rows(feeds.registration_file_audit(spark, data_dir), expected)


def test_listings_per_registered_car(spark, data_dir):
    inputs = read_input_rows(data_dir, "portal_pages"), read_input_rows(
        data_dir, "registration_files"
    )
    cars_by_file_and_district = {}
    for file_id, _, district, _, cars, *_ in brute_force.registrations(*inputs):
        if district is not None and cars is not None:
            cars_by_file_and_district.setdefault(
                (file_id, district.strip().title()), cars
            )
    cars = {
        district: count for (_, district), count in cars_by_file_and_district.items()
    }
    cities = [
        row["city"]
        for row in read_input_rows(data_dir, "used_cars")
        if row["city"] is not None
    ]
    expected = [
        (
            city,
            count,
            cars.get(city),
            1000 * count / cars[city] if cars.get(city) else None,
        )
        for city, count in Counter(city.strip().title() for city in cities).items()
    ]
    assert_same_rows(feeds.listings_per_registered_car(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("load", "inputs"),
    [
        (feeds.load_fuel_prices, ["fuel_pages", "fuel_archive"]),
        (feeds.load_production_reports, ["report_grids"]),
        (feeds.load_registrations, ["portal_pages", "registration_files"]),
    ],
)
def test_load_raises_when_target_table_is_missing(spark, small, tmp_path, load, inputs):
    with pytest.raises(MissingTable):
        load(
            Warehouse(spark, tmp_path),
            *(read_table(spark, small, name) for name in inputs),
        )
