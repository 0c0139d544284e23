"""Build a dirty copy of the sample tables with nulls, duplicates, hot keys and extreme values.

The edge-case values are synthetic test data.
"""

import math
import random
from pathlib import Path

from tests.support import SCHEMAS, append_input_file, read_input_rows

NON_NULL_COLUMNS = {
    "listing_snapshots": {"as_of", "row_no", "landed_at"},
    "crawl_runs": {"as_of"},
    "listing_master": {"row_no"},
    "used_cars": {"listing_id"},
    "result_pages": {"page_id", "as_of", "url"},
    "model_pages": {"page_id", "url"},
    "fuel_pages": {"page_id", "fetched_at", "page_kind", "url"},
    "fuel_archive": {"row_no"},
    "report_grids": {"doc_id", "doc_kind", "published_at", "grid_no", "row_no"},
    "portal_pages": {"page_id", "fetched_at", "url"},
    "registration_files": {"file_id", "fetched_at", "url"},
}
TABLES_ALLOWING_DUPLICATES = ("listing_snapshots", "report_grids")

_EDGE_CASE_STRINGS = [
    "",
    " ",
    "a\r\nb",
    "a\rb",
    '"',
    'say "x", \\',
    "#1",
    "\U0001f697",
    "\uff5e",
    "\ufeffx",
]
_EDGE_CASE_AMOUNTS = [
    "",
    ".",
    "1.",
    ".5",
    "1.2.3",
    "9" * 400,
    "PKR 12,345,678,901",
    "0.0000001",
    "١٢٣",
]
_RAW_COLUMN_EDGE_CASES = {
    "listing_id": [7, -(2**63), 2**63 - 1],
    "title": _EDGE_CASE_STRINGS,
    "city": [*_EDGE_CASE_STRINGS, "\u2003o'VARN-2nd\u3000"],
    "price": _EDGE_CASE_AMOUNTS,
    "mileage": _EDGE_CASE_AMOUNTS,
    "model_year": [" 2019\n", "2019.00", "99999999999", "-1", "0002019.0"],
    "last_updated": [
        "9" * 30 + " weeks",
        "800000 days",
        "1.2.5\xa0Hrs",
        "0.00001 min",
        "3. days",
    ],
}
_EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, 0.0]
EDGE_CASE_VALUES = {
    "listing_snapshots": _RAW_COLUMN_EDGE_CASES,
    "listing_master": _RAW_COLUMN_EDGE_CASES
    | {
        "date_posted": [
            " 2024-03-10 02:30:00 ",
            "2024-02-30",
            "2024-11-03 24:00:00",
            "2024-1-3",
        ],
        "time_to_sell": ["-1.5", " +2 ", "1e3", "12d", "inf"],
    },
    "used_cars": {
        "title": _EDGE_CASE_STRINGS,
        "city": _EDGE_CASE_STRINGS,
        **dict.fromkeys(
            ["price", "engine", "time_to_sell", "cost_basis"], _EDGE_CASE_NUMBERS
        ),
    },
    "fuel_archive": {"premier_euro_5": _EDGE_CASE_NUMBERS},
    "report_grids": {
        "cells": [[], [None], ["", None, "Sale"], [" 2020 ", "A", "Sale", "-1.5"]]
    },
}


def write_dirty_copy(source_dir: str, target_dir: Path) -> None:
    """Inject dirty data into each table in ``source_dir`` and write it shuffled as three files."""
    rng = random.Random(1)
    for name, schema in SCHEMAS.items():
        rows = read_input_rows(source_dir, name)
        if name in TABLES_ALLOWING_DUPLICATES:
            rows = list({repr(row): row for row in rows}.values())
        for row in rows:
            for column in schema.names:
                edge_cases = EDGE_CASE_VALUES.get(name, {}).get(column)
                if edge_cases and rng.random() < 0.04:
                    row[column] = rng.choice(edge_cases)
                if column not in NON_NULL_COLUMNS[name] and rng.random() < 0.03:
                    row[column] = None
        if name == "used_cars":
            for row, extreme_id in zip(rows, [-(2**63), -1, 2**63 - 1]):
                row.update(listing_id=extreme_id, time_to_sell=None)
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10) + [rows[5]] * (len(rows) // 2)
        rng.shuffle(rows)
        for part in range(3):
            append_input_file(target_dir, name, rows[part::3])
