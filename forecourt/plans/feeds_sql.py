"""DuckDB SQL equivalents of the ``feeds`` pipelines that need no page or file parsing."""

from forecourt.plans.expressions_sql import (
    LISTINGS,
    WEEK,
    finite_or_null,
    parse_decimal,
    strip,
)

_UNLABELLED = strip(
    f"regexp_replace({strip('effective_date')}, '^effective from:', '', 'i')"
)

WEEKLY_MARKET_WITH_FUEL = rf"""
WITH dated AS (
    SELECT * REPLACE (
        try_strptime(regexp_extract({_UNLABELLED}, '^[A-Za-z]+ \d\d?, \d{{4}}$'), '%B %d, %Y')::DATE
            AS effective_date)
    FROM fuel_archive),
prices AS (
    SELECT effective_date, {finite_or_null("premier_euro_5")} AS premier_euro_5,
        {finite_or_null("hi_cetane_diesel_euro_5")} AS hi_cetane_diesel_euro_5
    FROM dated
    WHERE effective_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY effective_date ORDER BY row_no) = 1),
weekly AS (
    SELECT {WEEK} AS week, fuel, count(*) AS listings, avg(price) AS avg_price,
        avg(time_to_sell) AS avg_time_to_sell
    FROM {LISTINGS}
    WHERE price > 100000 AND date_posted IS NOT NULL AND fuel IS NOT NULL
    GROUP BY 1, 2)
SELECT * FROM weekly ASOF LEFT JOIN prices ON week >= effective_date
"""

_REPORT_LINES = """(
    SELECT *, row_number() OVER stacked - 1 AS line_no, first_value(cells) OVER stacked AS labels
    FROM (SELECT DISTINCT * FROM report_grids WHERE doc_kind = 'pdf')
    WINDOW stacked AS (PARTITION BY doc_id ORDER BY grid_no, row_no)
    QUALIFY line_no > 0)"""

REPORT_GRID = f"""
WITH widths AS (SELECT *, max(len(cells)) OVER (PARTITION BY doc_id) AS width FROM {_REPORT_LINES})
SELECT doc_id, line_no::INT AS line_no, col_no, labels[col_no] AS header, cells[col_no] AS value
FROM (SELECT *, unnest(range(1, width + 1))::INT AS col_no FROM widths)
QUALIFY count(value) OVER (PARTITION BY doc_id, line_no) > 0
    AND count(value) OVER (PARTITION BY doc_id, col_no) > 0
"""

INGEST_PRODUCTION_REPORTS = f"""
SELECT doc_id, grid_no, row_no, col_no,
    TRY_CAST(regexp_extract({strip("cells[1]")}, '^[0-9]{{4}}$') AS INT) AS year,
    cells[2] AS car_model, cells[3] AS type, labels[col_no] AS month,
    {parse_decimal("cells[col_no]")} AS units
FROM (SELECT *, unnest(range(4, len(labels) + 1))::INT AS col_no FROM {_REPORT_LINES})
WHERE cells[2] <> '' AND cells[3] IN ('Prod.', 'Sale')
"""

UNION_YEAR_SHEETS = """
WITH sheets AS (
    SELECT DISTINCT doc_id, grid_no, row_no, cells, TRY_CAST(grid_name[:4] AS INT) AS start_year
    FROM report_grids
    WHERE doc_kind = 'workbook' AND regexp_full_match(grid_name, '[0-9]{4}[-–][0-9]{2,4}')
        AND start_year >= 2015),
lines AS (
    SELECT line.*, top.cells AS headers,
        max(len(line.cells)) OVER (PARTITION BY doc_id, grid_no) AS width
    FROM sheets AS line LEFT JOIN (FROM sheets WHERE row_no = 3) AS top USING (doc_id, grid_no)
    WHERE line.row_no > 3)
SELECT doc_id, grid_no, row_no, col_no, start_year, headers[col_no] AS header,
    cells[col_no] AS value
FROM (SELECT *, unnest(range(1, width + 1))::INT AS col_no FROM lines)
QUALIFY count(value) OVER (PARTITION BY doc_id, grid_no, row_no) > 0
    AND count(value) OVER (PARTITION BY doc_id, grid_no, col_no) > 0
"""

WORKBOOK_PRODUCTION = f"""
SELECT doc_id, grid_no, row_no, col_no, start_year AS year,
    nth_value(value, 1) OVER across AS car_model, nth_value(value, 2) OVER across AS type,
    first_value(value) OVER down AS month, {parse_decimal("value")} AS units
FROM ({UNION_YEAR_SHEETS})
WINDOW across AS (PARTITION BY doc_id, grid_no, row_no ORDER BY col_no),
    down AS (PARTITION BY doc_id, grid_no, col_no ORDER BY row_no)
QUALIFY row_number() OVER down > 1 AND row_number() OVER across > 2
    AND car_model <> '' AND type IN ('Prod.', 'Sale')
"""

MERGE_PRODUCTION_REVISIONS = f"""
WITH figures AS (
    SELECT *
    FROM (FROM ({INGEST_PRODUCTION_REPORTS}) UNION ALL FROM ({WORKBOOK_PRODUCTION}))
    JOIN (SELECT DISTINCT doc_id, grid_no, row_no, published_at FROM report_grids)
        USING (doc_id, grid_no, row_no)
    WHERE year IS NOT NULL AND units IS NOT NULL AND month IN (
        'Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'))
SELECT year, car_model, type, month,
    last(units ORDER BY published_at, doc_id, grid_no, row_no, col_no) AS units,
    last(doc_id ORDER BY published_at, doc_id) AS doc_id,
    count(DISTINCT doc_id) AS documents
FROM figures
GROUP BY year, car_model, type, month
"""

PRODUCTION_VS_RESALE = f"""
WITH new_cars AS (
    SELECT car_model, year, sum(units) FILTER (type = 'Prod.') AS units_built,
        sum(units) FILTER (type = 'Sale') AS units_sold
    FROM ({MERGE_PRODUCTION_REVISIONS})
    GROUP BY car_model, year)
SELECT car_model, year, units_built, units_sold, count(listing_id) AS used_listings,
    avg(price) FILTER (price > 100000) AS avg_price, avg(time_to_sell) AS avg_time_to_sell
FROM new_cars
LEFT JOIN {LISTINGS} ON model_year = year AND starts_with(title || ' ', car_model || ' ')
GROUP BY car_model, year, units_built, units_sold
"""
