"""DuckDB SQL equivalents of the ``pricing`` jobs."""

from forecourt.plans.expressions_sql import (
    LISTINGS,
    impute_sell_time,
    round_even,
    snap_to_zero,
)


def _all_segments_sql(location_expr: str) -> str:
    """Build a subquery regressing days to sell on price for each title and each fuel per location."""
    return f"""(
    WITH priced AS (
        SELECT {location_expr} AS place, title, fuel, price, {impute_sell_time(50)} AS days
        FROM {LISTINGS}
        WHERE price IS NOT NULL AND {location_expr} IS NOT NULL)
    SELECT place, segment_by, segment, count(*) AS listings, count(DISTINCT price) AS prices,
        avg(price) AS avg_price, avg(days) AS avg_time_to_sell,
        regr_slope(days, price) AS slope, regr_intercept(days, price) AS intercept
    FROM priced UNPIVOT (segment FOR segment_by IN (title, fuel))
    GROUP BY place, segment_by, segment)"""


def _eligible_segments_sql(location_expr: str) -> str:
    return f"""(
    SELECT * FROM {_all_segments_sql(location_expr)}
    WHERE listings >= 2
    QUALIFY (segment_by = 'title')
        = (count(*) FILTER (segment_by = 'title') OVER (PARTITION BY place) >= 3))"""


def _predicted_days_sql(change_pct: str) -> str:
    return round_even(f"intercept + slope * avg_price * (1 + {change_pct} / 100)", 2)


def _sensitivity_sql(location_expr: str) -> str:
    return f"""(
    SELECT place AS city, segment_by, segment, pct || '%' AS price_change,
        {_predicted_days_sql("pct")} AS predicted_days_to_sell
    FROM (SELECT *, unnest([-5, 0, 5]) AS pct FROM {_eligible_segments_sql(location_expr)} WHERE prices > 1))"""


_ALL_CITIES = "'everywhere'"

ELIGIBLE_SEGMENTS = f"""
SELECT segment_by, segment, listings, avg_price, avg_time_to_sell,
    CASE WHEN prices > 1 THEN slope END AS slope
FROM {_eligible_segments_sql(_ALL_CITIES)}
"""

TOP_SEGMENTS = f"""
SELECT segment_by,
    (row_number() OVER (PARTITION BY segment_by ORDER BY listings DESC, segment))::INT AS place,
    segment, listings
FROM (SELECT * EXCLUDE (place) FROM {_all_segments_sql(_ALL_CITIES)})
QUALIFY place <= 10
"""

PRICE_SENSITIVITY = f"SELECT * EXCLUDE (city) FROM {_sensitivity_sql(_ALL_CITIES)}"

PRICE_SENSITIVITY_BY_CITY = f"SELECT * FROM {_sensitivity_sql('city')}"

SENSITIVITY_MATRIX = f"""
SELECT segment_by, segment, {_predicted_days_sql("-5")} AS days_minus_5, {_predicted_days_sql("0")} AS days_base,
    {_predicted_days_sql("5")} AS days_plus_5
FROM {_eligible_segments_sql(_ALL_CITIES)}
WHERE prices > 1
"""

MARKDOWN_SCENARIOS = f"""
WITH scenarios AS (
    SELECT *, 1 - markdown_pct / 100 AS k
    FROM (SELECT *, unnest([0, 5, 10, 15, 20]) AS markdown_pct FROM {LISTINGS})
    WHERE price > 100000 AND time_to_sell IS NOT NULL)
SELECT listing_id, markdown_pct, title, price AS original_price, price * k AS new_price,
    time_to_sell * k * k AS simulated_sell_time,
    {snap_to_zero("new_price - cost_basis", "1e-6")} AS profit, profit / new_price AS margin
FROM scenarios
"""

BEST_MARKDOWN_PER_TITLE = f"""
SELECT title, * EXCLUDE (title)
FROM ({MARKDOWN_SCENARIOS})
WHERE title IS NOT NULL AND margin IS NOT NULL AND round(simulated_sell_time, 9) <= 30
QUALIFY row_number() OVER (
    PARTITION BY title ORDER BY round(margin, 9) DESC, listing_id, markdown_pct) = 1
"""

MARKDOWN_CURVE = f"""
WITH scenarios AS (
    SELECT *, 1 - markdown_pct / 100 AS k
    FROM (
        SELECT *, unnest([0, 3, 6, 9, 12, 15]) AS markdown_pct
        FROM {LISTINGS}
        WHERE price > 100000 AND COLUMNS(*) IS NOT NULL))
SELECT title, markdown_pct,
    {snap_to_zero("avg(time_to_sell * k * k)")} AS avg_sell_time,
    {snap_to_zero("avg(100 * (price * k - cost_basis) / (price * k))")} AS avg_margin
FROM scenarios
GROUP BY title, markdown_pct
"""

RECOMMEND_MARKDOWN = f"""
SELECT * FROM ({MARKDOWN_CURVE})
WHERE round(avg_sell_time, 9) <= 30
QUALIFY row_number() OVER (PARTITION BY title ORDER BY round(avg_margin, 9) DESC, markdown_pct) = 1
"""

COMPARABLE_PRICES = f"""
WITH usable AS (
    FROM {LISTINGS} WHERE price > 100000 AND title IS NOT NULL AND mileage IS NOT NULL),
nearest AS (
    SELECT stock.listing_id, stock.price, sold.listing_id AS sold_id, sold.price AS sold_price,
        sold.time_to_sell,
        row_number() OVER (
            PARTITION BY stock.listing_id
            ORDER BY abs(sold.mileage - stock.mileage), sold.listing_id DESC) AS place
    FROM usable AS stock
    LEFT JOIN (FROM usable WHERE status = 'sold') AS sold USING (title)
    WHERE stock.status IS DISTINCT FROM 'sold'
    QUALIFY place <= 5)
SELECT listing_id, price, count(sold_id)::INT AS comparables, arg_min(sold_id, place) AS nearest_id,
    median(sold_price) AS comparable_price, price / median(sold_price) AS price_ratio,
    avg(time_to_sell) AS comparable_days
FROM nearest
GROUP BY listing_id, price
"""
