"""DuckDB SQL equivalents of the ``stocking`` jobs."""

from forecourt.plans.expressions_sql import (
    LISTINGS,
    MONTH,
    normalize_city_name,
    impute_sell_time,
    round_even,
    snap_to_zero,
)

_DATED_LISTINGS = f"""(
    SELECT {normalize_city_name("city")} AS city, {MONTH} AS month, title AS model_trim,
        {impute_sell_time(60)} AS days
    FROM {LISTINGS}
    WHERE date_posted IS NOT NULL AND title IS NOT NULL)"""

_LISTINGS_WITH_KEYS = f"""(
    FROM {LISTINGS} WHERE date_posted IS NOT NULL AND title IS NOT NULL AND city IS NOT NULL)"""

MONTHLY_SELL_SPEED = f"""
SELECT month, model_trim, avg(days) AS avg_time_to_sell, count(*) AS listings
FROM {_DATED_LISTINGS}
GROUP BY ALL
"""

FAST_MOVERS = f"""
SELECT *, (dense_rank() OVER (PARTITION BY month ORDER BY round(avg_time_to_sell, 9)))::INT AS rank
FROM ({MONTHLY_SELL_SPEED})
QUALIFY rank <= 3
"""

FAST_MOVERS_BY_CITY = f"""
WITH speeds AS (
    SELECT city, month, model_trim, avg(days) AS avg_time_to_sell, count(*) AS listings
    FROM {_DATED_LISTINGS}
    GROUP BY ALL)
SELECT *,
    (dense_rank() OVER (PARTITION BY city, month ORDER BY round(avg_time_to_sell, 9)))::INT AS rank
FROM speeds
QUALIFY rank <= 3
"""

SELL_SPEED_GROUP_COUNTS = f"""
WITH sizes AS (
    SELECT grouping(city) = 0 AS by_city, count(*) AS listings
    FROM {_DATED_LISTINGS}
    GROUP BY GROUPING SETS ((month, model_trim), (city, month, model_trim))),
settings AS (
    SELECT by_city, unnest(range(1, 11))::INT AS min_listings
    FROM (VALUES (false), (true)) AS choices(by_city))
SELECT by_city, min_listings, count(listings) AS groups_before,
    count(*) FILTER (listings >= min_listings) AS groups_after
FROM settings LEFT JOIN sizes USING (by_city)
GROUP BY by_city, min_listings
"""

FASTEST_TITLES_TREND = f"""
WITH monthly AS (
    SELECT title, {MONTH} AS month, avg(time_to_sell) AS avg_time_to_sell
    FROM {LISTINGS}
    WHERE date_posted IS NOT NULL AND title IS NOT NULL
    GROUP BY 1, 2
    HAVING avg(time_to_sell) > 0),
fastest AS (
    SELECT title, avg(avg_time_to_sell) AS overall_days
    FROM monthly
    GROUP BY title
    ORDER BY round(overall_days, 9), title
    LIMIT 5)
SELECT * FROM monthly JOIN fastest USING (title)
"""

SELL_TIME_BY_TITLE = f"""
SELECT title, avg(time_to_sell) AS avg_time_to_sell,
    row_number() OVER (ORDER BY title) AS title_no, (title_no + 29) // 30 AS page_no
FROM {LISTINGS}
WHERE price > 100000 AND title IS NOT NULL AND time_to_sell IS NOT NULL
GROUP BY title
"""

MONTHLY_DEMAND = f"""
SELECT city, title, {MONTH} AS month, count(*) AS listing_count FROM {_LISTINGS_WITH_KEYS} GROUP BY 1, 2, 3
"""

COMBO_COVERAGE = f"""
SELECT count(*) AS combos, count(*) FILTER (n >= 5) AS combos_5_or_more,
    count(*) FILTER (n < 5) AS combos_under_5
FROM (SELECT count(*) AS n FROM {_LISTINGS_WITH_KEYS} GROUP BY city, title)
"""

POPULAR_COMBOS = """
SELECT city, title, count(*) AS listings
FROM used_cars
WHERE city IS NOT NULL AND title IS NOT NULL
GROUP BY city, title
HAVING listings >= 3
ORDER BY listings DESC
"""

_INDEXED_DEMAND = f"""(
    SELECT *, row_number() OVER (PARTITION BY city, title ORDER BY month) - 1 AS x
    FROM ({MONTHLY_DEMAND}))"""

DEMAND_FORECAST = f"""
WITH lines AS (
    SELECT city, title, count(*)::INT AS observed_months,
        regr_intercept(listing_count, x) + regr_slope(listing_count, x) * count(*) AS demand
    FROM {_INDEXED_DEMAND}
    GROUP BY city, title
    HAVING count(*) >= 2),
speeds AS (SELECT city, title, avg(time_to_sell) AS days FROM {_LISTINGS_WITH_KEYS} GROUP BY city, title)
SELECT city, title AS model, observed_months,
    CASE WHEN demand < 1e-9 THEN 0 ELSE demand END AS forecasted_demand,
    {round_even("days", 1)} AS avg_time_to_sell
FROM lines JOIN speeds USING (city, title)
"""

DEMAND_FORECAST_BACKTEST = f"""
WITH replayed AS (
    SELECT city, month, listing_count, last_value(listing_count) OVER earlier AS naive,
        regr_intercept(listing_count, x) OVER earlier
            + x * regr_slope(listing_count, x) OVER earlier AS forecast
    FROM {_INDEXED_DEMAND}
    WINDOW earlier AS (
        PARTITION BY city, title ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY x >= 2)
SELECT city, month, count(*) AS forecasts,
    {snap_to_zero("avg(abs(greatest(forecast, 0) - listing_count))")} AS mae,
    avg(abs(naive - listing_count)) AS naive_mae
FROM replayed
GROUP BY city, month
"""

STOCK_SCORES = f"""
WITH parts AS (
    SELECT city, model, forecasted_demand, avg_time_to_sell,
        forecasted_demand / nullif(max(forecasted_demand) OVER (), 0) AS demand_score,
        1 - avg_time_to_sell / nullif(max(avg_time_to_sell) OVER (), 0) AS turnover_score
    FROM ({DEMAND_FORECAST}))
SELECT *, {round_even("0.6 * demand_score + 0.4 * turnover_score", 3)} AS stock_score
FROM parts
ORDER BY city, stock_score DESC NULLS LAST
"""

TOP_INVENTORY_PICKS = f"""
SELECT city,
    (row_number() OVER (PARTITION BY city ORDER BY stock_score DESC NULLS LAST, model))::INT
        AS pick,
    model, forecasted_demand, avg_time_to_sell, stock_score
FROM ({STOCK_SCORES})
QUALIFY pick <= 5
"""
