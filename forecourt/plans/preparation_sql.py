"""DuckDB SQL equivalents of the ``preparation`` steps."""

from forecourt.plans.expressions_sql import (
    LISTINGS,
    normalize_city_name,
    impute_sell_time,
)

VALID_LISTINGS = f"""
WITH flags AS (
    SELECT listing_id, coalesce(price > 100000, false) AS priced,
        COLUMNS(* EXCLUDE (listing_id)) IS NOT NULL
    FROM {LISTINGS})
SELECT listing_id,
    date_posted AS for_fast_movers,
    price AS for_sensitivity,
    date_posted AND title AND city AS for_inventory,
    priced AND engine AND transmission AND city AND fuel AND time_to_sell AS for_clusters,
    priced AND date_posted AND city AS for_forecast,
    priced AND engine AND mileage AND model_year AND city AND transmission AND time_to_sell
        AS for_training,
    priced AND time_to_sell AS for_markdown
FROM flags
"""

NORMALIZE_CITY = f"""
SELECT listing_id, city AS raw_city, {normalize_city_name("city")} AS city FROM used_cars
"""

FILL_SELL_TIME = f"""
SELECT listing_id, time_to_sell IS NULL AS filled,
    {impute_sell_time(60)} AS days_for_fast_movers,
    {impute_sell_time(50)} AS days_for_sensitivity
FROM {LISTINGS}
"""

DISTINCT_CHOICES = """
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY choice) AS choice_no
FROM (
    SELECT 'title' AS kind, title AS choice FROM used_cars UNION SELECT 'city', city FROM used_cars)
WHERE choice IS NOT NULL
"""
