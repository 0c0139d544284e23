"""DuckDB SQL equivalents of the ``snapshot_reports`` jobs."""

from forecourt.plans.expressions_sql import (
    AGE_PATTERN,
    MONTH,
    normalize_city_name,
    model_year,
    extract_number,
)
from forecourt.plans.listing_loads_sql import (
    CLEAN_SNAPSHOTS,
    LATEST_STATES,
    SIGHTINGS,
    SNAPSHOT_DIFF,
)

SNAPSHOT_HEALTH = """
WITH crawls AS (
    SELECT as_of, lead(as_of) OVER (ORDER BY as_of) AS next_as_of
    FROM (SELECT as_of FROM crawl_runs UNION SELECT as_of FROM listing_snapshots)),
counts AS (
    SELECT as_of,
        count(row_no) AS rows_landed,
        count(DISTINCT row_no) AS cards,
        count(DISTINCT row_no) FILTER (listing_id IS NULL) AS keyless_cards,
        count(DISTINCT listing_id) AS listings,
        count(DISTINCT row_no) FILTER (landed_at > next_as_of) AS late_cards
    FROM crawls LEFT JOIN listing_snapshots USING (as_of)
    GROUP BY as_of),
ids AS (SELECT DISTINCT as_of, listing_id FROM listing_snapshots WHERE listing_id IS NOT NULL),
accepted AS (
    SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS earlier FROM counts WHERE listings > 0),
vanished AS (
    SELECT accepted.as_of, avg((kept.listing_id IS NULL)::INT) AS vanished_share
    FROM accepted
    JOIN ids ON ids.as_of = accepted.earlier
    LEFT JOIN ids AS kept ON kept.as_of = accepted.as_of AND kept.listing_id = ids.listing_id
    GROUP BY accepted.as_of)
SELECT as_of,
    CASE WHEN cards = 0 THEN 'empty' WHEN listings = 0 THEN 'keyless' ELSE 'accepted' END
        AS verdict,
    rows_landed, cards, keyless_cards, listings, late_cards, vanished_share
FROM counts LEFT JOIN vanished USING (as_of)
"""

CLEANING_AUDIT = rf"""
WITH texts AS (
    SELECT field, text,
        CASE field WHEN 'model_year' THEN {model_year("text")} ELSE {extract_number("text")} END
            AS number
    FROM listing_snapshots
    UNPIVOT INCLUDE NULLS (text FOR field IN (price, mileage, engine, model_year, last_updated)))
SELECT field, regexp_replace(text, '\p{{Nd}}+', '9', 'g') AS shape,
    CASE WHEN coalesce(text, '') = '' THEN 'missing'
        WHEN field = 'last_updated' THEN if(regexp_matches(text, '{AGE_PATTERN}'), 'read', 'no_age')
        WHEN number IS NULL THEN 'unreadable'
        WHEN field = 'price' AND number <= 100000 THEN 'below_floor'
        ELSE 'read'
    END AS outcome,
    count(*) AS cards, min(text) AS example
FROM texts
GROUP BY ALL
"""

MARKET_FLOW_BY_CITY = f"""
SELECT as_of, {normalize_city_name("city")} AS city,
    count(*) FILTER (status = 'new') AS new_listings,
    count(*) FILTER (status = 'present') AS present_listings,
    count(*) FILTER (status = 'sold') AS sold_listings,
    avg(time_to_sell) AS avg_time_to_sell
FROM ({SNAPSHOT_DIFF})
GROUP BY 1, 2
"""

RETURNED_LISTINGS = f"""
WITH numbered AS (
    SELECT listing_id, as_of, status, dense_rank() OVER (ORDER BY as_of) AS n
    FROM ({SNAPSHOT_DIFF}))
SELECT listing_id, as_of AS sold_at, lead(as_of) OVER life AS returned_at,
    (lead(n) OVER life - n)::INT AS snapshots_missed
FROM numbered
WINDOW life AS (PARTITION BY listing_id ORDER BY as_of)
QUALIFY status = 'sold' AND returned_at IS NOT NULL
"""

PRICE_CHANGES = f"""
SELECT listing_id, as_of, lag(as_of) OVER life AS previous_as_of,
    lag(price) OVER life AS old_price, price AS new_price,
    100 * (new_price - old_price) / old_price AS change_pct
FROM ({CLEAN_SNAPSHOTS})
WHERE price > 100000
WINDOW life AS (PARTITION BY listing_id ORDER BY as_of)
QUALIFY old_price <> new_price
"""

FAST_MOVERS_FROM_SNAPSHOTS = f"""
WITH speeds AS (
    SELECT {MONTH} AS month, title AS model_trim, avg(time_to_sell) AS avg_time_to_sell,
        count(*) AS listings
    FROM ({LATEST_STATES})
    WHERE status = 'sold' AND title IS NOT NULL AND time_to_sell IS NOT NULL
    GROUP BY 1, 2)
SELECT *, (dense_rank() OVER (PARTITION BY month ORDER BY round(avg_time_to_sell, 9)))::INT AS rank
FROM speeds
QUALIFY rank <= 3
"""

MARKDOWN_EFFECT = f"""
WITH seen AS (
    SELECT *, as_of = max(as_of) OVER (PARTITION BY listing_id) AS is_last FROM ({SIGHTINGS})),
offers AS (
    SELECT *, arg_min(price, as_of) OVER (PARTITION BY listing_id) AS first_price
    FROM seen
    WHERE price > 100000 AND next_as_of IS NOT NULL),
depths AS (
    SELECT
        CASE WHEN 100 * price <= 80 * first_price THEN 20
            WHEN 100 * price <= 85 * first_price THEN 15
            WHEN 100 * price <= 90 * first_price THEN 10
            WHEN 100 * price <= 95 * first_price THEN 5
            ELSE 0
        END AS markdown_pct,
        count(DISTINCT listing_id) AS listings,
        count(*) FILTER (is_last) AS sales,
        sum(epoch_us(next_as_of) - epoch_us(as_of)) / 86400e6 AS offer_days,
        offer_days / nullif(sales, 0) AS days_per_sale
    FROM offers
    GROUP BY 1)
SELECT *,
    (SELECT days_per_sale FROM depths WHERE markdown_pct = 0) * (1 - markdown_pct / 100) ** 2
        AS rule_days
FROM depths
"""

SELL_TIME_SURVIVAL = f"""
WITH states AS (
    SELECT *, min(as_of) OVER (PARTITION BY listing_id) AS first_seen
    FROM ({SNAPSHOT_DIFF})
    QUALIFY as_of = max(as_of) OVER (PARTITION BY listing_id)),
adverts AS (
    SELECT title, status = 'sold' AS is_sold,
        greatest(epoch_us(first_seen) - epoch_us(date_posted), 0) // 86400000000 AS entry_day,
        greatest(epoch_us(as_of) - epoch_us(date_posted), 0) // 86400000000 AS exit_day
    FROM states
    WHERE title IS NOT NULL AND date_posted IS NOT NULL),
days AS (
    SELECT title, day_no, count(*) AS at_risk,
        count(*) FILTER (is_sold AND exit_day = day_no) AS sales
    FROM (SELECT DISTINCT title, exit_day::INT AS day_no FROM adverts WHERE is_sold)
    JOIN adverts USING (title)
    WHERE day_no BETWEEN entry_day AND exit_day
    GROUP BY title, day_no)
SELECT *, product(1 - sales / at_risk) OVER (PARTITION BY title ORDER BY day_no) AS unsold_share
FROM days
"""
