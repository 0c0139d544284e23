"""DuckDB reference queries for the streaming jobs in ``crawls``."""

from forecourt.plans.listing_loads_sql import CLEAN_SNAPSHOTS, SNAPSHOT_DIFF

INCREMENTAL_LISTINGS = f"""
SELECT listing_id, * EXCLUDE (listing_id),
    count(*) FILTER (status = 'sold') OVER (PARTITION BY listing_id) AS times_sold
FROM ({SNAPSHOT_DIFF})
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY as_of DESC) = 1
"""

STREAM_FIRST_SIGHTINGS = f"""
SELECT listing_id, as_of AS first_seen, title, price, city, date_posted
FROM ({CLEAN_SNAPSHOTS})
WHERE listing_id NOT IN (SELECT listing_id FROM used_cars)
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY as_of) = 1
"""
