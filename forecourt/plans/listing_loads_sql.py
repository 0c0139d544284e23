"""DuckDB SQL equivalents of the ``listing_loads`` pipelines."""

from forecourt.plans.expressions_sql import (
    LISTINGS,
    days_until,
    model_year,
    parse_decimal,
    posted_at,
    parse_timestamp,
    extract_number,
)

_VALUE_COLUMNS = (
    "title, price, mileage, fuel, engine, transmission, city, last_updated, model_year"
)

_TYPED_VALUE_COLUMNS = f"""
    nullif(title, '') AS title,
    {extract_number("price")} AS price,
    {extract_number("mileage")} AS mileage,
    nullif(fuel, '') AS fuel,
    {extract_number("engine")} AS engine,
    nullif(transmission, '') AS transmission,
    nullif(city, '') AS city,
    nullif(last_updated, '') AS last_updated,
    {model_year("model_year")} AS model_year
"""

LAND_SNAPSHOT_FILES = """
SELECT as_of, row_no, listing_id,
    nullif(COLUMNS(* EXCLUDE (as_of, row_no, listing_id, landed_at)), '')
FROM listing_snapshots
"""

CLEAN_SNAPSHOTS = f"""
SELECT as_of, listing_id, {_TYPED_VALUE_COLUMNS}, {posted_at("as_of")} AS date_posted
FROM listing_snapshots
WHERE listing_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY as_of, listing_id ORDER BY row_no) = 1
"""

CONFORM_MASTER = f"""
SELECT listing_id, {_TYPED_VALUE_COLUMNS},
    {parse_timestamp("date_posted")} AS date_posted,
    nullif(status, '') AS status,
    {parse_decimal("time_to_sell")} AS time_to_sell
FROM listing_master
WHERE listing_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY row_no) = 1
"""

BACKFILL_DATE_POSTED = f"""
WITH dates AS (
    SELECT row_no, listing_id, {parse_timestamp("date_posted")} AS kept,
        CASE WHEN last_updated IS NOT NULL THEN {posted_at("first_crawl")} END AS derived
    FROM (SELECT *, (SELECT min(as_of) FROM crawl_runs) AS first_crawl FROM listing_master))
SELECT row_no, listing_id, coalesce(kept, derived) AS date_posted,
    kept IS NULL AND derived IS NOT NULL AS filled
FROM dates
"""

# Gaps and islands: snapshot number minus row number is constant across consecutive appearances.
SNAPSHOT_DIFF = f"""
WITH cards AS ({CLEAN_SNAPSHOTS}),
calendar AS (
    SELECT as_of, row_number() OVER (ORDER BY as_of) AS n FROM (SELECT DISTINCT as_of FROM cards)),
sightings AS (
    SELECT n, listing_id, {_VALUE_COLUMNS}, date_posted FROM cards JOIN calendar USING (as_of)
    UNION ALL
    SELECT 0, listing_id, {_VALUE_COLUMNS}, date_posted FROM ({CONFORM_MASTER})),
runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY listing_id ORDER BY n) AS run FROM sightings),
dated AS (
    SELECT * REPLACE (first_value(date_posted) OVER in_run AS date_posted),
        min(n) OVER in_run AS began
    FROM runs
    WINDOW in_run AS (PARTITION BY listing_id, run ORDER BY n))
SELECT as_of, listing_id, {_VALUE_COLUMNS}, date_posted,
    CASE WHEN n = began THEN 'new' ELSE 'present' END AS status, NULL::DOUBLE AS time_to_sell
FROM dated JOIN calendar USING (n)
UNION ALL
SELECT as_of, listing_id, {_VALUE_COLUMNS}, date_posted, 'sold', {days_until("as_of")}
FROM dated JOIN calendar ON calendar.n = dated.n + 1
WHERE NOT EXISTS (
    FROM sightings WHERE sightings.listing_id = dated.listing_id AND sightings.n = calendar.n)
"""

LATEST_STATES = f"""
SELECT * FROM ({SNAPSHOT_DIFF})
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY as_of DESC) = 1
"""

ACTIVE_LISTINGS = f"""
SELECT * EXCLUDE (as_of, time_to_sell), {days_until("as_of")} AS days_on_market
FROM ({SNAPSHOT_DIFF})
WHERE status <> 'sold'
    AND as_of = (SELECT max(as_of) FROM listing_snapshots WHERE listing_id IS NOT NULL)
"""

INSERT_IF_ABSENT = f"""
SELECT * EXCLUDE (as_of), as_of AS added_at
FROM ({SNAPSHOT_DIFF})
WHERE date_posted IS NOT NULL AND listing_id NOT IN (SELECT listing_id FROM used_cars)
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY as_of) = 1
"""

UPSERT_LISTING_STATUS = f"""
WITH states AS (SELECT * EXCLUDE (as_of) FROM ({LATEST_STATES}) WHERE date_posted IS NOT NULL)
SELECT states.*, cost_basis,
    CASE WHEN used_cars.listing_id IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
FROM states LEFT JOIN used_cars ON states.listing_id = used_cars.listing_id
UNION ALL BY NAME
SELECT *, 'kept' AS merge_action FROM used_cars ANTI JOIN states USING (listing_id)
"""

DATABASE_LISTING_SCAN = f"""
SELECT listing_id, title, transmission, fuel, engine, price, mileage, city, date_posted,
    time_to_sell
FROM {LISTINGS}
WHERE date_posted IS NOT NULL
"""

SIGHTINGS = f"""
WITH cards AS ({CLEAN_SNAPSHOTS}),
calendar AS (
    SELECT as_of, row_number() OVER (ORDER BY as_of) AS snapshot_no,
        lead(as_of) OVER (ORDER BY as_of) AS next_as_of
    FROM (SELECT DISTINCT as_of FROM cards))
SELECT * FROM cards JOIN calendar USING (as_of)
"""

_VERSIONED_COLUMNS = (
    "title, price, mileage, fuel, engine, transmission, city, model_year"
)

LISTING_HISTORY = f"""
WITH seen AS (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY listing_id, {_VERSIONED_COLUMNS} ORDER BY as_of)
        AS run
    FROM ({SIGHTINGS})),
runs AS (
    SELECT listing_id, {_VERSIONED_COLUMNS}, min(as_of) AS valid_from, max(snapshot_no) + 1 AS next_no
    FROM seen
    GROUP BY listing_id, {_VERSIONED_COLUMNS}, run),
ended AS (
    SELECT runs.*, (SELECT min(as_of) FROM seen WHERE snapshot_no = next_no) AS valid_to,
        EXISTS (FROM seen WHERE snapshot_no = next_no AND seen.listing_id = runs.listing_id)
            AS stays
    FROM runs)
SELECT listing_id, (row_number() OVER (PARTITION BY listing_id ORDER BY valid_from))::INT
        AS version_no,
    valid_from, valid_to,
    CASE WHEN stays THEN 'changed' WHEN valid_to IS NOT NULL THEN 'vanished' END AS ended_by,
    {_VERSIONED_COLUMNS}
FROM ended
"""
