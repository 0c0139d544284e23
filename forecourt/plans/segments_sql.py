"""DuckDB SQL equivalent of the feature encoding in ``segments``."""

from forecourt.plans.expressions_sql import LISTINGS

CLUSTER_FEATURES = f"""
WITH ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY city) AS city_no,
        dense_rank() OVER (ORDER BY transmission) AS transmission_no
    FROM {LISTINGS}
    WHERE price > 100000
        AND COLUMNS(['engine', 'transmission', 'city', 'fuel', 'time_to_sell']) IS NOT NULL)
SELECT listing_id,
    (price - avg(price) OVER ()) / coalesce(nullif(stddev_pop(price) OVER (), 0), 1) AS price_z,
    (engine - avg(engine) OVER ()) / coalesce(nullif(stddev_pop(engine) OVER (), 0), 1) AS engine_z,
    nullif(city_no, 1)::INT AS city_slot,
    (max(city_no) OVER () - 1 + nullif(transmission_no, 1))::INT AS transmission_slot,
    (max(city_no) OVER () + max(transmission_no) OVER ())::INT AS width
FROM ranked
"""
