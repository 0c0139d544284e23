"""DuckDB SQL equivalent of the feature encoding in ``sell_time``."""

from forecourt.plans.expressions_sql import LISTINGS

SELL_TIME_FEATURES = f"""
WITH learning AS (
    SELECT price, engine, mileage, model_year::DOUBLE AS model_year, city, transmission
    FROM {LISTINGS}
    WHERE price > 100000 AND COLUMNS(
        ['engine', 'mileage', 'model_year', 'city', 'transmission', 'time_to_sell']) IS NOT NULL),
cities AS (
    SELECT city, 3 + row_number() OVER (ORDER BY city) AS slot FROM learning GROUP BY city),
transmissions AS (
    SELECT transmission,
        3 + (SELECT count(*) FROM cities) + row_number() OVER (ORDER BY transmission) AS slot
    FROM learning
    GROUP BY transmission)
SELECT listing_id,
    coalesce(price, (SELECT median(price) FROM learning)) AS price,
    coalesce(engine, (SELECT median(engine) FROM learning)) AS engine,
    coalesce(mileage, (SELECT median(mileage) FROM learning)) AS mileage,
    coalesce(model_year, (SELECT median(model_year) FROM learning)) AS model_year,
    cities.slot::INT AS city_slot,
    transmissions.slot::INT AS transmission_slot,
    (4 + (SELECT count(*) FROM cities) + (SELECT count(*) FROM transmissions))::INT AS width
FROM {LISTINGS} LEFT JOIN cities USING (city) LEFT JOIN transmissions USING (transmission)
"""
