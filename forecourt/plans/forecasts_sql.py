"""DuckDB SQL equivalents of the ``forecasts`` pipelines that need no seasonal model."""

from forecourt.plans.expressions_sql import LISTINGS, WEEK, snap_to_zero

WEEKLY_MARKET = f"""
SELECT {WEEK} AS week, city, count(*) AS listings, avg(price) AS avg_price
FROM {LISTINGS}
WHERE price > 100000 AND date_posted IS NOT NULL AND city IS NOT NULL
GROUP BY 1, 2
ORDER BY 1
"""

WEEKLY_TREND_FORECAST = f"""
WITH weekly AS (
    SELECT city, listings::DOUBLE AS listings, avg_price,
        max(week) OVER (PARTITION BY city) AS last_week, (week - last_week) / 7 AS x
    FROM ({WEEKLY_MARKET})),
lines AS (
    SELECT city, metric, last_week, regr_intercept(observed, x) AS at_last_week,
        regr_slope(observed, x) AS slope
    FROM weekly UNPIVOT (observed FOR metric IN (listings, avg_price))
    GROUP BY city, metric, last_week
    HAVING count(*) >= 8)
SELECT city, metric, last_week + 7 * weeks_ahead AS ds, weeks_ahead,
    {snap_to_zero("at_last_week + slope * weeks_ahead")} AS yhat
FROM (SELECT *, unnest(range(1, 13))::INT AS weeks_ahead FROM lines)
"""
