"""DuckDB reference queries for the streaming jobs in ``market``, shared with the batch jobs."""

from forecourt.plans.forecasts_sql import WEEKLY_MARKET
from forecourt.plans.stocking_sql import FAST_MOVERS

STREAM_WEEKLY_MARKET = WEEKLY_MARKET
STREAM_FAST_MOVERS = FAST_MOVERS
