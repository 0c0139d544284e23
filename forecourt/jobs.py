"""Discover runnable jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from forecourt.plans import (
    briefing,
    daily,
    feeds,
    forecasts,
    listing_loads,
    market_database,
    preparation,
    pricing,
    refresh,
    segments,
    sell_time,
    snapshot_reports,
    stocking,
    stored_pages,
)
from forecourt.streaming import crawls, market

JOB_MODULES = (
    daily,
    refresh,
    market_database,
    briefing,
    listing_loads,
    stored_pages,
    snapshot_reports,
    feeds,
    preparation,
    stocking,
    pricing,
    forecasts,
    segments,
    sell_time,
    crawls,
    market,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``JOB_MODULES`` that take ``spark`` and ``data_dir`` first."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
