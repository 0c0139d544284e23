"""Forecasts of each city's weekly supply and mean price.

All forecasts start from ``market.weekly_market``, so each series has one value per calendar week
regardless of the city's listing count. The series are fitted in parallel.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    concat,
    count,
    date_add,
    datediff,
    explode,
    lit,
    posexplode,
    regr_slope,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    unix_date,
)

from forecourt.functions.numbers import snap_to_zero
from forecourt.functions.trend import TrendFit, fit_series

METRICS = ("listings", "avg_price")
HORIZON_WEEKS = 12
MIN_WEEKS = 8

_SERIES_KEYS = ("city", "metric")


def build_weekly_series(
    weekly: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Unpivot weekly market data into rows of city, metric, ``ds`` (Monday) and ``observed``."""
    metric_cols = [col(metric).cast("double") for metric in metrics]
    wide_df = weekly.select("city", col("week").alias("ds"), *metric_cols)
    return wide_df.unpivot(["city", "ds"], list(metrics), "metric", "observed")


def forecast_seasonal(
    series: DataFrame, horizon: int = HORIZON_WEEKS, min_weeks: int = MIN_WEEKS
) -> DataFrame:
    """Return predictions and 80% intervals for each observed week and ``horizon`` future weeks."""
    histories = _collect_histories(series, min_weeks)
    future_points = transform(
        lit(list(range(1, horizon + 1))),
        lambda weeks_ahead: _point_struct(
            date_add("last_week", 7 * weeks_ahead), lit(None).cast("double")
        ),
    )
    return _fit_histories(histories.withColumn("later", future_points)).select(
        *_SERIES_KEYS,
        "ds",
        col("is_later").alias("is_future"),
        "observed",
        *_prediction_interval_columns(),
    )


def backtest_forecast(
    series: DataFrame, horizon: int = HORIZON_WEEKS, min_weeks: int = MIN_WEEKS
) -> DataFrame:
    """Hold out each series' last ``horizon`` calendar weeks and forecast them from earlier weeks.

    ``naive`` is a baseline that repeats the last training value. ``covered`` is true if the
    observed value is within the prediction interval.
    """

    def is_held_out(point: Column) -> Column:
        return datediff("last_week", point["ds"]) < 7 * horizon

    split_histories = (
        _collect_histories(series, min_weeks)
        .withColumn("later", F.filter("history", is_held_out))
        .withColumn("history", F.slice("history", 1, size("history") - size("later")))
        .filter(size("history") >= min_weeks)
        .withColumn("naive", try_element_at("history", lit(-1))["observed"])
    )
    return (
        _fit_histories(split_histories)
        .filter("is_later")
        .select(
            *_SERIES_KEYS, "ds", "observed", "naive", *_prediction_interval_columns()
        )
        .withColumn(
            "covered", col("observed").between(col("yhat_lower"), col("yhat_upper"))
        )
    )


def decompose_series(series: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Decompose each observed week's value into trend, yearly seasonality and remainder.

    ``trend_per_week`` is the trend's slope from that week on. At a changepoint, ``is_turn`` is
    true and ``slope_change`` holds the change in slope.
    """
    histories = _collect_histories(series, min_weeks).withColumn(
        "later", F.slice("history", 1, 0)
    )
    return _fit_histories(histories).select(
        *_SERIES_KEYS,
        "ds",
        "observed",
        "trend",
        "season",
        (col("observed") - col("trend") - col("season")).alias("remainder"),
        col("slope").alias("trend_per_week"),
        (col("turn") != 0).alias("is_turn"),
        col("turn").alias("slope_change"),
    )


def forecast_linear_trend(
    series: DataFrame, horizon: int = HORIZON_WEEKS, min_weeks: int = MIN_WEEKS
) -> DataFrame:
    """Fit each series by least squares over calendar time and extrapolate ``horizon`` weeks."""
    epoch_day = unix_date("ds")
    trends = series.groupBy(*_SERIES_KEYS).agg(
        count("*").alias("weeks"),
        F.max("ds").alias("last_week"),
        avg(epoch_day).alias("mean_day"),
        avg("observed").alias("mean"),
        regr_slope("observed", epoch_day).alias("slope"),
    )
    yhat = col("mean") + col("slope") * (epoch_day - col("mean_day"))
    return (
        trends.filter(col("weeks") >= min_weeks)
        .withColumn("weeks_ahead", explode(lit(list(range(1, horizon + 1)))))
        .withColumn("ds", date_add("last_week", 7 * col("weeks_ahead")))
        .select(*_SERIES_KEYS, "ds", "weeks_ahead", snap_to_zero(yhat).alias("yhat"))
    )


def _point_struct(ds: Column, observed: Column) -> Column:
    return struct(ds.alias("ds"), observed.alias("observed"))


def _collect_histories(series: DataFrame, min_weeks: int) -> DataFrame:
    """Collect each series with at least ``min_weeks`` points into one row, sorted by date."""
    if min_weeks < 3:
        raise ValueError(
            f"a forecast with bands needs at least 3 weeks, not {min_weeks}"
        )
    points = sort_array(collect_list(_point_struct(col("ds"), col("observed"))))
    # Series are small but expensive to fit, so size-based partitioning would leave cores idle.
    num_partitions = series.sparkSession.sparkContext.defaultParallelism
    return (
        series.repartition(num_partitions, *_SERIES_KEYS)
        .groupBy(*_SERIES_KEYS)
        .agg(points.alias("history"), F.max("ds").alias("last_week"))
        .filter(size("history") >= min_weeks)
    )


def _fit_histories(histories: DataFrame) -> DataFrame:
    """Fit each ``history`` and return a row of ``TrendFit`` values per point in it or ``later``."""
    passthrough_cols = [
        name for name in histories.columns if name not in ("history", "later")
    ]
    points = concat("history", "later")
    inputs = histories.select(
        *passthrough_cols,
        size("history").alias("known"),
        points["ds"].alias("ds"),
        points["observed"].alias("observed"),
    )

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            epoch_days = batch["ds"].cast(pa.list_(pa.int32())).to_pylist()
            rows = zip(
                epoch_days, batch["observed"].to_pylist(), batch["known"].to_pylist()
            )
            fits = [
                fit_series(np.array(ds) // 7, np.array(observed[:n]))
                for ds, observed, n in rows
            ]
            for i, name in enumerate(TrendFit._fields):
                values = pa.array([fit[i] for fit in fits], pa.list_(pa.float64()))
                batch = batch.append_column(name, values)
            yield batch

    fit_schema = ", ".join(f"{name} array<double>" for name in TrendFit._fields)
    fitted = inputs.mapInArrow(fit_batches, f"{inputs.schema.toDDL()}, {fit_schema}")
    exploded_weeks = posexplode(arrays_zip("ds", "observed", *TrendFit._fields))
    return fitted.select(*passthrough_cols, "known", exploded_weeks).select(
        *passthrough_cols, (col("pos") >= col("known")).alias("is_later"), "col.*"
    )


def _prediction_interval_columns() -> list[Column]:
    yhat = col("trend") + col("season")
    half_width = col("half_width")
    return [
        yhat.alias("yhat"),
        (yhat - half_width).alias("yhat_lower"),
        (yhat + half_width).alias("yhat_upper"),
    ]
