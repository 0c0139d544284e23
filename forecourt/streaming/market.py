"""Streaming jobs that aggregate listings into the market tables.

No watermark is used, because listings can arrive weeks late and must still be counted.
"""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import market, sell_speed
from forecourt.schemas import INT, schema
from forecourt.sources.scratch import staged
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    read_stream,
)


def stream_weekly_market(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update weekly supply and mean price per city as listings arrive."""
    warehouse = Warehouse(spark, output_dir)
    stream_df = market.weekly_market(
        read_stream(spark, data_dir, "used_cars", files_per_batch)
    )
    weekly_table = warehouse.table("live_weekly_market", stream_df.schema).create()

    def process_batch(updates_df: DataFrame, label: str) -> None:
        weekly_table.upsert(updates_df, ["week", "city"], label)

    process_available_batches(
        stream_df, warehouse, "weekly_market", process_batch, aggregated=True
    )
    return weekly_table.read()


def stream_fast_movers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the monthly ranking of fast movers, re-ranking only changed months.

    Title cardinality is unbounded, so running totals are kept in a table instead of in-memory
    state. Each batch reads and overwrites only the affected month partitions.
    """
    warehouse = Warehouse(spark, output_dir)
    stream_df = read_stream(spark, data_dir, "used_cars", files_per_batch)
    totals_df = sell_speed.compute_monthly_totals(stream_df)
    totals_table = warehouse.period_table(
        "sell_speed_totals", totals_df.schema, "month"
    )
    ranking_schema = schema(sell_speed.compute_mean_speeds(totals_df).schema, rank=INT)
    ranking_table = warehouse.period_table("live_fast_movers", ranking_schema, "month")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_totals_df = staged(sell_speed.compute_monthly_totals(batch_df), spark)
        months = [
            row.month for row in batch_totals_df.select("month").distinct().collect()
        ]
        existing_totals_df = totals_table.read(
            datetime.combine(month, time.min) for month in months
        )
        grouped = existing_totals_df.unionByName(batch_totals_df).groupBy(
            "month", "model_trim"
        )
        updated_totals_df = grouped.agg(
            *[F.sum(name).alias(name) for name in ("days", "listings")]
        )
        affected_months = totals_table.write(updated_totals_df, label, regroup=True)
        ranking_table.write(
            sell_speed.rank_fastest(
                sell_speed.compute_mean_speeds(totals_table.read(affected_months))
            ),
            label,
        )

    process_available_batches(stream_df, warehouse, "fast_mover_totals", process_batch)
    return ranking_table.read()
