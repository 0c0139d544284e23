"""Analysis entry point: refreshes all dashboard tables from the same version of the listings."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from forecourt.operators import (
    clusters,
    eligibility,
    forecast,
    inventory,
    market,
    model_markdowns,
    sell_speed,
    sensitivity,
)
from forecourt.plans.listing_loads import read_current_listings
from forecourt.plans.sell_time import retrain_model
from forecourt.session import run_concurrently
from forecourt.sources.tables import repartition_for_parallelism
from forecourt.sources.warehouse import Warehouse


def refresh_all_analyses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    only: str | None = None,
) -> DataFrame:
    """Run all six analyses, or the one named by ``only``, publish the tables and return row counts.

    Reads the listings stored in ``output_dir`` if a load has created them, otherwise ``used_cars``.
    Running ``model_markdown_curve`` also retrains and saves the sell-time model.
    """
    warehouse = Warehouse(spark, output_dir)
    builders = _get_analysis_builders(
        warehouse, read_current_listings(warehouse, data_dir)
    )
    if only and only not in builders:
        raise ValueError(f"{only!r} is not one of {', '.join(builders)}")

    def publish_and_count(name: str) -> DataFrame:
        table = warehouse.publish(name, builders[name]())
        return table.select(lit(name).alias("analysis"), count("*").alias("row_count"))

    row_counts = run_concurrently(
        spark,
        *[partial(publish_and_count, name) for name in ([only] if only else builders)],
    )
    return reduce(DataFrame.unionByName, row_counts)


def _get_analysis_builders(
    warehouse: Warehouse, listings: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    return {
        "fast_movers": lambda: sell_speed.rank_fastest(
            sell_speed.compute_monthly_sell_speed(listings)
        ),
        "price_sensitivity": lambda: sensitivity.price_sensitivity(listings),
        "top_inventory_picks": lambda: inventory.select_top_picks(
            inventory.compute_stock_scores(inventory.forecast_demand(listings))
        ),
        "cluster_summary": lambda: clusters.cluster_summary(
            clusters.assign_clusters(
                eligibility.filter_eligible(listings, eligibility.CLUSTERS_REQUIREMENTS)
            )
        ),
        "weekly_forecast": lambda: forecast.forecast_seasonal(
            forecast.build_weekly_series(market.weekly_market(listings))
        ),
        "model_markdown_curve": lambda: model_markdowns.model_markdown_curve(
            repartition_for_parallelism(listings), retrain_model(warehouse, listings)
        ),
    }
