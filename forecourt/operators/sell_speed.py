"""Monthly time-to-sell metrics by vehicle model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from forecourt.functions.dates import truncate_to_month
from forecourt.functions.numbers import round_for_comparison
from forecourt.functions.text import city_name
from forecourt.operators import eligibility
from forecourt.operators.eligibility import filter_eligible, impute_time_to_sell
from forecourt.operators.ranking import add_row_numbers, top_n_per_group

TOP_MOVERS = 3


def compute_monthly_sell_speed(
    listings: DataFrame, by_city: bool = False, min_listings: int = 1
) -> DataFrame:
    """Return the mean time to sell and listing count per posting month and model.

    Missing sell times are imputed, and city names are normalized.
    """
    return compute_mean_speeds(compute_monthly_totals(listings, by_city)).filter(
        col("listings") >= min_listings
    )


def compute_monthly_totals(listings: DataFrame, by_city: bool = False) -> DataFrame:
    """Return ``days`` and ``listings`` totals per month and model, additive across batches."""
    city_cols = [city_name(col("city")).alias("city")] if by_city else []
    month = truncate_to_month(col("date_posted")).alias("month")
    days_to_sell = impute_time_to_sell(eligibility.FAST_MOVER_FILL_DAYS)
    return (
        filter_eligible(listings, eligibility.FAST_MOVERS_REQUIREMENTS.plus("title"))
        .groupBy(*city_cols, month, col("title").alias("model_trim"))
        .agg(F.sum(days_to_sell).alias("days"), count("*").alias("listings"))
    )


def compute_mean_speeds(totals: DataFrame) -> DataFrame:
    """Replace ``days`` in the output of ``compute_monthly_totals`` with the mean time to sell."""
    means = totals.withColumn("days", col("days") / col("listings"))
    return means.withColumnRenamed("days", "avg_time_to_sell")


def rank_fastest(speeds: DataFrame, top_n: int = TOP_MOVERS) -> DataFrame:
    """Return the rows with the ``top_n`` lowest mean sell times per month (and city).

    ``speeds`` is the output of ``compute_monthly_sell_speed``. Ties share a rank, so a month can
    have more than ``top_n`` rows.
    """
    keys = [name for name in ("city", "month") if name in speeds.columns]
    order_by = [round_for_comparison(col("avg_time_to_sell"))]
    return top_n_per_group(speeds, keys, order_by, top_n, "rank", ties=True)


def count_groups_by_min_size(listings: DataFrame, max_threshold: int = 10) -> DataFrame:
    """Count the monthly sell-speed groups that meet each size threshold, with and without city."""

    def count_groups(by_city: bool) -> DataFrame:
        threshold_counts = [
            struct(
                lit(by_city).alias("by_city"),
                lit(threshold).alias("min_listings"),
                count("*").alias("groups_before"),
                count_if(col("listings") >= threshold).alias("groups_after"),
            )
            for threshold in range(1, max_threshold + 1)
        ]
        groups = compute_monthly_sell_speed(listings, by_city)
        return groups.agg(array(*threshold_counts).alias("counts")).select(
            inline("counts")
        )

    return count_groups(by_city=False).unionByName(count_groups(by_city=True))


def fastest_titles_trend(listings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the monthly mean time to sell for the ``top_n`` fastest-selling titles.

    Titles are ranked by the average of their monthly means. Missing sell times are not imputed,
    and only months with a positive mean are included.
    """
    monthly_means = (
        filter_eligible(
            listings, eligibility.FAST_MOVERS_REQUIREMENTS.plus("title", "time_to_sell")
        )
        .groupBy("title", truncate_to_month(col("date_posted")).alias("month"))
        .agg(avg("time_to_sell").alias("avg_time_to_sell"))
        .filter(col("avg_time_to_sell") > 0)
    )
    # The collected list is bounded: one entry per calendar month, regardless of listing count.
    series = monthly_means.groupBy("title").agg(
        avg("avg_time_to_sell").alias("overall_days"),
        collect_list(struct("month", "avg_time_to_sell")).alias("months"),
    )
    fastest = series.orderBy(round_for_comparison(col("overall_days")), "title").limit(
        top_n
    )
    return fastest.select("title", inline("months"), "overall_days")


def sell_time_by_title(listings: DataFrame, page_size: int = 30) -> DataFrame:
    """Return the mean observed time to sell per title, numbered and paginated in title order."""
    means = (
        filter_eligible(listings, eligibility.MARKDOWN_REQUIREMENTS.plus("title"))
        .groupBy("title")
        .agg(avg("time_to_sell").alias("avg_time_to_sell"))
    )
    numbered = add_row_numbers(means, [], ["title"], "title_no")
    return numbered.withColumn("page_no", ceil(col("title_no") / page_size))
