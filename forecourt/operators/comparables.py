"""Price unsold listings against the sold cars of the same model that are nearest in mileage.

To avoid joining each listing to every sale with the same title, the distinct sale mileages are
ranked within each title. A listing's nearest sales then lie within a few ranks of its own mileage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    isnull,
    least,
    lit,
    median,
    min_by,
    sequence,
    size,
    struct,
    zeroifnull,
)

from forecourt.operators import eligibility
from forecourt.operators.joins import join_lookup
from forecourt.operators.lifecycle import SOLD, filter_unsold
from forecourt.operators.ranking import add_running_total, top_n_per_group

NUM_COMPARABLES = 5

_COMPARABLE_KEY = ("title", "mileage")


def comparable_prices(
    listings: DataFrame, num_comparables: int = NUM_COMPARABLES
) -> DataFrame:
    """Compare each unsold listing's price to the median of up to ``num_comparables`` nearest sales.

    Distance ties are broken by highest listing ID. Listings whose title has no sales are retained
    with ``comparables`` set to 0.
    """
    eligible = eligibility.filter_eligible(
        listings, eligibility.PRICE_REQUIREMENTS.plus(*_COMPARABLE_KEY)
    )
    unsold = filter_unsold(eligible).select("listing_id", "price", *_COMPARABLE_KEY)
    comparable_stats = _summarize_nearest_sales(
        unsold, eligible.filter(col("status") == SOLD), num_comparables
    )
    return join_lookup(unsold, comparable_stats, _COMPARABLE_KEY).select(
        "listing_id",
        "price",
        zeroifnull("comparables").cast("int").alias("comparables"),
        "nearest_id",
        "comparable_price",
        (col("price") / col("comparable_price")).alias("price_ratio"),
        "comparable_days",
    )


def _summarize_nearest_sales(
    unsold: DataFrame, sales: DataFrame, num_comparables: int
) -> DataFrame:
    """Aggregate the nearest sales for each distinct title and mileage in ``unsold``."""
    id_desc = desc("listing_id")
    sale = struct(
        "listing_id", "price", "time_to_sell", col("mileage").alias("sold_at")
    )
    sales_by_mileage = (
        top_n_per_group(sales, _COMPARABLE_KEY, [id_desc], num_comparables, "place")
        .select(*_COMPARABLE_KEY, sale.alias("sale"))
        .unionByName(unsold.select(*_COMPARABLE_KEY), allowMissingColumns=True)
        .groupBy(*_COMPARABLE_KEY)
        .agg(
            collect_list("sale").alias("sales"),
            bool_or(isnull("sale")).alias("in_stock"),
        )
    )
    has_sales = least(size("sales"), lit(1))
    ranked = add_running_total(
        sales_by_mileage, ["title"], ["mileage"], has_sales, "no"
    )
    nearby_ranks = explode(
        sequence(col("no") - num_comparables + 1, col("no") + num_comparables)
    ).alias("no")
    candidates = ranked.filter("in_stock").select(*_COMPARABLE_KEY, nearby_ranks)
    candidates = candidates.join(
        ranked.select("title", "no", inline("sales")), ["title", "no"]
    )
    distance = F.abs(col("sold_at") - col("mileage"))
    return (
        top_n_per_group(
            candidates, _COMPARABLE_KEY, [distance, id_desc], num_comparables, "place"
        )
        .groupBy(*_COMPARABLE_KEY)
        .agg(
            count("*").alias("comparables"),
            min_by("listing_id", "place").alias("nearest_id"),
            median("price").alias("comparable_price"),
            avg("time_to_sell").alias("comparable_days"),
        )
    )
