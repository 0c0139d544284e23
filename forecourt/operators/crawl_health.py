"""Data quality checks for crawls, where missing listings could otherwise be mistaken for sales.

The unpartitioned windows are safe because they operate on only one row per crawl.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, last, lead, when

from forecourt.operators.joins import join_lookup
from forecourt.operators.lifecycle import is_in_previous_snapshot
from forecourt.sources.scratch import staged


def snapshot_health(cards: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Return each crawl's verdict, counts and share of listings lost since the last accepted crawl.

    A card is late if it landed after the next crawl started. A high ``vanished_share`` indicates an
    incomplete crawl.
    """
    crawls = staged(_list_crawls(cards, crawl_runs))
    is_accepted = col("verdict") == "accepted"
    preceding_window = Window.orderBy("as_of").rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_count = last(when(is_accepted, col("listings")), ignorenulls=True).over(
        preceding_window
    )
    return (
        crawls.join(_count_cards(cards, crawls), "as_of", "left")
        .fillna(0)
        .select(
            "as_of",
            "verdict",
            "rows_landed",
            "cards",
            "keyless_cards",
            "listings",
            "late_cards",
            when(
                is_accepted, (previous_count - col("carried_over")) / previous_count
            ).alias("vanished_share"),
        )
    )


def _list_crawls(cards: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Return every scheduled or delivered crawl; only accepted crawls have a ``snapshot_no``."""
    card_keys = cards.select("as_of", "row_no", "listing_id")
    row_counts = (
        card_keys.unionByName(crawl_runs.select("as_of"), allowMissingColumns=True)
        .groupBy("as_of")
        .agg(count("row_no").alias("rows_landed"), count("listing_id").alias("keyed"))
    )
    is_accepted = col("keyed") > 0
    has_rows = col("rows_landed") > 0
    crawl_window = Window.orderBy("as_of")
    return row_counts.select(
        "as_of",
        "rows_landed",
        when(is_accepted, "accepted")
        .when(has_rows, "keyless")
        .otherwise("empty")
        .alias("verdict"),
        when(is_accepted, count_if(is_accepted).over(crawl_window)).alias(
            "snapshot_no"
        ),
        lead("as_of").over(crawl_window).alias("next_as_of"),
    )


def _count_cards(cards: DataFrame, crawls: DataFrame) -> DataFrame:
    """Count each crawl's deduplicated cards and the listings retained from the previous snapshot."""
    distinct_cards = cards.select(
        "as_of", "row_no", "listing_id", "landed_at"
    ).distinct()
    has_id = col("listing_id").isNotNull()
    return (
        join_lookup(distinct_cards, crawls, ["as_of"])
        .groupBy("as_of", "snapshot_no", "listing_id")
        .agg(
            count("*").alias("cards"),
            count_if(col("landed_at") > col("next_as_of")).alias("late_cards"),
        )
        .withColumn("carried_over", has_id & is_in_previous_snapshot())
        .groupBy("as_of")
        .agg(
            F.sum("cards").alias("cards"),
            F.sum(when(~has_id, col("cards"))).alias("keyless_cards"),
            count("listing_id").alias("listings"),
            F.sum("late_cards").alias("late_cards"),
            count_if("carried_over").alias("carried_over"),
        )
    )
