"""Streaming jobs over crawler output: raw pages and scraped listing cards."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from forecourt import schemas
from forecourt.operators import cleaning, lifecycle, pages
from forecourt.operators.eligibility import PRICE_REQUIREMENTS, filter_eligible
from forecourt.operators.ranking import first_per_key
from forecourt.operators.sell_time_model import CATEGORIES, NUMBERS
from forecourt.plans.ledger import (
    ComparisonStore,
    collect_crawl_times,
    load_initial_master,
)
from forecourt.plans.listing_loads import quarantine_keyless_cards
from forecourt.plans.sell_time import get_model_warehouse, saved_predictor
from forecourt.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP_NTZ, schema
from forecourt.session import run_concurrently
from forecourt.sources.scratch import staged
from forecourt.sources.tables import repartition_for_parallelism
from forecourt.sources.warehouse import Warehouse, read_listings
from forecourt.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    read_stream,
)

CRAWL_ACCOUNT = schema(
    as_of=TIMESTAMP_NTZ,
    body_type=STRING,
    pages=BIGINT,
    pages_without_cards=BIGINT,
    cards=BIGINT,
    bad_id_cards=BIGINT,
    untitled_cards=BIGINT,
)
FIRST_SIGHTING = schema(
    listing_id=BIGINT,
    first_seen=TIMESTAMP_NTZ,
    row_no=BIGINT,
    title=STRING,
    price=DOUBLE,
    city=STRING,
    date_posted=TIMESTAMP_NTZ,
)
SCORE = schema(
    as_of=TIMESTAMP_NTZ,
    row_no=BIGINT,
    listing_id=BIGINT,
    price=DOUBLE,
    predicted_days=DOUBLE,
)


def incremental_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update listing statuses from snapshots, which may be partial or out of order.

    Each batch recomputes comparisons from its earliest snapshot onward, usually just the latest
    one. A late row reprocesses all snapshots since its own, reverting any sale inferred from its
    absence.
    """
    warehouse = Warehouse(spark, output_dir)
    comparison_store = ComparisonStore(warehouse, load_initial_master(spark, data_dir))
    cards_log = warehouse.period_log("arrived_cards", schemas.SNAPSHOT_CARD_SCHEMA)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        affected_periods = cards_log.write(
            repartition_for_parallelism(batch_df, "as_of"), label
        )
        if not affected_periods:
            return
        min_as_of = min(affected_periods)
        cards_df = cards_log.read(
            as_of for as_of in cards_log.folders() if as_of >= min_as_of
        )
        comparison_result, _ = run_concurrently(
            spark,
            partial(comparison_store.compare, cards_df, min_as_of),
            partial(
                quarantine_keyless_cards, warehouse, cards_log.read(affected_periods)
            ),
        )
        comparison_store.write_master(comparison_result)

    stream_df = read_stream(spark, data_dir, "listing_snapshots", files_per_batch)
    process_available_batches(
        stream_df, warehouse, "incremental_listings", process_batch
    )
    latest_periods = sorted(comparison_store.comparisons.folders())[-1:]
    return lifecycle.get_current_status(
        comparison_store.comparisons.read(),
        comparison_store.comparisons.read(latest_periods),
    )


def stream_first_sightings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Record the first occurrence of each listing that is not already in the listings table.

    A late-arriving card replaces the stored record if it is earlier by ``as_of`` and ``row_no``.
    """
    warehouse = Warehouse(spark, output_dir)
    known_ids_df = read_listings(spark, data_dir).select("listing_id")
    sightings_table = warehouse.table("first_sightings", FIRST_SIGHTING).create()
    sort_key = struct("first_seen", "row_no")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        first_seen_df = first_per_key(
            cleaning.keyed(batch_df), ["listing_id"], ["as_of", "row_no"]
        )
        existing_df = sightings_table.read().select(
            "listing_id", sort_key.alias("kept")
        )
        updates_df = (
            cleaning.parse_cards(
                first_seen_df.join(known_ids_df, "listing_id", "left_anti")
            )
            .withColumnRenamed("as_of", "first_seen")
            .join(existing_df, "listing_id", "left")
            .filter(col("kept").isNull() | (sort_key < col("kept")))
        )
        sightings_table.upsert(
            updates_df.select(FIRST_SIGHTING.names), ["listing_id"], label
        )

    stream_df = read_stream(spark, data_dir, "listing_snapshots", files_per_batch)
    process_available_batches(stream_df, warehouse, "first_sightings", process_batch)
    return sightings_table.read().drop("row_no")


def stream_sell_time_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Predict days to sell for each incoming priced card, using the saved model.

    Cards are deduplicated against the stored scores for their snapshot. This avoids both a
    watermark, which would drop late cards, and unbounded streaming state.
    """
    warehouse = Warehouse(spark, output_dir)
    listings_df = read_listings(spark, data_dir)
    predict = saved_predictor(get_model_warehouse(listings_df, output_dir), listings_df)
    scores_log = warehouse.period_log("sell_time_scores", SCORE)
    dedup_key = ["as_of", "row_no"]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        parsed_df = cleaning.parse_cards(cleaning.keyed(batch_df))
        # Materialize first, or Spark would re-parse the numeric strings for every predicate.
        parsed_df = staged(
            parsed_df.select(*dedup_key, "listing_id", *NUMBERS, *CATEGORIES)
        )
        scored_df = scores_log.read(collect_crawl_times(parsed_df))
        eligible_df = filter_eligible(parsed_df, PRICE_REQUIREMENTS).distinct()
        scores_log.write(
            predict(eligible_df.join(scored_df, dedup_key, "left_anti")),
            label,
            regroup=True,
        )

    stream_df = read_stream(spark, data_dir, "listing_snapshots", files_per_batch)
    process_available_batches(stream_df, warehouse, "sell_time_scores", process_batch)
    return scores_log.read()


def stream_listing_cards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Extract and store cards from incoming result pages, and return per-crawl statistics."""
    warehouse = Warehouse(spark, output_dir)
    cards_table = warehouse.table("page_cards", schemas.PAGE_CARD_SCHEMA).create()
    stats_table = warehouse.table("crawl_accounts", CRAWL_ACCOUNT).create()
    sum_exprs = [F.sum(name).alias(name) for name in CRAWL_ACCOUNT.names[2:]]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        cards_df = staged(
            pages.listing_cards(
                repartition_for_parallelism(batch_df), keep_empty_pages=True
            )
        )
        cards_table.append(cards_df.filter(col("card_no").isNotNull()), label)
        combined_stats_df = stats_table.read().unionByName(
            pages.crawl_account(cards_df)
        )
        stats_table.replace(
            combined_stats_df.groupBy("as_of", "body_type").agg(*sum_exprs), label
        )

    stream_df = read_stream(spark, data_dir, "result_pages", files_per_batch)
    process_available_batches(stream_df, warehouse, "listing_cards", process_batch)
    return stats_table.read()
