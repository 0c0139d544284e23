"""Listing status across snapshots: new, present, or sold once the listing disappears.

Each snapshot is logically compared with the master produced by the previous one. This needs no loop
over days, because a listing's status depends only on its own observations and the snapshot
calendar. One window per listing, with at most one row per snapshot, handles any number of days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from forecourt.functions.dates import days_between, parse_posted_at
from forecourt.functions.text import city_name
from forecourt.operators import eligibility
from forecourt.operators.cleaning import (
    SNAPSHOT_ORDER,
    clean_snapshots,
    keyed,
    keyless,
    parse_cards,
)
from forecourt.operators.joins import join_lookup
from forecourt.operators.ranking import first_per_key
from forecourt.schemas import ADVERT_SCHEMA, COMPARISON_SCHEMA, LISTING_SCHEMA
from forecourt.sources.scratch import staged

NEW, PRESENT, SOLD = "new", "present", "sold"

# To limit skew, IDs with more cards than this are deduplicated per crawl before the shuffle by ID.
# The hot ID list is broadcast, so it is capped at the most frequent IDs; the rest are only slower.
HOT_ID_CARDS = 100_000
MAX_HOT_IDS = 100_000


def compare_snapshots(
    cards: DataFrame,
    master: DataFrame,
    order_by: Sequence[str] = SNAPSHOT_ORDER,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compare each snapshot of raw ``cards`` with the previous one, and the first with ``master``.

    A listing absent from the previous snapshot is new, even if it was sold earlier. A listing in
    both is present, with its current values and earlier posting date. A listing that disappears is
    sold, with its last known values and time to sell. Snapshots without any ID are skipped, since
    they would mark every listing as sold. Pass ``counts`` to reuse the result of ``count_cards``.
    """
    counts = count_cards(cards) if counts is None else counts
    history = _build_status_history(cards, counts, master, order_by)
    is_missing_from_next = (
        ~lead("snapshot_no").over(listing_window()).eqNullSafe(col("snapshot_no") + 1)
    )
    is_sale = col("is_sale")
    return (
        history.withColumn(
            "vanishes", is_missing_from_next & col("next_as_of").isNotNull()
        )
        .withColumn("is_sale", explode(lit([False, True])))
        .filter(when(is_sale, col("vanishes")).otherwise(col("as_of").isNotNull()))
        .withColumns(
            {
                "as_of": when(is_sale, col("next_as_of")).otherwise(col("as_of")),
                "status": when(is_sale, SOLD).otherwise(col("status")),
                "time_to_sell": when(is_sale, _days_until(col("next_as_of"))),
            }
        )
        .select(COMPARISON_SCHEMA.names)
    )


def count_cards(cards: DataFrame) -> DataFrame:
    """Count ``rows`` per crawl and per hot ID in a single column-pruned scan.

    A crawl's row includes one of its IDs, if it has any. A hot ID's row has a null ``as_of``.
    """
    is_crawl = col("as_of").isNotNull()
    return staged(
        cards.select("as_of", "listing_id", col("listing_id").alias("advert"))
        .groupingSets([["as_of"], ["advert"]], "as_of", "advert")
        .agg(F.max("listing_id").alias("listing_id"), count("*").alias("rows"))
        .filter(is_crawl | (col("rows") > HOT_ID_CARDS))
        .drop("advert")
    )


def build_snapshot_calendar(cards: DataFrame) -> DataFrame:
    """Number the snapshots that contain an ID, and add the next snapshot's timestamp to each.

    Accepts cards or their counts. The master is snapshot 0, with a null ``as_of``. There is one row
    per crawl regardless of listing count, so an unpartitioned window is safe.
    """
    master = cards.sparkSession.range(1).select(
        lit(None).cast("timestamp_ntz").alias("as_of")
    )
    snapshot_window = Window.orderBy(asc_nulls_first("as_of"))
    crawls = keyed(cards).select("as_of").unionByName(master).distinct()
    return staged(
        crawls.select(
            "as_of",
            (row_number().over(snapshot_window) - 1).alias("snapshot_no"),
            lead("as_of").over(snapshot_window).alias("next_as_of"),
        )
    )


def sightings(
    cards: DataFrame,
    counts: DataFrame,
    initial_state: DataFrame | None = None,
    order_by: Sequence[str] = SNAPSHOT_ORDER,
) -> DataFrame:
    """Return each listing's first card per snapshot, parsed and joined to the snapshot calendar.

    Rows in ``initial_state`` are assigned to snapshot 0. Cards are deduplicated after a single
    shuffle by listing ID, which any downstream ``listing_window`` reuses.
    """
    parsed_cards = parse_cards(_deduplicate_hot_ids(keyed(cards), counts, order_by))
    observations = parsed_cards.select(
        "as_of", struct(*order_by).alias("place"), *ADVERT_SCHEMA.names
    ).drop("date_posted")
    if initial_state is not None:
        observations = observations.unionByName(initial_state, allowMissingColumns=True)
    dedup_window = Window.partitionBy("listing_id").orderBy("snapshot_no", "place")
    return (
        join_lookup(observations, build_snapshot_calendar(counts), ["as_of"], "inner")
        .withColumn(
            "repeats",
            lag("snapshot_no").over(dedup_window).eqNullSafe(col("snapshot_no")),
        )
        .filter(~col("repeats"))
        .drop("place", "repeats")
    )


def listing_window() -> WindowSpec:
    """Return a window over each listing's observations in snapshot order."""
    return Window.partitionBy("listing_id").orderBy("snapshot_no")


def is_in_previous_snapshot() -> Column:
    """Check whether the listing also appears in the immediately preceding ``snapshot_no``."""
    return lag("snapshot_no").over(listing_window()).eqNullSafe(col("snapshot_no") - 1)


def get_rejected_cards(cards: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Return cards without an ID. ``snapshot_rejected`` is true if their snapshot has no IDs."""
    crawls = (cards if counts is None else counts).groupBy("as_of")
    rejection_flags = crawls.agg((count("listing_id") == 0).alias("snapshot_rejected"))
    return join_lookup(keyless(cards), rejection_flags, ["as_of"])


def filter_unsold(comparisons: DataFrame) -> DataFrame:
    """Keep rows that are not marked as sold. Applied to a comparison, this gives the next master."""
    return comparisons.filter(~col("status").eqNullSafe(SOLD))


def active_listings(cards: DataFrame, master: DataFrame) -> DataFrame:
    """Return the listings in the latest snapshot, with their status and days on the market.

    Earlier snapshots matter only for the posting date, so only their IDs and ages are read.
    """
    counts = count_cards(cards)
    latest_as_of = keyed(counts).select(F.max("as_of"))
    latest_states = (
        _build_status_history(cards, counts, master, SNAPSHOT_ORDER)
        .filter(col("next_as_of").isNull())
        .select("listing_id", "date_posted", "status")
    )
    listings = clean_snapshots(
        cards.filter(col("as_of") == latest_as_of.scalar())
    ).drop("date_posted")
    days_on_market = _days_until(col("as_of")).alias("days_on_market")
    return listings.join(latest_states, "listing_id").select(
        *ADVERT_SCHEMA.names, "status", days_on_market
    )


def get_latest_states(comparisons: DataFrame) -> DataFrame:
    """Return the latest row for each listing."""
    return first_per_key(comparisons, ["listing_id"], [desc("as_of")])


def get_current_status(comparisons: DataFrame, last_comparison: DataFrame) -> DataFrame:
    """Return each listing's latest row and the number of times it was marked as sold.

    The latest row is either a sale or in the last comparison, so no other history is shuffled.
    """
    is_sale = col("status") == SOLD
    latest_state = max_by(struct("as_of", *LISTING_SCHEMA.names[1:]), "as_of")
    return (
        comparisons.filter(is_sale)
        .unionByName(filter_unsold(last_comparison))
        .groupBy("listing_id")
        .agg(latest_state.alias("latest"), count_if(is_sale).alias("times_sold"))
        .select("listing_id", "latest.*", "times_sold")
    )


def get_observed_sales(comparisons: DataFrame) -> DataFrame:
    """Return sales with a known time to sell whose listing has not reappeared."""
    is_sale = (col("status") == SOLD) & col("time_to_sell").isNotNull()
    return get_latest_states(comparisons).filter(is_sale)


def market_flow_by_city(comparisons: DataFrame) -> DataFrame:
    """Compute new, present and sold counts and mean time to sell per snapshot and city."""
    status_counts = [
        count_if(col("status") == status).alias(f"{status}_listings")
        for status in (NEW, PRESENT, SOLD)
    ]
    return comparisons.groupBy("as_of", city_name(col("city")).alias("city")).agg(
        *status_counts, avg("time_to_sell").alias("avg_time_to_sell")
    )


def returned_listings(cards: DataFrame, master: DataFrame) -> DataFrame:
    """Return false-positive sales: one row per gap after which a listing reappeared."""
    observations = keyed(cards).select("listing_id", "as_of")
    all_observations = observations.unionByName(
        keyed(master).select("listing_id"), allowMissingColumns=True
    )
    snapshots_missed = (
        lead("snapshot_no").over(listing_window()) - col("snapshot_no") - 1
    )
    return (
        join_lookup(
            all_observations.distinct(),
            build_snapshot_calendar(cards),
            ["as_of"],
            "inner",
        )
        .select(
            "listing_id",
            col("next_as_of").alias("sold_at"),
            lead("as_of").over(listing_window()).alias("returned_at"),
            snapshots_missed.alias("snapshots_missed"),
        )
        .filter(col("snapshots_missed") > 0)
    )


def price_changes(cards: DataFrame) -> DataFrame:
    """Return one row per change in a listing's price, considering only prices above the floor."""
    history_window = Window.partitionBy("listing_id").orderBy("as_of")
    # Skip invalid prices inside the window; filtering beforehand would parse every price twice.
    valid_offer = when(eligibility.PRICE_REQUIREMENTS.met(), struct("as_of", "price"))
    previous_offer = last(valid_offer, ignorenulls=True).over(
        history_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    old_price = col("previous.price")
    new_price = col("price")
    return (
        clean_snapshots(cards)
        .withColumn("previous", previous_offer)
        .filter(eligibility.PRICE_REQUIREMENTS.met() & (old_price != new_price))
        .select(
            "listing_id",
            "as_of",
            col("previous.as_of").alias("previous_as_of"),
            old_price.alias("old_price"),
            new_price.alias("new_price"),
            (100 * (new_price - old_price) / old_price).alias("change_pct"),
        )
    )


def _build_status_history(
    cards: DataFrame, counts: DataFrame, master: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the master's rows and all observations from ``sightings``, each with its status.

    Each run of consecutive observations inherits the posting date of its first row, even if null.
    The listing age therefore only needs parsing on the few cards that start a run.
    """
    parsed_date = parse_posted_at(col("last_updated"), col("as_of"))
    posted_date = when(col("as_of").isNull(), col("date_posted")).otherwise(parsed_date)
    run_start = when(col("status") == NEW, struct(posted_date.alias("date_posted")))
    cumulative_window = listing_window().rowsBetween(Window.unboundedPreceding, 0)
    return (
        sightings(cards, counts, master.select(ADVERT_SCHEMA.names), order_by)
        .withColumn("status", when(is_in_previous_snapshot(), PRESENT).otherwise(NEW))
        .withColumn(
            "date_posted",
            last(run_start, ignorenulls=True).over(cumulative_window)["date_posted"],
        )
    )


def _deduplicate_hot_ids(
    cards: DataFrame, counts: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    hot_ids = keyed(counts).filter(col("as_of").isNull())
    if hot_ids.isEmpty():
        return cards
    hot_ids = broadcast(hot_ids.orderBy(desc("rows"), "listing_id").limit(MAX_HOT_IDS))
    deduplicated = first_per_key(
        cards.join(hot_ids, "listing_id", "semi"), ["listing_id", "as_of"], order_by
    )
    return cards.join(hot_ids, "listing_id", "anti").unionByName(deduplicated)


def _days_until(end_time: Column) -> Column:
    return days_between(col("date_posted"), end_time)
