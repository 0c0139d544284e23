"""Pipelines that load stored pages and scraped snapshots into the listings table."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt import schemas
from forecourt.functions.numbers import parse_listing_id
from forecourt.operators import cleaning, history, lifecycle, pages, storing
from forecourt.plans.ledger import (
    Intake,
    ComparisonStore,
    filter_counts_since,
    filter_crawls_since,
    load_initial_master,
    read_comparisons,
)
from forecourt.session import run_concurrently
from forecourt.sources.database import Database, embedded_database
from forecourt.sources.scratch import staged
from forecourt.sources.tables import repartition_for_parallelism, read_pages, read_table
from forecourt.sources.warehouse import Warehouse, read_listings

# Listing columns used by the analyses.
ANALYSIS_COLUMNS = (
    "listing_id",
    "title",
    "transmission",
    "fuel",
    "engine",
    "price",
    "mileage",
    "city",
    "date_posted",
    "time_to_sell",
)


def land_snapshot_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land each scraped snapshot as a directory of CSV files, and read the files back."""
    snapshot_files = Warehouse(spark, output_dir).snapshot_files(
        "snapshots", schemas.SNAPSHOT_CARD_SCHEMA
    )
    snapshot_files.write(
        repartition_for_parallelism(
            read_table(spark, data_dir, "listing_snapshots"), "as_of"
        )
    )
    return snapshot_files.read()


def clean_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse scraped cards into typed listings, and quarantine the cards without an id."""
    cards = read_table(spark, data_dir, "listing_snapshots")
    quarantine_keyless_cards(Warehouse(spark, output_dir), cards)
    return cleaning.clean_snapshots(cards)


def conform_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw master into typed listings, and quarantine the rows without an id."""
    master = read_table(spark, data_dir, "listing_master")
    Warehouse(spark, output_dir).quarantine(
        "keyless_master_rows", cleaning.keyless(master)
    )
    return cleaning.conform_master(master)


def backfill_date_posted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the master's missing posting dates from each listing's displayed age."""
    return cleaning.backfill_date_posted(
        read_table(spark, data_dir, "listing_master"),
        read_table(spark, data_dir, "crawl_runs"),
    )


def bootstrap_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an initial master from each crawl's pages, for use when there is no prior state.

    Any crawl's directory under ``exports/starting_masters`` can be passed as ``master_file``.
    """
    warehouse = Warehouse(spark, output_dir)
    cards = staged(pages.listing_cards(read_pages(spark, data_dir, "result_pages")))
    masters = cleaning.bootstrap_master(cards)
    master_files = warehouse.snapshot_files(
        "starting_masters", schemas.COMPARISON_SCHEMA
    )
    run_concurrently(
        spark,
        partial(
            warehouse.snapshot_files("page_cards", schemas.PAGE_CARD_SCHEMA).write,
            cards,
        ),
        partial(master_files.write, masters, regroup=True),
    )
    return masters


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    master_file: str | None = None,
) -> DataFrame:
    """Classify each snapshot's listings as new, present or sold, and compute time to sell.

    Each comparison and the resulting master are persisted. A rerun with the same ``output_dir``
    resumes from the earliest snapshot that is new or has late-arriving rows.
    """
    warehouse = Warehouse(spark, output_dir)
    store = ComparisonStore(
        warehouse, load_initial_master(spark, data_dir, master_file)
    )
    cards = read_table(spark, data_dir, "listing_snapshots")
    counts = lifecycle.count_cards(cards)
    intake = Intake.of_cards(warehouse, "listing_snapshots", counts)
    if since := intake.pending_since():
        snapshot_times, _ = run_concurrently(
            spark,
            partial(store.compare, cards, since, counts=counts),
            partial(
                quarantine_keyless_cards,
                warehouse,
                filter_crawls_since(cards, since),
                counts,
            ),
        )
        store.write_master(snapshot_times)
        intake.finish()
    return store.comparisons.read()


def listing_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of listings for point-in-time queries at any past crawl.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). A rerun with the
    same ``output_dir`` resumes from the earliest snapshot that is new or has late-arriving rows.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table("listing_history", schemas.LISTING_VERSION_SCHEMA).create()
    cards = read_table(spark, data_dir, "listing_snapshots")
    counts = lifecycle.count_cards(cards)
    intake = Intake.of_cards(warehouse, "listing_history", counts)
    if since := intake.pending_since():
        stored_versions = table.read()
        recent_cards = filter_crawls_since(cards, since)
        versions = history.build_versions_since(
            recent_cards, filter_counts_since(counts, since), stored_versions, since
        )
        stale_versions = stored_versions.filter(history.is_open_at(since))
        table.upsert(versions, ["listing_id", "version_no"], instead_of=stale_versions)
        intake.finish()
    return table.read()


def active_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the active listings with their days on market, and export them as a master."""
    cards = read_table(spark, data_dir, "listing_snapshots")
    active = staged(
        lifecycle.active_listings(cards, load_initial_master(spark, data_dir))
    )
    master = storing.as_stored(active).select(schemas.LISTING_SCHEMA.names)
    Warehouse(spark, output_dir).export("active_listings", master)
    return active


def insert_if_absent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert compared listings with new ids (first write wins), and return the inserted rows."""
    warehouse = Warehouse(spark, output_dir)
    _, comparisons = run_concurrently(
        spark,
        partial(start_listings_table, warehouse, data_dir),
        partial(read_comparisons, spark, data_dir),
    )
    store_new_listings(warehouse, comparisons)
    return (
        warehouse.listings.read().filter(col("added_at").isNotNull()).drop("cost_basis")
    )


def upsert_listing_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each listing's latest state into the listings table, so analyses include its sale.

    Only comparisons written since the last merge are read, and only their listings are updated.
    The job runs ``snapshot_diff`` itself unless another load writes comparisons to ``output_dir``.
    """
    warehouse = Warehouse(spark, output_dir)
    comparisons = warehouse.comparisons
    listings = warehouse.listings
    tasks = [partial(start_listings_table, warehouse, data_dir)]
    if warehouse.has("intake/listing_snapshots") or not comparisons.exists():
        tasks.append(partial(snapshot_diff, spark, data_dir, warehouse.root))
    run_concurrently(spark, *tasks)

    # Each merge is labelled with the latest comparisons version it includes, as a high-water mark.
    merged_versions = [
        int(version.label) for version in listings.versions() if version.label.isdigit()
    ]
    pending_snapshots = comparisons.written_after(max(merged_versions, default=0))
    updates = staged(
        storing.merged_latest_states(
            listings.read(), comparisons.read(pending_snapshots)
        )
    )
    if pending_snapshots:
        listings.upsert(
            updates, ["listing_id"], label=str(comparisons.versions()[-1].number)
        )
    with_actions = listings.read().join(
        updates["listing_id", "merge_action"], "listing_id", "left"
    )
    return with_actions.fillna("kept", ["merge_action"]).drop("added_at")


def ingest_listing_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    master_file: str | None = None,
) -> DataFrame:
    """Run the end-to-end listing load on the stored result pages, and return the listings table."""
    warehouse = Warehouse(spark, output_dir)
    start_listings_table(warehouse, data_dir)
    result_pages = read_table(spark, data_dir, "result_pages")
    load_listing_pages(
        warehouse, result_pages, load_initial_master(spark, data_dir, master_file)
    )
    return warehouse.listings.read()


def database_listing_scan(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    table: str | None = None,
    title: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """Load the listings into a new database table, and read back those with a posting date.

    ``title`` and ``city`` are exact-match filters. ``database`` defaults to an embedded database,
    which is only reachable from a local session.
    """
    database = database or embedded_database(spark)
    table = table or f"listings_{uuid4().hex}"
    listings = read_listings(spark, data_dir)
    _, splits = run_concurrently(
        spark,
        partial(database.write, repartition_for_parallelism(listings), table),
        partial(database.even_splits, listings, "listing_id"),
    )
    filters = {
        name: value
        for name, value in (("title", title), ("city", city))
        if value is not None
    }
    result = database.scan(
        spark, table, "listing_id", ANALYSIS_COLUMNS, ["date_posted"], filters, splits
    )
    return result.withColumn(
        "date_posted", col("date_posted").cast(schemas.TIMESTAMP_NTZ)
    )


def load_listing_pages(
    warehouse: Warehouse, result_pages: DataFrame, initial_master: DataFrame
) -> None:
    """Extract, land and compare the pending crawls, and insert new listings.

    Cards with an invalid id and crawls with no valid cards are quarantined.
    """
    store = ComparisonStore(warehouse, initial_master)
    intake = Intake.of_rows(warehouse, "result_pages", result_pages, "as_of")
    since = intake.pending_since()
    if since is None:
        return
    pending_pages = filter_crawls_since(result_pages, since)
    cards = staged(pages.listing_cards(repartition_for_parallelism(pending_pages)))
    valid_cards = cleaning.keyed(cleaning.with_numeric_ids(cards))
    invalid_cards = cards.filter(parse_listing_id(col("listing_id")).isNull())
    rejected_crawls = (
        pending_pages.select("as_of")
        .distinct()
        .subtract(valid_cards.select("as_of").distinct())
    )
    snapshot_times, *_ = run_concurrently(
        warehouse.spark,
        partial(store.compare, valid_cards, since, cleaning.PAGE_ORDER),
        partial(
            warehouse.snapshot_files("page_cards", schemas.PAGE_CARD_SCHEMA).write,
            cards,
        ),
        partial(warehouse.quarantine, "cards_with_bad_ids", invalid_cards),
        partial(warehouse.quarantine, "rejected_crawls", rejected_crawls),
    )
    comparisons = store.comparisons.read(snapshot_times)
    run_concurrently(
        warehouse.spark,
        partial(store_new_listings, warehouse, comparisons),
        partial(
            warehouse.snapshot_files("comparisons", schemas.COMPARISON_SCHEMA).write,
            comparisons,
        ),
        partial(store.write_master, snapshot_times),
    )
    intake.finish()


def start_listings_table(warehouse: Warehouse, data_dir: str) -> None:
    """Create the listings table from ``used_cars`` if it does not exist."""
    warehouse.listings.create(
        storing.as_stored(read_listings(warehouse.spark, data_dir))
    )


def read_current_listings(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Read the listings table if it exists, otherwise fall back to ``used_cars``."""
    if warehouse.listings.exists():
        return warehouse.listings.read()
    return read_listings(warehouse.spark, data_dir)


def store_new_listings(warehouse: Warehouse, comparisons: DataFrame) -> None:
    """Insert each new listing's earliest row with a posting date. The listings table must exist."""
    candidates = storing.first_storable_states(comparisons)
    warehouse.listings.insert_if_absent(candidates, ["listing_id"])


def quarantine_keyless_cards(
    warehouse: Warehouse, cards: DataFrame, counts: DataFrame | None = None
) -> None:
    """Quarantine cards without an id, flagging snapshots rejected for having no valid cards."""
    warehouse.quarantine("keyless_cards", lifecycle.get_rejected_cards(cards, counts))
