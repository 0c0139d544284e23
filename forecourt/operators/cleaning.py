"""Parse and deduplicate scraped text into typed listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, when

from forecourt.functions.dates import parse_posted_at, has_relative_age, parse_timestamp
from forecourt.functions.numbers import (
    parse_listing_id,
    parse_decimal,
    extract_number,
    parse_integer,
)
from forecourt.functions.text import empty_as_null
from forecourt.operators.eligibility import PRICE_FLOOR
from forecourt.operators.ranking import first_per_key
from forecourt.schemas import ADVERT_SCHEMA, COMPARISON_SCHEMA, LISTING_SCHEMA

# Sort keys for deduplicating a listing's cards within a crawl, for snapshots and for pages.
SNAPSHOT_ORDER = ("row_no",)
PAGE_ORDER = ("page_id", "card_no")

_FREE_TEXT_COLUMNS = ("title", "fuel", "transmission", "city", "last_updated")
_AMOUNT_COLUMNS = ("price", "mileage", "engine")


def keyed(df: DataFrame) -> DataFrame:
    """Return rows with a non-null ``listing_id``."""
    return df.filter(col("listing_id").isNotNull())


def keyless(df: DataFrame) -> DataFrame:
    """Return rows with a null ``listing_id``, which cannot be tracked across snapshots."""
    return df.filter(col("listing_id").isNull())


def with_numeric_ids(page_cards: DataFrame) -> DataFrame:
    """Parse the page cards' ``listing_id`` as a number; non-numeric values become null."""
    return page_cards.withColumn("listing_id", parse_listing_id(col("listing_id")))


def parse_cards(cards: DataFrame) -> DataFrame:
    """Parse card fields into typed columns and derive ``date_posted`` from the relative age."""
    date_posted = parse_posted_at(col("last_updated"), col("as_of"))
    return cards.withColumns(_typed_columns() | {"date_posted": date_posted})


def clean_snapshots(
    cards: DataFrame, order_by: Sequence[str] = SNAPSHOT_ORDER
) -> DataFrame:
    """Return one typed row per snapshot and listing, keeping the first card by ``order_by``."""
    deduplicated = first_per_key(keyed(cards), ["listing_id", "as_of"], order_by)
    return parse_cards(deduplicated).select("as_of", *ADVERT_SCHEMA.names)


def conform_master(master: DataFrame) -> DataFrame:
    """Conform a master file to the listing schema, keeping the first row for each listing."""
    typed_cols = _typed_columns() | {
        "date_posted": parse_timestamp(col("date_posted")),
        "status": empty_as_null(col("status")),
        "time_to_sell": parse_decimal(col("time_to_sell")),
    }
    deduplicated = first_per_key(keyed(master), ["listing_id"], ["row_no"])
    return deduplicated.withColumns(typed_cols).select(LISTING_SCHEMA.names)


def bootstrap_master(page_cards: DataFrame) -> DataFrame:
    """Build an initial master from each crawl's cards alone, marking every listing "present".

    The initial load has its own parsing rules: ages are relative to midnight, price ranges are
    unparseable, and non-digit characters are stripped from mileage and engine.
    """
    midnight = col("as_of").cast("date").cast("timestamp_ntz")
    typed_cols = _typed_columns() | {
        "price": extract_number(col("price"), keep="0-9.-"),
        "mileage": extract_number(col("mileage"), keep="0-9"),
        "engine": extract_number(col("engine"), keep="0-9"),
        "date_posted": parse_posted_at(col("last_updated"), midnight),
        "status": lit("present"),
        "time_to_sell": lit(None).cast("double"),
    }
    deduplicated = first_per_key(
        keyed(with_numeric_ids(page_cards)), ["listing_id", "as_of"], PAGE_ORDER
    )
    return deduplicated.withColumns(typed_cols).select(COMPARISON_SCHEMA.names)


def backfill_date_posted(master: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Backfill missing or invalid ``date_posted`` from the age relative to the earliest crawl."""
    stored_date = parse_timestamp(col("date_posted"))
    age = col("last_updated")
    derived_date = when(age.isNotNull(), parse_posted_at(age, col("first_crawl")))
    return master.withColumn(
        "first_crawl", crawl_runs.select(F.min("as_of")).scalar()
    ).select(
        "row_no",
        "listing_id",
        coalesce(stored_date, derived_date).alias("date_posted"),
        (stored_date.isNull() & derived_date.isNotNull()).alias("filled"),
    )


def cleaning_audit(cards: DataFrame) -> DataFrame:
    """Count parsing outcomes by field and text pattern (e.g. "PKR 9.9 lacs"), with an example each.

    The ``outcome`` is "read", "missing", "unreadable", "below_floor" (a price excluded from the
    analyses) or "no_age" (no relative age, so the posting date falls back to the crawl time).
    """
    field, text = col("field"), col("text")
    value_counts = (
        cards.unpivot(
            [], [*_AMOUNT_COLUMNS, "model_year", "last_updated"], "field", "text"
        )
        .groupBy("field", "text")
        .count()
    )
    year = parse_integer(text, "int")
    amount = extract_number(text)
    parsed_value = when(field == "model_year", year).otherwise(amount)
    outcome = (
        when(empty_as_null(text).isNull(), "missing")
        .when(
            field == "last_updated",
            when(has_relative_age(text), "read").otherwise("no_age"),
        )
        .when(parsed_value.isNull(), "unreadable")
        .when((field == "price") & (parsed_value <= PRICE_FLOOR), "below_floor")
        .otherwise("read")
    )
    pattern = regexp_replace(text, r"\p{Nd}+", "9")
    return value_counts.groupBy(
        "field", pattern.alias("shape"), outcome.alias("outcome")
    ).agg(F.sum("count").alias("cards"), F.min("text").alias("example"))


def _typed_columns() -> dict[str, Column]:
    return {
        **{name: empty_as_null(col(name)) for name in _FREE_TEXT_COLUMNS},
        **{name: extract_number(col(name)) for name in _AMOUNT_COLUMNS},
        "model_year": parse_integer(col("model_year"), "int"),
    }
