"""Listing history: SCD Type 2 versions, sell-time survival curves and markdown effects."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    floor,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    product,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from forecourt.functions.dates import (
    SECONDS_PER_DAY,
    timestamp_ntz_literal,
    seconds_between,
)
from forecourt.operators import eligibility
from forecourt.operators.lifecycle import (
    SOLD,
    listing_window,
    count_cards,
    is_in_previous_snapshot,
    sightings,
)
from forecourt.operators.markdowns import SCENARIO_MARKDOWNS, price_multiplier
from forecourt.schemas import LISTING_VERSION_SCHEMA, VERSIONED_COLUMNS


def is_open_at(since: datetime) -> Column:
    """Check that a version did not end before ``since``, so later cards can still update it."""
    return col("valid_to").isNull() | (col("valid_to") >= timestamp_ntz_literal(since))


def build_versions_since(
    cards: DataFrame, counts: DataFrame, history: DataFrame, since: datetime
) -> DataFrame:
    """Build the versions that are open at ``since`` or start later, from the ``cards`` since then.

    A version is a maximal run of consecutive snapshots in which a listing has the same values. It
    ends at the next snapshot, where the listing has "changed" or "vanished". The existing
    ``history`` supplies the open versions and each listing's last version number.
    """
    prior_versions = history.filter(col("valid_from") < timestamp_ntz_literal(since))
    last_version_numbers = prior_versions.groupBy("listing_id").agg(
        F.max("version_no").alias("last_no")
    )
    open_versions = prior_versions.filter(is_open_at(since)).select(
        "listing_id", "valid_from", *VERSIONED_COLUMNS
    )

    tracked_values = struct(*VERSIONED_COLUMNS)
    is_version_start = col("begins")
    is_unchanged = is_in_previous_snapshot() & lag(tracked_values).over(
        listing_window()
    ).eqNullSafe(tracked_values)
    cumulative_window = listing_window().rowsBetween(Window.unboundedPreceding, 0)
    is_in_next_snapshot = (
        lead("snapshot_no").over(listing_window()).eqNullSafe(col("snapshot_no") + 1)
    )
    end_reason = when(is_in_next_snapshot, "changed").when(
        col("next_as_of").isNotNull(), "vanished"
    )
    version_start = coalesce("valid_from", when(is_version_start, col("as_of")))
    return (
        sightings(cards, counts, open_versions)
        .withColumn("begins", col("as_of").isNotNull() & ~is_unchanged)
        .withColumns(
            {
                "valid_from": F.max(version_start).over(cumulative_window),
                "valid_to": col("next_as_of"),
                "ended_by": end_reason,
                "begun": count_if(is_version_start).over(cumulative_window),
                "is_last": lead(is_version_start, default=True).over(listing_window()),
            }
        )
        .filter("is_last")
        .join(last_version_numbers, "listing_id", "left")
        .withColumn("version_no", (zeroifnull("last_no") + col("begun")).cast("int"))
        .select(LISTING_VERSION_SCHEMA.names)
    )


def sell_time_survival(comparisons: DataFrame) -> DataFrame:
    """Estimate each title's share of unsold listings after each day with a sale (Kaplan-Meier).

    A listing is at risk from its age when first crawled to its age at its latest state. Unsold
    listings are therefore right-censored, and those posted before being seen are left-truncated.
    """

    def age_at(timestamp_col: str) -> Column:
        age_days = floor(
            seconds_between(col("date_posted"), col(timestamp_col)) / SECONDS_PER_DAY
        )
        return greatest(age_days, lit(0)).cast("int")

    latest_state = max_by(struct("as_of", "title", "date_posted", "status"), "as_of")
    is_exit = col("event") == "leaves"
    daily_events = (
        comparisons.groupBy("listing_id")
        .agg(latest_state.alias("latest"), F.min("as_of").alias("first_seen"))
        .select("latest.*", "first_seen")
        .dropna(subset=["title", "date_posted"])
        .withColumns({"enters": age_at("first_seen"), "leaves": age_at("as_of")})
        .unpivot(["title", "status"], ["enters", "leaves"], "event", "day_no")
        .groupBy("title", "day_no")
        .agg(
            count_if(~is_exit).alias("entered"),
            count_if(is_exit).alias("left"),
            count_if(is_exit & (col("status") == SOLD)).alias("sales"),
        )
    )
    # Each title has at most one row per day here, regardless of its listing count.
    cumulative_window = Window.partitionBy("title").orderBy("day_no")
    remaining = F.sum(col("entered") - col("left")).over(cumulative_window)
    unsold_share = product(1 - col("sales") / col("at_risk")).over(cumulative_window)
    return (
        daily_events.withColumn("at_risk", remaining + col("left"))
        .filter(col("sales") > 0)
        .select(
            "title", "day_no", "at_risk", "sales", unsold_share.alias("unsold_share")
        )
    )


def markdown_effect(cards: DataFrame) -> DataFrame:
    """Compute days on offer per sale at each markdown, with the heuristic estimate ``rule_days``.

    An observation with a valid price counts as an offer until the next snapshot. Its markdown is
    relative to the listing's first offer, and it counts as a sale if the listing never reappears.
    """
    is_offer = eligibility.PRICE_REQUIREMENTS.met() & col("next_as_of").isNotNull()
    first_price = first(when(is_offer, col("price")), ignorenulls=True).over(
        listing_window()
    )
    markdowns_reached = [
        when(100 * col("price") <= (100 - markdown) * col("first_price"), markdown)
        for markdown in SCENARIO_MARKDOWNS
    ]
    offer_seconds = seconds_between(col("as_of"), col("next_as_of"))
    full_price_days = F.max(when(col("markdown_pct") == 0, col("days_per_sale")))
    return (
        sightings(cards, count_cards(cards))
        .withColumns(
            {
                "first_price": first_price,
                "seen_next": lead("as_of").over(listing_window()),
            }
        )
        .filter(is_offer)
        .groupBy(
            greatest(lit(0), *markdowns_reached).alias("markdown_pct"), "listing_id"
        )
        .agg(
            count_if(isnull("seen_next")).alias("sales"),
            F.sum(offer_seconds).alias("seconds"),
        )
        .groupBy("markdown_pct")
        .agg(
            count("*").alias("listings"),
            F.sum("sales").alias("sales"),
            (F.sum("seconds").cast("double") / SECONDS_PER_DAY).alias("offer_days"),
        )
        .withColumn("days_per_sale", try_divide("offer_days", "sales"))
        .withColumn(
            "rule_days",
            full_price_days.over(Window.partitionBy()) * price_multiplier() ** 2,
        )
    )
