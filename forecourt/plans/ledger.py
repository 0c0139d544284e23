"""State persisted between runs of the incremental loads."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from forecourt.errors import InvalidInputError
from forecourt.functions.dates import timestamp_ntz_literal
from forecourt.operators import cleaning, lifecycle
from forecourt.operators.joins import join_lookup
from forecourt.schemas import COMPARISON_SCHEMA
from forecourt.sources.csv_files import read_master_file
from forecourt.sources.scratch import staged
from forecourt.sources.tables import read_table
from forecourt.sources.warehouse import Warehouse


def load_initial_master(
    spark: SparkSession, data_dir: str, master_file: str | None = None
) -> DataFrame:
    """Load the typed master that serves as the baseline for the first snapshot.

    Reads ``master_file`` if given, otherwise the ``listing_master`` table. Empty if neither exists.
    """
    if master_file:
        return cleaning.conform_master(read_master_file(spark, master_file))
    return cleaning.conform_master(
        read_table(spark, data_dir, "listing_master", optional=True)
    )


def read_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all input snapshots without persisting the result, so column pruning applies."""
    cards = read_table(spark, data_dir, "listing_snapshots")
    return lifecycle.compare_snapshots(cards, load_initial_master(spark, data_dir))


class ComparisonStore:
    """Stores each snapshot's comparison and the master of unsold listings derived from the latest.

    Reprocessing a snapshot overwrites its comparison, which lets a load handle late-arriving rows
    and recover from an interrupted run.
    """

    def __init__(self, warehouse: Warehouse, initial_master: DataFrame):
        self.comparisons = warehouse.comparisons
        self._masters = warehouse.snapshot_files("master", COMPARISON_SCHEMA)
        self._opening = initial_master

    def master_before(self, as_of: datetime) -> DataFrame:
        """Return the listings that were unsold just before the ``as_of`` snapshot."""
        prior_snapshots = [
            snapshot for snapshot in self.comparisons.folders() if snapshot < as_of
        ]
        return (
            self._unsold_at(max(prior_snapshots)) if prior_snapshots else self._opening
        )

    def compare(
        self,
        cards: DataFrame,
        since: datetime,
        order_by: Sequence[str] = cleaning.SNAPSHOT_ORDER,
        counts: DataFrame | None = None,
    ) -> list[datetime]:
        """Write the comparisons from ``since`` onward, and return the accepted snapshot times."""
        cards = filter_crawls_since(cards, since)
        counts = (
            lifecycle.count_cards(cards)
            if counts is None
            else filter_counts_since(counts, since)
        )
        stale_snapshots = {
            snapshot for snapshot in self.comparisons.folders() if snapshot >= since
        }
        if stale_snapshots and not stale_snapshots <= set(
            collect_crawl_times(counts.dropna())
        ):
            raise InvalidInputError(
                f"comparing again from {since} needs the cards of all later snapshots"
            )
        comparisons = lifecycle.compare_snapshots(
            cards, self.master_before(since), order_by, counts
        )
        return self.comparisons.write(comparisons, regroup=True)

    def write_master(self, snapshot_times: Sequence[datetime]) -> None:
        """Export the unsold listings of the latest compared snapshot as the next master."""
        if snapshot_times:
            self._masters.write(self._unsold_at(max(snapshot_times)))

    def _unsold_at(self, as_of: datetime) -> DataFrame:
        return lifecycle.filter_unsold(self.comparisons.read([as_of]))


class Intake:
    """Checkpoints the ingested row count per crawl or document to detect new and late data.

    ``counts`` holds each crawl or document key and its current input row count in ``rows``.
    """

    def __init__(self, warehouse: Warehouse, name: str, counts: DataFrame):
        self._offered = counts
        self._taken = warehouse.table(f"intake/{name}", counts.schema).create()

    @classmethod
    def of_rows(
        cls, warehouse: Warehouse, name: str, df: DataFrame, key_col: str
    ) -> "Intake":
        """Create an intake from the row counts of ``df`` per ``key_col``, materialized once."""
        return cls(
            warehouse, name, staged(df.groupBy(key_col).agg(count("*").alias("rows")))
        )

    @classmethod
    def of_cards(
        cls, warehouse: Warehouse, name: str, card_counts: DataFrame
    ) -> "Intake":
        """Create an intake that reuses the card counts computed for the snapshot comparison."""
        return cls(warehouse, name, card_counts.select("as_of", "rows").dropna())

    def pending(self) -> DataFrame:
        """Return the keys that are new or have gained rows since the last checkpoint."""
        if self._taken.is_blank():
            return self._offered.drop("rows")
        return self._offered.subtract(self._taken.read()).drop("rows")

    def pending_rows(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the keys that are new or have gained rows."""
        pending_keys = self.pending()
        return join_lookup(df, pending_keys, pending_keys.columns, "left_semi")

    def pending_since(self) -> datetime | None:
        """Return the earliest pending crawl time, or None if nothing is pending."""
        return self.pending().select(F.min("as_of")).first()[0]

    def finish(self) -> None:
        """Commit the current row counts as the checkpoint. This must be a load's last step."""
        self._taken.replace(self._offered)


def filter_crawls_since(df: DataFrame, since: datetime) -> DataFrame:
    """Return the rows of crawls at or after ``since``."""
    return df.filter(col("as_of") >= timestamp_ntz_literal(since))


def filter_counts_since(card_counts: DataFrame, since: datetime) -> DataFrame:
    """Return the counts of crawls at or after ``since``, plus hot-key counts (null ``as_of``)."""
    return card_counts.filter(
        col("as_of").isNull() | (col("as_of") >= timestamp_ntz_literal(since))
    )


def collect_crawl_times(df: DataFrame) -> list[datetime]:
    """Collect the sorted distinct crawl times. The result is small: about one crawl per day."""
    return sorted(row.as_of for row in df.select("as_of").distinct().collect())
