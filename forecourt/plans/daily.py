"""Daily entry point: run the scheduled loads, then retrain the sell-time model."""

import logging
from collections.abc import Callable
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth, dayofyear, lit

from forecourt.errors import InvalidInputError
from forecourt.functions.dates import timestamp_ntz_literal
from forecourt.operators import eligibility, lifecycle, storing
from forecourt.operators.joins import join_lookup
from forecourt.plans import feeds, listing_loads
from forecourt.plans.ledger import (
    Intake,
    ComparisonStore,
    collect_crawl_times,
    filter_crawls_since,
    load_initial_master,
)
from forecourt.plans.sell_time import retrain_model
from forecourt.schemas import BIGINT, STRING, TIMESTAMP_NTZ, schema
from forecourt.session import run_concurrently
from forecourt.sources.tables import (
    repartition_for_parallelism,
    read_table,
    rejecting_damaged_input,
)
from forecourt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Load schedule: days of the month for fuel prices; day of the year for production and registrations.
FUEL_DAYS = (14, 28)
YEARLY_DAY = 1

TASKS = ("listings", "fuel", "production", "registrations", "train")
OUTCOME = schema(as_of=TIMESTAMP_NTZ, task=STRING, outcome=STRING, row_count=BIGINT)
DONE, REJECTED = "done", "rejected"


def daily_market_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | str = date.min,
    last_day: date | str = date.max,
    master_file: str | None = None,
) -> DataFrame:
    """Run the scheduled tasks for each crawl run in the date range and return their outcomes.

    Listings load on every run, fuel prices twice a month, and production reports and registrations
    once a year. The model is retrained after the last run. ``row_count`` is the number of rows a
    task added to its table or, for training, the number of eligible listings.

    Outcomes are logged in ``output_dir`` and logged tasks are skipped, so the same call resumes an
    interrupted job or backfills missed days. The exception is late-arriving listing cards: their
    run and all later runs are reprocessed, with the same result as if they had arrived on time.
    """
    run_date = col("as_of").cast("date")
    in_date_range = run_date.between(
        *(lit(str(bound)).cast("date") for bound in (first_day, last_day))
    )
    runs = (
        read_table(spark, data_dir, "crawl_runs").filter(in_date_range).select("as_of")
    )
    runner = _DailyTaskRunner(Warehouse(spark, output_dir), data_dir, runs)

    is_fuel_day = dayofmonth(run_date).isin(*FUEL_DAYS)
    is_yearly_day = dayofyear(run_date) == YEARLY_DAY
    run_concurrently(
        spark,
        partial(
            runner.load_listings, load_initial_master(spark, data_dir, master_file)
        ),
        partial(runner.load_feed, "fuel", is_fuel_day, runner.fuel),
        partial(runner.load_feed, "production", is_yearly_day, runner.production),
        partial(runner.load_feed, "registrations", is_yearly_day, runner.registrations),
    )
    runner.train()
    return runner.report()


class _DailyTaskRunner:
    """Runs the tasks for a set of crawl runs. Each task has its own log, written after its output."""

    def __init__(self, warehouse: Warehouse, data_dir: str, runs: DataFrame):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.data_dir = data_dir
        self.runs = runs
        self.is_last_run = col("as_of") == runs.select(F.max("as_of")).scalar()
        self.logs = {
            task: warehouse.table(f"task_log/{task}", OUTCOME).create()
            for task in TASKS
        }

    def load_listings(self, initial_master: DataFrame) -> None:
        """Diff and load snapshots in one pass, from the earliest that is pending or has late data.

        Listings previously added by those runs were based on incomplete data and are restated.
        """
        listing_loads.start_listings_table(self.warehouse, self.data_dir)
        pending_runs = self._pending("listings")
        known_runs = pending_runs.unionByName(
            self.logs["listings"].read().select("as_of")
        )
        snapshots = read_table(self.spark, self.data_dir, "listing_snapshots")
        cards = join_lookup(snapshots, known_runs, ["as_of"], "left_semi")
        card_counts = lifecycle.count_cards(cards)
        intake = Intake.of_cards(self.warehouse, "daily_snapshots", card_counts)
        since = pending_runs.union(intake.pending()).select(F.min("as_of")).first()[0]
        if since is None:
            return

        comparison_store = ComparisonStore(self.warehouse, initial_master)
        cards = filter_crawls_since(cards, since)
        comparison_version, _ = run_concurrently(
            self.spark,
            partial(comparison_store.compare, cards, since, counts=card_counts),
            partial(
                listing_loads.quarantine_keyless_cards,
                self.warehouse,
                cards,
                card_counts,
            ),
        )
        comparisons = comparison_store.comparisons.read(comparison_version)
        existing = self.warehouse.listings.read()
        is_reprocessed = (col("added_at") >= timestamp_ntz_literal(since)).eqNullSafe(
            True
        )
        candidates = storing.first_storable_states(comparisons)
        new_listings = candidates.join(
            existing.filter(~is_reprocessed), "listing_id", "left_anti"
        )
        self.warehouse.listings.upsert(
            new_listings, ["listing_id"], instead_of=existing.filter(is_reprocessed)
        )
        comparison_store.write_master(comparison_version)

        accepted_runs = (
            comparisons.select("as_of").distinct().withColumn("outcome", lit(DONE))
        )
        added_counts = (
            self.warehouse.listings.read()
            .filter(is_reprocessed)
            .groupBy(col("added_at").alias("as_of"))
            .agg(count("*").alias("row_count"))
        )
        runs = filter_crawls_since(known_runs, since)
        outcomes = runs.join(accepted_runs, "as_of", "left").join(
            added_counts, "as_of", "left"
        )
        self._record("listings", outcomes.fillna({"outcome": REJECTED, "row_count": 0}))
        intake.finish()

    def load_feed(
        self, task: str, is_due: Column, loader: Callable[[datetime, str], DataFrame]
    ) -> None:
        """Load a feed for each pending run where it is due. Invalid input marks the task rejected."""
        for as_of in collect_crawl_times(self._pending(task).filter(is_due)):
            try:
                with rejecting_damaged_input():
                    outcome, row_count = (
                        DONE,
                        loader(as_of, f"run-{as_of:%Y%m%dT%H%M%S%f}").count(),
                    )
            except InvalidInputError as error:
                log.warning("the %s feed of %s is rejected: %s", task, as_of, error)
                outcome, row_count = REJECTED, 0
            self._record(task, _with_outcome(self._run_at(as_of), outcome, row_count))

    def fuel(self, as_of: datetime, label: str) -> DataFrame:
        """Load the fuel archive and the price pages fetched by ``as_of``."""
        self.warehouse.fuel_prices.create()
        archive = read_table(self.spark, self.data_dir, "fuel_archive", optional=True)
        pages = self._fetched("fuel_pages", as_of)
        return feeds.load_fuel_prices(self.warehouse, pages, archive, label)

    def production(self, as_of: datetime, label: str) -> DataFrame:
        """Load the production reports published by ``as_of``."""
        self.warehouse.production.create()
        reports = read_table(self.spark, self.data_dir, "report_grids")
        published = reports.filter(col("published_at") <= timestamp_ntz_literal(as_of))
        return feeds.load_production_reports(self.warehouse, published, label)

    def registrations(self, as_of: datetime, label: str) -> DataFrame:
        """Load the registration files that were linked and downloaded by ``as_of``."""
        self.warehouse.registrations.create()
        pages = self._fetched("portal_pages", as_of)
        files = self._fetched("registration_files", as_of)
        return feeds.load_registrations(self.warehouse, pages, files, label)

    def train(self) -> None:
        """Retrain the model unless already logged for the last run and current listings version."""
        last_run = self.runs.select(F.max("as_of")).first()[0]
        if last_run is None:
            return
        label = f"run-{last_run:%Y%m%dT%H%M%S%f}-on-{self.warehouse.listings.versions()[-1].number}"
        if any(version.label == label for version in self.logs["train"].versions()):
            return
        listings = self.warehouse.listings.read()
        retrain_model(self.warehouse, listings)
        eligible_count = eligibility.filter_eligible(
            listings, eligibility.TRAINING_REQUIREMENTS
        ).count()
        self._record(
            "train", _with_outcome(self._run_at(last_run), DONE, eligible_count), label
        )

    def report(self) -> DataFrame:
        """Return the logged outcomes for these runs, excluding superseded training outcomes."""
        outcomes = reduce(
            DataFrame.unionByName, [table.read() for table in self.logs.values()]
        )
        current_outcomes = outcomes.filter((col("task") != "train") | self.is_last_run)
        return current_outcomes.join(self.runs, "as_of", "left_semi").orderBy(
            "as_of", "task"
        )

    def _pending(self, task: str) -> DataFrame:
        return self.runs.join(self.logs[task].read(), "as_of", "left_anti")

    def _run_at(self, as_of: datetime) -> DataFrame:
        return self.runs.filter(col("as_of") == timestamp_ntz_literal(as_of))

    def _fetched(self, table_name: str, as_of: datetime) -> DataFrame:
        downloads = read_table(self.spark, self.data_dir, table_name)
        return repartition_for_parallelism(
            downloads.filter(col("fetched_at") <= timestamp_ntz_literal(as_of))
        )

    def _record(self, task: str, outcomes: DataFrame, label: str = "") -> None:
        self.logs[task].upsert(outcomes.withColumn("task", lit(task)), ["as_of"], label)


def _with_outcome(runs: DataFrame, outcome: str, row_count: int) -> DataFrame:
    return runs.withColumns({"outcome": lit(outcome), "row_count": lit(row_count)})
