"""Eligibility filters for each analysis, and imputation of missing listing values."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from forecourt.functions.draws import SEED, seeded_uniform, seeded_randint
from forecourt.functions.numbers import finite_or_null, is_finite
from forecourt.schemas import DOUBLE, LISTING_SCHEMA, STORED_LISTING_SCHEMA

# Prices at or below this are assumed to be placeholders or missing their unit ("28.5 lacs").
PRICE_FLOOR = 100_000.0

# Upper bounds, in days, for an imputed time to sell.
FAST_MOVER_FILL_DAYS = 60
SENSITIVITY_FILL_DAYS = 50

# A missing cost is imputed as a fraction of the price within this range.
COST_SHARE_RANGE = (0.85, 0.95)

_MEASURE_COLUMNS = [
    field.name for field in STORED_LISTING_SCHEMA if field.dataType == DOUBLE
]


@dataclass(frozen=True)
class Needs:
    """Required columns and an optional exclusive price floor. NaN and infinity count as missing."""

    known: Sequence[str]
    price_floor: float | None = None

    def met(self) -> Column:
        """Return the eligibility predicate, in a form that supports predicate pushdown."""
        conditions = [
            is_finite(col(name)) if name in _MEASURE_COLUMNS else col(name).isNotNull()
            for name in self.known
        ]
        if self.price_floor is not None:
            conditions.append(col("price") > self.price_floor)
        return reduce(and_, conditions)

    def with_floor(self, price_floor: float | None) -> "Needs":
        """Return a copy with the given price floor. None removes the floor."""
        return Needs(self.known, price_floor)

    def plus(self, *columns: str) -> "Needs":
        """Return a copy with additional required columns."""
        return Needs((*self.known, *columns), self.price_floor)


FAST_MOVERS_REQUIREMENTS = Needs(("date_posted",))
SENSITIVITY_REQUIREMENTS = Needs(("price",))
INVENTORY_REQUIREMENTS = Needs(("date_posted", "title", "city"))
PRICE_REQUIREMENTS = Needs(("price",), PRICE_FLOOR)
CLUSTERS_REQUIREMENTS = PRICE_REQUIREMENTS.plus(
    "engine", "transmission", "city", "fuel", "time_to_sell"
)
FORECAST_REQUIREMENTS = PRICE_REQUIREMENTS.plus("date_posted", "city")
TRAINING_REQUIREMENTS = PRICE_REQUIREMENTS.plus(
    "engine", "mileage", "model_year", "city", "transmission", "time_to_sell"
)
MARKDOWN_REQUIREMENTS = PRICE_REQUIREMENTS.plus("time_to_sell")
COMPLETE_REQUIREMENTS = Needs((*LISTING_SCHEMA.names, "cost_basis"), PRICE_FLOOR)

REQUIREMENTS_BY_ANALYSIS = {
    "fast_movers": FAST_MOVERS_REQUIREMENTS,
    "sensitivity": SENSITIVITY_REQUIREMENTS,
    "inventory": INVENTORY_REQUIREMENTS,
    "clusters": CLUSTERS_REQUIREMENTS,
    "forecast": FORECAST_REQUIREMENTS,
    "training": TRAINING_REQUIREMENTS,
    "markdown": MARKDOWN_REQUIREMENTS,
}


def filter_eligible(listings: DataFrame, requirements: Needs) -> DataFrame:
    """Keep listings that meet ``requirements``, nulling NaN and infinity in optional measures."""
    optional_columns = [
        name
        for name in _MEASURE_COLUMNS
        if name in listings.columns and name not in requirements.known
    ]
    return listings.filter(requirements.met()).withColumns(
        {name: finite_or_null(col(name)) for name in optional_columns}
    )


def filter_by_values(df: DataFrame, **filters: str | None) -> DataFrame:
    """Keep rows whose columns exactly match the given values. Filters set to None are ignored."""
    for name, value in filters.items():
        if value is not None:
            df = df.filter(col(name) == value)
    return df


def compute_eligibility_flags(listings: DataFrame) -> DataFrame:
    """Return each listing's ID with one eligibility flag per analysis."""
    flags = [
        requirements.met().eqNullSafe(True).alias(f"for_{name}")
        for name, requirements in REQUIREMENTS_BY_ANALYSIS.items()
    ]
    return listings.select("listing_id", *flags)


def impute_time_to_sell(max_days: int, seed: int = SEED) -> Column:
    """Fill a missing time to sell with a random whole number of days, seeded by listing ID."""
    imputed_days = seeded_randint(col("listing_id"), max_days, seed).cast("double")
    return coalesce(finite_or_null(col("time_to_sell")), imputed_days)


def impute_cost_basis(listings: DataFrame, seed: int = SEED) -> DataFrame:
    """Estimate ``cost_basis`` from the price if the column is absent."""
    if "cost_basis" in listings.columns:
        return listings
    min_share, max_share = COST_SHARE_RANGE
    cost_share = min_share + (max_share - min_share) * seeded_uniform(
        col("listing_id"), "cost", seed
    )
    return listings.withColumn("cost_basis", col("price") * cost_share)
