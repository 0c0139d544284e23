"""Feature preparation shared by the clustering and sell-time models.

Category vocabularies stay in DataFrames because scraped text columns have unbounded cardinality.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    when,
)

from forecourt.functions.vectors import build_feature_vector
from forecourt.operators.joins import join_lookup
from forecourt.operators.ranking import add_row_numbers, add_running_total
from forecourt.sources.scratch import checkpoint_dataframe, staged

MAX_ROWS_PER_FIT_TASK = 1_000_000


def exact_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute each column's exact median, averaging the two middle values for an even count.

    Spark's built-in ``median`` collects all distinct values in one task. This counts each value,
    computes cumulative counts in parallel, and keeps the values that span the midpoint.
    """
    values = rows.select([col(name).cast("double") for name in columns])
    counts = values.unpivot([], list(columns), "feature", "value").dropna()
    counts = counts.groupBy("feature", "value").count()
    cumulative_counts = add_running_total(
        counts, ["feature"], ["value"], col("count"), "up_to"
    )
    non_null_counts = values.select(array(*[count(name) for name in columns])).scalar()
    total = map_from_arrays(lit(list(columns)), non_null_counts)[col("feature")]
    middle_values = cumulative_counts.filter(
        (total / 2).between(col("up_to") - col("count"), col("up_to"))
    )
    medians = [avg(when(col("feature") == name, col("value"))) for name in columns]
    return dict(zip(columns, middle_values.select(medians).first()))


def with_category_values(
    rows: DataFrame, categories: DataFrame, columns: Sequence[str], lookup_col: str
) -> DataFrame:
    """Add ``<column>_<lookup_col>`` from a (feature, value, ``lookup_col``) lookup table.

    Unmatched categories get null.
    """
    for column in columns:
        lookup_df = categories.filter(col("feature") == column).select(
            col("value").alias(column), col(lookup_col).alias(f"{column}_{lookup_col}")
        )
        rows = join_lookup(rows, lookup_df, [column])
    return rows


@dataclass(frozen=True)
class VectorLayout:
    """Feature vector layout: numeric features followed by one-hot encoded categories."""

    numbers: Sequence[str]
    sizes: dict[str, int]
    categories: DataFrame | None

    @classmethod
    def learn(
        cls,
        rows: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        drop_first: bool,
    ) -> "VectorLayout":
        """Fit a layout by indexing each categorical column's values in code point order."""
        if not categorical_cols:
            return cls(numeric_cols, {}, None)
        values = (
            rows.unpivot([], list(categorical_cols), "feature", "value")
            .dropna()
            .distinct()
        )
        index = (col("place") - 1 - int(drop_first)).cast("int")
        indexed = add_row_numbers(values, ["feature"], ["value"], "place").withColumn(
            "index", index
        )
        categories = staged(indexed.filter(col("index") >= 0).drop("place"))
        sizes = categories.select(
            [count_if(col("feature") == name) for name in categorical_cols]
        ).first()
        return cls(numeric_cols, dict(zip(categorical_cols, sizes)), categories)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the ``features`` vector, its ``width``, and a ``<name>_slot`` per categorical column.

        A slot is the vector index of the one-hot entry, or null if the value is not in the layout.
        """
        slots, width = {}, len(self.numbers)
        for name, size in self.sizes.items():
            slots[f"{name}_slot"] = col(f"{name}_index") + width
            width += size
        vector = build_feature_vector(self.numbers, list(slots), width)
        return (
            with_category_values(rows, self.categories, list(self.sizes), "index")
            .withColumns(slots)
            .select(
                *rows.columns,
                *slots,
                lit(width).alias("width"),
                vector.alias("features"),
            )
        )


def repartition_for_fitting(
    rows: DataFrame, key_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Deterministically repartition and sort ``row_count`` rows by ``key_cols``, then checkpoint.

    MLlib seeds its RNG per partition, so this is required for a seed to give the same model for any
    input order and on any cluster. Partitions lost with an executor are reread from the checkpoint.
    """
    target_partitions = max(
        1, math.sqrt(row_count) / 50, row_count / MAX_ROWS_PER_FIT_TASK
    )
    num_partitions = 2 ** math.ceil(math.log2(target_partitions))
    return checkpoint_dataframe(
        rows.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)
    )
