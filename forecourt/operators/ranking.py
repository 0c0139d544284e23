"""Skew-resistant ranking, running totals and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    lit,
    row_number,
    spark_partition_id,
)

from forecourt.sources.scratch import checkpoint_dataframe

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank_col: str,
    ties: bool = False,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their rank in ``rank_col``.

    With ``ties``, tied rows share a dense rank. Because the filter directly follows the ranking,
    Spark limits every group within each task before the shuffle (``WindowGroupLimit``), so a
    skewed group is never shuffled in full to a single partition.
    """
    rank = (dense_rank() if ties else row_number()).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned
    into evenly sized blocks, each block is summed independently, and only the block totals are
    combined. The checkpoint pins the sampled range boundaries so that both sides of the join see
    the same blocks.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    blocks = checkpoint_dataframe(
        partitioned.withColumn("_block", spark_partition_id())
    )
    block_keys = [*keys, "_block"]

    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        blocks.groupBy(*block_keys)
        .agg(F.sum(value).alias("_total"))
        .select(
            *block_keys,
            coalesce(F.sum("_total").over(offset_window), lit(0)).alias("_offset")
        )
    )
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("_offset") + F.sum(value).over(block_window)
    return blocks.join(offsets, block_keys).select(
        *df.columns, running_total.alias(output_col)
    )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add 1-based row numbers per group, or globally if ``keys`` is empty. Keys must be non-null."""
    return add_running_total(df, keys, order_by, lit(1), output_col)
