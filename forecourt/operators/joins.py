"""Lookup join that tolerates skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    Spark broadcasts ``lookup_df`` if it is small enough, and otherwise splits skewed partitions
    across tasks. Skew join handling requires both sides to come directly from a shuffle that no
    other operator relies on, which is not the case if ``lookup_df`` was just grouped by the same
    keys. The null-safe comparison gives the join its own shuffles.
    """
    key_aliases = {key: f"_table_{key}" for key in join_keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
