"""Shared helpers for reading and ordering documents and materializing intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    sha2,
    substring,
    unhex,
)

from forecourt.errors import InvalidInputError
from forecourt.sources import files
from forecourt.sources.scratch import new_scratch_path
from forecourt.sources.tables import require_columns, table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "pages": ("page_id", "url", "html"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
}

# A table with fewer bytes per core than this has too few input splits to use the whole cluster.
SMALL_SPLIT_BYTES = 4 << 20

MAX_ID = 2**63 - 1
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
HASH_JOIN_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table and validate that it has the required columns."""
    path = table_path(data_dir, name)
    if not files.exists(spark, path):
        raise InvalidInputError(f"there is no table at {path}")
    df = spark.read.parquet(path)
    require_columns(df.columns, REQUIRED_COLUMNS[name], path)
    return df


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning a small one to all cores."""
    df = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    is_small = files.size(spark, table_path(data_dir, name)) < cores * SMALL_SPLIT_BYTES
    return df.repartition(cores) if is_small else df


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(name).cast("string"), lit(""))


def text_digest() -> Column:
    """Return a 128-bit hash of the text, used as the grouping key for identical texts."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def seniority() -> Column:
    """Return the document's sort key within the corpus: its id, with nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_ID))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, as Spark doesn't reuse subexpressions in lambdas."""
    return aggregate(array(), value, lambda acc, _: acc, body)


def stored(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory, so it survives executor loss.

    The upstream shuffle files are then no longer needed, and Spark is configured to remove them
    immediately. An operator therefore needs scratch disk for its largest step rather than for all
    of its steps combined.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "corpus")
    with session_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def prefer_hash_joins(
    spark: SparkSession, threshold: str = "64m"
) -> AbstractContextManager[None]:
    """Temporarily prefer shuffled hash joins if all partitions of one side fit in ``threshold``.

    A join with a larger partition, such as one caused by a hot key, still uses sort-merge join.
    """
    return session_setting(spark, HASH_JOIN_SETTING, threshold)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value for queries that run within the context."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
