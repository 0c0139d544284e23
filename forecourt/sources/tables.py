"""Readers for input tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from forecourt.errors import InvalidInputError
from forecourt.schemas import INPUT_SCHEMAS
from forecourt.sources import files

# Spark and Parquet error messages that indicate corrupt content rather than an access failure.
CORRUPT_FILE_MESSAGES = (
    "is not a Parquet file",
    "corrupted file",
    "can not read class org.apache.parquet",
    "ParquetDecodingException",
    "FAILED_TO_UNCOMPRESS",
    "PARQUET_COLUMN_DATA_TYPE_MISMATCH",
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read an input table and validate that it has the required columns.

    A missing table raises an error, or yields an empty DataFrame if ``optional`` is set.
    """
    path = table_path(data_dir, name)
    if not files.exists(spark, path):
        if optional:
            return empty_dataframe(spark, INPUT_SCHEMAS[name])
        raise InvalidInputError(f"there is no table at {path}")
    with rejecting_damaged_input():
        df = spark.read.parquet(path)
    require_columns(df.columns, INPUT_SCHEMAS[name].names, path)
    return df


@contextmanager
def rejecting_damaged_input() -> Iterator[None]:
    """Raise ``InvalidInputError`` for corrupt files or empty directories. Re-raise other errors."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        message = str(error)
        if "UNABLE_TO_INFER_SCHEMA" in message:
            raise InvalidInputError("an input table's folder holds no file") from error
        table_match = re.search(rf"/({'|'.join(INPUT_SCHEMAS)})\.parquet", message)
        if table_match and any(
            fragment in message for fragment in CORRUPT_FILE_MESSAGES
        ):
            raise InvalidInputError(
                f"a file of table {table_match[1]} is damaged"
            ) from error
        raise


def read_pages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of crawled pages, repartitioning if needed since they are expensive to parse."""
    return repartition_for_parallelism(read_table(spark, data_dir, name))


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` only if it has too few partitions to utilize the cluster.

    Rows with equal ``keys`` are co-located, unless there are too many of them for one task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.hint("rebalance", *keys) if keys else df.repartition(parallelism)


def require_columns(columns: list[str], required: Iterable[str], source: str) -> None:
    """Raise ``InvalidInputError`` if any required column is missing."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise InvalidInputError(
            f"{source} lacks {', '.join(missing)}; its columns are {columns}"
        )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(null_cols).limit(0)
