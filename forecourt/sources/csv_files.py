"""Lossless UTF-8 CSV I/O with headers. The one exception: empty strings are read back as null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StructField, StructType

from forecourt.errors import InvalidInputError
from forecourt.functions.numbers import format_decimal
from forecourt.schemas import DOUBLE, FUEL_ARCHIVE_SCHEMA, RAW_MASTER_SCHEMA, STRING
from forecourt.sources import files
from forecourt.sources.tables import require_columns

# RFC 4180 quoting. Spark's defaults would trim values and escape with backslashes.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``rows`` to a new directory, one CSV file per task, without scientific notation."""
    double_cols = [field.name for field in rows.schema if field.dataType == DOUBLE]
    formatted_df = rows.withColumns(
        {name: format_decimal(col(name)) for name in double_cols}
    )
    formatted_df.write.partitionBy(list(partition_by)).options(
        **CSV_OPTIONS, lineSep="\n"
    ).csv(path)


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    required: Sequence[str],
) -> DataFrame:
    """Read CSV files that have the same header, using the given ``schema``.

    Header names are trimmed and may appear in any order. Missing files, missing ``required``
    columns and type mismatches raise an error. Other missing columns are filled with null.
    """
    if not paths or not all(files.exists(spark, path) for path in paths):
        raise InvalidInputError(f"CSV files are missing at {list(paths)}")
    first_line = spark.read.text(list(paths), lineSep="\n").first()
    line_sep = "\r\n" if first_line and first_line.value.endswith("\r") else "\n"
    options = {**CSV_OPTIONS, "multiLine": True, "lineSep": line_sep}

    header = spark.read.options(**options).csv(list(paths)).columns
    trimmed_to_raw = {name.strip(): name for name in header}
    require_columns(list(trimmed_to_raw), required, paths[0])

    dtypes = {field.name: field.dataType for field in schema}
    read_schema = StructType(
        [StructField(name, dtypes.get(name.strip(), STRING)) for name in header]
    )
    reader = spark.read.schema(read_schema).options(
        **options, enforceSchema=False, mode="FAILFAST"
    )
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in dtypes.items()
        if name not in trimmed_to_raw
    }
    return (
        reader.csv(list(paths))
        .toDF(*trimmed_to_raw)
        .withColumns(missing_cols)
        .select(schema.names)
    )


def read_master_file(spark: SparkSession, *paths: str) -> DataFrame:
    """Read a master CSV written by a load job as strings, adding ``row_no`` in file order."""
    master_df = read_csv(spark, paths, RAW_MASTER_SCHEMA, required=["listing_id"])
    return master_df.withColumn("row_no", monotonically_increasing_id())


def read_archive_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a fuel archive CSV written by a load job."""
    return read_csv(
        spark, [path], FUEL_ARCHIVE_SCHEMA, required=["row_no", "effective_date"]
    )
