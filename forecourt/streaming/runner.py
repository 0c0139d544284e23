"""Helpers for reading an input table as a file stream and processing all available data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forecourt.errors import InvalidInputError
from forecourt.schemas import INPUT_SCHEMAS
from forecourt.sources import files
from forecourt.sources.scratch import staged
from forecourt.sources.tables import table_path
from forecourt.sources.warehouse import Warehouse

# Maximum files per micro-batch, which limits the work lost if a job is interrupted mid-backlog.
FILES_PER_BATCH = 2_000


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream, using its declared schema."""
    if not files.exists(spark, table_path(data_dir, name)):
        raise InvalidInputError(f"there is no table at {table_path(data_dir, name)}")
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The default would skip files that are moved in more than a week after being written.
        .option("maxFileAge", "3650d")
        # A plain path must be a directory, whereas a glob pattern can also match a single file.
        .parquet(table_path(data_dir, f"{{{name}}}"))
    )


def process_available_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
    aggregated: bool = False,
) -> None:
    """Call ``process_batch`` with each available micro-batch and its label, then stop.

    On restart, Spark replays the unfinished batch with the same rows and label. Labelled writes
    are idempotent, so no rows are lost or duplicated.

    For an ``aggregated`` stream, each batch contains the updated groups. It is materialized exactly
    once, even if ``process_batch`` skips it, because that is what updates Spark's state store. It
    is read back in the caller's session, since the stream's own has adaptive execution disabled.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            staged(batch_df, warehouse.spark) if aggregated else batch_df,
            f"batch-{batch_id}",
        )

    query = (
        stream_df.writeStream.outputMode("update" if aggregated else "append")
        .option("checkpointLocation", f"{warehouse.root}/progress/{name}")
        .foreachBatch(handle_batch)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
