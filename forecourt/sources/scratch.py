"""Checkpointing and staging of intermediate results on shared storage, to survive executor loss."""

import tempfile
import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None):
        if urlsplit(checkpoint_dir).path not in (sc.getCheckpointDir() or ""):
            sc.setCheckpointDir(checkpoint_dir)
        return checkpoint_dir.rstrip("/")
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return sc.getCheckpointDir()


def get_application_dir(spark: SparkSession) -> str:
    """Return this Spark application's subdirectory of the scratch root."""
    return f"{get_scratch_root(spark)}/forecourt/{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the application's scratch directory."""
    return f"{get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage, preserving partitioning and order."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back, in ``spark`` if given.

    Unlike a checkpoint, the result supports column pruning and has size statistics, so Spark can
    broadcast it in a join if it is small enough and shuffle it otherwise.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "staged")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
