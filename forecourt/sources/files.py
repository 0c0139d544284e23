"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at ``path``, or of all files under it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_file_stats(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Return the path, size and modification time of each match of ``pattern``, sorted by path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    return sorted(
        (s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in statuses
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories. Fails if the file already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
