"""Versioned tables and the write modes used by the load jobs."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, translate
from pyspark.sql.types import StructType

from forecourt.errors import MissingTable
from forecourt.operators.ranking import first_per_key
from forecourt.sources import files
from forecourt.sources.csv_files import read_csv, write_csv
from forecourt.sources.scratch import staged
from forecourt.sources.tables import empty_dataframe
from forecourt.sources.versions import (
    Version,
    VersionedFolder,
    versions_since_last_full,
)

# Upsert deltas are merged on read. Once this many accumulate, the next upsert compacts the table.
MAX_CORRECTIONS = 16


class StoredTable(VersionedFolder):
    """A versioned Parquet table with an explicit schema. Labelled writes are idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path)
        self.schema = schema

    def create(self, df: DataFrame | None = None) -> "StoredTable":
        """Create the table if it does not exist, either empty or populated from ``df``."""
        if self.exists():
            return self
        if df is None:
            self.publish(lambda path: None, replaces=True)
        else:
            self.replace(df)
        return self

    def read(self, versions: Sequence[Version] | None = None) -> DataFrame:
        """Read the current table or the given versions. Later writes do not affect the result."""
        versions = versions_since_last_full(versions or self._existing())
        delta_indices = [i for i, version in enumerate(versions) if i and version.key]
        if not delta_indices:
            return self._scan(versions)
        key = list(versions[delta_indices[0]].key)
        delta_dfs = [
            self._scan([versions[i]]).withColumn("_layer", lit(i))
            for i in delta_indices
        ]
        updates_df = reduce(DataFrame.union, delta_dfs)
        base_df = self._scan(
            [version for i, version in enumerate(versions) if i not in delta_indices]
        )
        latest_df = first_per_key(updates_df, key, [desc("_layer")]).drop("_layer")
        return latest_df.unionByName(base_df.join(updates_df, key, "left_anti"))

    def is_blank(self) -> bool:
        """Return whether the table was created empty and never written to. Runs no Spark job."""
        versions = self._existing()
        return len(versions) == 1 and not files.size(self.spark, versions[0].path)

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self._write(df, replaces=True, label=label)

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append ``df`` to the table, which must exist, and return the written rows."""
        self._existing()
        return self._write(df, replaces=False, label=label)

    def insert_if_absent(
        self, df: DataFrame, key: Sequence[str], label: str = ""
    ) -> DataFrame:
        """Append and return the rows whose key is not in the table. Scans only the key columns."""
        return self.append(
            df.join(self.read().select(*key), list(key), "left_anti"), label
        )

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        label: str = "",
        instead_of: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df`` by ``key`` and return the newly inserted rows.

        Normally only ``df`` is written. Existing rows in ``instead_of`` are deleted even if ``df``
        has no matching key. That rare case, or reaching ``MAX_CORRECTIONS``, forces a full rewrite.
        """
        if self.is_blank():
            return self.append(df, label)
        existing_df = self.read()
        df = staged(self._declared(df))
        key = list(key)
        deleted_df = (
            df.limit(0) if instead_of is None else instead_of.join(df, key, "left_anti")
        )
        delta_count = sum(bool(version.key) for version in self.current())
        if delta_count >= MAX_CORRECTIONS or not deleted_df.isEmpty():
            unchanged_df = existing_df.join(
                df.select(key).union(deleted_df.select(key)), key, "left_anti"
            )
            version = self.publish(
                df.unionByName(unchanged_df).write.parquet, True, label
            )
        else:
            has_updates = not existing_df.join(df, key, "left_semi").isEmpty()
            version = self.publish(
                df.write.parquet, False, label, key if has_updates else ()
            )
        previous_df = self.read(
            [v for v in self.versions() if v.number < version.number]
        )
        return (
            self.read([version])
            .join(previous_df, key, "left_anti")
            .select(self.schema.names)
        )

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*(v.path for v in versions))

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.select(
            [col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _existing(self) -> list[Version]:
        versions = self.current()
        if not versions:
            raise MissingTable(f"there is no stored table at {self.path}")
        return versions

    def _write(self, df: DataFrame, replaces: bool, label: str) -> DataFrame:
        return self.read(
            [self.publish(self._declared(df).write.parquet, replaces, label)]
        )


class PartitionedTable(VersionedFolder):
    """A Parquet table partitioned by a time column, usually the snapshot timestamp.

    Writes behave like dynamic partition overwrite: only the partitions written are replaced.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, period: str = "as_of"
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.period = period
        self._listed: dict[str, dict[datetime, str]] = {}

    def write(
        self, df: DataFrame, label: str = "", regroup: bool = False
    ) -> list[datetime]:
        """Write ``df`` and return the sorted periods written.

        Shuffled input would produce one small file per task and period. Set ``regroup`` to
        rebalance by period first, so that each period's task count matches its size.
        """
        if regroup:
            df = df.hint("rebalance", self.period)
        partition_col = translate(col(self.period).cast("string"), " :-", "T").alias(
            "period"
        )
        output_df = df.select(*self.schema.names, partition_col)
        version = self.publish(
            partial(self._write_files, output_df), replaces=False, label=label
        )
        return sorted(self._folders_in(version))

    def folders(self) -> dict[datetime, list[str]]:
        """Map each period to its latest partition directory."""
        return {period: paths[-1:] for period, paths in self._all_folders().items()}

    def read(self, periods: Iterable[datetime] | None = None) -> DataFrame:
        """Read the given periods, or all by default. Other partitions are not scanned."""
        paths_by_period = self.folders()
        selected_periods = paths_by_period if periods is None else periods
        return self._read_files(
            [
                path
                for period in selected_periods
                for path in paths_by_period.get(period, [])
            ]
        )

    def written_after(self, number: int) -> set[datetime]:
        """Return the periods written after version ``number``."""
        later_versions = [
            version for version in self.versions() if version.number > number
        ]
        return {
            period for version in later_versions for period in self._folders_in(version)
        }

    def superseded(self) -> list[Version]:
        """Return the versions whose partitions have all been overwritten, excluding the latest."""
        active_paths = {path for paths in self.folders().values() for path in paths}
        earlier_versions = self.versions()[:-1]
        return [
            v
            for v in earlier_versions
            if active_paths.isdisjoint(self._folders_in(v).values())
        ]

    def _all_folders(self) -> dict[datetime, list[str]]:
        paths_by_period = {}
        for version in self.current():
            for period, path in self._folders_in(version).items():
                paths_by_period.setdefault(period, []).append(path)
        return paths_by_period

    def _folders_in(self, version: Version) -> dict[datetime, str]:
        """List a version's partition directories. Cached, as published versions are immutable."""
        if version.path not in self._listed:
            paths = files.glob(self.spark, f"{version.path}/period=*")
            periods = (
                datetime.fromisoformat(path.rpartition("=")[2]) for path in paths
            )
            self._listed[version.path] = dict(zip(periods, paths))
        return self._listed[version.path]

    def _write_files(self, df: DataFrame, path: str) -> None:
        df.write.partitionBy("period").parquet(path)

    def _read_files(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


class PartitionedLog(PartitionedTable):
    """An append-only partitioned table: writing to an existing period adds rows to it."""

    def folders(self) -> dict[datetime, list[str]]:
        """Map each period to all of its partition directories."""
        return self._all_folders()


class CsvSnapshotStore(PartitionedTable):
    """Listing snapshots stored as CSV with headers, for consumers outside Spark."""

    def _write_files(self, df: DataFrame, path: str) -> None:
        write_csv(df, path, partition_by=["period"])

    def _read_files(self, paths: list[str]) -> DataFrame:
        if not paths and self.exists():
            return empty_dataframe(self.spark, self.schema)
        return read_csv(self.spark, paths, self.schema, required=["listing_id"])
