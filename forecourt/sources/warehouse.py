"""Layout of the output directory and access to its tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt import schemas
from forecourt.errors import MissingTable
from forecourt.sources import files
from forecourt.sources.csv_files import write_csv
from forecourt.sources.scratch import new_scratch_path
from forecourt.sources.stored import (
    PartitionedLog,
    PartitionedTable,
    CsvSnapshotStore,
    StoredTable,
)
from forecourt.sources.tables import read_table, table_path
from forecourt.sources.versions import VersionedFolder


class Warehouse:
    """Access to all job output under one root directory.

    ``tables/`` holds Parquet tables, ``exports/`` CSV exports, ``quarantine/`` rejected input,
    ``models/`` saved models and ``progress/`` streaming checkpoints.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else new_scratch_path(spark, "output")
        self.listings = self.table("listings", schemas.STORED_LISTING_SCHEMA)
        self.fuel_prices = self.table("fuel_prices", schemas.FUEL_PRICE_SCHEMA)
        self.production = self.table("production", schemas.PRODUCTION_SCHEMA)
        self.registrations = self.table("registrations", schemas.REGISTRATION_SCHEMA)
        self.comparisons = self.period_table("comparisons", schemas.COMPARISON_SCHEMA)
        self.sell_time_model = VersionedFolder(spark, f"{self.root}/models/sell_time")
        self._quarantines: dict[str, PartitionedTable] = {}

    def table(self, name: str, schema: StructType) -> StoredTable:
        """Return a handle to a table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.root}/tables/{name}", schema)

    def period_table(
        self, name: str, schema: StructType, period: str = "as_of"
    ) -> PartitionedTable:
        """Return a table partitioned by ``period`` whose writes overwrite individual partitions."""
        return PartitionedTable(
            self.spark, f"{self.root}/tables/{name}", schema, period
        )

    def period_log(
        self, name: str, schema: StructType, period: str = "as_of"
    ) -> PartitionedLog:
        """Return an append-only table partitioned by ``period``."""
        return PartitionedLog(self.spark, f"{self.root}/tables/{name}", schema, period)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite the named table with ``df`` and return the written rows."""
        return self.table(name, df.schema).replace(df)

    def has(self, name: str) -> bool:
        """Return whether the named table exists."""
        return VersionedFolder(self.spark, f"{self.root}/tables/{name}").exists()

    def read(self, name: str) -> DataFrame:
        """Read a table written by ``publish``, inferring the schema from its files."""
        versions = VersionedFolder(self.spark, f"{self.root}/tables/{name}").current()
        if not versions:
            raise MissingTable(f"no result named {name} is published in {self.root}")
        return self.table(name, self.spark.read.parquet(versions[-1].path).schema).read(
            versions
        )

    def exports(self, name: str) -> VersionedFolder:
        """Return the versioned directory of a CSV export."""
        return VersionedFolder(self.spark, f"{self.root}/exports/{name}")

    def export(self, name: str, df: DataFrame) -> str:
        """Export ``df`` as CSV with a header, replacing any earlier export, and return its path."""
        return self.exports(name).publish(partial(write_csv, df), replaces=True).path

    def mirror(self, table: StoredTable, name: str) -> None:
        """Incrementally sync a CSV copy of ``table``, writing only the missing versions.

        CSV exports cannot represent upsert deltas, so a delta triggers a full export.
        """
        versions = table.current()
        full_export_end = 1 + max(
            i for i, version in enumerate(versions) if version.key or not i
        )
        for version_group in [
            versions[:full_export_end],
            *([version] for version in versions[full_export_end:]),
        ]:
            write_fn = partial(write_csv, table.read(version_group))
            self.exports(name).publish(
                write_fn, version_group[0].replaces, f"of-{version_group[-1].number}"
            )

    def snapshot_files(self, name: str, schema: StructType) -> CsvSnapshotStore:
        """Return a CSV export partitioned by snapshot."""
        return CsvSnapshotStore(self.spark, self.exports(name).path, schema)

    def quarantine(self, name: str, df: DataFrame) -> None:
        """Write rejected rows to a quarantine table for inspection.

        Crawl data overwrites only its own ``as_of`` partitions; other data overwrites the table.
        """
        path = f"{self.root}/quarantine/{name}"
        if "as_of" in df.columns:
            table = self._quarantines.setdefault(
                name, PartitionedTable(self.spark, path, df.schema)
            )
            table.write(df, regroup=True)
        else:
            StoredTable(self.spark, path, df.schema).replace(df)


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings used as input by every analysis.

    Uses the ``used_cars`` input table if present, otherwise the listings written by the load jobs.
    """
    listings_table = Warehouse(spark, data_dir).listings
    if (
        not files.exists(spark, table_path(data_dir, "used_cars"))
        and listings_table.exists()
    ):
        return listings_table.read()
    return read_table(spark, data_dir, "used_cars")
