"""A data lake with raw, bronze, silver and gold zones under one root."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart import layout
from tripmart.operators.runs import Retention
from tripmart.runtime import scratch_folder
from tripmart.sources import catalog
from tripmart.sources.raw_csv import UTF_8, CsvFolder, read_headers, read_lines
from tripmart.sources.snapshots import SnapshotStore, list_files
from tripmart.sources.storage import StoragePath
from tripmart.sources.tables import StoredTable

SCRATCH_PREFIX = "scratch_"
_SCRATCH_FOLDER = "scratch-lake"


@dataclass(frozen=True)
class Lake:
    """A data lake at ``root``, with its raw file encoding and snapshot retention policy.

    All state is persisted in storage, so any session can resume another's work. Lakes that share a
    metastore need different values of ``database_prefix``. The raw zone is read-only for jobs and
    may be located separately, at ``raw_root``.
    """

    spark: SparkSession
    root: str
    encoding: str = UTF_8
    retention: Retention = Retention()
    database_prefix: str = ""
    raw_root: str | None = None

    def __post_init__(self) -> None:
        # Glob characters cannot be escaped in catalog table locations or file stream paths.
        for root in filter(None, (self.root, self.raw_root)):
            if StoragePath(self.spark, root).looks_like_glob:
                raise ValueError(
                    f"Spark would take this root for a glob pattern: {root}"
                )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared scratch storage.

        Table names are unprefixed only if the catalog is in-memory and no real lake uses their
        databases. Otherwise the database names start with ``SCRATCH_PREFIX``.
        """
        databases = {table.name.partition(".")[0] for table in layout.TABLES}
        names_available = spark.conf.get(
            "spark.sql.catalogImplementation"
        ) == "in-memory" and all(
            catalog.has_only_scratch_tables(spark, name, f"/{_SCRATCH_FOLDER}-")
            for name in databases
        )
        prefix = "" if names_available else SCRATCH_PREFIX
        return cls(
            spark, scratch_folder(spark, _SCRATCH_FOLDER), database_prefix=prefix
        )

    def scratch_lake(self) -> Lake:
        """Create an empty scratch lake for testing jobs against this lake.

        Its databases are always prefixed, to avoid replacing this lake's tables.
        """
        root = scratch_folder(self.spark, _SCRATCH_FOLDER)
        return replace(self, root=root, database_prefix=SCRATCH_PREFIX, raw_root=None)

    def path(self, relative_path: str) -> StoragePath:
        """Resolve a path relative to the lake root."""
        return StoragePath(self.spark, self.root).qualified() / relative_path

    def raw_zone(self) -> StoragePath:
        """Return the folder that contains the raw datasets."""
        return (
            StoragePath(self.spark, self.raw_root)
            if self.raw_root
            else self.path("raw")
        )

    def raw(self, dataset: str) -> CsvFolder:
        """Return the raw CSV folder of a dataset."""
        return CsvFolder(self.raw_zone() / dataset, self.encoding)

    def bronze(self, dataset: str) -> SnapshotStore:
        """Return the bronze snapshot store of a dataset."""
        return SnapshotStore(self.path(f"bronze/{dataset}"))

    def table(self, table: layout.Table) -> StoredTable:
        """Return a handle to a silver or gold table."""
        name = self.database_prefix + table.name
        return StoredTable(name, self.path(table.folder), table.partition_by)

    def published_tables(self) -> list[StoredTable]:
        """List the silver and gold tables that have been written."""
        return [table for table in map(self.table, layout.TABLES) if table.exists()]

    def unused_folders(self, clock: datetime) -> list[StoragePath]:
        """List the folders of expired runs, superseded table versions and abandoned writes.

        An in-progress write also looks abandoned, so call this only while no job is running.
        """
        stores = list(map(self.bronze, layout.DATASETS))
        tables = map(self.table, layout.TABLES)
        return [
            *(
                run
                for store in stores
                for run in store.expired_runs(clock, self.retention)
            ),
            *(attempt for store in stores for attempt in store.leftovers()),
            *(folder for table in tables for folder in table.unused_folders()),
            *self.path("staging").glob("*"),
        ]

    def snapshot(self, dataset: str) -> DataFrame:
        """Read the latest bronze snapshot of a dataset."""
        return self.bronze(dataset).read()

    def raw_lines(self) -> DataFrame:
        """Read the lines of the raw files."""
        return read_lines(self.raw_zone(), self.encoding)

    def raw_headers(self) -> DataFrame:
        """Read a superset of the raw files' header lines, preserving byte order marks."""
        return read_headers(self.raw_zone(), self.encoding)

    def bronze_listing(self) -> DataFrame:
        """List the files of the bronze runs."""
        return list_files(self.path("bronze"))

    def company_runs(self) -> DataFrame:
        """Read all stored snapshots of the company list, with a ``run_id`` column."""
        return self.bronze(layout.COMPANY_LIST).read_history()

    def company_dimension(self) -> DataFrame:
        """Read the stored company dimension."""
        return self.table(layout.DIM_COMPANY).read()
