"""Versioned Parquet catalog tables that are safe to overwrite, even from a query that reads them.

Overwriting a Parquet directory in place loses the table if the write fails or if the query reads
from it. Each write therefore goes to a new ``table_version=<n>`` directory and is committed by
adding a small metadata file next to the data. The catalog is then pointed at that directory. A
missing or stale catalog entry is updated on a session's first read. Assumes one writer per table.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.operators.columns import named
from tripmart.runtime import default_setting
from tripmart.sources import catalog
from tripmart.sources.storage import LISTING_PARALLELISM_CONF, StoragePath, move_all

_VERSION = "table_version"
_VERSION_METADATA_FILE = "_version.json"
_BATCHES = "_batches"
_STAGED_MARKER = "_STAGED"
# Streaming batch names end in "+" and a padded number. Only a stream's latest can be replayed.
_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*(\+\d{12})?", re.ASCII)
_MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


class NoTableError(LookupError):
    """Raised when a table has no committed version."""


@dataclass(frozen=True)
class _Version:
    """Metadata for a table version, including the partitions inherited from earlier versions,
    the batch that created it, and the appended batches it already contained at commit time.
    """

    folder: StoragePath
    schema: StructType
    inherited: list[StoragePath]
    batch: str | None
    appended: Mapping[str, int]


@dataclass(frozen=True)
class StoredTable:
    """The catalog table ``name``, stored under ``folder``, with at most one partition column."""

    name: str
    folder: StoragePath
    partition_by: str | None = None

    def exists(self) -> bool:
        """Return True if the table has a committed version."""
        return self._latest() is not None

    def last_batch(self) -> str | None:
        """Return the batch name of the last overwrite, which streams use to detect replays."""
        version = self._latest()
        return version.batch if version else None

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later writes do not affect the result."""
        version = self._current()
        with catalog.LOCK:
            if not catalog.is_registered_at(self._spark, self.name, version.folder):
                self._register(version)
            if not self.partition_by:
                self._spark.catalog.refreshTable(self.name)
                return self._spark.table(self.name)
        # Read by path, since reading by table name defers partition lookup until the query runs.
        return self._scan(version, [version.folder, *version.inherited])

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the partitions with the given values, which must be numbers, dates or None."""
        version = self._current()
        requested = {
            catalog.NULL_PARTITION if value is None else str(value) for value in values
        }
        partitions = self._partitions(version)
        return self._scan(
            version, [p for p in partitions if p.name.partition("=")[2] in requested]
        )

    def has_batch(self, batch: str) -> bool:
        """Return True if ``batch`` was already written, so :meth:`append` would skip its rows."""
        version = self._latest()
        return bool(
            version and (batch in version.appended or self._staged(version, batch))
        )

    def appended_batches(self) -> dict[str, int]:
        """Return the recorded size of each appended batch in the table, keyed by batch name.

        The sizes of a stream's batches are summed under the name of its latest batch.
        """
        version = self._current()
        sizes = dict(version.appended)
        for staging_dir in self._staged(version):
            sizes[staging_dir.parent.name] = int(
                (staging_dir / _STAGED_MARKER).read_text()
            )
        totals_by_stream: dict[str, tuple[str, int]] = {}
        for name in sorted(sizes):
            stream = name.partition("+")[0]
            totals_by_stream[stream] = (
                name,
                sizes[name] + totals_by_stream.get(stream, (name, 0))[1],
            )
        return dict(totals_by_stream.values())

    def replace(
        self,
        df: DataFrame,
        batch: str | None = None,
        *,
        appended: Mapping[str, int] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Atomically overwrite the data and schema. A failed write leaves the table unchanged.

        ``appended`` lists the batches included in ``df``; all others can be appended again.
        ``check`` validates the written data and can raise an error to abort the commit.
        """
        version_dir = self._write(df, self._next_folder())
        version = _Version(version_dir, df.schema, [], batch, appended or {})
        if check:
            check(self._scan(version, [version_dir]))
        self._commit(version)

    def adopt(self, source_dir: StoragePath, schema: StructType) -> None:
        """Like :meth:`replace`, but move data already written to ``source_dir`` into the table.
        If the directory does not exist, the new version is empty."""
        version_dir = self._next_folder()
        source_dir.make_folder()
        source_dir.move_to(version_dir)
        self._commit(_Version(version_dir, schema, [], None, {}))

    def create_if_absent(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.replace(self._spark.createDataFrame([], schema).limit(0))

    def replace_partitions(self, df: DataFrame, batch: str | None = None) -> None:
        """Atomically overwrite the partitions present in ``df``, without copying the others."""
        if not self.partition_by:
            raise ValueError(f"{self.name} has no partitions")
        self.finish_appends()
        previous = self._current()
        appended = self.appended_batches()
        version_dir = self._write(self._conform(df, previous), self._next_folder())
        written_names = {
            partition.name for partition in version_dir.glob(f"{self.partition_by}=*")
        }
        inherited = [
            p for p in self._partitions(previous) if p.name not in written_names
        ]
        self._commit(_Version(version_dir, previous.schema, inherited, batch, appended))

    def append(self, df: DataFrame, batch: str, size: int = 0) -> None:
        """Append ``df`` idempotently, keyed on the ``batch`` name, and record its ``size``.

        The batch is fully written to a staging directory before its files are moved into their
        partitions. A retry moves any remaining files. Existing files are never rewritten.
        """
        if not _BATCH_NAME_PATTERN.fullmatch(batch):
            raise ValueError(
                f"A batch name has only letters, digits, '.', '_' and '-': {batch!r}"
            )
        if not self.exists():
            self.replace(df, appended={batch: size})
            return
        version = self._current()
        if batch in version.appended:
            return
        if not self._staged(version, batch):
            staging_dir = version.folder / _BATCHES / batch / uuid.uuid4().hex
            (
                self._write(self._conform(df, version), staging_dir) / _STAGED_MARKER
            ).write_text(str(size))
        self._move_in(self._staged(version, batch)[0], version)
        self._register(version)

    def finish_appends(self) -> None:
        """Complete interrupted appends by moving their remaining staged files into the table."""
        version = self._current()
        pattern = f"{_BATCHES}/*/*/{'*/' if self.partition_by else ''}*.parquet"
        data_dirs = {file.parent for file in version.folder.glob(pattern)}
        pending_dirs = data_dirs | {directory.parent for directory in data_dirs}
        for staging_dir in pending_dirs.intersection(self._staged(version)):
            self._move_in(staging_dir, version)
            self._register(version)

    def compact(
        self,
        min_files: int = 8,
        small_file_bytes: int = 8 * 2**20,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> int:
        """Compact partitions with many small files and return the number of partitions rewritten.

        A partition qualifies if it has at least ``min_files`` files averaging less than
        ``small_file_bytes``. ``combine`` is applied to the rows before they are rewritten.
        An unpartitioned table is treated as a single partition.
        """

        def is_fragmented(directory: StoragePath) -> bool:
            sizes = directory.sizes("*.parquet")
            return (
                len(sizes) >= min_files and sum(sizes) < len(sizes) * small_file_bytes
            )

        self.finish_appends()
        version = self._current()
        candidates = (
            self._partitions(version) if self.partition_by else [version.folder]
        )
        fragmented = list(filter(is_fragmented, candidates))
        if not fragmented:
            return 0
        df = combine(self._scan(version, fragmented))
        if self.partition_by:
            self.replace_partitions(df, version.batch)
        else:
            self.replace(df, version.batch, appended=self.appended_batches())
        return len(fragmented)

    def unused_folders(self) -> list[StoragePath]:
        """List the unreferenced directories left by superseded or failed writes and appends."""
        version = self._latest()
        if version is None:
            return self._version_folders()
        referenced_dirs = {partition.parent for partition in version.inherited}
        unused = set(self._version_folders()) - referenced_dirs - {version.folder}
        for version_dir in referenced_dirs:
            unused.update(version_dir.glob(f"{{{self.partition_by}=*,{_BATCHES}}}"))
        unused.update(version.folder.glob(f"{_BATCHES}/*/*"))
        return sorted(unused - {*version.inherited, *self._staged(version)})

    @property
    def _spark(self) -> SparkSession:
        return self.folder.spark

    def _version_folders(self) -> list[StoragePath]:
        return [self.folder / path.name for path in self.folder.glob(f"{_VERSION}=*")]

    def _next_folder(self) -> StoragePath:
        version_numbers = [
            int(path.name.partition("=")[2]) for path in self._version_folders()
        ]
        return self.folder / f"{_VERSION}={max(version_numbers, default=0) + 1:09d}"

    def _latest(self) -> _Version | None:
        for version_dir in reversed(self._version_folders()):
            if (version_dir / _VERSION_METADATA_FILE).exists():
                metadata = json.loads(
                    (version_dir / _VERSION_METADATA_FILE).read_text()
                )
                inherited = [self.folder / path for path in metadata["inherited"]]
                schema = StructType.fromJson(metadata["schema"])
                appended = metadata.get("appended", {})
                return _Version(
                    version_dir, schema, inherited, metadata["batch"], appended
                )
        return None

    def _current(self) -> _Version:
        version = self._latest()
        if version is None:
            raise NoTableError(
                f"{self.name} has not been published under {self.folder}"
            )
        return version

    def _staged(self, version: _Version, batch: str = "*") -> list[StoragePath]:
        """List the staging directories of fully written append batches."""
        return [
            marker.parent
            for marker in version.folder.glob(f"{_BATCHES}/{batch}/*/{_STAGED_MARKER}")
        ]

    def _partitions(self, version: _Version) -> list[StoragePath]:
        if not self.partition_by:
            return []
        partition_dirs = version.folder.glob(f"{self.partition_by}=*")
        return [
            *(version.folder / path.name for path in partition_dirs),
            *version.inherited,
        ]

    def _conform(self, df: DataFrame, version: _Version) -> DataFrame:
        """Enforce the table's schema and column order. Only a full overwrite may change them."""
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in version.schema
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"{self.name} has the columns {expected_dtypes}, not {dict(df.dtypes)}"
            )
        return df.select(*map(named, expected_dtypes))

    def _write(self, df: DataFrame, output_dir: StoragePath) -> StoragePath:
        if not self.partition_by:
            df.write.parquet(output_dir.uri)
            return output_dir
        # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
        # Opening files costs more than writing them, so spread even small writes over all cores.
        with default_setting(df.sparkSession, _MIN_PARTITION_SIZE_CONF, "1k"):
            rebalanced_df = df.hint("rebalance", self.partition_by)
            rebalanced_df.write.partitionBy(self.partition_by).parquet(output_dir.uri)
        return output_dir

    def _commit(self, version: _Version) -> None:
        metadata = {
            "schema": version.schema.toNullable().jsonValue(),
            "inherited": [
                f"{path.parent.name}/{path.name}" for path in version.inherited
            ],
            "batch": version.batch,
            "appended": dict(version.appended),
        }
        (version.folder / _VERSION_METADATA_FILE).write_text(json.dumps(metadata))
        self._register(version)

    def _register(self, version: _Version) -> None:
        catalog.register(
            self._spark,
            self.name,
            version.folder,
            version.schema,
            self.partition_by,
            self._partitions(version),
        )

    def _move_in(self, staging_dir: StoragePath, version: _Version) -> None:
        if not self.partition_by:
            move_all(
                {
                    file: version.folder / file.name
                    for file in staging_dir.glob("*.parquet")
                }
            )
            return
        existing_dirs = {
            partition.name: partition for partition in self._partitions(version)
        }
        new_dirs = (
            p
            for p in staging_dir.glob(f"{self.partition_by}=*")
            if p.name not in existing_dirs
        )
        move_all({partition: version.folder / partition.name for partition in new_dirs})
        remaining_files = staging_dir.glob(f"{self.partition_by}=*/*.parquet")
        move_all(
            {
                file: existing_dirs[file.parent.name] / file.name
                for file in remaining_files
            }
        )

    def _scan(self, version: _Version, paths: list[StoragePath]) -> DataFrame:
        reader = self._spark.read.schema(version.schema).option(
            "basePath", self.folder.uri
        )
        parallelism = self._spark.sparkContext.defaultParallelism
        with default_setting(self._spark, LISTING_PARALLELISM_CONF, parallelism):
            df = reader.parquet(*(path.pattern for path in paths))
        return df.select(*map(named, version.schema.names))


class PrepartitionedTable(StoredTable):
    """A partitioned table that writes its input without an additional shuffle.

    Each task writes one file per partition value it holds, so callers must colocate each
    partition's rows themselves, including in the ``combine`` function used for compaction.
    """

    @classmethod
    def of(cls, table: StoredTable) -> PrepartitionedTable:
        """Return a handle to ``table`` for writing prepartitioned data."""
        return cls(table.name, table.folder, table.partition_by)

    def _write(self, df: DataFrame, output_dir: StoragePath) -> StoragePath:
        with default_setting(df.sparkSession, _MIN_PARTITION_SIZE_CONF, "1k"):
            df.write.partitionBy(self.partition_by).parquet(output_dir.uri)
        return output_dir
