"""Versioned Parquet snapshots of one dataset.

::

    runs/<run id>/       one full snapshot, complete once it contains _SUCCESS
    announced/<run id>   notification written after _SUCCESS, for streams that need full snapshots
    expired/             manifests of the run directories expired by the retention policy
    drafts/              staging area for reruns of an existing run id
    replaced/            backups of snapshots replaced by a rerun
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.run_ids import format_run_id, parse_run_id
from tripmart.operators.runs import (
    SUCCESS_MARKER,
    Retention,
    decide_retention,
    is_usable,
    get_latest_runs,
)
from tripmart.runtime import literal_rows, scratch_folder
from tripmart.sources.storage import STREAM_OPTIONS, StoragePath, relative_path_parts

_LISTING_SCHEMA = "dataset string, run_id string, file_name string, size_bytes bigint"
_FILES_PER_WRITE = 200_000


class NoSnapshotError(LookupError):
    """Raised when a dataset has no complete run with a valid id."""


@dataclass(frozen=True)
class SnapshotStore:
    """Stores a dataset's snapshots. Incomplete runs and unrecognised directories are never read."""

    folder: StoragePath

    def run_folder(self, run_id: str) -> StoragePath:
        """Return the directory for ``run_id``."""
        return self.folder / "runs" / run_id

    def write(self, df: DataFrame, clock: datetime) -> str:
        """Write ``df`` as the snapshot for the timestamp ``clock`` and return its run id.

        A rerun replaces the snapshot with the same id, so it creates no duplicates. The old one
        is moved to a backup only after the new one is complete, so a failed rerun loses no data.
        """
        run_id = format_run_id(clock)
        target = self.run_folder(run_id)
        if target.exists():
            self._rewrite(df, target)
        else:
            df.write.parquet(target.uri)
        self.finish(run_id)
        return run_id

    def _rewrite(self, df: DataFrame, target: StoragePath) -> None:
        attempt_id = f"{target.name}-{uuid.uuid4().hex}"
        staging_dir = self.folder / "drafts" / attempt_id
        backup_dir = self.folder / "replaced" / attempt_id
        df.write.parquet(staging_dir.uri)
        target.move_to(backup_dir)
        try:
            staging_dir.move_to(target)
        except Exception:
            backup_dir.move_to(target)
            raise

    def leftovers(self) -> list[StoragePath]:
        """List the unused directories left by replaced or incomplete write attempts."""
        return self.folder.glob("{drafts,replaced}/*")

    def finish(self, run_id: str) -> None:
        """Write the success marker and the stream notification for a fully written run."""
        marker = self.run_folder(run_id) / SUCCESS_MARKER
        if not marker.exists():
            marker.write_text("")
        notification = self.folder / "announced" / run_id
        if not notification.exists():
            notification.write_text(run_id)

    def runs(self) -> DataFrame:
        """Return ``dataset``, ``run_id``, ``complete`` and ``run_ts`` for each run directory."""
        complete_ids = {
            marker.parent.name
            for marker in self.folder.glob(f"runs/*/{SUCCESS_MARKER}")
        }
        records = [
            {
                "dataset": self.folder.name,
                "run_id": run.name,
                "complete": run.name in complete_ids,
            }
            for run in self.folder.glob("runs/*")
        ]
        schema = "dataset string, run_id string, complete boolean"
        runs_df = literal_rows(self.folder.spark, records, schema)
        return runs_df.withColumn("run_ts", parse_run_id(F.col("run_id")))

    def latest_run_id(self) -> str:
        """Return the id of the latest usable run."""
        latest = get_latest_runs(self.runs()).select("run_id").first()
        if latest is None or latest.run_id is None:
            raise NoSnapshotError(f"No complete run in {self.folder / 'runs'}")
        return latest.run_id

    def read(self, run_id: str | None = None) -> DataFrame:
        """Read one run, by default the latest, without opening any other run's files."""
        run_dir = self.run_folder(run_id or self.latest_run_id())
        if not (run_dir / SUCCESS_MARKER).exists():
            raise NoSnapshotError(f"{run_dir} is not a complete run")
        return self.folder.spark.read.parquet(run_dir.pattern)

    def read_history(self) -> DataFrame:
        """Read all usable runs, adding a ``run_id`` column."""
        usable_runs = self.runs().filter(is_usable()).select("run_id").collect()
        if not usable_runs:
            raise NoSnapshotError(f"No complete run in {self.folder / 'runs'}")
        paths = [self.run_folder(run.run_id).pattern for run in usable_runs]
        run_id = relative_path_parts(
            self.folder / "runs", F.col("_metadata.file_path")
        )[0]
        df = self.folder.spark.read.option("mergeSchema", True).parquet(*paths)
        return df.select(run_id.alias("run_id"), "*")

    def announcements(self) -> DataFrame:
        """Stream the ``run_id`` of each run as it completes."""
        notification_dir = self.folder / "announced"
        notification_dir.make_folder()
        reader = self.folder.spark.readStream.options(**STREAM_OPTIONS)
        return reader.text(notification_dir.uri).toDF("run_id")

    def expired_runs(self, clock: datetime, retention: Retention) -> list[StoragePath]:
        """List the run directories that have expired under ``retention`` as of ``clock``."""
        cutoff_run_id = format_run_id(retention.cutoff(clock))
        if all(run.name >= cutoff_run_id for run in self.folder.glob("runs/*")):
            return []
        decisions_df = decide_retention(self.runs(), clock, retention)
        expired = decisions_df.filter(F.col("action") == "expire").collect()
        return sorted(self.run_folder(run.run_id) for run in expired)

    def list_expired(self, clock: datetime, retention: Retention) -> StoragePath | None:
        """Write a manifest of :meth:`expired_runs` and return its path, or None if none expired."""
        expired_dirs = self.expired_runs(clock, retention)
        if not expired_dirs:
            return None
        manifest = (
            self.folder / "expired" / f"{format_run_id(clock)}-{uuid.uuid4().hex}.txt"
        )
        manifest.write_text("".join(f"{run_dir}\n" for run_dir in expired_dirs))
        return manifest


def list_files(bronze_root: StoragePath) -> DataFrame:
    """List all files in the runs of every dataset, including hidden and empty files.

    Spark's readers skip those files and would therefore miss crashed runs, so this walks the file
    system one dataset at a time and writes the listing to a table. For a zone with millions of
    files, pass the storage system's own inventory to the operators instead.
    """
    spark = bronze_root.spark
    file_records = (
        (
            runs_dir.parent.name,
            *path.uri.removeprefix(f"{runs_dir}/").split("/", 1),
            size,
        )
        for runs_dir in bronze_root.glob("*/runs")
        for path, size in runs_dir.walk("*/*")
    )
    listing_dir = StoragePath(spark, scratch_folder(spark, "listing"))
    listing_dir.make_folder()
    while chunk := list(islice(file_records, _FILES_PER_WRITE)):
        spark.createDataFrame(chunk, _LISTING_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(listing_dir.uri)
    return spark.read.schema(_LISTING_SCHEMA).parquet(listing_dir.pattern)
