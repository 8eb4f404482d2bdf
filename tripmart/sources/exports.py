"""Exports: the contents of a lake as one folder of flat Parquet tables.

Queries read lakes and exports through the same interface. To test a load against an export, the
data it needs is first restored into a separate lake.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.layout import TRIP_LOG
from tripmart.runtime import session_sized_for
from tripmart.sources.lake import Lake
from tripmart.sources.raw_csv import UTF_8, first_line, escape_hidden_name
from tripmart.sources.storage import StoragePath, move_all

LINES_PER_PART = 1_000_000


@dataclass(frozen=True)
class Export:
    """A folder of ``<name>.parquet`` tables. Only the tables a query reads need to exist."""

    spark: SparkSession
    folder: str

    def snapshot(self, dataset: str) -> DataFrame:
        """Read the latest bronze snapshot of a dataset."""
        return self._table(dataset)

    def scratch_lake(self) -> Lake:
        """Create an empty scratch lake for testing jobs against this export."""
        return Lake.scratch(self.spark)

    def raw_lines(self) -> DataFrame:
        """Read the lines of the raw files, treating each file as a single ``part``."""
        return self._table("raw_csv_lines").withColumn("part", F.lit(""))

    def raw_headers(self) -> DataFrame:
        """Read a superset of the raw files' header lines, preserving byte order marks."""
        return self.raw_lines()

    def bronze_listing(self) -> DataFrame:
        """List the files of the bronze runs."""
        return self._table("bronze_files")

    def company_runs(self) -> DataFrame:
        """Read all stored snapshots of the company list, with a ``run_id`` column."""
        return self._table("empresa_snapshots")

    def company_dimension(self) -> DataFrame:
        """Read the previously stored company dimension."""
        return self._table("dim_empresa_anterior")

    def _table(self, name: str) -> DataFrame:
        table_path = StoragePath(self.spark, self.folder) / f"{name}.parquet"
        return self.spark.read.parquet(table_path.pattern)


Source = Lake | Export


def open_source(spark: SparkSession, folder: str, encoding: str = UTF_8) -> Source:
    """Open ``folder`` as a lake if it has a raw or bronze zone, and otherwise as an export.

    ``encoding`` applies only to a lake's raw files; an export stores them already decoded.
    """
    root = StoragePath(spark, str(folder))
    is_lake = (root / "raw").exists() or (root / "bronze").exists()
    return Lake(spark, root.uri, encoding) if is_lake else Export(spark, root.uri)


def with_small_partitions(source: Source, weight: int = 1) -> Source:
    """Return ``source`` with capped partition sizes, for jobs that sort or hash individual trips."""
    return replace(source, spark=session_sized_for(source.snapshot(TRIP_LOG), weight))


def read_latest_snapshots(
    spark: SparkSession, folder: str, *datasets: str
) -> list[DataFrame]:
    """Read the latest snapshots of ``datasets`` from the lake or export at ``folder``."""
    source = open_source(spark, folder)
    return [source.snapshot(dataset) for dataset in datasets]


def restore_raw_zone(
    lake: Lake, lines_df: DataFrame, lines_per_part: int = LINES_PER_PART
) -> None:
    """Rebuild the original raw files from ``lines_df`` in a lake that has no raw zone yet.

    A file longer than ``lines_per_part`` is split into a folder of part files that each repeat its
    header, so that no single task has to write the whole file.
    """
    file_cols = ["dataset", "file_name"]
    parts_df = lines_df.withColumn("part", F.floor(F.col("line_no") / lines_per_part))
    repeated_headers_df = (
        parts_df.groupBy(*file_cols)
        .agg(first_line().alias("header"), F.collect_set("part").alias("parts"))
        .select(*file_cols, "header.*", F.explode("parts").alias("part"))
        .filter(F.col("part") * lines_per_part > F.col("line_no"))
    )
    staging_path = _staging_folder(lake)
    (
        parts_df.unionByName(repeated_headers_df)
        .repartition(*file_cols, "part")
        .sortWithinPartitions(*file_cols, "part", "line_no")
        .drop("line_no")
        .write.partitionBy(*file_cols, "part")
        .text(staging_path.uri)
    )
    moves = {}
    for folder, group in groupby(
        staging_path.glob("*/*/*/*.txt"), lambda part: part.parent.parent
    ):
        target = lake.raw(
            _parse_partition_value(folder.parent)
        ).folder / _parse_partition_value(folder)
        part_files = list(group)
        for index, part in enumerate(part_files):
            moves[part] = (
                target if len(part_files) == 1 else target / f"part-{index:05d}"
            )
    move_all(moves)


def restore_runs(lake: Lake, dataset: str, runs_df: DataFrame) -> None:
    """Write ``runs_df`` as completed bronze runs, one per ``run_id``."""
    store = lake.bronze(dataset)
    staging_path = _staging_folder(lake)
    runs_df.write.partitionBy("run_id").parquet(staging_path.uri)
    for folder in staging_path.glob("run_id=*"):
        # Keep Spark's escaping so that any ID is a safe folder name. Valid IDs are unaffected.
        run_id = folder.name.partition("=")[2].replace(".", "%2E")
        folder.move_to(store.run_folder(run_id))
        store.finish(run_id)


def _staging_folder(lake: Lake) -> StoragePath:
    # Stage inside the lake because files cannot be moved across file systems.
    return lake.path(f"staging/{uuid.uuid4().hex}")


def _parse_partition_value(partition: StoragePath) -> str:
    name = unquote(partition.name.partition("=")[2])
    if "/" in name or name in (".", ".."):
        raise ValueError(f"{name!r} cannot be the name of a file or folder")
    return escape_hidden_name(name)
