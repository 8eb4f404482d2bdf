"""A scratch directory owned by the current run, which can therefore safely delete its contents."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from tripmart.runtime import default_setting, scratch_folder
from tripmart.sources.storage import LISTING_PARALLELISM_CONF, StoragePath


class ScratchFolder:
    """A new, randomly named directory in the cluster's shared working directory. It cannot
    point to an existing location, so it never contains pre-existing data.

    Spark's readers and writers pass every file name through the driver. This class creates, lists
    and deletes small files on the executors instead, from a DataFrame of relative ``path`` values.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._path = StoragePath(spark, scratch_folder(spark, purpose))

    @property
    def path(self) -> StoragePath:
        """The root path of the scratch directory."""
        return self._path

    def read(self, pattern: str, schema: str) -> DataFrame:
        """Read the Parquet directories matching ``pattern``. The result is empty if none match."""
        spark = self._path.spark
        paths = [directory.pattern for directory in self._path.glob(pattern)]
        with default_setting(
            spark, LISTING_PARALLELISM_CONF, spark.sparkContext.defaultParallelism
        ):
            return spark.read.schema(schema).parquet(*paths)

    def create_files(self, files_df: DataFrame) -> None:
        """Write each row's ``text`` to its ``path``, creating parent directories as needed."""

        def write_file(fs: FileSystem, root: str, path: str, text: str) -> None:
            fs.create_dir(f"{root}/{path}".rpartition("/")[0])
            with fs.open_output_stream(f"{root}/{path}", compression=None) as file:
                file.write(text.encode())

        self._for_each(files_df.select("path", "text"), write_file).count()

    def list_files(self, dirs_df: DataFrame) -> DataFrame:
        """Return ``path`` and ``text`` for all files under ``dirs_df``, even if empty or hidden."""

        def read_files(fs: FileSystem, root: str, path: str) -> list[dict[str, str]]:
            def read_text(file_path: str) -> str:
                with fs.open_input_stream(file_path, compression=None) as file:
                    return file.read().decode()

            selector = FileSelector(
                f"{root}/{path}", allow_not_found=True, recursive=True
            )
            return [
                {
                    "path": file.path[len(root) + 1 :],
                    "text": read_text(file.path) if file.size else "",
                }
                for file in fs.get_file_info(selector)
                if file.is_file
            ]

        return self._for_each(dirs_df.select("path"), read_files)

    def remove_folders(self, dirs_df: DataFrame) -> None:
        """Recursively delete the scratch subdirectories listed in ``dirs_df``."""

        def delete_dir(fs: FileSystem, root: str, path: str) -> None:
            # On a task retry, some directories may already have been deleted.
            if fs.get_file_info(f"{root}/{path}").type == FileType.Directory:
                fs.delete_dir(f"{root}/{path}")

        self._for_each(dirs_df.select("path"), delete_dir).count()

    def _for_each(self, df: DataFrame, action: Callable[..., list | None]) -> DataFrame:
        # Arrow uses the s3 scheme where Hadoop uses s3a.
        uri = re.sub(
            "^s3a:", "s3:", self._path.qualified().hadoop_path.toUri().toASCIIString()
        )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                for row in batch.to_pylist():
                    if {"", ".", ".."}.intersection(row["path"].split("/")):
                        raise ValueError(f"{row['path']!r} is not a path inside {uri}")
                    if records := action(fs, root, **row):
                        yield pa.RecordBatch.from_pylist(records)

        return df.mapInArrow(process_partition, "path string, text string")
