"""Path utilities for any file system available through the cluster's Hadoop configuration."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Matches a single glob metacharacter; valid both as a glob and as a regular expression.
GLOB_CHARACTER = r"[\\\*\?\[\]\{\}]"

# Options for all file streams. Process backlogs in bounded micro-batches and effectively disable
# the age limit: by default Spark skips files over a week older than the newest one it has seen.
STREAM_OPTIONS = {"maxBytesPerTrigger": 256 * 2**30, "maxFileAge": "36500d"}
# Caps the number of file listing tasks. By default Spark starts one per directory.
LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_PARALLEL_MOVES = 16


@dataclass(frozen=True, order=True)
class StoragePath:
    """A file or directory path for metadata operations and marker files. Spark handles data I/O."""

    spark: SparkSession = field(repr=False, compare=False)
    uri: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        """The parent directory."""
        return StoragePath(self.spark, self.uri.rstrip("/").rpartition("/")[0])

    @property
    def pattern(self) -> str:
        """The path with glob metacharacters escaped, so that Spark's readers treat it literally."""
        return re.sub(GLOB_CHARACTER, r"\\\g<0>", self.uri)

    @property
    def looks_like_glob(self) -> bool:
        """True if the path has characters that :attr:`pattern` must escape."""
        return self.pattern != self.uri

    @property
    def depth(self) -> int:
        """The number of components in the fully qualified path, including the scheme."""
        return len([part for part in self.qualified().uri.split("/") if part])

    def qualified(self) -> StoragePath:
        """Return the absolute path, including its scheme."""
        return StoragePath(
            self.spark, self.file_system.makeQualified(self.hadoop_path).toString()
        )

    def exists(self) -> bool:
        """Return True if a file or directory exists at this path."""
        return self.file_system.exists(self.hadoop_path)

    def glob(self, pattern: str) -> list[StoragePath]:
        """Return sorted matches of ``pattern`` under this directory, or ``[]`` if it is missing."""
        return sorted(self._paths_of(self._statuses(pattern)))

    def walk(self, pattern: str = "*") -> Iterator[tuple[StoragePath, int]]:
        """Yield the path and byte size of each file matching ``pattern`` or nested under a match.

        Unlike Spark's readers, this includes hidden and empty files.
        """
        while statuses := self._statuses(pattern):
            for path, status in zip(self._paths_of(statuses), statuses):
                if status.isFile():
                    yield path, status.getLen()
            pattern += "/*"

    def sizes(self, pattern: str) -> list[int]:
        """Return the sizes in bytes of the files matching ``pattern`` under this directory."""
        return [status.getLen() for status in self._statuses(pattern) or ()]

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically."""
        temp_file = self.parent / f".draft-{uuid.uuid4().hex}"
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)

    def make_folder(self) -> None:
        """Create this directory and its parents if it does not exist."""
        if not self.exists():
            self.file_system.mkdirs(self.hadoop_path)

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or directory to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(f"{target} exists already")
        target.parent.make_folder()
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"Could not move {self} to {target}")

    @cached_property
    def hadoop_path(self) -> JavaObject:
        """The path as a Hadoop ``Path`` object."""
        return self._hadoop("fs.Path")(self.uri)

    @cached_property
    def file_system(self) -> JavaObject:
        """The Hadoop ``FileSystem`` for this path."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _statuses(self, pattern: str) -> JavaArray | None:
        return self.file_system.globStatus(
            self._hadoop("fs.Path")(f"{self.pattern}/{pattern}")
        )

    def _paths_of(self, statuses: JavaArray | None) -> list[StoragePath]:
        if not statuses:
            return []
        # Join the paths in the JVM to fetch them all in one Py4J call.
        paths = self._hadoop("fs.FileUtil").stat2Paths(statuses)
        joined_uris = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return [StoragePath(self.spark, uri) for uri in joined_uris.split("\0")]

    def _hadoop(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.{name}")


def move_all(moves: Mapping[StoragePath, StoragePath]) -> None:
    """Move paths to their targets in parallel, since each move is a copy on an object store."""
    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        list(pool.map(StoragePath.move_to, moves, moves.values()))


def relative_path_parts(base_dir: StoragePath, file_path: Column) -> Column:
    """Split a scan's ``_metadata.file_path`` into an array of parts relative to ``base_dir``."""
    # The path is percent-encoded, but plus signs are literal and must not be decoded as spaces.
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    parts = F.array_remove(F.split(decoded, "/"), "")
    return F.slice(parts, base_dir.depth + 1, F.size(parts))
