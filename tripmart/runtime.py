"""Spark session utilities: scratch storage, partition sizing, caching and configuration."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.storage import StoragePath

# Maximum table or shuffle input per task, about a million rows. A trip takes about ten bytes on
# disk, but on the order of a hundred in a sort or a hash table.
TASK_BYTES = 8 * 2**20
_COALESCE_CACHED_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SCOPED_SCRATCH_PATHS: ContextVar[list[StoragePath]] = ContextVar("short_lived")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Name a new folder that every executor can reach, under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder shared by the whole cluster"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def session_sized_for(rows: DataFrame, weight: int = 1) -> SparkSession:
    """Return a session with partition sizes capped for jobs on the stored table ``rows``.

    Spark sizes partitions by compressed bytes, and only at execution time. The settings are
    therefore applied to a copy of the table's session, which the result stays bound to; the
    caller's session is not modified. Existing settings that give smaller partitions are preserved.
    If the table fits in one task, its original session is returned. ``weight`` multiplies the size
    estimate, for jobs that use more memory than usual per stored byte.
    """
    spark = rows.sparkSession
    size_bytes = weight * int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if size_bytes <= TASK_BYTES:
        return spark
    tuned_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - tuned_session.conf.getAll.items():
        tuned_session.conf.set(name, value)

    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    for name in _PARTITION_SIZE_CONFS:
        tuned_session.conf.set(name, min(parse_bytes(spark.conf.get(name)), TASK_BYTES))
    # Leave headroom: hash partitioning is uneven, and post-shuffle tasks often hold rows twice.
    default_partitions = (
        spark._jsparkSession.sessionState().conf().numShufflePartitions()
    )
    tuned_session.conf.set(
        _SHUFFLE_PARTITIONS_CONF, max(default_partitions, 2 * size_bytes // TASK_BYTES)
    )
    return tuned_session


def materialize(rows: DataFrame, purpose: str, *, lasting: bool = False) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back.

    The result has no lineage, survives executor loss, and gives the planner accurate size
    statistics. An enclosing :func:`short_lived_results` block deletes the files on exit unless
    ``lasting`` is set.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, purpose)
    rows.write.parquet(folder)
    if not lasting:
        _SCOPED_SCRATCH_PATHS.get([]).append(StoragePath(spark, folder))
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def short_lived_results() -> Iterator[None]:
    """On exit, delete the temporary folders that :func:`materialize` created within the block."""
    scratch_paths: list[StoragePath] = []
    token = _SCOPED_SCRATCH_PATHS.set(scratch_paths)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_PATHS.reset(token)
        for folder in scratch_paths:
            folder.file_system.delete(folder.hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a block. Partitions on a lost executor are recomputed."""
    # Without this setting, AQE cannot coalesce a cached shuffle's partitions, however small.
    with default_setting(rows.sparkSession, _COALESCE_CACHED_CONF, True):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame from a single plan literal to avoid starting a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


@contextmanager
def default_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Set a session config value for the duration of a block, unless it is already set."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name)
