"""Trip landing zone and helpers for exactly-once micro-batch writes to stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmart import layout
from tripmart.functions import trip
from tripmart.runtime import short_lived_results
from tripmart.sources.lake import Lake
from tripmart.sources.storage import STREAM_OPTIONS
from tripmart.sources.tables import StoredTable

_LANDING_PATH = f"landing/{layout.TRIP_LOG}"
COMPACT_EVERY = 32


def land_trips(lake: Lake, trip_log_df: DataFrame) -> None:
    """Append trip log rows to the landing directory that the trip streams read from."""
    trip_log_df.select(*trip.COLUMNS).write.mode("append").parquet(
        lake.path(_LANDING_PATH).uri
    )


def read_trip_stream(lake: Lake) -> DataFrame:
    """Return a streaming DataFrame of the rows written by :func:`land_trips`."""
    landing_path = lake.path(_LANDING_PATH)
    landing_path.make_folder()
    schema = ", ".join(f"{name} string" for name in trip.COLUMNS)
    reader = lake.spark.readStream.schema(schema).options(**STREAM_OPTIONS)
    return reader.parquet(landing_path.uri)


def start(
    lake: Lake,
    name: str,
    rows: DataFrame,
    store: Callable[[DataFrame, str], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch of ``rows`` to ``store``.

    The query is checkpointed in the lake under ``name``. ``store`` also receives the batch name.
    After a crash, Spark replays the last batch under the same name, so tables can use it as an
    idempotency key.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with short_lived_results():
            store(batch, f"{name}-{query_id}+{batch_id:012d}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        rows.writeStream.outputMode(output_mode)
        .option("checkpointLocation", lake.path(f"checkpoints/{name}").uri)
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )


def append_changes(
    table: StoredTable,
    combine: Callable[[DataFrame], DataFrame],
    changes_df: DataFrame,
    batch: str,
) -> None:
    """Append a micro-batch's changes to ``table`` and compact it periodically.

    Appending keeps each write proportional to the batch size, however late the data is. The table
    is the only state, so no watermark is needed and no late records are dropped.

    ``combine`` reduces the table to one row per key and preserves its schema; a key must not span
    partitions. It is applied on read, and when fragmented partitions are compacted after every
    ``COMPACT_EVERY`` batches.
    """
    table.append(changes_df, batch)
    if (int(batch.rpartition("+")[2]) + 1) % COMPACT_EVERY == 0:
        table.compact(min_files=max(COMPACT_EVERY // 2, 2), combine=combine)


def read_affected_partitions(table: StoredTable, rows: DataFrame) -> DataFrame:
    """Read the partitions of ``table`` whose partition values appear in ``rows``."""
    # Safe to collect: there is only one partition per day, week or month.
    affected_partitions = rows.select(table.partition_by).distinct().collect()
    return table.read_partitions(row[0] for row in affected_partitions)
