"""Run the streaming jobs as read-only queries against a lake or export at ``folder``.

Each query replays the source into a scratch lake in increments. The stream stops after each
increment and resumes from its checkpoint for the next. The query returns the final stored result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmart import layout
from tripmart.plans import gold, rehearsal, silver
from tripmart.plans.rehearsal import CLOCK, DELIVERY_CUTOFF
from tripmart.runtime import session_sized_for
from tripmart.sources.exports import Source, open_source, restore_runs
from tripmart.sources.lake import Lake
from tripmart.sources.raw_csv import UTF_8
from tripmart.sources.storage import StoragePath, move_all
from tripmart.streaming import batches, day_close, loads, monitors


def stream_csv_ingest(
    spark: SparkSession, folder: str, encoding: str = UTF_8
) -> DataFrame:
    """Ingest each trip CSV file exactly once as it lands, and return the silver rows."""
    source = open_source(spark, folder, encoding)
    lake = rehearsal.lake_with_raw_files(source, [layout.TRIP_LOG])
    if isinstance(source, Lake):
        # These are the original source files and must not be moved, so ingest them in one run.
        loads.ingest_csv(lake).awaitTermination()
    else:
        staging_dir, lake = lake.raw(layout.TRIP_LOG).folder, source.scratch_lake()
        for files in _split_in_half(staging_dir.glob("*")):
            move_all(
                {file: lake.raw(layout.TRIP_LOG).folder / file.name for file in files}
            )
            loads.ingest_csv(lake).awaitTermination()
    return lake.table(layout.LANDED_TRIPS).read()


def stream_company_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stored company list snapshots and return the resulting company dimension."""
    source = open_source(spark, folder)
    staging_lake = source.scratch_lake()
    lake = source.scratch_lake()
    restore_runs(staging_lake, layout.COMPANY_LIST, source.company_runs())
    snapshots = lake.bronze(layout.COMPANY_LIST)
    for run_dirs in _split_in_half(
        staging_lake.bronze(layout.COMPANY_LIST).folder.glob("runs/*")
    ):
        for run_dir in run_dirs:
            run_dir.move_to(snapshots.run_folder(run_dir.name))
            snapshots.finish(run_dir.name)
        loads.sync_companies(lake).awaitTermination()
    return lake.table(layout.DIM_COMPANY).read()


def stream_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load trips incrementally and return the day-partitioned fact table."""
    source = open_source(spark, folder)
    lake = rehearsal.lake_with_silver(source, [silver.COMPANIES])
    gold.publish_companies(lake, CLOCK)
    _replay_trip_deliveries(source, lake, loads.load_fact)
    return lake.table(layout.FACT_TRIPS).read().drop(layout.GOLD_TIMESTAMP_COLUMN)


def stream_trip_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trip's current record after upserting duplicates, corrections and late data."""
    source = open_source(spark, folder)
    lake = source.scratch_lake()
    _replay_trip_deliveries(source, lake, loads.upsert_trips)
    stored_df = lake.table(layout.CURRENT_TRIPS).read()
    # The table is sorted by key, so it compresses better and holds more rows per byte.
    tuned_lake = replace(lake, spark=session_sized_for(stored_df, weight=2))
    return loads.current_trips(tuned_lake).drop("sk_data")


def stream_daily_company_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return running daily totals per company, including all late-arriving trips."""
    source = open_source(spark, folder)
    lake = rehearsal.lake_with_snapshots(source, [layout.COMPANY_LIST], CLOCK)
    _replay_trip_deliveries(source, lake, monitors.total_company_days)
    return monitors.company_days(lake).drop("month")


def stream_interruption_alerts(
    spark: SparkSession, folder: str, rule: monitors.AlertRule = monitors.AlertRule()
) -> DataFrame:
    """Return the windows (three hours by default) in which a line's failed trips meet ``rule``."""
    source = open_source(spark, folder)
    lake = source.scratch_lake()
    _replay_trip_deliveries(source, lake, partial(monitors.watch_lines, rule=rule))
    return monitors.get_active_alerts(lake, rule)


def stream_vehicle_status(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Return each vehicle's latest trip and running totals."""
    source = open_source(spark, folder)
    lake = source.scratch_lake()
    _replay_trip_deliveries(source, lake, partial(monitors.track_vehicles, clock=clock))
    return monitors.vehicle_status(lake)


def stream_day_close(
    spark: SparkSession,
    folder: str,
    lateness: timedelta = day_close.ALLOWED_LATENESS,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Return daily totals, which are final once published, with counts of excluded late records."""
    source = open_source(spark, folder)
    lake = source.scratch_lake()
    start_stream = partial(day_close.close_days, lateness=lateness, clock=clock)
    _replay_trip_deliveries(source, lake, start_stream)
    return day_close.day_report(lake)


def _replay_trip_deliveries(
    source: Source, lake: Lake, start_stream: Callable[[Lake], StreamingQuery]
) -> None:
    for increment_df in rehearsal.split_at_cutoff(
        source.snapshot(layout.TRIP_LOG), DELIVERY_CUTOFF
    ):
        batches.land_trips(lake, increment_df)
        start_stream(lake).awaitTermination()


def _split_in_half(paths: Sequence[StoragePath]) -> list[Sequence[StoragePath]]:
    midpoint = len(paths) // 2
    return [paths[:midpoint], paths[midpoint:]]
