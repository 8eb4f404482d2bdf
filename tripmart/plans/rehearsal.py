"""Helpers that seed scratch lakes for dry runs, leaving the source unmodified."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trip
from tripmart.functions.dates import as_utc
from tripmart.functions.run_ids import parse_run_id
from tripmart.plans.silver import COMPANIES, TRIPS, SilverJob
from tripmart.sources.exports import Source, restore_raw_zone
from tripmart.sources.lake import Lake

# Default run timestamp for queries, fixed so that results are reproducible.
CLOCK = datetime(2026, 2, 20, 12, tzinfo=timezone.utc)
# By default, trips closed at or after this timestamp form the incremental batch.
DELIVERY_CUTOFF = datetime(2025, 9, 1, tzinfo=timezone.utc)
# The silver tables from which the gold layer is built.
STAR_INPUTS = (COMPANIES, TRIPS)


def lake_with_raw_files(source: Source, datasets: Iterable[str] | None = None) -> Lake:
    """Create a scratch lake with only the raw files for ``datasets`` (default: all)."""
    return with_raw_files(source.scratch_lake(), source, datasets)


def with_raw_files(
    lake: Lake, source: Source, datasets: Iterable[str] | None = None
) -> Lake:
    """Return ``lake`` with the source's raw files, read in place (lake) or restored (export)."""
    if isinstance(source, Lake):
        return replace(lake, raw_root=source.raw_zone().uri, encoding=source.encoding)
    raw_lines = source.raw_lines()
    if datasets is not None:
        raw_lines = raw_lines.filter(F.col("dataset").isin(*datasets))
    restore_raw_zone(lake, raw_lines)
    return lake


def lake_with_snapshots(
    source: Source, datasets: Iterable[str], clock: datetime
) -> Lake:
    """Create a scratch lake with only the latest snapshots of ``datasets``, as runs at ``clock``."""
    lake = source.scratch_lake()
    for dataset in datasets:
        lake.bronze(dataset).write(source.snapshot(dataset), clock)
    return lake


def lake_with_silver(source: Source, jobs: Iterable[SilverJob]) -> Lake:
    """Create a scratch lake with only the silver tables produced by ``jobs``."""
    lake = source.scratch_lake()
    for job in jobs:
        job.publish(lake, source.snapshot(job.dataset))
    return lake


def split_at_cutoff(
    trip_log: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split the trip log into (existing, new), where new trips closed at or after ``cutoff``."""
    is_new = (trip.closed_at() >= as_utc(cutoff)).eqNullSafe(True)
    return trip_log.filter(~is_new), trip_log.filter(is_new)


def read_oldest_company_list(source: Source) -> tuple[DataFrame, datetime | None]:
    """Return the rows and timestamp of the oldest valid company list run, or an empty DataFrame
    and ``None`` if there is no valid run."""
    runs = source.company_runs()
    epoch_seconds = F.unix_seconds(parse_run_id(F.col("run_id"))).alias("second")
    oldest_run = runs.select("run_id", epoch_seconds).dropna().orderBy("run_id").first()
    if oldest_run is None:
        return runs.limit(0), None
    run_timestamp = datetime.fromtimestamp(oldest_run.second, timezone.utc)
    return runs.filter(F.col("run_id") == oldest_run.run_id), run_timestamp
