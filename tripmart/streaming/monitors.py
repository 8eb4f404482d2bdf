"""Streaming aggregations by company and day, by line and time window, and by vehicle."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart import layout
from tripmart.functions import dates, trip
from tripmart.functions.aggregates import sum_non_negative
from tripmart.operators.columns import compute_once, all_not_null
from tripmart.operators.ranking import deduplicate
from tripmart.plans.code_lists import listed_codes, aggregate_by_listed_code
from tripmart.runtime import cached, materialize
from tripmart.sources.lake import Lake
from tripmart.sources.tables import StoredTable
from tripmart.streaming import batches

_MEASURES = ("trips", "failed", "riders")
_WINDOW_KEYS = ["linha", "window_start", "window_end"]


@dataclass(frozen=True)
class AlertRule:
    """Alert thresholds for a line's failed trips, over windows of ``hours`` that slide hourly."""

    hours: int = 3
    min_failed: int = 2
    min_share: float = 0.25

    def is_met(self) -> Column:
        """Return whether a window meets both the failure count and failure rate thresholds."""
        failed = F.col("failed")
        return (failed >= self.min_failed) & (failed >= F.col("trips") * self.min_share)


def trip_totals() -> dict[str, Column]:
    """Return expressions for the additive daily measures: ``trips``, ``failed`` and ``riders``."""
    return {
        "trips": F.count("*"),
        "failed": F.count_if(trip.failed()),
        "riders": sum_non_negative(trip.rider_count()),
    }


def total_company_days(lake: Lake, interval: str | None = None) -> StreamingQuery:
    """Maintain daily totals per company, updating earlier days when late records arrive."""
    table = lake.table(layout.COMPANY_DAYS)
    snapshots = lake.bronze(layout.COMPANY_LIST)
    codes_by_run_id: dict[str, DataFrame] = {}

    def get_latest_codes() -> DataFrame:
        run_id = snapshots.latest_run_id()
        if run_id not in codes_by_run_id:
            codes_by_run_id.clear()
            codes_df = listed_codes(snapshots.read(run_id))
            codes_by_run_id[run_id] = materialize(codes_df, "companies", lasting=True)
        return codes_by_run_id[run_id]

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        totals_df = aggregate_by_listed_code(
            batch_df, get_latest_codes(), ["day"], trip_totals()
        )
        changes_df = totals_df.withColumn("month", dates.month_start(F.col("day")))
        batches.append_changes(table, _sum_measures, changes_df, batch_name)

    dated_trips_df = compute_once(
        batches.read_trip_stream(lake), day=trip.day()
    ).filter(all_not_null("day"))
    stream_df = dated_trips_df.select(
        "day", "empresa_operadora", "ocorrencia", "total_usuarios"
    )
    return batches.start(lake, "company_days", stream_df, write_batch, interval)


def company_days(lake: Lake) -> DataFrame:
    """Return the daily company totals maintained by :func:`total_company_days`.

    Filtering on ``month`` enables partition pruning.
    """
    return _sum_measures(lake.table(layout.COMPANY_DAYS).read())


def watch_lines(
    lake: Lake, interval: str | None = None, rule: AlertRule = AlertRule()
) -> StreamingQuery:
    """Count trips and failures per line and hour, and raise alerts on sliding windows.

    A window is appended to the alert table whenever a batch adds a failure to it and it then meets
    ``rule``. Late trips may clear an alert; :func:`get_active_alerts` returns those still active.
    """
    table = lake.table(layout.LINE_HOURS)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(_sum_measures(batch_df)) as hourly_df:
            batches.append_changes(table, _sum_measures, hourly_df, batch_name)
            lake.table(layout.LINE_ALERTS).append(
                _get_triggered_alerts(table, hourly_df, rule), batch_name
            )

    stream_df = (
        compute_once(batches.read_trip_stream(lake), start=trip.start_epoch_minute())
        .filter(all_not_null("linha", "start"))
        .withColumn(
            "hour", dates.minute_timestamp(F.col("start") - F.pmod("start", 60))
        )
        .select(
            "linha",
            "hour",
            F.lit(1).cast("bigint").alias("trips"),
            trip.failed().cast("bigint").alias("failed"),
            _week_start("hour").alias("week"),
        )
    )
    return batches.start(lake, "line_alerts", stream_df, write_batch, interval)


def line_windows(lake: Lake, rule: AlertRule = AlertRule()) -> DataFrame:
    """Return current ``trips`` and ``failed`` counts per line and sliding window of ``rule``."""
    return _aggregate_sliding_windows(lake.table(layout.LINE_HOURS).read(), rule)


def get_active_alerts(lake: Lake, rule: AlertRule = AlertRule()) -> DataFrame:
    """Return the windows that meet ``rule``, based on all trips received so far."""
    return line_windows(lake, rule).filter(rule.is_met())


def track_vehicles(
    lake: Lake, interval: str | None = None, clock: datetime | None = None
) -> StreamingQuery:
    """Maintain each vehicle's latest trip and running totals, regardless of arrival order.

    Trips that start after ``clock`` (default: the batch timestamp) are filtered out as invalid,
    since a future-dated trip would remain the latest indefinitely. The state store holds one small
    row per vehicle, and only updated rows are appended to the table.
    """
    table = lake.table(layout.VEHICLE_STATUS)

    def write_batch(changes_df: DataFrame, batch_name: str) -> None:
        if table.has_batch(batch_name):
            # Force evaluation of a replayed batch, or Spark will not update its state store.
            changes_df.write.format("noop").mode("append").save()
        batches.append_changes(table, _get_latest_status, changes_df, batch_name)

    start, line = F.col("start"), F.col("linha")
    now = F.lit(dates.as_utc(clock)) if clock else F.current_timestamp()
    latest_first_key = F.struct(-F.unix_seconds(start), line.isNull(), line)
    status_df = (
        compute_once(batches.read_trip_stream(lake), start=trip.start())
        .filter(all_not_null("veiculo") & (start <= now))
        .groupBy("veiculo")
        .agg(
            F.count("*").alias("trips"),
            sum_non_negative(trip.distance_metres()).alias("metres"),
            F.max(start).alias("last_start"),
            F.min(latest_first_key)["linha"].alias("last_line"),
            F.max(F.when(trip.failed(), start)).alias("last_failure"),
        )
    )
    return batches.start(
        lake, "vehicle_status", status_df, write_batch, interval, output_mode="update"
    )


def vehicle_status(lake: Lake) -> DataFrame:
    """Return the latest status of each vehicle, as maintained by :func:`track_vehicles`."""
    return _get_latest_status(lake.table(layout.VEHICLE_STATUS).read())


def _get_latest_status(rows: DataFrame) -> DataFrame:
    # A vehicle's trip count only increases, so the row with the highest count is the latest.
    return deduplicate(rows, ["veiculo"], [F.desc("trips")])


def _aggregate_sliding_windows(hourly_df: DataFrame, rule: AlertRule) -> DataFrame:
    window = F.window("hour", f"{rule.hours} hours", "1 hour").alias("window")
    windowed_df = hourly_df.select("linha", window, "trips", "failed")
    flattened_df = windowed_df.select("linha", "window.*", "trips", "failed")
    return _sum_measures(flattened_df.toDF(*_WINDOW_KEYS, "trips", "failed"))


def _get_triggered_alerts(
    hourly_table: StoredTable, new_hourly_df: DataFrame, rule: AlertRule
) -> DataFrame:
    """Return the windows that have a new failure in ``new_hourly_df`` and meet ``rule``."""
    affected_windows_df = _aggregate_sliding_windows(
        new_hourly_df.filter(F.col("failed") > 0), rule
    ).select(_WINDOW_KEYS)
    weeks = F.sequence(
        _week_start("window_start"),
        _week_start("window_end"),
        F.expr("INTERVAL 7 DAYS"),
    )
    hourly_df = batches.read_affected_partitions(
        hourly_table, affected_windows_df.select(F.explode(weeks).alias("week"))
    )
    alerts_df = _aggregate_sliding_windows(
        hourly_df.join(affected_windows_df, "linha", "left_semi"), rule
    ).filter(rule.is_met())
    return alerts_df.join(affected_windows_df, _WINDOW_KEYS, "left_semi")


def _week_start(timestamp_col: str) -> Column:
    return F.trunc(dates.utc_date(F.col(timestamp_col)), "week")


def _sum_measures(rows: DataFrame) -> DataFrame:
    """Sum the measure columns, grouping by all other columns."""
    group_keys = [name for name in rows.columns if name not in _MEASURES]
    agg_exprs = (F.sum(name).alias(name) for name in rows.columns if name in _MEASURES)
    return rows.groupBy(*group_keys).agg(*agg_exprs).select(*rows.columns)
