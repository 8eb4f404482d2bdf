"""Fleet utilization reports: overlapping trips, vehicle duties and daily peak concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trip
from tripmart.functions.dates import epoch_minute, minute_timestamp
from tripmart.operators.columns import compute_once, all_not_null
from tripmart.operators.intervals import (
    find_overlapping_pairs,
    peak_concurrency,
    sessionize,
)
from tripmart.plans.code_lists import with_company

_TYPICAL_TRIP_MINUTES = 60


def overlapping_trips(trip_log: DataFrame) -> DataFrame:
    """Return pairs of overlapping trips by the same vehicle, with the overlap in minutes."""
    pairs = find_overlapping_pairs(
        _get_trip_intervals(trip_log), "veiculo", _TYPICAL_TRIP_MINUTES
    )
    overlap = F.least("first_end", "second_end") - F.col("second_start")
    return pairs.select(
        "veiculo",
        *(minute_timestamp(F.col(name)).alias(name) for name in pairs.columns[1:]),
        overlap.cast("int").alias("overlap_minutes"),
    )


def duties(trip_log: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Sessionize each vehicle's trips into duties, splitting on gaps over ``max_gap_minutes``."""
    return sessionize(
        _get_trip_intervals(trip_log), "veiculo", max_gap_minutes, "linha"
    ).select(
        "veiculo",
        minute_timestamp(F.col("start")).alias("duty_start"),
        minute_timestamp(F.col("end")).alias("duty_end"),
        F.col("intervals").alias("trips"),
        F.col("labels").alias("lines"),
    )


def peak_fleet(trip_log: DataFrame, company_list: DataFrame) -> DataFrame:
    """Return the peak number of vehicles concurrently in service per company and trip date."""
    trips = with_company(_get_trip_intervals(trip_log), company_list)
    return peak_concurrency(trips, ["codigo_empresa", "day"], "veiculo").select(
        "codigo_empresa",
        "day",
        F.col("members").alias("vehicles"),
        F.col("peak").alias("peak_vehicles"),
        minute_timestamp(F.col("peak_at")).alias("peak_at"),
    )


def _get_trip_intervals(trip_log: DataFrame) -> DataFrame:
    """Return trips that have a vehicle, ``day`` and duration, with epoch-minute ``start`` and ``end``."""
    parsed_trips = compute_once(
        trip_log,
        day=trip.day(),
        leaves=trip.departure_minute(),
        minutes=trip.duration_minutes(),
    )
    start = epoch_minute(F.col("day"), F.col("leaves"))
    valid_trips = parsed_trips.filter(all_not_null("veiculo", "day", "minutes"))
    return valid_trips.withColumns({"start": start, "end": start + F.col("minutes")})
