"""Read-only queries that run the models against the data lake or export at ``folder``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.layout import COMPANY_LIST, TRIP_LOG
from tripmart.models import (
    anomalies,
    attribution,
    forecast,
    line_profiles,
    trip_outcomes,
)
from tripmart.sources.exports import read_latest_snapshots

# Default train/test cutoff: models train on earlier days and are scored from this day onwards.
FIRST_DAY = date(2025, 9, 1)


def trip_duration_model(
    spark: SparkSession, folder: str, first_day: date = FIRST_DAY
) -> DataFrame:
    """Return predicted and actual trip durations per line, day and hour."""
    return trip_outcomes.predict_trip_durations(
        *read_latest_snapshots(spark, folder, TRIP_LOG), first_day
    )


def interruption_risk_model(
    spark: SparkSession, folder: str, first_day: date = FIRST_DAY
) -> DataFrame:
    """Return the cancellation or interruption risk and actual outcome of each test departure."""
    return trip_outcomes.predict_failure_risks(
        *read_latest_snapshots(spark, folder, TRIP_LOG), first_day
    )


def line_trips_forecast(
    spark: SparkSession, folder: str, first_day: date = FIRST_DAY
) -> DataFrame:
    """Return forecast and actual daily trip counts per line over a 30-day horizon."""
    return forecast.forecast_daily_trips(
        *read_latest_snapshots(spark, folder, TRIP_LOG), first_day
    )


def missing_company_model(
    spark: SparkSession, folder: str, first_day: date = FIRST_DAY
) -> DataFrame:
    """Predict the company of trips mapped to the unknown member, using line, bus and day."""
    return attribution.infer_companies(
        *read_latest_snapshots(spark, folder, TRIP_LOG, COMPANY_LIST), first_day
    )


def line_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group lines into four clusters by hourly trip distribution."""
    return line_profiles.cluster_lines(*read_latest_snapshots(spark, folder, TRIP_LOG))


def trip_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank trips by how anomalous their duration, distance and rider count are for their line."""
    return anomalies.score_anomalies(*read_latest_snapshots(spark, folder, TRIP_LOG))
