"""Trip duration and failure risk prediction.

Each job trains on the days before ``first_day`` and scores the remaining days, returning actual
outcomes alongside the predictions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import dates, trip
from tripmart.models.factors import FactorModel, Term
from tripmart.operators.columns import compute_once, all_not_null
from tripmart.reports.service import trips_with_duration

# Priors are in minutes. One trip is strong evidence for a line, but weak for its hourly effect.
DURATION_TERMS = (
    Term(("linha",), prior=1.0),
    Term(("weekend", "hour"), prior=100.0),
    Term(("linha", "weekend", "hour"), prior=300.0),
)
# Priors are in failed trips.
RISK_TERMS = (
    Term(("weekend", "hour"), prior=20.0),
    Term(("linha",), prior=2.0),
    Term(("veiculo",), prior=2.0),
)


def predict_trip_durations(trip_log: DataFrame, first_day: date) -> DataFrame:
    """Return the actual and predicted mean trip duration per line, day and hour."""
    trips = _with_day(trips_with_duration(trip_log))
    # Use the geometric mean to limit the effect of outliers, such as arrivals logged hours late.
    robust_total = F.exp(F.avg(F.log("minutes"))) * F.count("*")
    train_df = (
        trips.filter(F.col("day") < first_day)
        .groupBy("linha", "weekend", "hour")
        .agg(robust_total.alias("observed"), F.count("*").alias("exposure"))
    )
    test_df = (
        trips.filter(F.col("day") >= first_day)
        .groupBy("linha", "day", "weekend", "hour")
        .agg(F.count("*").alias("trips"), F.avg("minutes").alias("actual_minutes"))
    )
    scored = FactorModel.fit(train_df, DURATION_TERMS).predict(
        test_df, "predicted_minutes"
    )
    return scored.select(
        "linha", "day", "hour", "trips", "actual_minutes", "predicted_minutes"
    )


def predict_failure_risks(trip_log: DataFrame, first_day: date) -> DataFrame:
    """Predict each departure's cancellation or interruption probability from hour, line and bus."""
    departures = compute_once(
        trip_log, minute=trip.departure_minute(), hour=trip.hour()
    )
    trips = _with_day(departures.filter(all_not_null("linha", "veiculo", "hour")))
    start_ts = dates.minute_timestamp(dates.epoch_minute(F.col("day"), F.col("minute")))
    feature_cols = ["linha", "veiculo", "weekend", "hour"]
    failure_count = F.count_if(trip.failed())
    train_df = (
        trips.filter(F.col("day") < first_day)
        .groupBy(*feature_cols)
        .agg(failure_count.alias("observed"), F.count("*").alias("exposure"))
    )
    test_df = (
        trips.filter(F.col("day") >= first_day)
        .groupBy(*feature_cols, start_ts.alias("start_ts"))
        .agg(F.count("*").alias("trips"), failure_count.alias("failed"))
    )
    scored = FactorModel.fit(train_df, RISK_TERMS).predict(test_df, "rate")
    risk = F.when(F.col("rate") > 1, 1.0).otherwise(F.col("rate")).alias("risk")
    return scored.select("linha", "veiculo", "start_ts", "trips", "failed", risk)


def _with_day(trips: DataFrame) -> DataFrame:
    return compute_once(trips, day=trip.day()).withColumn(
        "weekend", dates.is_weekend(F.col("day"))
    )
