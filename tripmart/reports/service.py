"""Service quality reports: trip durations, headways and incident causes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import trip
from tripmart.functions.parsing import parse_integer
from tripmart.operators.columns import compute_once, all_not_null
from tripmart.plans.code_lists import cause_names


def trips_with_duration(trip_log_df: DataFrame) -> DataFrame:
    """Return incident-free trips that have a line, with their ``hour`` and positive ``minutes``."""
    normal_trips_df = trip_log_df.filter(all_not_null("linha") & trip.ran_normally())
    return compute_once(
        normal_trips_df, hour=trip.hour(), minutes=trip.duration_minutes()
    ).filter("minutes > 0")


def duration_percentiles(trip_log_df: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile of trip duration per line and departure hour.

    The percentiles are exact, computed from a per-minute histogram of at most 1439 bins per group.
    """
    minutes, count = F.col("minutes"), F.col("count")
    histogram_df = (
        trips_with_duration(trip_log_df).groupBy("linha", "hour", minutes).count()
    )
    percentiles = F.percentile(minutes, [0.5, 0.9], count)
    return histogram_df.groupBy("linha", "hour").agg(
        F.sum(count).alias("trips"),
        (F.sum(minutes * count) / F.sum(count)).alias("mean_minutes"),
        percentiles[0].alias("p50_minutes"),
        percentiles[1].alias("p90_minutes"),
    )


def headways(trip_log_df: DataFrame) -> DataFrame:
    """Compute headways per line and day, and the expected wait of a rider arriving at random.

    Departures are deduplicated by minute, so a line has at most 1440 per day.
    """
    departed_df = trip_log_df.filter(~F.col("ocorrencia").eqNullSafe(trip.NOT_RUN))
    departure_times_df = (
        compute_once(departed_df, day=trip.day(), minute=trip.departure_minute())
        .filter(all_not_null("linha", "day", "minute"))
        .groupBy("linha", "day")
        .agg(F.sort_array(F.collect_set("minute")).alias("times"))
    )
    times, count = F.col("times"), F.size("times")
    intervals = F.transform(
        F.slice(times, 2, count), lambda time, index: time - times[index]
    )
    span = F.array_max(times) - F.array_min(times)
    sum_of_squares = F.aggregate(
        "headways", F.lit(0), lambda acc, headway: acc + headway * headway
    )
    return (
        departure_times_df.filter(count > 1)
        .withColumn("headways", intervals)
        .select(
            "linha",
            "day",
            count.alias("departures"),
            (span / (count - 1)).alias("mean_headway"),
            F.array_max("headways").alias("max_headway"),
            (sum_of_squares / (2 * span)).alias("mean_wait"),
        )
    )


def interruption_causes(trip_log_df: DataFrame, cause_df: DataFrame) -> DataFrame:
    """Rank the causes of each incident type by descending trip count, with cumulative shares.

    The windows run on one aggregated row per cause code, not on individual trips.
    """
    cause_counts_df = (
        trip_log_df.filter(~trip.ran_normally())
        .groupBy(
            trip.outcome_label(F.col("ocorrencia")).alias("realizacao_viagem"),
            parse_integer(F.col("justificativa")).alias("codigo_evento"),
        )
        .agg(F.count("*").alias("trips"))
    )
    outcome_window = Window.partitionBy("realizacao_viagem")
    rank_window = outcome_window.orderBy(
        F.desc("trips"), F.asc_nulls_last("codigo_evento")
    )
    return cause_counts_df.join(cause_names(cause_df), "codigo_evento", "left").select(
        "realizacao_viagem",
        "codigo_evento",
        "descricao",
        "trips",
        F.row_number().over(rank_window).alias("position"),
        (F.sum("trips").over(rank_window) / F.sum("trips").over(outcome_window)).alias(
            "cumulative_share"
        ),
    )
