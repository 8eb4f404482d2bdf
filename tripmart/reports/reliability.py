"""Vehicle reliability: Kaplan-Meier curves of kilometres between trip interruptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import dates, trip
from tripmart.functions.aggregates import max_by_weight, sum_non_negative
from tripmart.operators.columns import compute_once, all_not_null
from tripmart.operators.skew import has_hot_key
from tripmart.plans.code_lists import aggregate_by_company
from tripmart.quality.trip_log import get_latest_records
from tripmart.runtime import materialize

# Later log columns are omitted: they only break ties between records that yield the same intervals.
_TIE_BREAKERS = (
    "empresa_operadora",
    "tipo_dia",
    "chegada",
    "extensao",
    "total_usuarios",
    "ocorrencia",
)


def failure_intervals(trip_log_df: DataFrame, company_df: DataFrame) -> DataFrame:
    """Return each vehicle's intervals between failures: ``codigo_empresa``, ``km``, ``failed``.

    An interval ends at the start of an interrupted trip, and the last one may be right-censored.
    It is attributed to the company with most of its trips. Trips are sorted per vehicle and day,
    then immediately aggregated into segments between that day's interruptions. Only these segments
    are materialized, forward-filled with the last interruption before their day, and joined to the
    company list.
    """
    start = F.col("start")
    trips_df = _get_latest_trips(trip_log_df).select(
        "veiculo",
        "day",
        start,
        "empresa_operadora",
        trip.distance_metres().alias("metres"),
        F.when(F.col("ocorrencia") == trip.INTERRUPTED, start).alias("failure"),
    )
    last_failure = F.max("failure")
    preceding_window = Window.rangeBetween(Window.unboundedPreceding, -1)
    previous_failure_in_day = last_failure.over(
        preceding_window.partitionBy("veiculo", "day").orderBy(start)
    )
    segments_df = (
        trips_df.withColumn("since", previous_failure_in_day)
        .groupBy("veiculo", "day", "since", "empresa_operadora")
        .agg(
            F.count("*").alias("trips"),
            sum_non_negative(F.col("metres")).alias("metres"),
            last_failure.alias("failure"),
        )
    )
    segments_df = materialize(segments_df, "stretches")

    daily_df = segments_df.groupBy("veiculo", "day").agg(last_failure.alias("carried"))
    preceding_days_window = preceding_window.partitionBy("veiculo").orderBy("day")
    daily_df = daily_df.withColumn(
        "carried", F.max("carried").over(preceding_days_window)
    )
    interval_start = F.coalesce("since", "carried")
    filled_df = segments_df.join(daily_df.hint("merge"), ["veiculo", "day"]).withColumn(
        "since", interval_start
    )

    aggregations = {
        "trips": F.sum("trips"),
        "metres": F.sum("metres"),
        "interruptions": F.count("failure"),
    }
    company_totals_df = aggregate_by_company(
        filled_df, company_df, ["veiculo", "since"], aggregations
    )
    intervals_df = company_totals_df.groupBy("veiculo", "since").agg(
        max_by_weight(F.col("codigo_empresa"), F.col("trips")).alias("codigo_empresa"),
        F.expr("sum(metres) div 1000").alias("km"),
        (F.sum("interruptions") > 0).alias("failed"),
    )
    return intervals_df.drop("since")


def survival_curves(intervals_df: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier ``survival`` estimate per company and ``km``.

    Each row also counts the intervals ``at_risk`` and those that ended at that distance, either
    ``failed`` or ``unfinished`` (censored).

    A window partition holds only one company's distinct distances, of which there are fewer than
    sqrt(2n) + 1 for a total of n kilometres.
    """
    failed = F.col("failed")
    counts_df = intervals_df.groupBy("codigo_empresa", "km").agg(
        F.count_if(failed).alias("failed"), F.count_if(~failed).alias("unfinished")
    )
    company_window = Window.partitionBy("codigo_empresa")
    at_risk = F.sum(failed + F.col("unfinished")).over(
        company_window.orderBy(F.desc("km"))
    )
    survival = F.product(1 - failed / F.col("at_risk")).over(
        company_window.orderBy("km")
    )
    return counts_df.withColumn("at_risk", at_risk).withColumn("survival", survival)


def _get_latest_trips(trip_log_df: DataFrame) -> DataFrame:
    """Return the latest record of each trip that has a vehicle and a ``start``, with its ``day``.

    The output is partitioned by vehicle and day and sorted by start, as :func:`failure_intervals`
    needs. If a (vehicle, day) key is hot, it is partitioned by trip key instead, so that its
    duplicates do not all go to one task.
    """
    dated_df = trip_log_df.filter(all_not_null("veiculo", "viagem"))
    records_df = compute_once(dated_df, start=trip.start_epoch_minute()).filter(
        all_not_null("start")
    )
    records_df = records_df.withColumn(
        "day", F.floor(F.col("start") / dates.MINUTES_PER_DAY)
    )
    # Each start time has a single string representation, so this is equivalent to the log's key.
    dedup_key = ("veiculo", "day", "start", "linha")
    partition_cols = (
        () if has_hot_key(dated_df, ["veiculo", "viagem"]) else ("veiculo", "day")
    )
    return get_latest_records(
        records_df, dedup_key, (*dedup_key, *_TIE_BREAKERS), partition_cols
    )
