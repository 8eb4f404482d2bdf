"""Trip volume reports per bus line.

Window functions run on daily or monthly aggregates, never on individual trips, so the date range
bounds the size of each window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import dates, trip
from tripmart.functions.aggregates import max_by_weight, sum_if
from tripmart.functions.keys import UNKNOWN_CODE
from tripmart.operators.calendar import in_calendar
from tripmart.operators.columns import compute_once, all_not_null
from tripmart.plans.code_lists import with_company

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def daily_trips(trip_log_df: DataFrame) -> DataFrame:
    """Count ``trips`` per ``linha`` and ``day``. Days without trips are omitted."""
    # Each date has a single string representation, so parsing can follow the aggregation.
    counts_df = trip_log_df.groupBy("linha", "viagem").agg(F.count("*").alias("trips"))
    dated_df = compute_once(counts_df, day=trip.day()).filter(
        all_not_null("linha", "day")
    )
    return dated_df.select("linha", "day", "trips")


def weekday_pivot(trip_log_df: DataFrame) -> DataFrame:
    """Pivot each line's trips within the calendar range by weekday and add its weekend share."""
    dated_df = compute_once(trip_log_df, day=trip.day()).filter(
        in_calendar(F.col("day"))
    )
    weekday = F.weekday("day")
    counts_df = dated_df.groupBy("linha").agg(
        *(
            F.count_if(weekday == index).alias(name)
            for index, name in enumerate(WEEKDAYS)
        ),
        F.count("*").alias("trips"),
    )
    return counts_df.withColumn(
        "weekend_share", (F.col("sat") + F.col("sun")) / F.col("trips")
    )


def daily_series(trip_log_df: DataFrame) -> DataFrame:
    """Return daily trips per line with a 7-day moving average and a month-to-date total.

    Missing days are filled with zero in every month in which the line ran.
    """
    day, month = F.col("day"), F.col("month")
    monthly_df = (
        daily_trips(trip_log_df)
        # Repartition before filling in missing days; both windows reuse this shuffle.
        .repartition("linha")
        .groupBy("linha", dates.month_start(day).alias("month"))
        .agg(F.map_from_entries(F.collect_list(F.struct(day, "trips"))).alias("by_day"))
    )
    daily_df = monthly_df.withColumn(
        "day", F.explode(F.sequence(month, F.last_day(month)))
    ).select(
        "linha",
        month,
        day,
        F.coalesce(F.try_element_at("by_day", day), F.lit(0)).alias("trips"),
    )
    rolling_7d_window = (
        Window.partitionBy("linha").orderBy(F.unix_date(day)).rangeBetween(-6, 0)
    )
    month_to_date_window = Window.partitionBy("linha", month).orderBy(day)
    return (
        daily_df.withColumn("avg_7d", F.sum("trips").over(rolling_7d_window) / 7)
        .withColumn("month_to_date", F.sum("trips").over(month_to_date_window))
        .drop("month")
    )


def service_gaps(trip_log_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Find gaps of at least ``min_days`` days between a line's consecutive service days."""
    day = F.col("day")
    gap_start = F.col("gap_start")
    gap_end = F.col("gap_end")
    previous_day = F.lag(day).over(Window.partitionBy("linha").orderBy(day))
    return (
        daily_trips(trip_log_df)
        .filter(in_calendar(day))
        .select(
            "linha",
            F.date_add(previous_day, 1).alias("gap_start"),
            F.date_sub(day, 1).alias("gap_end"),
        )
        .withColumn("gap_days", F.datediff(gap_end, gap_start) + 1)
        .filter(F.col("gap_days") >= max(min_days, 1))
        .withColumn("gap_weekdays", dates.weekdays_between(gap_start, gap_end))
    )


def operator_changes(trip_log_df: DataFrame, company_df: DataFrame) -> DataFrame:
    """Find the months when a line's main operator (the listed company with most trips) changed."""
    dated_df = compute_once(trip_log_df, month=trip.month()).filter(
        all_not_null("linha", "month")
    )
    operator_counts_df = dated_df.groupBy("linha", "month", "empresa_operadora").count()
    company = F.col("codigo_empresa")
    count = F.col("count")
    main_operator_df = (
        with_company(operator_counts_df, company_df, costly=True)
        .filter(company != UNKNOWN_CODE)
        .groupBy("linha", "month")
        .agg(
            max_by_weight(company, count).alias("new_company"),
            (F.max(count) / F.sum(count)).alias("new_share"),
        )
    )
    line_window = Window.partitionBy("linha").orderBy("month")
    return main_operator_df.select(
        "linha",
        "month",
        F.lag("month").over(line_window).alias("previous_month"),
        F.lag("new_company").over(line_window).alias("old_company"),
        "new_company",
        "new_share",
    ).filter(F.col("old_company") != F.col("new_company"))


def volume_outliers(
    trip_log_df: DataFrame, min_days: int = 8, mad_threshold: float = 3.0
) -> DataFrame:
    """Find the days on which a line's trip count is an outlier for that weekday.

    An outlier differs from the median by at least ``mad_threshold`` times the median absolute
    deviation, ``mad``, which is treated as at least 1. Weekdays on which the line ran fewer than
    ``min_days`` times are skipped.
    """
    weekday_window = Window.partitionBy("linha", "weekday")
    abs_deviation = F.abs(F.col("trips") - F.col("median_trips"))
    return (
        daily_trips(trip_log_df)
        .withColumn("weekday", F.weekday("day"))
        .withColumn("peer_days", F.count("*").over(weekday_window))
        .filter(F.col("peer_days") >= min_days)
        .withColumn("median_trips", F.median("trips").over(weekday_window))
        .withColumn("mad", F.median(abs_deviation).over(weekday_window))
        .filter(abs_deviation >= mad_threshold * F.greatest("mad", F.lit(1.0)))
        .drop("weekday", "peer_days")
    )


def ridership(trip_log_df: DataFrame) -> DataFrame:
    """Sum riders and metres per line and month, over trips where both values are valid."""
    metres, riders = F.col("metres"), F.col("riders")
    is_measured = (metres > 0) & (riders >= 0)
    return (
        compute_once(
            trip_log_df,
            month=trip.month(),
            metres=trip.distance_metres(),
            riders=trip.rider_count(),
        )
        .filter(all_not_null("linha", "month"))
        .groupBy("linha", "month")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_measured).alias("measured_trips"),
            sum_if(is_measured, riders).alias("riders"),
            sum_if(is_measured, metres).alias("metres"),
        )
        .withColumn("riders_per_km", F.try_divide(riders * 1000.0, metres))
    )
