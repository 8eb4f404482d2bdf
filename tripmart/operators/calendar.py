"""The calendar dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import dates

# Date range of the published calendar.
FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2040, 12, 31)


def in_calendar(day: Column) -> Column:
    """Check whether ``day`` is within the published calendar's date range."""
    return day.between(FIRST_DAY, LAST_DAY)


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Generate one row per day from ``start`` to ``end`` inclusive, in the ``data`` column."""
    offsets = spark.range(0, (end - start).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("data")
    )


def calendar(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Build the calendar dimension, with a date key and attributes for each day.

    ``semana_ano`` is the ISO week while ``ano`` is the calendar year, so 2000-01-01 appears as
    week 52 of the year 2000.
    """
    day = F.col("data")
    return date_spine(spark, start, end).select(
        dates.date_key(day).alias("sk_data"),
        day,
        F.year(day).alias("ano"),
        F.month(day).alias("mes"),
        F.dayofmonth(day).alias("dia"),
        F.weekofyear(day).alias("semana_ano"),
        dates.iso_weekday(day).alias("dia_semana"),
        dates.is_weekend(day).alias("fim_de_semana"),
        F.quarter(day).alias("trimestre"),
        F.dayofmonth(F.last_day(day)).alias("ultimo_dia_mes"),
        dates.month_label(day).alias("mes_ano"),
    )


def with_calendar(df: DataFrame, calendar_df: DataFrame, *attributes: str) -> DataFrame:
    """Left join calendar ``attributes`` to ``df`` on ``sk_data``. Unmatched rows get nulls."""
    # Safe to broadcast: the calendar has one row per day regardless of data volume.
    return df.join(
        F.broadcast(calendar_df.select("sk_data", *attributes)), "sk_data", "left"
    )
