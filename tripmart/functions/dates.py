"""Date and time helpers. All timestamp conversions use UTC."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440
SECONDS_PER_DAY = 86400


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. Naive datetimes are assumed to be in UTC already."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def date_key(day: Column) -> Column:
    """Return the date as a ``yyyyMMdd`` integer key."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def is_weekend(day: Column) -> Column:
    """Return true for Saturdays and Sundays."""
    return F.weekday(day) >= 5


def month_start(day: Column) -> Column:
    """Truncate the date to the first day of its month."""
    return F.trunc(day, "month")


def month_label(day: Column) -> Column:
    """Format the date as ``MM/yyyy``."""
    month = F.month(day).cast("string")
    year = F.year(day).cast("string")
    return F.concat(F.lpad(month, 2, "0"), F.lit("/"), F.lpad(year, 4, "0"))


def weekdays_between(start_date: Column, end_date: Column) -> Column:
    """Count weekdays (Monday to Friday) from ``start_date`` to ``end_date``, inclusive."""

    def count_weekdays(days_from_monday: Column) -> Column:
        return F.floor(days_from_monday / 7) * 5 + F.least(
            days_from_monday % 7, F.lit(5)
        )

    start_offset = F.weekday(start_date)
    end_offset = start_offset + F.datediff(end_date, start_date) + 1
    return (count_weekdays(end_offset) - count_weekdays(start_offset)).cast("int")


def epoch_minute(day: Column, minute_of_day: Column) -> Column:
    """Convert a date and minute of day to minutes since the Unix epoch (UTC)."""
    return F.unix_date(day).cast("bigint") * MINUTES_PER_DAY + minute_of_day


def minute_timestamp(epoch_minutes: Column) -> Column:
    """Convert an :func:`epoch_minute` value to a timestamp."""
    return F.timestamp_seconds(epoch_minutes * 60)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
