"""Publish final daily totals once the allowed lateness has elapsed.

A day's deadline is the end of the day plus the allowed lateness. Stream time is the latest closing
time among accepted records, and a day is published when stream time reaches its deadline. A Spark
watermark would silently drop late records, so they go to a side table with a reason instead.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart import layout
from tripmart.functions import dates, trip
from tripmart.functions.aggregates import total
from tripmart.operators.columns import compute_once
from tripmart.runtime import cached
from tripmart.sources.lake import Lake
from tripmart.streaming import batches
from tripmart.streaming.monitors import trip_totals

ALLOWED_LATENESS = timedelta(days=7)
_MEASURES = ("trips", "failed", "riders")
# The ledger has one row per day, so it stays small. Times are in epoch seconds.
_LEDGER_SCHEMA = "day date, trips bigint, failed bigint, riders bigint, closing bigint, published_by string"


def close_days(
    lake: Lake,
    interval: str | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
    clock: datetime | None = None,
) -> StreamingQuery:
    """Start the stream that publishes final daily totals.

    Closing times after ``clock`` (default: now) do not advance stream time.
    """

    def write_batch(trips_df: DataFrame, batch_name: str) -> None:
        process_micro_batch(
            lake, trips_df, batch_name, lateness, clock or datetime.now(timezone.utc)
        )

    return batches.start(
        lake, "day_close", batches.read_trip_stream(lake), write_batch, interval
    )


def process_micro_batch(
    lake: Lake,
    trips_df: DataFrame,
    batch_name: str,
    lateness: timedelta,
    clock: datetime,
) -> None:
    """Route late records to the side table, aggregate the rest, and publish the days that are due.

    The ledger is updated in a single write. The appends before and after it are idempotent per
    batch, so a replay after a failure at any step produces the same tables.
    """
    ledger = lake.table(layout.DAY_LEDGER)
    ledger.create_if_absent(_LEDGER_SCHEMA)
    if ledger.last_batch() != batch_name:
        ledger_df = ledger.read()
        closing_time = F.col("closing")
        reason = F.col("reason")
        classified_df = compute_once(
            trips_df, day=trip.day(), closing=F.unix_seconds(trip.closed_at())
        )
        classified_df = classified_df.withColumn(
            "reason",
            F.when(F.col("day").isNull(), "no_day")
            .when(closing_time >= _deadline(lateness), "closed_late")
            .when(_is_due(ledger_df, lateness), "arrived_late"),
        )
        late_df = classified_df.filter(reason.isNotNull()).drop("closing")
        lake.table(layout.LATE_TRIPS).append(late_df, batch_name)

        with cached(
            _add_trips_to_ledger(
                ledger_df, classified_df.filter(reason.isNull()), clock
            )
        ) as updated_df:
            published_by = F.coalesce(
                "published_by", F.when(_is_due(updated_df, lateness), batch_name)
            )
            ledger.replace(
                updated_df.withColumn("published_by", published_by), batch_name
            )

    due_df = ledger.read().filter(F.col("published_by") == batch_name)
    lake.table(layout.CLOSED_DAYS).append(due_df.select("day", *_MEASURES), batch_name)


def day_report(lake: Lake) -> DataFrame:
    """Return each day's totals and ``late_trips`` count, which together cover all received trips.

    ``status`` is ``published``, ``open``, or ``diverted`` if all of the day's records went to the
    side table.
    """
    published_df = (
        lake.table(layout.CLOSED_DAYS).read().withColumn("status", F.lit("published"))
    )
    open_df = (
        lake.table(layout.DAY_LEDGER).read().filter(F.col("published_by").isNull())
    )
    late_df = (
        lake.table(layout.LATE_TRIPS).read().select("day", F.lit(1).alias("late_trips"))
    )
    return (
        published_df.unionByName(
            open_df.select("day", *_MEASURES, F.lit("open").alias("status"))
        )
        .unionByName(late_df, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            F.coalesce(F.max("status"), F.lit("diverted")).alias("status"),
            *(total(F.col(name)).alias(name) for name in (*_MEASURES, "late_trips")),
        )
    )


def _add_trips_to_ledger(
    ledger_df: DataFrame, trips_df: DataFrame, clock: datetime
) -> DataFrame:
    valid_closing_time = F.when(
        F.col("closing") <= int(dates.as_utc(clock).timestamp()), F.col("closing")
    )
    agg_exprs = (measure.alias(name) for name, measure in trip_totals().items())
    daily_totals_df = trips_df.groupBy("day").agg(
        *agg_exprs, F.max(valid_closing_time).alias("closing")
    )
    return (
        ledger_df.unionByName(daily_totals_df, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            *(F.sum(name).alias(name) for name in _MEASURES),
            *(F.max(name).alias(name) for name in ("closing", "published_by")),
        )
    )


def _deadline(lateness: timedelta) -> Column:
    end_of_day = (F.unix_date("day").cast("bigint") + 1) * dates.SECONDS_PER_DAY
    return end_of_day + int(lateness.total_seconds())


def _is_due(ledger_df: DataFrame, lateness: timedelta) -> Column:
    stream_time = ledger_df.agg(F.max("closing")).first()[0]
    return _deadline(lateness) <= F.lit(stream_time).cast("bigint")
