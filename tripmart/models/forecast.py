"""Daily trip count forecasts per line."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.models.factors import FactorModel, Term
from tripmart.reports.lines import daily_trips
from tripmart.runtime import materialize

HALF_LIFE_WEEKS = 4
# Priors are in trips. Low-volume lines shrink towards the network-wide weekly seasonality.
TERMS = (
    Term(("weekday",), prior=1.0),
    Term(("linha",), prior=0.1),
    Term(("linha", "weekday"), prior=3.0),
)


def forecast_daily_trips(
    trip_log: DataFrame, first_day: date, days: int = 30
) -> DataFrame:
    """Return forecast and actual trip counts per line for ``days`` days starting at ``first_day``.

    The forecast is a level times weekly seasonality, both fitted only on days before ``first_day``.
    """
    day = F.col("day")
    last_day = first_day + timedelta(days=days - 1)
    daily_counts = materialize(daily_trips(trip_log), "line-days")
    history = daily_counts.filter(day < first_day)
    model = FactorModel.fit(_aggregate_by_line_and_weekday(history, first_day), TERMS)

    forecast_dates = F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    grid = history.select("linha").distinct().withColumn("day", forecast_dates)
    forecast = model.predict(
        grid.withColumn("weekday", F.weekday(day)), "forecast_trips"
    )
    actuals = daily_counts.filter(day.between(first_day, last_day))
    return forecast.join(actuals, ["linha", "day"], "left").select(
        "linha",
        day,
        F.coalesce("trips", F.lit(0)).alias("actual_trips"),
        "forecast_trips",
    )


def _aggregate_by_line_and_weekday(history: DataFrame, first_day: date) -> DataFrame:
    """Compute exponentially weighted trip counts and exposure per line and weekday.

    Exposure covers the days since the line's first trip, including days with no trips. Their
    weights are summed as a geometric series, so no rows are generated for them, however long the
    line's history is.
    """
    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    age_days = F.datediff(F.lit(first_day), "day") - 1

    def decay_weight(weeks: Column) -> Column:
        return F.pow(F.lit(decay), weeks)

    weighted_counts = history.groupBy("linha", F.weekday("day").alias("weekday")).agg(
        F.sum(F.col("trips") * decay_weight(F.floor(age_days / 7))).alias("observed"),
        F.max(age_days).alias("age"),
    )
    line_stats = weighted_counts.groupBy("linha").agg(
        F.map_from_entries(F.collect_list(F.struct("weekday", "observed"))).alias(
            "by_weekday"
        ),
        (F.floor(F.max("age") / 7) + 1).alias("weeks"),
    )
    return line_stats.withColumn(
        "weekday", F.explode(F.sequence(F.lit(0), F.lit(6)))
    ).select(
        "linha",
        "weekday",
        F.coalesce(F.try_element_at("by_weekday", "weekday"), F.lit(0.0)).alias(
            "observed"
        ),
        ((1 - decay_weight(F.col("weeks"))) / (1 - decay)).alias("exposure"),
    )
