"""Anomaly scoring of trips against per-line baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trip
from tripmart.operators.lookup import lookup
from tripmart.operators.ranking import rank_descending

# Minimum scale per measure. Measures are log-scaled, so 0.1 is about 10%. A route has a fixed
# length, so without a floor any detour would get an unbounded z-score.
MIN_SCALES = {"duration": 0.12, "distance": 0.1, "speed": 0.15, "riders": 0.5}
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def score_anomalies(trip_log: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Score and rank trips for audit, covering those that have a line and ran without incident.

    Each measure gets a robust z-score against the line's median, so outliers barely affect the
    baseline. Speed catches a duration and distance that are only anomalous in combination.
    ``score`` is the Euclidean norm of the z-scores, ``oddest`` names the measure with the largest
    one, and ``suspect`` flags scores at or above ``threshold``. Unparseable measures contribute 0.
    """
    trips = trip_log.filter(F.col("linha").isNotNull() & trip.ran_normally()).select(
        *trip.KEY_COLUMNS,
        trip.duration_minutes().alias("minutes"),
        trip.distance_metres().alias("metres"),
        trip.rider_count().alias("riders"),
    )
    # asinh approximates a log transform but is also defined for zero and negative values.
    duration = F.asinh("minutes")
    distance = F.asinh("metres")
    riders = F.asinh("riders")
    measures = dict(zip(MIN_SCALES, (duration, distance, distance - duration, riders)))
    line_quartiles = trips.groupBy("linha").agg(
        *(
            F.percentile_approx(measure, [0.25, 0.5, 0.75], 1000).alias(
                f"{name}_quartiles"
            )
            for name, measure in measures.items()
        )
    )

    z_scores = {
        f"{name}_deviation": _robust_z_score(name, value)
        for name, value in measures.items()
    }
    with_z_scores = lookup(trips, line_quartiles, ["linha"]).withColumns(z_scores)
    # Round to two decimals to limit the number of distinct scores that ranking has to sort.
    score = (
        F.rint(F.sqrt(sum(F.col(name) * F.col(name) for name in z_scores)) * 100) / 100
    )
    max_z_score = F.nullif(F.greatest(*z_scores), F.lit(0.0))
    top_measure = F.coalesce(
        *(F.when(F.col(f"{name}_deviation") == max_z_score, name) for name in measures)
    )
    scored = with_z_scores.select(
        *trips.columns, score.alias("score"), top_measure.alias("oddest")
    )

    ranked = rank_descending(scored, [], "score")
    is_anomaly = F.col("score") >= threshold
    return ranked.select(*scored.columns, is_anomaly.alias("suspect"), "position")


def _robust_z_score(name: str, measure: Column) -> Column:
    q1, median, q3 = (F.col(f"{name}_quartiles")[index] for index in range(3))
    scale = F.greatest((q3 - q1) / _IQR_PER_STDDEV, F.lit(MIN_SCALES[name]))
    return F.coalesce(F.abs(measure - median) / scale, F.lit(0.0))
