"""Company imputation for trips with a missing or unlisted company code."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import dates, trip
from tripmart.functions.aggregates import max_by_weight
from tripmart.functions.keys import UNKNOWN_CODE
from tripmart.operators.columns import compute_once
from tripmart.operators.lookup import lookup
from tripmart.plans.code_lists import aggregate_by_company
from tripmart.runtime import materialize

# Ordered from most to least predictive: a bus has one owner at a time, but a line may be shared.
BACKOFF_KEYS = (("veiculo", "month"), ("veiculo",), ("linha", "month"), ("linha",))
_TRIP_KEYS = ("day", "linha", "veiculo")


def infer_companies(
    trip_log: DataFrame, company_list: DataFrame, first_day: date
) -> DataFrame:
    """Predict the most likely company for each day, line and bus outside the training set.

    The training set is the trips of listed companies before ``first_day``. The prediction is the
    company with the most trips for the first key in ``BACKOFF_KEYS`` seen in training, falling back
    to the company with the most trips overall. Later trips of listed companies are also scored so
    that accuracy can be measured.
    """
    company = F.col("codigo_empresa")
    day = F.col("day")
    trips = compute_once(trip_log, day=trip.day())
    totals = aggregate_by_company(
        trips, company_list, _TRIP_KEYS, {"trips": F.count("*")}
    )
    totals = materialize(totals, "bus-days").withColumn("month", dates.month_start(day))
    is_train = ((company != UNKNOWN_CODE) & (day < first_day)).eqNullSafe(True)
    train_df = totals.filter(is_train)
    fallback_company, last_month = (
        train_df.groupBy(company)
        .agg(F.sum("trips").alias("trips"), F.max("month").alias("month"))
        .agg(max_by_weight(company, F.col("trips")), F.max("month"))
        .first()
    )

    # Use the last training month for later trips and trips with a null day.
    lookup_month = F.least("month", F.lit(last_month).cast("date"))
    scored = totals.filter(~is_train).withColumn("month", lookup_month)
    prediction_cols = [f"by_{'_'.join(join_keys)}" for join_keys in BACKOFF_KEYS]
    for join_keys, prediction_col in zip(BACKOFF_KEYS, prediction_cols):
        trip_counts = train_df.groupBy(*join_keys, company).agg(
            F.sum("trips").alias("trips")
        )
        top_companies = trip_counts.groupBy(*join_keys).agg(
            max_by_weight(company, F.col("trips")).alias(prediction_col)
        )
        scored = lookup(scored, top_companies, join_keys, costly=True)
    predicted = F.coalesce(*prediction_cols, F.lit(fallback_company)).alias(
        "predicted_company"
    )
    return scored.select(*_TRIP_KEYS, company, "trips", predicted)
