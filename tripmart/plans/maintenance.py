"""Update the trip fact table incrementally, without a full rebuild."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import layout
from tripmart.functions.aggregates import sum_if
from tripmart.functions.keys import UNKNOWN_KEY
from tripmart.layout import GOLD_TIMESTAMP_COLUMN
from tripmart.operators.columns import stamp
from tripmart.plans import gold, silver
from tripmart.runtime import materialize
from tripmart.sources.lake import Lake

log = logging.getLogger(__name__)


class StaleFactError(RuntimeError):
    """The fact table is out of sync with silver: a load is incomplete or gold needs a refresh."""


def load_trips(
    lake: Lake, new_trips: DataFrame, batch_id: str, clock: datetime
) -> None:
    """Append trip log rows to the silver trips table and the fact table.

    Late-arriving trips go to the partition for their trip date, and no existing file is rewritten.
    The load is idempotent: rerunning a ``batch_id`` is a no-op or completes an interrupted load.
    A silver refresh drops the appended trips, after which they can be reloaded.
    """
    trips = silver.TRIPS.project(new_trips)
    fact = gold.trip_fact(trips, lake.table(layout.DIM_COMPANY).read())
    lake.table(layout.SILVER_TRIPS).append(trips, batch_id, trips.count())
    lake.table(layout.FACT_TRIPS).append(
        stamp(fact, GOLD_TIMESTAMP_COLUMN, clock), batch_id
    )
    log.info("Batch %s is in %s", batch_id, layout.FACT_TRIPS.name)


def detect_key_drift(
    fact: DataFrame, trips: DataFrame, dim_company: DataFrame
) -> DataFrame:
    """Return the days on which ``fact`` differs from a rebuild from ``trips`` and ``dim_company``.

    ``adopted`` counts trips that would gain a known company key, ``orphaned`` those that would lose
    one, and ``missing`` those absent from the fact table. Only counts are compared, so the previous
    company list is not needed.
    """
    group_keys = ["sk_data", "sk_empresa"]
    negated_fact_counts = fact.groupBy(*group_keys).agg((-F.count("*")).alias("trips"))
    signed_counts = gold.fact_counts(trips, dim_company).unionByName(
        negated_fact_counts
    )
    count_deltas = signed_counts.groupBy(*group_keys).agg(F.sum("trips").alias("gain"))

    delta = F.col("gain")
    is_known_company = F.col("sk_empresa") != UNKNOWN_KEY
    return (
        count_deltas.filter(delta != 0)
        .groupBy("sk_data")
        .agg(
            sum_if(is_known_company & (delta > 0), delta).alias("adopted"),
            sum_if(is_known_company & (delta < 0), -delta).alias("orphaned"),
            F.sum(delta).alias("missing"),
        )
    )


def rekey_fact(lake: Lake, clock: datetime) -> DataFrame:
    """Update the fact table's company keys to match the stored dimension and return the drift.

    The fact table does not retain unknown company codes, so affected date partitions are rebuilt
    from silver. They are replaced together, and all other partitions are left untouched.
    """
    fact_table = lake.table(layout.FACT_TRIPS)
    trips = lake.table(layout.SILVER_TRIPS).read()
    dim_company = lake.table(layout.DIM_COMPANY).read()
    drift = materialize(
        detect_key_drift(fact_table.read(), trips, dim_company), "key-drift"
    )

    affected_day_count, stale_day_count = drift.agg(
        F.count("*"), F.count_if(F.col("missing") != 0)
    ).first()
    if stale_day_count:
        raise StaleFactError(
            f"{fact_table.name} and silver have different trips on {stale_day_count} days"
        )
    if affected_day_count:
        # Safe to broadcast: the drift has at most one row per day.
        join_condition = F.col("data_viagem").eqNullSafe(F.col("sk_data"))
        affected_trips = trips.join(F.broadcast(drift), join_condition, "left_semi")
        fact_table.replace_partitions(
            stamp(
                gold.trip_fact(affected_trips, dim_company),
                GOLD_TIMESTAMP_COLUMN,
                clock,
            )
        )
    log.info("Re-keyed %d days of %s", affected_day_count, fact_table.name)
    return drift
