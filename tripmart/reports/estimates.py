"""Approximate aggregations using sketches, whose size is bounded regardless of trip volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart import layout
from tripmart.functions import dates, trip
from tripmart.operators.columns import compute_once, all_not_null
from tripmart.operators.frequent import find_frequent_values
from tripmart.plans.code_lists import with_company
from tripmart.reports.service import trips_with_duration
from tripmart.sources.exports import Source
from tripmart.sources.lake import Lake

# 2^13 HyperLogLog registers: at most 8 KB per sketch, for a standard error of 1.2%.
_REGISTER_BITS = 13
# The maximum relative rank error of a quantile is 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_PERCENTILES = (50, 90, 99)


def vehicle_sketches(trip_log: DataFrame, company_list: DataFrame) -> DataFrame:
    """Return the number of ``trips`` and a HyperLogLog ``sketch`` of vehicles per company and day.

    Trips are pre-aggregated by raw company code, so only sketches are joined to the company list.
    """
    trips = compute_once(trip_log, day=trip.day()).filter(
        all_not_null("day", "veiculo")
    )
    # Hash first: sketches ignore the empty string, which must count like any other vehicle ID.
    sketch = F.hll_sketch_agg(F.xxhash64("veiculo"), _REGISTER_BITS)
    sketches_by_code = trips.groupBy("empresa_operadora", "day").agg(
        F.count("*").alias("trips"), sketch.alias("sketch")
    )
    return (
        with_company(sketches_by_code, company_list, costly=True)
        .groupBy("codigo_empresa", "day")
        .agg(F.sum("trips").alias("trips"), F.hll_union_agg("sketch").alias("sketch"))
    )


def publish_vehicle_sketches(lake: Lake, source: Source) -> None:
    """Overwrite the :func:`vehicle_sketches` table in ``lake`` using the snapshots of ``source``."""
    inputs = map(source.snapshot, (layout.TRIP_LOG, layout.COMPANY_LIST))
    lake.table(layout.VEHICLE_SKETCHES).replace(vehicle_sketches(*inputs))


def distinct_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate each company's distinct vehicle count by day, by month and in total."""
    day = F.col("day")

    def build_period(name: str, start: Column) -> Column:
        return F.struct(F.lit(name).alias("period"), start.alias("period_start"))

    rollup_periods = F.array(
        build_period("month", dates.month_start(day)),
        build_period("total", F.lit(None)),
    )
    merged_sketches = (
        sketches.select("*", F.inline(rollup_periods))
        .groupBy("codigo_empresa", "period", "period_start")
        .agg(F.sum("trips").alias("trips"), F.hll_union_agg("sketch").alias("sketch"))
    )
    daily_sketches = sketches.withColumn("period", F.lit("day")).withColumnRenamed(
        "day", "period_start"
    )
    estimate = F.hll_sketch_estimate("sketch")
    return (
        merged_sketches.unionByName(daily_sketches)
        .withColumn("vehicles", estimate)
        .drop("sketch")
    )


def duration_quantiles(trip_log: DataFrame) -> DataFrame:
    """Estimate each line's p50, p90 and p99 trip durations, with at most 0.1% rank error."""
    fractions = [percent / 100 for percent in _PERCENTILES]
    quantiles = F.percentile_approx("minutes", fractions, _QUANTILE_ACCURACY)
    return (
        trips_with_duration(trip_log)
        .groupBy("linha")
        .agg(
            F.count("*").alias("trips"),
            *(
                quantiles[i].alias(f"p{percent}_minutes")
                for i, percent in enumerate(_PERCENTILES)
            ),
        )
    )


def frequent_codes(
    trip_log: DataFrame, min_support: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find hot keys: company, line and vehicle codes in at least ``min_support`` of the rows."""
    frequent_values = find_frequent_values(
        trip_log, ["empresa_operadora", "linha", "veiculo"], min_support, max_error
    )
    return frequent_values.withColumnsRenamed(
        {"value": "raw_value", "estimate": "trips"}
    )
