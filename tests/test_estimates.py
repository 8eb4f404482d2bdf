"""Test sketch estimates against exact results, on inputs large enough to force approximation."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import collect_multiset, make_company_df, make_trip_log_df
from tripmart.reports import estimates, service


def test_distinct_vehicles_are_counted_once_across_days(spark):
    # Two days in January and one in February, each with 40,000 vehicles.
    # Successive days share half of their vehicles.
    day_index = F.col("id") % 3
    generated_df = spark.range(240_000).select(
        F.array(*map(F.lit, ["01/01/2025", "02/01/2025", "01/02/2025"]))[
            day_index
        ].alias("viagem"),
        (F.floor(F.col("id") / 6) + day_index * 20_000).cast("string").alias("veiculo"),
        F.lit("1").alias("empresa_operadora"),
    )
    edge_cases = [
        {"viagem": "01/01/2025", "veiculo": vehicle}
        for vehicle in ("", "7", "07", "7", None)
    ]
    trips_df = generated_df.unionByName(
        make_trip_log_df(spark, [*edge_cases, {"veiculo": "8"}]),
        allowMissingColumns=True,
    )
    sketches_df = estimates.vehicle_sketches(
        trips_df, make_company_df(spark, ("1", "Alfa"))
    )
    counts = {
        row[:3]: row[3:] for row in estimates.distinct_vehicles(sketches_df).collect()
    }

    january = date(2025, 1, 1)
    assert len(counts) == 9
    assert counts["1", "day", january] == (80_000, pytest.approx(40_000, rel=0.05))
    assert counts["1", "month", january] == (160_000, pytest.approx(60_000, rel=0.05))
    assert counts["1", "total", None] == (240_000, pytest.approx(80_000, rel=0.05))
    assert counts["UNKNOWN", "total", None] == (4, 3)


def test_quantiles_are_within_rank_error_tolerance(spark):
    minutes = F.pmod(F.xxhash64("id"), 1440)
    generated_df = spark.range(200_000, numPartitions=8).select(
        F.floor(F.log2(F.col("id") + 1)).cast("string").alias("linha"),
        F.lit("00:00").alias("saida"),
        F.format_string("%02d:%02d", F.floor(minutes / 60), minutes % 60).alias(
            "chegada"
        ),
    )
    trips_df = generated_df.unionByName(
        make_trip_log_df(spark, [{"linha": "untimed"}]), allowMissingColumns=True
    )
    durations_df = (
        service.trips_with_duration(trips_df)
        .groupBy("linha")
        .agg(F.sort_array(F.collect_list("minutes")))
    )
    durations = dict(durations_df.collect())
    rows = estimates.duration_quantiles(trips_df).collect()

    assert {row.linha: row.trips for row in rows} == {
        line: len(v) for line, v in durations.items()
    }
    for line, count, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(durations[line], value) + 1
            max_rank = bisect_right(durations[line], value)
            assert min_rank <= min(max_rank, math.ceil((probability + 0.005) * count))
            assert max_rank >= math.floor((probability - 0.005) * count)


def test_frequent_codes_finds_heavy_hitters_in_long_tailed_data(spark):
    total_rows, bucket = 300_000, F.col("id") % 1000
    vehicle = (
        F.when(bucket < 333, "a third")
        .when(bucket < 338, "just enough")
        .when(bucket < 341, "too few")
        .when(bucket < 900, F.col("id").cast("string"))
    )
    trips_df = spark.range(total_rows, numPartitions=3).select(
        F.lit(None).cast("string").alias("empresa_operadora"),
        (F.col("id") % 200).cast("string").alias("linha"),
        vehicle.alias("veiculo"),
    )
    expected = {("linha", str(line)): 1500 for line in range(200)}
    expected |= {("veiculo", "a third"): 99_900, ("veiculo", "just enough"): 1500}
    rows = estimates.frequent_codes(trips_df).collect()
    assert {row[:2]: row.trips for row in rows} == pytest.approx(
        expected, abs=total_rows / 1000
    )
    assert {row.total_rows for row in rows} == {total_rows}
    assert collect_multiset(
        estimates.frequent_codes(trips_df.limit(0))
    ) == collect_multiset([])
