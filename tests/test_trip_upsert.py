"""Tests for micro-batch upserts into the current trips table. All records are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import collect_multiset, get_executed_plan, make_trip_log_df
from tripmart import layout
from tripmart.operators.skew import SKEW_THRESHOLD_ROWS
from tripmart.streaming import batches, loads

TRIP = {"viagem": "01/03/2025", "linha": "10", "veiculo": "7", "saida": "08:00"}


def upsert(lake, trips):
    batches.land_trips(lake, make_trip_log_df(lake.spark, trips).repartition(4))
    loads.upsert_trips(lake).awaitTermination()


def count_partition_files(lake, date_key):
    files = lake.table(layout.CURRENT_TRIPS).read().inputFiles()
    return sum(Path(file).parent.name == f"sk_data={date_key}" for file in files)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each Parquet write during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_upsert_shuffles_once_and_splits_only_skewed_partitions(lake, written_plans):
    skewed_day_trips = [
        TRIP | {"veiculo": str(vehicle_id)} for vehicle_id in range(8000)
    ]
    small_day_trips = [
        trip | {"viagem": "02/03/2025"} for trip in skewed_day_trips[:100]
    ]
    upsert(lake, skewed_day_trips + small_day_trips * 2)
    assert written_plans[-1].count("Exchange") == 1
    assert lake.table(layout.CURRENT_TRIPS).read().count() == 8100
    assert (
        count_partition_files(lake, 20250301) > 1
        and count_partition_files(lake, 20250302) == 1
    )

    filtered_plan = get_executed_plan(
        loads.current_trips(lake).filter("sk_data = 20250302")
    )
    assert "20250302" in filtered_plan.partition("PartitionFilters")[2]


def test_skewed_key_is_deduplicated_before_shuffle(lake, written_plans):
    upsert(
        lake,
        [TRIP | {"total_usuarios": str(n)} for n in range(SKEW_THRESHOLD_ROWS + 1)],
    )
    assert "WindowGroupLimit" in written_plans[-1].rpartition("Exchange")[2]
    assert collect_multiset(
        loads.current_trips(lake).select("total_usuarios")
    ) == collect_multiset([("0",)])


def test_upsert_treats_null_and_malformed_keys_as_regular_keys(lake):
    edge_cases = [
        {},
        TRIP | {"veiculo": None},
        TRIP | {"veiculo": ""},
        TRIP | {"viagem": "31/02/2025"},
    ]
    close_time = {"data_fechamento": "02/03/2025 09:00"}
    upsert(lake, [])
    upsert(
        lake,
        [
            trip | close_time | {"chegada": arrival}
            for trip in edge_cases
            for arrival in (None, "2", "2")
        ],
    )
    upsert(
        lake,
        [trip | {"data_fechamento": "soon", "chegada": "1"} for trip in edge_cases],
    )
    expected = [(trip.get("viagem"), trip.get("veiculo"), "2") for trip in edge_cases]
    assert collect_multiset(
        loads.current_trips(lake).select("viagem", "veiculo", "chegada")
    ) == collect_multiset(expected)
