"""Tests for vehicle failure intervals, the operating periods between trip interruptions."""

from __future__ import annotations

import pytest

from tests.support import (
    collect_multiset,
    make_company_df,
    get_executed_plan,
    make_trip_log_df,
)
from tripmart.operators import skew
from tripmart.reports import reliability
from tripmart.runtime import materialize

# Synthetic test record.
TRIP = {
    "viagem": "02/01/2025",
    "linha": "10",
    "veiculo": "7",
    "saida": "08:00",
    "extensao": "1000",
}


def test_failure_intervals_span_days_and_materialize_only_segments(
    spark, join_mode, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df, purpose):
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    trips = [
        {
            "viagem": f"0{day}/01/2025",
            "linha": "100",
            "veiculo": "7",
            "saida": f"{hour}:00",
            "empresa_operadora": "1" if day == 1 else str(hour),
            "extensao": "1000",
        }
        for day in (1, 2, 3)
        for hour in range(10, 20)
    ]
    interrupted_trip = {
        **trips[14],
        "linha": "200",
        "ocorrencia": "VI",
        "extensao": "-5",
    }
    trip_log_df = make_trip_log_df(spark, [*trips, trips[0], interrupted_trip])
    monkeypatch.setattr(reliability, "materialize", materialize_spy)
    intervals_df = reliability.failure_intervals(
        trip_log_df, make_company_df(spark, ("1", "Alfa"), ("19", "Beta"))
    )
    assert collect_multiset(intervals_df) == collect_multiset(
        [("7", "1", 15, True), ("7", "UNKNOWN", 15, False)]
    )
    assert [
        df.filter("empresa_operadora = '1'").count() for df in materialized_dfs
    ] == [1]


@pytest.fixture
def plan_of_stretches(spark, tmp_path, monkeypatch):
    """Provide a helper that writes trips to Parquet and returns their segment aggregation plan."""
    plans = []

    def materialize_spy(df, purpose):
        plans.append(get_executed_plan(df))
        return materialize(df, purpose)

    def get_plan(trips):
        make_trip_log_df(spark, trips).write.parquet(str(tmp_path / "log"))
        reliability.failure_intervals(
            spark.read.parquet(str(tmp_path / "log")), make_company_df(spark)
        )
        return plans[-1]

    monkeypatch.setattr(reliability, "materialize", materialize_spy)
    return get_plan


def test_plan_shuffles_and_sorts_once_and_prunes_remarks_column(plan_of_stretches):
    plan = plan_of_stretches([TRIP])
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert "observacao" not in plan


def test_hot_trip_key_is_deduplicated_before_shuffle(plan_of_stretches):
    plan = plan_of_stretches([TRIP] * (skew.SKEW_THRESHOLD_ROWS + 1))
    assert "WindowGroupLimit" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize("hot", [False, True])
def test_skewed_and_default_paths_agree_on_duplicates_ties_and_nulls(
    spark, monkeypatch, hot
):
    overrides = [
        {},
        {},
        {"linha": None},
        {"linha": None},
        {"linha": ""},
        {"veiculo": None},
        {"viagem": None},
        {"viagem": "2/1/2025"},
        {"saida": "8:00"},
        {"veiculo": "8", "tipo_dia": "2"},
        {"veiculo": "8", "tipo_dia": "1", "extensao": "5000", "ocorrencia": "VI"},
        {"veiculo": "9", "ocorrencia": "VI", "data_fechamento": "31/02/2025 09:00"},
        {"veiculo": "9", "extensao": None, "data_fechamento": "03/01/2025 09:00"},
        {"veiculo": "", "total_usuarios": "1", "observacao": "b"},
        {"veiculo": "", "total_usuarios": "2", "observacao": "a", "ocorrencia": "VI"},
    ]
    monkeypatch.setattr(reliability, "has_hot_key", lambda *_: hot)
    trip_log_df = make_trip_log_df(spark, [TRIP | override for override in overrides])
    intervals_df = reliability.failure_intervals(
        trip_log_df, make_company_df(spark)
    ).drop("codigo_empresa")
    assert collect_multiset(intervals_df) == collect_multiset(
        [("7", 3, False), ("8", 5, True), ("9", 0, False), ("", 1, False)]
    )
