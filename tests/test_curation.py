"""Test cleaning and deduplication of trip history records. All records are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOW,
    collect_multiset,
    make_company_df,
    write_raw_datasets,
    get_executed_plan,
    hash_key,
    settings,
    make_trip_log_df,
)
from tripmart import layout
from tripmart.plans import curation
from tripmart.plans.curation import (
    publish_trip_history,
    get_rejected_records,
    trip_history,
)
from tripmart.sources.lake import Lake

TRIP = {"viagem": "02/01/2025", "linha": "10A", "veiculo": "7", "saida": "08:00"}


def seed_lake(lake, snapshot_trips, raw_lines):
    """Write ``snapshot_trips`` to a bronze snapshot and ``raw_lines`` to a raw CSV file."""
    lake.bronze(layout.TRIP_LOG).write(
        make_trip_log_df(lake.spark, snapshot_trips), NOW
    )
    lake.bronze(layout.COMPANY_LIST).write(
        make_company_df(lake.spark, ("1", "Alfa")), NOW
    )
    write_raw_datasets(
        lake, **{layout.TRIP_LOG: "\n".join(["Viagem;Linha;Veiculo;Saida", *raw_lines])}
    )


def test_deduplication_keeps_latest_record_and_breaks_ties_ascending_nulls_last(
    spark, join_mode
):
    overrides = [
        {"empresa_operadora": "0"},
        {
            "empresa_operadora": "012",
            "linha": " 10a",
            "data_fechamento": "03/01/0001 09:00",
        },
        {"linha": "éa", "viagem": "2025-01-02"},
        {"linha": "éA", "ocorrencia": "\U0010ffff"},
        {"linha": "3", "ocorrencia": "1"},
        {"linha": "3", "ocorrencia": ""},
        {"linha": "4", "ocorrencia": "1"},
        {"linha": " "},
        {"saida": "24:00"},
        {"linha": None, "viagem": "30/02/2025"},
    ]
    trips_df = make_trip_log_df(spark, [{**TRIP, **override} for override in overrides])
    history_df = trip_history(
        trips_df, make_company_df(spark, ("12", "Alfa"), (None, "Sem"))
    )
    assert collect_multiset(
        history_df.select("linha", "sk_empresa", "ocorrencia", "records")
    ) == collect_multiset(
        [
            ("10A", hash_key("12"), None, 2),
            ("éA", -1, "\U0010ffff", 2),
            ("3", -1, "", 2),
            ("4", -1, "1", 1),
        ]
    )
    reasons_df = get_rejected_records(trips_df).select("reason")
    assert collect_multiset(reasons_df) == collect_multiset(
        [("no_line",), ("no_start",), ("no_start,no_line",)]
    )


def test_parses_closing_times_once_and_broadcasts_large_company_list(spark, tmp_path):
    make_trip_log_df(spark, [TRIP]).write.parquet(str(tmp_path / "log"))
    companies_df = spark.range(20_000).select(
        F.col("id").cast("string").alias("tipo_de_dia")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "150k"}):
        history_df = trip_history(
            spark.read.parquet(str(tmp_path / "log")), companies_df
        )
        assert "BroadcastHashJoin" in get_executed_plan(history_df)
    optimized_plan = history_df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized_plan.count("RLIKE(data_fechamento") == 1


def test_snapshot_is_scanned_once_for_rejects_and_once_for_history(
    spark, lake, monkeypatch
):
    seed_lake(lake, [TRIP] * 10, [])
    snapshots = {
        name: lake.snapshot(name) for name in (layout.TRIP_LOG, layout.COMPANY_LIST)
    }
    trips_df = snapshots[layout.TRIP_LOG]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    snapshots[layout.TRIP_LOG] = trips_df.mapInArrow(count_rows, trips_df.schema)
    monkeypatch.setattr(Lake, "snapshot", lambda _lake, name: snapshots[name])
    publish_trip_history(lake, lake)
    assert rows_read.value == 2 * 10


@pytest.mark.parametrize(
    ("stored", "delivered", "history", "rejects"),
    [
        pytest.param([], [], [], [], id="empty"),
        pytest.param(
            [{}, {}], [";;;"], [], ["snapshot"] * 2 + ["delivery.csv"], id="all_null"
        ),
        pytest.param(
            [TRIP, TRIP, TRIP | {"veiculo": None}, TRIP | {"linha": None}],
            ["2025-01-02;10a;7;08:00", "02/01/2025;10A; ;08:00"],
            [("7", 3), (None, 2)],
            ["snapshot"],
            id="repeats",
        ),
    ],
)
def test_history_and_rejects_reconcile_with_input(
    lake, stored, delivered, history, rejects
):
    seed_lake(lake, stored, delivered)
    publish_trip_history(lake, lake)
    assert collect_multiset(
        lake.table(layout.TRIP_HISTORY).read().select("veiculo", "records")
    ) == collect_multiset(history)
    assert collect_multiset(
        lake.table(layout.REJECTED_RECORDS).read().select("origin")
    ) == collect_multiset(zip(rejects))


def test_history_is_not_published_on_record_count_mismatch(lake, monkeypatch):
    def build_incomplete_history(records_df, companies_df):
        return trip_history(records_df, companies_df).filter("linha = '10A'")

    seed_lake(lake, [TRIP], ["02/01/2025;20;7;08:00"])
    monkeypatch.setattr(curation, "trip_history", build_incomplete_history)
    with pytest.raises(curation.RecordCountMismatchError, match="1 of 2"):
        publish_trip_history(lake, lake)
    assert not lake.table(layout.TRIP_HISTORY).exists()
