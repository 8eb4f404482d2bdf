"""Tests that trip-level sort and hash jobs scale task count, not task size, with input size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import collect_multiset, make_company_df, make_df, settings
from tripmart import runtime
from tripmart.functions import trip
from tripmart.layout import COMPANY_LIST, TRIP_LOG
from tripmart.queries import QUERIES

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
TASK_BYTES = 4096


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory) -> str:
    """Write a synthetic export whose trip log is several times larger than ``TASK_BYTES``."""
    folder = tmp_path_factory.mktemp("export")
    trip_index = F.col("id") % 1500
    column_exprs = {
        "viagem": F.format_string("%02d/01/2025", trip_index % 7 + 1),
        "empresa_operadora": trip_index % 3,
        "veiculo": F.md5((trip_index % 500).cast("string")),
        "saida": F.format_string("08:%02d", trip_index % 60),
        "chegada": F.lit("09:30"),
        "extensao": F.col("id"),
        "ocorrencia": F.when(trip_index % 11 == 0, "VI"),
    }
    columns = (
        column_exprs.get(name, F.lit(None)).cast("string").alias(name)
        for name in trip.COLUMNS
    )
    tables = {
        TRIP_LOG: spark.range(2000, numPartitions=1).select(*columns),
        COMPANY_LIST: make_company_df(spark, ("1", "Alfa")),
        "dim_empresa_anterior": make_df(
            spark, "sk_empresa long, codigo_empresa string", [(1, "1")]
        ),
        "bronze_files": make_df(
            spark, "dataset string, run_id string, file_name string", []
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "company_peak_fleet",
        "unique_key_check",
        "duplicate_keys_top50",
        "fleet_reliability_curves",
        "trips_dedupe_latest",
    ],
)
def test_large_input_uses_more_partitions_with_same_results(
    spark, export, monkeypatch, name
):
    expected = collect_multiset(QUERIES[name](spark, export))
    monkeypatch.setattr(runtime, "TASK_BYTES", TASK_BYTES)
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": 512}
    ):
        result_df = QUERIES[name](spark, export)
    assert expected and collect_multiset(result_df) == expected

    session = result_df.sparkSession
    trips_df = session.read.parquet(f"{export}/{TRIP_LOG}.parquet")
    assert trips_df.rdd.getNumPartitions() > 4
    assert trips_df.distinct().rdd.getNumPartitions() > 8


def test_sized_session_inherits_config_without_modifying_parent(
    spark, export, monkeypatch
):
    trips_df = spark.read.parquet(f"{export}/{TRIP_LOG}.parquet")
    assert runtime.session_sized_for(trips_df) is spark

    monkeypatch.setattr(runtime, "TASK_BYTES", TASK_BYTES)
    with settings(
        spark,
        {"spark.sql.session.timeZone": "Asia/Tokyo", MAX_PARTITION_BYTES_KEY: "1k"},
    ):
        conf_before = spark.conf.getAll
        sized_session = runtime.session_sized_for(trips_df)
        assert spark.conf.getAll == conf_before
    assert sized_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert sized_session.conf.get(MAX_PARTITION_BYTES_KEY) == "1024"


def test_doubling_weight_doubles_shuffle_partitions(spark, export, monkeypatch):
    trips_df = spark.read.parquet(f"{export}/{TRIP_LOG}.parquet")
    monkeypatch.setattr(runtime, "TASK_BYTES", TASK_BYTES)
    sessions = (runtime.session_sized_for(trips_df, weight) for weight in (1, 2))
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    baseline, doubled = (int(session.conf.get(conf_key)) for session in sessions)
    assert doubled // 2 == baseline
