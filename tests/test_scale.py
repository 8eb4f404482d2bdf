"""Tests for the physical plan properties that let the jobs scale on a large cluster."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import make_company_df, get_executed_plan, settings, make_trip_log_df
from tripmart.operators.intervals import find_overlapping_pairs
from tripmart.operators.lookup import lookup
from tripmart.operators.skew import SKEW_THRESHOLD_ROWS, has_hot_key
from tripmart.queries import QUERIES
from tripmart.reports.estimates import vehicle_sketches
from tripmart.runtime import materialize, scratch_folder, short_lived_results
from tripmart.sources.tables import StoredTable


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("trips_by_company_month", "viagem empresa_operadora"),
        ("top_lines_per_company", "viagem linha empresa_operadora"),
        ("line_daily_series", "viagem linha"),
        ("line_headways", "viagem linha saida ocorrencia"),
        ("company_peak_fleet", "viagem empresa_operadora veiculo saida chegada"),
    ],
)
def test_reports_scan_trip_log_once_and_parse_each_date_once(
    spark, data_dir, name, columns
):
    report_df = QUERIES[name](spark, str(data_dir / "sf0.001"))
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plan = get_executed_plan(report_df)
    scans = re.findall(r"mapa_controle_operacional.*ReadSchema: struct<(.*)>", plan)
    assert scans == [",".join(f"{column}:string" for column in columns.split())]
    logical_plan = report_df._jdf.queryExecution().optimizedPlan().toString()
    assert logical_plan.count("RLIKE(viagem") == logical_plan.count("Relation [viagem")
    assert not re.search(
        "Python|CartesianProduct|NestedLoop|Exchange SinglePartition", plan
    )


def test_deduplication_applies_group_limit_before_single_shuffle(spark, data_dir):
    plan = get_executed_plan(
        QUERIES["trips_dedupe_latest"](spark, str(data_dir / "sf0.001"))
    )
    _, pre_shuffle_plan = plan.split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_lookup_broadcasts_small_dimension_without_shuffle(spark):
    plan = get_executed_plan(
        lookup(spark.range(1000), spark.range(9).withColumn("v", F.lit(1)), ["id"])
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_lookup_balances_hot_and_null_keys_without_broadcast(spark):
    id_col = F.col("id")
    join_key = F.when(id_col % 3 == 0, 7).when(id_col % 3 == 1, id_col)
    df = spark.range(60_000, numPartitions=64).select(join_key.alias("id"))
    dimension_df = spark.range(60_000).withColumn("double", id_col * 2)
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, no_broadcast_or_aqe):
        joined_df = lookup(df, dimension_df, ["id"]).filter(
            F.col("double").eqNullSafe(id_col * 2)
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 2 * 60_000 / len(partition_sizes)


def test_lookup_broadcasts_when_referenced_dimension_rows_fit_threshold(spark):
    df = spark.range(50_000).select((F.col("id") % 20).alias("id"))
    dimension_df = spark.range(50_000).withColumn(
        "name", F.sha1(F.col("id").cast("string"))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        plan = get_executed_plan(lookup(df, dimension_df, ["id"]))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_vehicle_sketches_aggregate_trips_before_join(spark):
    trips = [{"viagem": "02/01/2025", "empresa_operadora": "1", "veiculo": "7"}] * 50
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        sketches_df = vehicle_sketches(
            make_trip_log_df(spark, trips), make_company_df(spark, ("1", "Alfa"))
        )
        assert "veiculo" not in get_executed_plan(sketches_df)


def test_validation_joins_trip_log_in_single_write(spark, data_dir, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        QUERIES["trips_validate_quarantine"](spark, str(data_dir / "sf0.001"))
    assert sum("unknown_company" in plan for plan in plans) == 1


def test_overlap_join_balances_hot_key_across_partitions(spark):
    id_col = F.col("id")
    bus_col = F.when(id_col % 3 == 0, -1).otherwise(id_col % 500).alias("bus")
    trips_df = spark.range(30_000).select(
        bus_col, id_col.alias("start"), (id_col + 60).alias("end")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        pairs_df = find_overlapping_pairs(trips_df, "bus", bucket=60)
        partition_sizes = [
            size
            for _, size in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == sum(10_000 - offset for offset in range(1, 20))
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes) < 1.5 * sum(partition_sizes) / 8
    )


def test_skewed_partition_writes_multiple_files_and_small_partition_writes_one(
    spark, lake
):
    id_col = F.col("id")
    day_col = F.when(id_col % 100 == 0, id_col % 700).otherwise(1).cast("int")
    table = StoredTable("trial.days", lake.path("days"), "day")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        table.replace(spark.range(100_000, numPartitions=8).withColumn("day", day_col))
    assert len(list(Path(lake.root).glob("days/*/day=1/*.parquet"))) > 3
    assert len(list(Path(lake.root).glob("days/*/day=100/*.parquet"))) == 1
    for df in (table.read(), spark.table(table.name)):
        plan = get_executed_plan(df.filter("day = 100"))
        assert re.search(r"PartitionFilters: \[.*day#\d+ = 100", plan)


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {"spark.checkpoint.dir": tmp_path}):
            materialized_df = materialize(spark.range(3), "trial")
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
    assert materialized_df.count() == 3


def test_scope_exit_deletes_only_temporary_results_created_in_scope(spark):
    outer_df = materialize(spark.range(1), "trial")
    with short_lived_results():
        temporary_df, retained_df = (
            materialize(outer_df, "trial", lasting=flag) for flag in (False, True)
        )
    files = (
        df.inputFiles()[0].removeprefix("file://")
        for df in (outer_df, temporary_df, retained_df)
    )
    assert [Path(file).exists() for file in files] == [True, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "trial")


def test_hot_key_requires_high_row_count_and_share(spark):
    id_col = F.col("id")
    null_skewed_key = F.when(id_col % 5 > 0, id_col).alias("id")
    large_df = spark.range(200 * SKEW_THRESHOLD_ROWS)
    small_df = spark.range(SKEW_THRESHOLD_ROWS)
    assert has_hot_key(large_df.select(null_skewed_key), ["id"])
    for df in (large_df, small_df.select(null_skewed_key), small_df.limit(0)):
        assert not has_hot_key(df, ["id"])
