"""End-to-end tests for the lake refresh (raw files to star schema) and subsequent maintenance."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import (
    NOW,
    RUN_ID,
    collect_multiset,
    write_raw_datasets,
    with_failing_column,
    get_file_mtimes,
    make_df,
    hash_key,
    make_trip_log_df,
    write_raw,
)
from tripmart import cli, layout
from tripmart.operators.columns import ColumnError
from tripmart.operators.runs import Retention
from tripmart.plans import bronze, companies, gold, maintenance, refresh, silver
from tripmart.quality import checks
from tripmart.queries import QUERIES
from tripmart.sources.lake import Lake
from tripmart.sources.snapshots import NoSnapshotError

LATER = NOW + timedelta(days=1)
UNKNOWN = (-1, "UNKNOWN", "Empresa Desconhecida")
EXPECTED_FACT_ROWS = [
    *[(20250102, hash_key("1"), "100")] * 2,
    (20240229, hash_key("7"), "010A"),
    *[(20250103, -1, "100")] * 3,
    (None, hash_key("2"), "100"),
    (20250104, -1, "200"),
]


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("refreshed")))
    write_raw_datasets(lake)
    refresh.refresh(lake, clock=NOW)
    return lake


@pytest.fixture
def loaded(lake, refreshed):
    """Return a copy of the refreshed lake at a location not yet registered in the catalog."""
    shutil.copytree(refreshed.root, lake.root)
    return lake


def stored(lake, table):
    return collect_multiset(lake.table(table).read().drop(layout.GOLD_TIMESTAMP_COLUMN))


def make_dimension_row(code, name):
    return (hash_key(code), code, name)


def write_silver_companies(lake, *company_rows):
    df = make_df(lake.spark, "codigo_empresa int, nome_empresa string", company_rows)
    lake.table(layout.SILVER_COMPANIES).replace(df)


def command(lake, name, *args):
    cli.run(lake.spark, cli.parse([name, lake.root, *args]))


def test_initial_refresh_populates_all_layers(loaded):
    assert loaded.snapshot(layout.TRIP_LOG).columns[-2:] == [
        "extra",
        layout.BRONZE_TIMESTAMP_COLUMN,
    ]
    assert stored(loaded, layout.SILVER_DAY_TYPES) == collect_multiset(
        [(8, "Dia útil"), (1, "Domingo"), (None, "Feriado")]
    )
    assert stored(loaded, layout.SILVER_CAUSES) == collect_multiset(
        [
            (1, "Viagem Não Realizada", "Pane"),
            (2, "Viagem Interrompida", "Obra"),
            (3, "Desconhecido", "Outro"),
            (None, "Desconhecido", None),
        ]
    )
    assert stored(loaded, layout.DIM_COMPANY) == collect_multiset(
        [
            make_dimension_row("1", "Alfa"),
            make_dimension_row("2", "Beta"),
            make_dimension_row("7", "Gama"),
            (42, None, "Sem"),
            UNKNOWN,
        ]
    )
    assert collect_multiset(loaded.table(layout.FACT_TRIPS).read()) == collect_multiset(
        (*row, NOW) for row in EXPECTED_FACT_ROWS
    )
    assert loaded.spark.sql(f"SHOW PARTITIONS {layout.FACT_TRIPS.name}").count() == 5


def test_second_refresh_runs_layer_by_layer_in_new_sessions(spark, loaded):
    write_raw_datasets(
        loaded,
        empresa_operadora="Tipo de Dia;Descricao\n1;Alfa Nova\n2;\n3;Delta\n",
        mapa_controle_operacional="Viagem;Linha;Empresa Operadora;Tipo Dia\n05/01/2025;1;7;8\n",
    )
    for layer in ("Bronze", "silver", "GOLD"):
        other_zones = [
            zone for zone in ("raw", *refresh.LAYERS) if zone != layer.lower()
        ]
        mtimes_before = [get_file_mtimes(loaded, zone) for zone in other_zones]
        refresh.refresh(replace(loaded, spark=spark.newSession()), layer, LATER)
        assert [get_file_mtimes(loaded, zone) for zone in other_zones] == mtimes_before

    expected = [
        make_dimension_row("1", "Alfa Nova"),
        make_dimension_row("2", None),
        make_dimension_row("3", "Delta"),
        UNKNOWN,
    ]
    assert collect_multiset(loaded.company_dimension()) == collect_multiset(
        (*row, LATER) for row in expected
    )
    assert stored(loaded, layout.FACT_TRIPS) == collect_multiset([(20250105, -1, "1")])
    change_counts_df = (
        QUERIES["company_snapshot_changes"](spark, loaded.root)
        .groupBy("change")
        .count()
    )
    assert collect_multiset(change_counts_df) == collect_multiset(
        [("insert", 4), ("rename", 2), ("delete", 1)]
    )


def test_empty_company_source_leaves_only_unknown_member(loaded):
    write_silver_companies(loaded)
    for _ in range(2):
        gold.publish_companies(loaded, LATER)
        assert stored(loaded, layout.DIM_COMPANY) == collect_multiset([UNKNOWN])


@pytest.mark.parametrize(
    "by_hand",
    [
        [],
        [(-1, "N/D", "renamed")],
        [(-1, "1", "given a listed code")],
        [(5, "UNKNOWN", "rekeyed")],
    ],
)
def test_company_sync_repairs_unknown_member_and_is_idempotent(spark, by_hand):
    initial_rows = [(*row, NOW) for row in [(9, None, "old"), *by_hand]]
    source_df = make_df(
        spark, "codigo_empresa int, nome_empresa string", [(1, "Alfa"), (None, "Sem")]
    )
    expected = [
        (*row, LATER)
        for row in (make_dimension_row("1", "Alfa"), (42, None, "Sem"), UNKNOWN)
    ]
    for dimension_rows in (initial_rows, expected):
        merged_df = companies.synchronize(
            make_df(spark, companies.SCHEMA, dimension_rows), source_df, LATER
        )
        assert collect_multiset(merged_df) == collect_multiset(expected)


def test_duplicate_company_code_fails_checks_without_duplicating_trips(loaded, capsys):
    command(loaded, "check")
    dimension = loaded.table(layout.DIM_COMPANY)
    dimension.append(dimension.read().filter("codigo_empresa = '1'"), "by-hand")
    refresh.refresh(loaded, "gold", LATER)
    assert stored(loaded, layout.FACT_TRIPS) == collect_multiset(EXPECTED_FACT_ROWS)
    message = "dim_empresa.sk_empresa is not unique: 6 rows, 5 distinct"
    with pytest.raises(checks.CheckFailedError, match=message):
        command(loaded, "check")
    assert str(hash_key("1")) in capsys.readouterr().out


def test_unknown_layer_fails_before_any_write(lake):
    with pytest.raises(ValueError, match="Unknown layer 'platinum'"):
        refresh.refresh(lake, "platinum")
    with pytest.raises(SystemExit):
        cli.parse(["refresh", lake.root, "--layer", ""])
    assert not Path(lake.root).exists()


def test_ingest_writes_manifest_of_expired_runs(loaded):
    short_retention_lake = replace(loaded, retention=Retention(days=0, min_runs=1))
    bronze.ingest(short_retention_lake, layout.DAY_TYPE_LIST, LATER)
    store = short_retention_lake.bronze(layout.DAY_TYPE_LIST)
    (manifest,) = store.folder.glob("expired/*")
    assert manifest.read_text() == f"{store.run_folder(RUN_ID)}\n"
    assert short_retention_lake.unused_folders(LATER) == [store.run_folder(RUN_ID)]


def test_cli_refreshes_from_persisted_state_in_new_spark_application(loaded, tmp_path):
    write_silver_companies(loaded, (99, "Nova"))
    env = os.environ | {
        "PYTHONPATH": str(Path(cli.__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell",
    }
    args = [sys.executable, "-m", "tripmart", "refresh", loaded.root, "--layer", "gold"]
    subprocess.run(args, env=env, cwd=tmp_path, check=True, timeout=600)
    assert stored(loaded, layout.DIM_COMPANY) == collect_multiset(
        [make_dimension_row("99", "Nova"), UNKNOWN]
    )
    assert stored(loaded, layout.FACT_TRIPS)[20250103, hash_key("99"), "100"] == 1


def test_lake_rejects_root_with_glob_pattern(spark, tmp_path):
    with pytest.raises(ValueError, match="glob pattern"):
        Lake(spark, str(tmp_path / "lake [1]"))


def test_silver_refresh_requires_bronze_snapshot(lake):
    with pytest.raises(NoSnapshotError):
        refresh.refresh(lake, "silver")


def test_refresh_stops_at_first_error_and_keeps_committed_tables(loaded):
    write_raw_datasets(
        loaded,
        empresa_operadora="Tipo de Dia;Descricao\n5;Nova\n",
        mapa_controle_operacional="Viagem;Linha\n05/01/2025;1\n",
    )
    gold_mtimes = get_file_mtimes(loaded, "gold")
    with pytest.raises(ColumnError, match=r"\['empresa_operadora', 'tipo_dia'\]"):
        command(loaded, "workflow", "--clock", "2026-02-21T12:00", "--waits")
    assert stored(loaded, layout.SILVER_COMPANIES) == collect_multiset([(5, "Nova")])
    assert loaded.table(layout.SILVER_TRIPS).read().count() == len(EXPECTED_FACT_ROWS)
    assert get_file_mtimes(loaded, "gold") == gold_mtimes


@pytest.mark.parametrize(
    ("failures", "steps", "waits"),
    [
        ({}, "bronze silver gold", []),
        ({"bronze": 1, "gold": 2}, "bronze bronze silver gold gold gold", [10, 10, 20]),
        ({"silver": 3}, "bronze silver silver silver error", [10, 20]),
    ],
)
def test_failed_steps_are_retried_up_to_twice(
    lake, monkeypatch, failures, steps, waits
):
    executed_steps, delays, clocks = [], [], set()
    monkeypatch.setattr(refresh.time, "sleep", delays.append)

    def run_step(_lake, layer, clock):
        executed_steps.append(layer)
        clocks.add(clock)
        if executed_steps.count(layer) <= failures.get(layer, 0):
            raise OSError("stopped on purpose")

    try:
        refresh.refresh_with_retries(lake, run_step=run_step)
    except OSError:
        executed_steps.append("error")
    assert (
        executed_steps,
        [delay for delay in delays if delay >= 10],
        len(clocks),
    ) == (steps.split(), waits, 1)


def test_incremental_load_and_rekey_match_full_rebuild(spark, loaded, tmp_path):
    late_trips = [{"viagem": "29/02/2024", "linha": "9", "empresa_operadora": "99"}] * 2
    make_trip_log_df(spark, late_trips).write.parquet(str(tmp_path / "late"))
    for _ in range(2):
        command(loaded, "load", str(tmp_path / "late"), "--batch", "late")
    write_silver_companies(loaded, (1, "Alfa"), (7, "Gama"), (99, "Nova"))
    gold.publish_companies(loaded, LATER)

    drift_df = maintenance.rekey_fact(loaded, LATER)
    assert collect_multiset(drift_df) == collect_multiset(
        [(20240229, 2, 0, 0), (20250103, 1, 0, 0), (None, 0, 1, 0)]
    )
    assert len(list(Path(loaded.root).glob("gold/fato_viagem/*/sk_data=20250102"))) == 1
    assert maintenance.rekey_fact(loaded, LATER).isEmpty()

    rekeyed_rows = stored(loaded, layout.FACT_TRIPS)
    gold.publish_fact(loaded, LATER)
    assert rekeyed_rows == stored(loaded, layout.FACT_TRIPS)
    assert rekeyed_rows.total() == len(EXPECTED_FACT_ROWS) + 2


def late_trips(spark):
    return make_trip_log_df(
        spark, [{"viagem": "29/02/2024", "linha": "9", "empresa_operadora": "1"}] * 2
    )


def test_batch_dropped_by_refresh_can_be_reloaded(spark, loaded):
    fact = loaded.table(layout.FACT_TRIPS)
    maintenance.load_trips(loaded, late_trips(spark), "b1", NOW)
    silver.TRIPS.publish(loaded)
    gold.publish_fact(loaded, LATER)
    assert fact.read().count() == len(EXPECTED_FACT_ROWS)
    maintenance.load_trips(loaded, late_trips(spark), "b1", LATER)
    assert fact.read().count() == len(EXPECTED_FACT_ROWS) + 2


def test_retrying_interrupted_load_after_rebuild_adds_no_duplicates(spark, loaded):
    loaded.table(layout.SILVER_TRIPS).append(
        silver.TRIPS.project(late_trips(spark)), "b1", 2
    )
    gold.publish_fact(loaded, LATER)
    maintenance.load_trips(loaded, late_trips(spark), "b1", LATER)
    assert loaded.table(layout.FACT_TRIPS).read().count() == len(EXPECTED_FACT_ROWS) + 2


def test_incremental_load_is_visible_in_reports_audits_and_catalog(spark, loaded):
    maintenance.load_trips(loaded, late_trips(spark), "b1", NOW)
    report_df = QUERIES["trips_by_company_month"](spark, loaded.root)
    assert sum(row.trips for row in report_df.collect()) == len(EXPECTED_FACT_ROWS) + 2
    audit_df = checks.reconcile(loaded).filter("loaded_rows > 0 OR NOT balanced")
    assert collect_multiset(audit_df) == collect_multiset(
        [(layout.TRIP_LOG, 8, 8, 10, 10, 2, True)]
    )
    assert QUERIES["gold_fact_trips"](spark, loaded.root).count() == len(
        EXPECTED_FACT_ROWS
    )
    assert spark.table(layout.FACT_TRIPS.name).count() == len(EXPECTED_FACT_ROWS) + 2


def test_latest_snapshot_scan_ignores_corrupt_older_run(spark, loaded):
    older_run_dir = Path(
        loaded.root, "bronze", layout.COMPANY_LIST, "runs/2026-01-01T00-00-00Z"
    )
    older_run_dir.mkdir()
    for name in ("_SUCCESS", "part.parquet"):
        (older_run_dir / name).write_text("not data")
    assert QUERIES["latest_snapshot_scan"](spark, loaded.root).count() == 5


def test_hidden_raw_file_fails_refresh_before_any_write(lake):
    write_raw_datasets(lake)
    write_raw(lake, layout.TRIP_LOG, {"_late.csv": "Viagem\n02/01/2025\n"})
    with pytest.raises(ValueError, match="_late.csv"):
        refresh.refresh(lake)
    assert os.listdir(lake.root) == ["raw"]


def test_query_reads_raw_files_with_given_encoding(spark, lake, tmp_path):
    write_raw(
        lake,
        layout.DAY_TYPE_LIST,
        {"a.csv": "Tipo de Dia;Descricao\n8;Útil\n"},
        "latin-1",
    )
    output_path = str(tmp_path / "result")
    command(
        lake,
        "query",
        "bronze_day_types",
        "--encoding",
        "ISO-8859-1",
        "--output",
        output_path,
    )
    assert spark.read.parquet(output_path).first().descricao == "Útil"


def test_workflow_recovers_from_mid_write_failures(lake, monkeypatch):
    def fail_once(module, name):
        original = getattr(module, name)

        def inject_failure(*args):
            monkeypatch.setattr(module, name, original)
            return with_failing_column(original(*args))

        monkeypatch.setattr(module, name, inject_failure)

    write_raw_datasets(lake)
    fail_once(bronze, "stamp")
    fail_once(gold, "trip_fact")
    refresh.refresh_with_retries(lake, NOW, waits=[0])
    assert stored(lake, layout.FACT_TRIPS) == collect_multiset(EXPECTED_FACT_ROWS)


def test_upsert_preserves_trips_of_delisted_companies(loaded):
    write_silver_companies(loaded, (1, "Alfa"))
    command(loaded, "companies", "--keep-delisted")
    assert stored(loaded, layout.FACT_TRIPS) == collect_multiset(EXPECTED_FACT_ROWS)


def test_rekey_rejects_stale_fact_table(spark, loaded):
    silver.TRIPS.publish(loaded, make_trip_log_df(spark, [{"viagem": "02/01/2025"}]))
    with pytest.raises(maintenance.StaleFactError):
        maintenance.rekey_fact(loaded, LATER)
    assert stored(loaded, layout.FACT_TRIPS) == collect_multiset(EXPECTED_FACT_ROWS)


def test_validation_quarantines_invalid_trips_and_rerun_replaces_both_tables(
    loaded, capsys
):
    for _ in range(2):
        command(loaded, "publish", "validated_trips")
    accepted = collect_multiset(loaded.table(layout.ACCEPTED_TRIPS).read())
    quarantined = collect_multiset(
        loaded.table(layout.QUARANTINED_TRIPS).read().drop("reasons")
    )
    assert accepted.total() == 3
    assert accepted + quarantined == collect_multiset(loaded.snapshot(layout.TRIP_LOG))
    command(loaded, "unused")
    unused_folders = [Path(line) for line in capsys.readouterr().out.splitlines()]
    assert [folder.name[-9:] for folder in unused_folders[:2]] == ["000000001"] * 2
    assert [folder.parent.name for folder in unused_folders[2:]] == ["staging"] * 2


def test_audit_detects_missing_rows_and_integrity_violations(loaded):
    fact = loaded.table(layout.FACT_TRIPS)
    dimension = loaded.table(layout.DIM_COMPANY)
    fact.replace(fact.read().filter("codigo_linha <> '200'"))
    remaining_df = dimension.read().filter("codigo_empresa <> '1'")
    dimension.replace(remaining_df.union(remaining_df.filter("codigo_empresa = '2'")))

    unbalanced_df = checks.reconcile(loaded).filter("NOT balanced")
    assert collect_multiset(unbalanced_df) == collect_multiset(
        [(layout.TRIP_LOG, 8, 8, 8, 7, 0, False)]
    )
    violations_df = checks.count_integrity_violations(gold.Star.stored(loaded)).filter(
        "NOT passed"
    )
    assert dict(violations_df.select("rule", "failed_rows").collect()) == {
        "company_key_unique": 2,
        "trip_company_resolves": 2,
        "trip_company_known": 3,
        "trip_day_known": 1,
    }


def test_query_does_not_modify_lake(spark, loaded, tmp_path):
    mtimes_before = get_file_mtimes(loaded, "")
    output_path = str(tmp_path / "result")
    command(
        loaded,
        "query",
        "gold_fact_trips",
        "--output",
        output_path,
        "--clock",
        LATER.isoformat(),
    )
    assert collect_multiset(spark.read.parquet(output_path)) == collect_multiset(
        (*row, LATER) for row in EXPECTED_FACT_ROWS
    )
    assert get_file_mtimes(loaded, "") == mtimes_before
    with pytest.raises(SystemExit):
        command(loaded, "query", "gold_fact_trips", "--first-day", "2025-01-01")


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("bronze_trips", len(EXPECTED_FACT_ROWS)),
        ("stream_csv_ingest", len(EXPECTED_FACT_ROWS)),
        ("refresh_existing_lake", 5),
    ],
)
def test_queries_read_raw_files_in_place(spark, loaded, name, rows):
    mtimes_before = get_file_mtimes(loaded, "")
    assert QUERIES[name](spark, loaded.root).count() == rows
    assert get_file_mtimes(loaded, "") == mtimes_before


def test_stream_can_start_with_empty_landing_zone(spark, loaded, tmp_path):
    command(loaded, "stream", "fact_load")
    make_trip_log_df(spark, [{"viagem": "09/01/2025", "linha": "9"}]).write.parquet(
        str(tmp_path / "new")
    )
    command(loaded, "land", str(tmp_path / "new"))
    command(loaded, "stream", "fact_load")
    command(loaded, "compact")
    assert stored(loaded, layout.FACT_TRIPS) == collect_multiset(
        [*EXPECTED_FACT_ROWS, (20250109, -1, "9")]
    )
