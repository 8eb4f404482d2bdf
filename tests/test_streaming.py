"""Tests for streaming crash recovery and late or out-of-order input."""

from __future__ import annotations

import os
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    NOW,
    collect_multiset,
    make_company_df,
    hash_key,
    make_trip_log_df,
    utc_datetime,
    write_raw,
)
from tripmart import layout
from tripmart.plans import gold, silver
from tripmart.streaming import batches, day_close, loads, monitors

FIRST_TRIP = {"viagem": "01/03/2025", "linha": "10", "veiculo": "7", "saida": "08:00"}
FIRST_TRIP |= {
    "empresa_operadora": "1",
    "extensao": "500",
    "data_fechamento": "02/03/2025 09:00",
}
CORRECTED_TRIP = FIRST_TRIP | {
    "ocorrencia": "VI",
    "data_fechamento": "03/03/2025 09:00",
}
EARLIER_TRIP = FIRST_TRIP | {
    "viagem": "01/02/2025",
    "linha": "20",
    "total_usuarios": "30",
}
EARLIER_TRIP |= {"ocorrencia": "VN"}
MARCH_1 = utc_datetime(2025, 3, 1, 8)
FEBRUARY_1 = utc_datetime(2025, 2, 1, 8)
HOUR = timedelta(hours=1)


def crash_before_checkpoint_commit(stream, lake, monkeypatch):
    """Run a stream that fails after the table write but before the checkpoint commit."""
    original_start = batches.start

    def start_with_failure(lake, name, stream_df, write_batch, *args, **kwargs):
        def write_then_fail(batch_df, batch_name):
            write_batch(batch_df, batch_name)
            raise OSError("stopped on purpose")

        return original_start(lake, name, stream_df, write_then_fail, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(batches, "start", start_with_failure)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            stream(lake).awaitTermination()


@pytest.mark.parametrize(
    ("stream", "read", "columns", "expected"),
    [
        pytest.param(
            loads.load_fact,
            lambda lake: lake.table(layout.FACT_TRIPS).read(),
            "sk_data sk_empresa",
            [(20250301, hash_key("1"))] * 2 + [(20250201, hash_key("1"))],
            id="fact_load",
        ),
        pytest.param(
            loads.upsert_trips,
            loads.current_trips,
            "linha ocorrencia",
            [("10", "VI"), ("20", "VN")],
            id="trip_upsert",
        ),
        pytest.param(
            monitors.total_company_days,
            monitors.company_days,
            "day codigo_empresa trips failed riders",
            [(MARCH_1.date(), "1", 2, 1, 0), (FEBRUARY_1.date(), "1", 1, 1, 30)],
            id="company_days",
        ),
        pytest.param(
            monitors.watch_lines,
            monitors.line_windows,
            "linha window_start trips failed",
            [("10", MARCH_1 - offset * HOUR, 2, 1) for offset in range(3)]
            + [("20", FEBRUARY_1 - offset * HOUR, 1, 1) for offset in range(3)],
            id="line_windows",
        ),
        pytest.param(
            partial(
                monitors.watch_lines, rule=monitors.AlertRule(hours=1, min_failed=1)
            ),
            lambda lake: lake.table(layout.LINE_ALERTS).read(),
            "linha window_start trips failed",
            [("10", MARCH_1, 1, 1), ("20", FEBRUARY_1, 1, 1)],
            id="line_alerts",
        ),
        pytest.param(
            monitors.track_vehicles,
            monitors.vehicle_status,
            "veiculo trips metres last_start last_line last_failure",
            [("7", 3, 1500, MARCH_1, "10", MARCH_1)],
            id="vehicle_status",
        ),
    ],
)
def test_replayed_batch_of_late_records_is_counted_once(
    spark, lake, monkeypatch, stream, read, columns, expected
):
    companies_df = make_company_df(spark, ("1", "Alfa"))
    lake.bronze(layout.COMPANY_LIST).write(companies_df, NOW)
    gold.publish_companies(lake, NOW, silver.COMPANIES.project(companies_df))

    batches.land_trips(lake, make_trip_log_df(spark, [CORRECTED_TRIP]))
    stream(lake).awaitTermination()
    batches.land_trips(lake, make_trip_log_df(spark, [FIRST_TRIP, EARLIER_TRIP]))
    crash_before_checkpoint_commit(stream, lake, monkeypatch)
    batches.land_trips(lake, make_trip_log_df(spark, []))
    stream(lake).awaitTermination()
    assert collect_multiset(read(lake).select(columns.split())) == collect_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("stream", "table", "read"),
    [
        (loads.upsert_trips, layout.CURRENT_TRIPS, loads.current_trips),
        (monitors.watch_lines, layout.LINE_HOURS, monitors.line_windows),
        (monitors.track_vehicles, layout.VEHICLE_STATUS, monitors.vehicle_status),
    ],
)
def test_late_record_adds_one_stored_row_until_compaction(
    spark, lake, monkeypatch, stream, table, read
):
    def ingest_and_count_rows(trips):
        batches.land_trips(lake, make_trip_log_df(spark, trips))
        stream(lake).awaitTermination()
        files = Path(lake.root, table.folder).rglob("*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    monkeypatch.setattr(batches, "COMPACT_EVERY", 3)
    assert (
        ingest_and_count_rows(
            [FIRST_TRIP | {"linha": str(n + 3), "veiculo": str(n)} for n in range(200)]
        )
        == 200
    )
    assert ingest_and_count_rows([CORRECTED_TRIP]) == 201
    rows_before = collect_multiset(read(lake))
    ingest_and_count_rows([])
    assert lake.table(table).read().count() == 200
    assert collect_multiset(read(lake)) == rows_before


def test_ingests_each_csv_file_once_regardless_of_name_or_mtime(lake, monkeypatch):
    def land_files(*file_names):
        write_raw(
            lake,
            layout.TRIP_LOG,
            dict.fromkeys(file_names, "Any;Header\n01/03/2025;10\n"),
        )

    land_files("a.csv", "b [1].csv", "c.txt")
    crash_before_checkpoint_commit(loads.ingest_csv, lake, monkeypatch)
    land_files("d.csv")
    os.utime(Path(lake.root, "raw", layout.TRIP_LOG, "d.csv"), (10**9, 10**9))
    query = loads.ingest_csv(lake, interval="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    expected = [
        (name, 20250301, "10", None, None) for name in ("a.csv", "b [1].csv", "d.csv")
    ]
    assert collect_multiset(lake.table(layout.LANDED_TRIPS).read()) == collect_multiset(
        expected
    )


def test_only_newer_complete_snapshots_update_dimension(spark, lake, monkeypatch):
    snapshots = lake.bronze(layout.COMPANY_LIST)
    loads.sync_companies(lake).awaitTermination()
    assert lake.company_dimension().isEmpty()

    snapshots.write(
        make_company_df(spark, ("1", "Alfa"), ("2", "Beta")), utc_datetime(2025, 1, 1)
    )
    loads.sync_companies(lake).awaitTermination()
    snapshots.write(
        make_company_df(spark, ("2", "Beta Nova")), utc_datetime(2025, 3, 1)
    )
    crash_before_checkpoint_commit(loads.sync_companies, lake, monkeypatch)
    snapshots.write(make_company_df(spark, ("3", "Older")), utc_datetime(2025, 2, 1))
    incomplete_run = snapshots.run_folder("2025-04-01T00-00-00Z")
    make_company_df(spark, ("4", "Unfinished")).write.parquet(incomplete_run.uri)
    loads.sync_companies(lake).awaitTermination()

    names_df = lake.company_dimension().select(
        "nome_empresa", layout.GOLD_TIMESTAMP_COLUMN
    )
    expected = [
        (name, utc_datetime(2025, 3, 1))
        for name in ("Beta Nova", "Empresa Desconhecida")
    ]
    assert collect_multiset(names_df) == collect_multiset(expected)


def test_publishes_day_once_and_diverts_late_records(spark, lake, monkeypatch):
    def land_batch(*days_and_close_times):
        trips = [
            {
                "viagem": f"{day}/03/2025",
                "data_fechamento": closed_at,
                "total_usuarios": "5",
            }
            for day, closed_at in days_and_close_times
        ]
        batches.land_trips(lake, make_trip_log_df(spark, trips))

    stream = partial(
        day_close.close_days,
        lateness=timedelta(days=2),
        clock=utc_datetime(2025, 3, 20),
    )
    land_batch(
        ("01", "02/03/2025 09:00"),
        ("01", "03/03/2025 23:59"),
        ("30", "31/03/2025 09:00"),
    )
    stream(lake).awaitTermination()
    assert lake.table(layout.CLOSED_DAYS).read().isEmpty()

    land_batch(
        ("01", None),
        ("01", "04/03/2025 00:00"),
        ("03", "04/03/2025 00:00"),
        ("99", None),
    )
    crash_before_checkpoint_commit(stream, lake, monkeypatch)
    land_batch(("01", "02/03/2025 10:00"), ("03", "04/03/2025 10:00"))
    stream(lake).awaitTermination()

    assert collect_multiset(lake.table(layout.CLOSED_DAYS).read()) == collect_multiset(
        [(date(2025, 3, 1), 3, 0, 15)]
    )
    assert collect_multiset(
        lake.table(layout.LATE_TRIPS).read().select("data_fechamento", "reason")
    ) == collect_multiset(
        [
            ("04/03/2025 00:00", "closed_late"),
            ("02/03/2025 10:00", "arrived_late"),
            (None, "no_day"),
        ]
    )
    assert collect_multiset(
        day_close.day_report(lake).select("day", "status", "trips", "late_trips")
    ) == collect_multiset(
        [
            (date(2025, 3, 1), "published", 3, 2),
            (date(2025, 3, 3), "open", 2, 0),
            (date(2025, 3, 30), "open", 1, 0),
            (None, "diverted", 0, 1),
        ]
    )
