"""Tests for bronze snapshot selection, retention and cleanup."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.support import (
    NOW,
    RUN_ID,
    collect_multiset,
    with_failing_column,
    get_file_mtimes,
    make_df,
    utc_datetime,
)
from tripmart.functions.run_ids import format_run_id
from tripmart.layout import TRIP_LOG
from tripmart.operators import runs
from tripmart.quality.cleanup_trial import simulate_cleanup
from tripmart.quality.queries import bronze_zone_cleanup, snapshot_retention
from tripmart.sources.scratch import ScratchFolder
from tripmart.sources.snapshots import NoSnapshotError

LISTING_SCHEMA = "dataset string, run_id string, file_name string, size_bytes bigint"


def run_id_at_noon(day: int) -> str:
    return f"2026-02-{day:02d}T12-00-00Z"


def make_run(lake, run_id: str, *file_names: str) -> None:
    folder = Path(lake.root, "bronze/things/runs", run_id)
    folder.mkdir(parents=True)
    for name in file_names:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("" if name == "empty" else "not data")


def test_reads_only_latest_complete_run(spark, lake):
    store = lake.bronze("things")
    make_run(lake, run_id_at_noon(1), "_SUCCESS", "old.parquet")
    make_run(lake, run_id_at_noon(25), "unfinished.parquet")
    make_run(lake, "tmp", "_SUCCESS", "stray.parquet")
    make_run(lake, "2026-13-40T00-00-00Z", "_SUCCESS", "impossible.parquet")
    assert store.write(spark.range(2), NOW) == store.latest_run_id() == RUN_ID
    assert collect_multiset(store.read()) == collect_multiset([(0,), (1,)])
    with pytest.raises(NoSnapshotError):
        store.read(run_id_at_noon(25))


def test_read_raises_without_complete_run(spark, lake):
    store = lake.bronze("things")
    with pytest.raises(NoSnapshotError):
        store.read()
    with pytest.raises(Exception, match="stopped on purpose"):
        store.write(with_failing_column(spark.range(2)), NOW)
    with pytest.raises(NoSnapshotError):
        store.read()


def test_rerun_replaces_run_and_archives_previous_attempt(spark, lake):
    store = lake.bronze("things")
    store.write(spark.range(1), utc_datetime(2026, 2, 19, 12))
    store.write(spark.range(5), NOW)
    store.write(spark.range(1, 2), NOW)
    assert collect_multiset(store.read_history()) == collect_multiset(
        [(run_id_at_noon(19), 0), (RUN_ID, 1)]
    )
    assert spark.read.parquet(store.folder.glob("replaced/*")[0].pattern).count() == 5


def test_failed_rerun_preserves_complete_run(spark, lake):
    store = lake.bronze(TRIP_LOG)
    store.write(spark.range(1), utc_datetime(2026, 2, 19, 12))
    store.write(spark.range(5), NOW)
    with pytest.raises(Exception, match="stopped on purpose"):
        store.write(with_failing_column(spark.range(2)), NOW)
    assert store.read().count() == 5
    store.write(spark.range(2), NOW)
    assert "replaced" in {folder.parent.name for folder in lake.unused_folders(NOW)}


def test_lists_expired_runs_without_deleting_them(lake):
    store = lake.bronze("things")
    for day in (1, 2, 3):
        make_run(lake, run_id_at_noon(day), "_SUCCESS")
    make_run(lake, "1-stray", "_SUCCESS")
    assert store.list_expired(NOW, runs.Retention()) is None

    make_run(lake, run_id_at_noon(4), "unfinished.parquet")
    make_run(lake, run_id_at_noon(20), "_SUCCESS")
    mtimes_before = get_file_mtimes(lake, "bronze/things/runs")
    expired_uris = store.list_expired(NOW, runs.Retention()).read_text().splitlines()
    assert expired_uris == [store.run_folder(run_id_at_noon(day)).uri for day in (1, 4)]
    assert get_file_mtimes(lake, "bronze/things/runs") == mtimes_before


def test_retention_classifies_runs_and_selects_expired_files(spark, join_mode):
    just_before_cutoff = "2026-02-17T11-59-59Z"
    datasets = {
        "cutoff": ([20, 19, 18, 17], [just_before_cutoff]),
        "minimum": ([20, 10, 9], [run_id_at_noon(8)]),
        "few": ([2, 1], []),
        "future": ([25, 20, 19], [run_id_at_noon(1)]),
    }
    expected = [
        (name, run_id_at_noon(day), "keep")
        for name, (days, _) in datasets.items()
        for day in days
    ]
    expected += [
        (name, run_id, "expire")
        for name, (_, expired_ids) in datasets.items()
        for run_id in expired_ids
    ]
    expected += [
        ("few", "tmp", "ignore"),
        ("minimum", "2026-13-40T00-00-00Z", "ignore"),
    ]
    files = [
        (name, run_id, file, 1)
        for name, run_id, _ in expected
        for file in ("_SUCCESS", "data")
    ]
    for day, action in ((19, "keep"), (11, "expire")):
        files.append(("minimum", run_id_at_noon(day), "_temporary/0/_SUCCESS", 1))
        expected.append(("minimum", run_id_at_noon(day), action))

    listing_df = make_df(spark, LISTING_SCHEMA, files)
    decisions_df = runs.decide_retention(
        runs.catalog_runs(listing_df), NOW, runs.Retention()
    )
    assert collect_multiset(
        decisions_df.select(*runs.RUN_KEYS, "action")
    ) == collect_multiset(expected)
    expired_files = [file for file in files if (*file[:2], "expire") in expected]
    assert collect_multiset(
        runs.get_expired_files(listing_df, decisions_df)
    ) == collect_multiset(expired_files)


@pytest.mark.parametrize(
    "retention", [runs.Retention(), runs.Retention(0, 1), runs.Retention(5, 0)]
)
def test_retention_keeps_recent_or_minimum_runs_and_is_idempotent(spark, retention):
    rng, files, expected = random.Random(6), [], []
    for dataset in map(str, range(60)):
        ages = sorted(rng.sample(range(-2, 16), rng.randint(1, 8)))
        run_times = [NOW - timedelta(hours=12 * age) for age in ages]
        recent = [time for time in run_times if time >= retention.cutoff(NOW)]
        retained = (
            recent
            if len(recent) >= retention.min_runs
            else run_times[: retention.min_runs]
        )
        files += [(dataset, format_run_id(time), "_SUCCESS", 0) for time in run_times]
        expected += [(dataset, format_run_id(time)) for time in retained]

    remaining_df = runs.catalog_runs(make_df(spark, LISTING_SCHEMA, files))
    for _ in range(2):
        remaining_df = runs.decide_retention(remaining_df, NOW, retention).filter(
            "action = 'keep'"
        )
        assert collect_multiset(
            remaining_df.select(*runs.RUN_KEYS)
        ) == collect_multiset(expected)


def test_catalogs_runs_from_bronze_listing(spark, lake):
    lake.bronze("things").write(spark.range(9).coalesce(1), NOW)
    make_run(lake, "tmp", "stray.parquet")
    catalog_df = runs.catalog_runs(lake.bronze_listing()).drop("total_bytes")
    expected = [("things", RUN_ID, NOW, True, 2), ("things", "tmp", None, False, 1)]
    assert collect_multiset(catalog_df) == collect_multiset(expected)


def test_old_incomplete_runs_expire_and_are_listed_for_removal(spark, lake, tmp_path):
    make_run(lake, run_id_at_noon(1), "_temporary/0/part.parquet", ".hidden")
    make_run(lake, run_id_at_noon(2), "empty")
    make_run(lake, run_id_at_noon(3), "_SUCCESS")
    removal_list = str(tmp_path / "to-remove")
    assert collect_multiset(
        snapshot_retention(spark, lake.root, removal_list=removal_list)
    ) == collect_multiset(
        [
            ("things", run_id_at_noon(1), "expire", 16),
            ("things", run_id_at_noon(2), "expire", 0),
            ("things", run_id_at_noon(3), "keep", 0),
        ]
    )
    assert collect_multiset(
        spark.read.parquet(removal_list).select("run_id", "file_name")
    ) == collect_multiset(
        [
            (run_id_at_noon(1), "_temporary/0/part.parquet"),
            (run_id_at_noon(1), ".hidden"),
            (run_id_at_noon(2), "empty"),
        ]
    )


def test_simulated_cleanup_deletes_only_placeholder_files(spark, lake):
    make_run(lake, run_id_at_noon(1), "_temporary/0/part.parquet", "empty")
    make_run(lake, run_id_at_noon(3), "_SUCCESS")
    make_run(lake, "tmp", "stray")
    mtimes_before = get_file_mtimes(lake, "")
    remaining_df = bronze_zone_cleanup(spark, lake.root)
    assert collect_multiset(remaining_df) == collect_multiset(
        [("things", run_id_at_noon(3), "_SUCCESS"), ("things", "tmp", "stray")]
    )
    zone_path = Path(remaining_df.inputFiles()[0].removeprefix("file://")).parents[1]
    assert len(list(zone_path.glob("run=*"))) == 2
    assert get_file_mtimes(lake, "") == mtimes_before


def test_simulated_cleanup_avoids_per_file_work_on_driver(spark, tmp_path):
    files = [
        (str(n), run_id_at_noon(day), "_SUCCESS", 0)
        for n in range(20)
        for day in range(1, 6)
    ]
    make_df(spark, LISTING_SCHEMA, files).write.parquet(
        str(tmp_path / "bronze_files.parquet")
    )
    remaining_df = bronze_zone_cleanup(spark, str(tmp_path))
    assert collect_multiset(remaining_df) == collect_multiset(
        file[:3] for file in files if file[1] >= run_id_at_noon(3)
    )
    (listing_uri,) = remaining_df.inputFiles()
    placeholders = Path(listing_uri.removeprefix("file://")).parents[1].glob("run=*/*")
    assert [file.stat().st_size for file in placeholders] == [0] * 60


def test_sharded_cleanup_preserves_unsafe_names_and_duplicate_rows(spark):
    # Synthetic names, including invalid file names and path traversal attempts.
    names = [
        "../../x",
        ".hidden",
        "_a/b",
        "",
        "A",
        "a",
        "a",
        None,
        '+ %41"\\\n*',
        "é" * 3000,
    ]
    files = [
        (dataset, run_id, name, 7)
        for dataset in ("..", "a/b", "")
        for run_id in (run_id_at_noon(1), run_id_at_noon(19), "..")
        for name in names
    ]
    remaining_df = simulate_cleanup(
        make_df(spark, LISTING_SCHEMA, files), NOW, runs.Retention(), files_per_shard=25
    )
    assert collect_multiset(remaining_df) == collect_multiset(
        file for file in files if file[1] != run_id_at_noon(1)
    )
    zone_path = Path(remaining_df.inputFiles()[0].removeprefix("file://")).parents[2]
    assert len(list(zone_path.glob("shard=*"))) > 1
    assert [
        len(list(zone_path.glob(pattern))) for pattern in ("*/run=*", "*/run=*/*")
    ] == [6, 60]


@pytest.mark.parametrize(
    "files", [[], [("things", run_id_at_noon(1), "unfinished", 1)]]
)
def test_cleanup_returns_empty_listing_when_no_files_remain(spark, files):
    remaining_df = simulate_cleanup(
        make_df(spark, LISTING_SCHEMA, files), NOW, runs.Retention()
    )
    assert (
        remaining_df.columns == [*runs.RUN_KEYS, "file_name", "size_bytes"]
        and remaining_df.collect() == []
    )


def test_scratch_folder_rejects_deletion_outside_its_root(spark):
    scratch = ScratchFolder(spark, "trial")
    other_scratch = ScratchFolder(spark, "trial")
    for folder in (scratch, other_scratch):
        folder.path.make_folder()
    with pytest.raises(PythonException, match="not a path inside"):
        scratch.remove_folders(
            make_df(spark, "path string", [(f"../{other_scratch.path.name}",)])
        )
    assert other_scratch.path.exists()
