"""Tests for table replacement, partition overwrites and appends, including failure recovery."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    collect_multiset,
    with_failing_column,
    get_file_mtimes,
    make_df,
)
from tripmart.layout import DIM_LINE
from tripmart.sources.lake import Lake
from tripmart.sources.storage import StoragePath
from tripmart.sources.tables import NoTableError, StoredTable

SCHEMA = "day int, name string"
ROWS = [(1, "a"), (1, "a"), (2, "b"), (None, "c")]


@pytest.fixture(params=[None, "day"], ids=["flat", "partitioned"])
def table(request, spark, lake):
    table = StoredTable("trial.things", lake.path("things"), request.param)
    table.replace(make_df(spark, SCHEMA, ROWS))
    return table


def assert_table_rows(table, expected):
    """Assert that both a direct read and a catalog read return the expected rows."""
    assert collect_multiset(table.read()) == collect_multiset(expected)
    assert collect_multiset(
        table.folder.spark.table(table.name).select(*table.read().columns)
    ) == collect_multiset(expected)


def test_replace_overwrites_schema_and_all_partitions(spark, table):
    assert_table_rows(table, ROWS)
    original_df = table.read()
    table.replace(make_df(spark, "size double, day int", [(0.5, 3)]))
    assert_table_rows(table, [(0.5, 3)])
    assert collect_multiset(original_df) == collect_multiset(ROWS)
    assert [folder.name for folder in table.unused_folders()] == [
        "table_version=000000001"
    ]


def test_replace_accepts_self_referencing_or_empty_input(table):
    table.replace(table.read().withColumn("name", F.upper("name")))
    assert_table_rows(table, [(day, name.upper()) for day, name in ROWS])
    table.replace(table.read().limit(0))
    assert_table_rows(table, [])
    assert table.read().columns == ["day", "name"]


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace(with_failing_column(table.read()))
    assert_table_rows(table, ROWS)
    table.replace(make_df(spark, SCHEMA, ROWS[:1]))
    assert_table_rows(table, ROWS[:1])


def test_read_restores_missing_catalog_entry(spark, table):
    spark.sql(f"DROP TABLE {table.name}")
    assert_table_rows(table, ROWS)


def test_create_if_absent(lake, table):
    table.create_if_absent(SCHEMA)
    assert_table_rows(table, ROWS)
    new_table = StoredTable("trial.others", lake.path("others"), table.partition_by)
    with pytest.raises(NoTableError):
        new_table.read()
    new_table.create_if_absent(SCHEMA)
    assert_table_rows(new_table, [])


def test_append_is_idempotent_and_preserves_existing_files(spark, lake, table):
    mtimes_before = get_file_mtimes(lake, "things")
    batch = [(1, "a"), (3, "d"), (None, "e")]
    original_df = table.read()
    for _ in range(2):
        table.append(make_df(spark, SCHEMA, batch).select("name", "day"), "first")
    assert_table_rows(table, ROWS + batch)
    assert collect_multiset(original_df) == collect_multiset(ROWS)
    assert mtimes_before.items() <= get_file_mtimes(lake, "things").items()
    table.append(make_df(spark, SCHEMA, batch), "second")
    assert_table_rows(table, ROWS + batch + batch)


@pytest.mark.parametrize(
    ("moves_before_the_stop", "compacted_meanwhile"),
    [(0, False), (1, False), (2, False), (2, True)],
)
def test_retry_completes_interrupted_append(
    spark, table, monkeypatch, moves_before_the_stop, compacted_meanwhile
):
    batch = [(1, "x"), (2, "y"), (3, "z")]
    original_move = StoragePath.move_to
    remaining_moves = iter(range(moves_before_the_stop))

    def move_or_fail(path, target):
        if next(remaining_moves, None) is None:
            raise OSError("stopped on purpose")
        original_move(path, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoragePath, "move_to", move_or_fail)
        table.append(make_df(spark, SCHEMA, batch), "batch")
    assert len(table.unused_folders()) == (moves_before_the_stop == 0)
    if compacted_meanwhile:
        assert table.compact(min_files=1)
    table.append(make_df(spark, SCHEMA, batch), "batch")
    assert_table_rows(table, ROWS + batch)


def test_compaction_preserves_rows_and_reduces_file_count(spark, table):
    assert table.compact() == 0
    for batch_id in range(9):
        table.append(make_df(spark, SCHEMA, [(1, "late")]), f"batch-{batch_id}")
    file_count_before = len(table.read().inputFiles())
    assert table.compact() == 1
    table.append(make_df(spark, SCHEMA, [(1, "late")]), "batch-8")
    assert_table_rows(table, ROWS + [(1, "late")] * 9)
    assert len(table.read().inputFiles()) < file_count_before


def test_stream_batches_are_tracked_as_single_entry(spark, table):
    for batch_name in ("by-hand", "feed+000000000009", "feed+000000000010"):
        table.append(make_df(spark, SCHEMA, [(1, "late")]), batch_name, size=1)
    table.compact(min_files=2)
    assert table.appended_batches() == {"by-hand": 1, "feed+000000000010": 2}


def test_append_rejects_schema_mismatch_and_invalid_batch_name(spark, table):
    with pytest.raises(ValueError, match="has the columns"):
        table.append(make_df(spark, "day int, name int", [(1, 1)]), "batch")
    with pytest.raises(ValueError, match="batch name"):
        table.append(table.read(), "../elsewhere")


@pytest.mark.parametrize("table", ["day"], indirect=True)
def test_replace_partitions_is_atomic(spark, lake, table):
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace_partitions(with_failing_column(table.read()))
    table.replace_partitions(make_df(spark, SCHEMA, [(1, "new"), (3, "new")]))
    table.replace_partitions(make_df(spark, SCHEMA, [(3, "newer")]), batch="b2")
    table.append(make_df(spark, SCHEMA, [(None, "late")]), "b3")

    assert_table_rows(
        table, [(1, "new"), (2, "b"), (3, "newer"), (None, "c"), (None, "late")]
    )
    assert collect_multiset(table.read_partitions([None, 2, 9])) == collect_multiset(
        [(2, "b"), (None, "c"), (None, "late")]
    )
    assert table.read_partitions([9]).isEmpty()
    assert table.last_batch() == "b2"
    assert len(list(Path(lake.root).glob("things/*/day=2"))) == 1
    assert [folder.uri[-7:] for folder in table.unused_folders()] == [
        "1/day=1",
        "2/day=3",
    ]


def test_scratch_lake_uses_prefixed_names_in_shared_metastore(spark, lake, monkeypatch):
    lake.table(DIM_LINE).replace(spark.range(3))
    original_get = spark.conf.get
    overrides = {"spark.sql.catalogImplementation": "hive"}
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *args: overrides.get(key, original_get(key, *args)),
    )
    Lake.scratch(spark).table(DIM_LINE).replace(spark.range(1))
    assert spark.table(DIM_LINE.name).count() == 3
    assert spark.table(f"scratch_{DIM_LINE.name}").count() == 1


def test_scratch_lake_preserves_real_lake_tables_in_session_catalog(spark, lake):
    lake.table(DIM_LINE).replace(spark.range(3))
    Lake.scratch(spark).table(DIM_LINE).replace(spark.range(1))
    assert spark.table(DIM_LINE.name).count() == 3


def test_replace_refuses_to_overwrite_managed_table(spark, lake):
    spark.range(3).write.saveAsTable("default.precious")
    with pytest.raises(ValueError, match="not an external table"):
        StoredTable("default.precious", lake.path("precious")).replace(spark.range(1))
    assert spark.table("default.precious").count() == 3
