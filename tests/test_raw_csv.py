"""Tests for reading the raw zone, using synthetic and deliberately malformed CSV files."""

from __future__ import annotations

import re
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import (
    collect_multiset,
    get_executed_plan,
    make_df,
    settings,
    write_raw,
)
from tripmart.operators.columns import ColumnError
from tripmart.quality.raw_files import audit_files, audit_headers
from tripmart.sources.exports import restore_raw_zone
from tripmart.sources.raw_csv import HiddenRawFileError

RAW_LINES_SCHEMA = "dataset string, file_name string, line_no bigint, line_text string"


def test_read_aligns_columns_by_position_using_first_header(lake):
    files = {
        "0.csv": "\n \t\n",
        "a.csv": '\r\n Código ;Km. (Total)\r\n 1 ;"a;b\\"\r\n\r\n2\r\n3;c;surplus\r\n',
        "b.csv": 'Other;Names\n;""\nOther;Names\n#4;d',
        "c.csv.bak": "x;y\nnot;read\n",
    }
    write_raw(lake, "things", files)
    df = lake.raw("things").read()
    assert df.dtypes == [("código", "string"), ("km._(total)", "string")]
    assert collect_multiset(df) == collect_multiset(
        [
            (" 1 ", "a;b\\"),
            ("2", None),
            ("3", "c"),
            (None, None),
            ("Other", "Names"),
            ("#4", "d"),
        ]
    )


def test_read_by_header_aligns_columns_by_name_per_file(lake, join_mode):
    files = {
        "a.csv": "A;B\n1;2\n3\n",
        "b.csv": "\nx; b ;a;A\n0;4;5;6\n",
        "c.csv": "x\n7\n",
    }
    write_raw(lake, "things", files)
    assert collect_multiset(
        lake.raw("things").read_by_header(["a", "b"])
    ) == collect_multiset(
        [
            ("a.csv", "1", "2"),
            ("a.csv", "3", None),
            ("b.csv", "5", "4"),
            ("c.csv", None, None),
        ]
    )


def test_file_split_across_partitions_has_one_header(spark, lake):
    body = "".join(f"{i};x\n" for i in range(300))
    write_raw(lake, "things", {"big.csv": f"\nZ;A\n{body}"})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        df = lake.raw("things").read_by_header(["a", "z"])
        assert collect_multiset(df) == collect_multiset(
            ("big.csv", "x", str(i)) for i in range(300)
        )
        audit_df = audit_files(lake.raw_lines())
        assert collect_multiset(audit_df) == collect_multiset(
            [("things", "big.csv", 2, 300, 0, 0, 1, False)]
        )


def test_control_character_lines_are_read_as_rows(lake):
    write_raw(lake, "things", {"a.csv": "A;B\n\x0c\n \t\n1;2\n \x1a"})
    expected = [("\x0c", None), ("1", "2"), (" \x1a", None)]
    assert collect_multiset(lake.raw("things").read()) == collect_multiset(expected)
    assert collect_multiset(
        lake.raw("things").read_by_header(["a", "b"]).drop("file_name")
    ) == collect_multiset(expected)


def test_read_lists_single_root_path_and_skips_subdirectories(lake):
    write_raw(lake, "things", {f"{i}.csv": f"n\n{i}\n" for i in range(40)})
    for nested_files in ({}, {"old/day=1/a.csv": "n\nold\n", "old/b.csv": "n\nold\n"}):
        write_raw(lake, "things", nested_files)
        df = lake.raw("things").read()
        assert collect_multiset(df) == collect_multiset((str(i),) for i in range(40))
        assert set(re.findall(r"FileIndex\((\d+) paths", get_executed_plan(df))) == {
            "1"
        }


def test_header_audit_preserves_byte_order_marks(lake):
    files = {
        "a.csv": "\ufeffA\r\n1\r\n2\r\n3\r\n",
        "b.csv": "B\r\n1\r\n2\r\n3",
        "c.csv": "\ufeffC",
    }
    write_raw(lake, "things", files)
    headers_df = audit_headers(lake.raw_headers()).select("original")
    assert collect_multiset(headers_df) == collect_multiset(
        [("\ufeffA",), ("B",), ("\ufeffC",)]
    )


def test_restore_makes_hidden_files_readable_in_original_order(spark, lake):
    names = ["Z.csv", "_late.csv", "_b.csv"]
    lines = [
        ("things", name, line_no, name[:2]) for name in names for line_no in (1, 2)
    ]
    other_lines = [("_more", name, 1, "x") for name in (".csv", "%_.csv")]
    restore_raw_zone(lake, make_df(spark, RAW_LINES_SCHEMA, lines + other_lines))
    df = lake.raw("things").read()
    assert (df.columns, collect_multiset(df)) == (
        ["z."],
        collect_multiset([("Z.",), ("_l",), ("_b",)]),
    )
    files_df = audit_files(lake.raw_lines()).select("dataset", "file_name")
    assert collect_multiset(files_df) == collect_multiset(
        {line[:2] for line in lines + other_lines}
    )


def test_read_supports_latin_1_encoding(lake):
    write_raw(lake, "things", {"a.csv": "Descrição\nDia útil\n"}, "latin-1")
    df = replace(lake, encoding="ISO-8859-1").raw("things").read()
    assert (df.columns, collect_multiset(df)) == (
        ["descrição"],
        collect_multiset([("Dia útil",)]),
    )


@pytest.mark.parametrize(
    ("files", "error", "message"),
    [
        ({}, FileNotFoundError, "No .csv file"),
        ({"a.txt": "a\n1\n"}, FileNotFoundError, "No .csv file"),
        ({"a.csv": "a\n1\n", "_late.csv": "a\n2\n"}, HiddenRawFileError, "'_late.csv'"),
        ({"a.csv": "\n"}, ValueError, "has a header"),
        (
            {"a.csv": "Ano Modelo;ano_modelo\n"},
            ColumnError,
            "'Ano Modelo' and 'ano_modelo'",
        ),
    ],
)
def test_read_rejects_invalid_input_directories(lake, files, error, message):
    write_raw(lake, "things", files)
    with pytest.raises(error, match=message):
        lake.raw("things").read()


def test_restore_preserves_line_order(spark, lake):
    texts = ["", "a;b", *(f" {i};" for i in range(500)), "\t"]
    lines = [
        ("things", "a.csv", line_no, text)
        for line_no, text in enumerate(texts, start=1)
    ]
    restore_raw_zone(lake, make_df(spark, RAW_LINES_SCHEMA, lines[::-1]))
    assert Path(lake.root, "raw/things/a.csv").read_text().splitlines() == texts


def test_large_file_is_restored_in_parts_and_read_as_single_file(spark, lake):
    texts = [*[""] * 12, "N", *map(str, range(40))]
    lines = [
        ("things", "a.csv", line_no, text)
        for line_no, text in enumerate(texts, start=1)
    ]
    restore_raw_zone(lake, make_df(spark, RAW_LINES_SCHEMA, lines), lines_per_part=10)
    assert len(list(Path(lake.root, "raw/things/a.csv").glob("part-*"))) == 6
    assert collect_multiset(lake.raw("things").read()) == collect_multiset(
        (str(i),) for i in range(40)
    )
    by_header_df = lake.raw("things").read_by_header(["n"])
    assert collect_multiset(by_header_df) == collect_multiset(
        ("a.csv", str(i)) for i in range(40)
    )
    assert collect_multiset(audit_files(lake.raw_lines())) == collect_multiset(
        [("things", "a.csv", 1, 40, 0, 0, 12, False)]
    )


def test_restore_rejects_path_traversal(spark, lake):
    with pytest.raises(ValueError, match="cannot be the name"):
        restore_raw_zone(
            lake, make_df(spark, RAW_LINES_SCHEMA, [("things", "../a.csv", 1, "a")])
        )
