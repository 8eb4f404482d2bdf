"""Test text parsing and date arithmetic functions."""

from __future__ import annotations

import sys
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOW,
    RUN_ID,
    make_df,
    hash_key,
    collect_dicts,
    settings,
    make_trip_log_df,
    utc_datetime,
)
from tripmart.functions import csv_text, dates, parsing, trip
from tripmart.functions.keys import key_or_unknown, surrogate_key
from tripmart.functions.run_ids import format_run_id, parse_run_id


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def read(request, spark):
    """Yield a helper that applies a column function to strings via codegen, with ANSI on and off."""

    def evaluate(column_fn, texts):
        input_df = make_df(spark, "text string", [(text,) for text in texts]).coalesce(
            1
        )
        result_df = input_df.withColumn("value", column_fn(F.col("text")))
        return {record["text"]: record["value"] for record in collect_dicts(result_df)}

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate


def test_parse_integer(read):
    valid = {"7": 7, "07": 7, " \t+7\r\n": 7, "1.9": 1, "-1.9": -1, "7.": 7, "-0.5": 0}
    edge_cases = {"2147483647": 2**31 - 1, "-2147483648": -(2**31), "0" * 40 + "1": 1}
    invalid = [
        None,
        "",
        " ",
        ".5",
        "1e3",
        "7,0",
        "1 2",
        "--1",
        "2147483648",
        "\xa07",
        "7\x00",
    ]
    expected = valid | edge_cases | dict.fromkeys(invalid)
    assert read(parsing.parse_integer, expected) == expected


def test_parse_date_and_date_key(read):
    expected = {
        "02/01/2025": date(2025, 1, 2),
        "29/02/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "01/01/0001": date.min,
        "31/12/9999": date.max,
    } | dict.fromkeys(
        [
            None,
            "29/02/2025",
            "29/02/1500",
            "1/2/2025",
            "2025-02-01",
            "01/01/0000",
            "02/01/2025\n",
        ]
    )
    assert read(parsing.parse_date, expected) == expected
    keys = {
        text: day and int(day.isoformat().replace("-", ""))
        for text, day in expected.items()
    }
    assert read(parsing.parse_date_key, keys) == keys


def test_parse_iso_date(read):
    expected = {"2025-01-02": date(2025, 1, 2)} | dict.fromkeys(
        ["2025-1-2", "2025", "2025-02-30"]
    )
    assert read(parsing.parse_iso_date, expected) == expected


def test_parse_clock_returns_minutes_since_midnight(read):
    expected = {"00:00": 0, "23:59": 1439} | dict.fromkeys(
        ["24:00", "7:05", "07:60", "07:05:00"]
    )
    assert read(parsing.parse_clock, expected) == expected


def test_parse_date_time_returns_utc_during_session_timezone_dst_gap(read):
    expected = {"04/11/2018 00:30": utc_datetime(2018, 11, 4, 0, 30)} | dict.fromkeys(
        ["04/11/2018", "04/11/2018  00:30", "31/11/2018 00:30", "04/11/2018 24:00"]
    )
    assert read(parsing.parse_date_time, expected) == expected


def test_parse_run_id(read):
    invalid = [
        "tmp",
        "2026-02-19",
        "2026-13-40T00-00-00Z",
        "2026-02-20T12-00-60Z",
        f"{RUN_ID}_copy",
    ]
    expected = {RUN_ID: NOW} | dict.fromkeys(
        [*invalid, RUN_ID.lower(), "0000-01-01T00-00-00Z"]
    )
    assert read(parse_run_id, expected) == expected


def test_format_run_id_uses_utc_with_second_precision():
    utc_minus_3 = timezone(timedelta(hours=-3))
    assert (
        format_run_id(datetime(2026, 2, 20, 9, 0, 0, 999, tzinfo=utc_minus_3)) == RUN_ID
    )
    assert format_run_id(datetime(2026, 2, 20, 12)) == RUN_ID


def test_outcome_label_requires_exact_code_match(read):
    expected = {"VN": "Viagem Não Realizada", "VI": "Viagem Interrompida"}
    expected |= dict.fromkeys(["vn", " VI", "", None], "Desconhecido")
    assert read(trip.outcome_label, expected) == expected


def test_surrogate_key_hashes_code_as_string(read):
    expected = {code: hash_key(code) for code in ["1", "010A", "Ônibus " * 9]} | {
        None: 42
    }
    assert read(surrogate_key, expected) == expected
    assert read(lambda col: surrogate_key(col.cast("int")), ["1"]) == {
        "1": -928762887014768240
    }
    assert read(lambda col: key_or_unknown(col.cast("int")), ["5", None]) == {
        "5": 5,
        None: -1,
    }


def test_normalize_header(read):
    expected = {
        f"{csv_text.BYTE_ORDER_MARK}Viagem": "viagem",
        " Empresa\xa0Operadora ": "empresa_operadora",
        "Tipo  de\tDia": "tipo_de_dia",
        "DESCRIÇÃO": "descrição",
        "Km. (Total)": "km._(total)",
        "_a_ b": "_a__b",
        " ": "",
    }
    assert read(csv_text.normalize_header, expected) == expected
    assert {
        header: csv_text.normalize_column_name(header) for header in expected
    } == expected


def test_spark_and_python_header_normalization_match_on_all_whitespace(read):
    spaces = [
        chr(codepoint)
        for codepoint in range(sys.maxunicode)
        if chr(codepoint).isspace()
    ]
    expected = {
        (text := f"{s}İA{s}{s}ΑΣ{s}"): csv_text.normalize_column_name(text)
        for s in spaces
    }
    assert read(csv_text.normalize_header, expected) == expected


def test_split_and_count_csv_fields(read):
    expected = {
        "a": ["a"],
        ";": ["", ""],
        ' a ;"b;c";"";': [" a ", "b;c", "", ""],
        '"a ""b"";c";5" nail': ['a "b";c', '5" nail'],
        '"' + "long;" * 5000 + '"': ["long;" * 5000],
    }
    assert read(csv_text.split_fields, expected) == expected
    assert read(csv_text.field_count, expected) == {
        line: len(f) for line, f in expected.items()
    }


def test_detects_blank_lines(read):
    expected = {"": True, " \t ": True, ";": False, "\xa0": False}
    assert read(csv_text.is_blank, expected) == expected


def test_trip_can_end_after_midnight(spark):
    trips_df = make_trip_log_df(
        spark, [{"viagem": "31/12/1969", "saida": "23:30", "chegada": "00:10"}]
    )
    parsed_df = trips_df.select(
        trip.start(), trip.duration_minutes(), trip.hour(), dates.utc_date(trip.start())
    )
    assert list(
        collect_dicts(parsed_df.toDF("start", "minutes", "hour", "day"))[0].values()
    ) == [
        utc_datetime(1969, 12, 31, 23, 30),
        40,
        23,
        date(1969, 12, 31),
    ]


def test_weekdays_between_matches_brute_force(spark):
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(24)]
    date_ranges = [(start, end) for start in days[:7] for end in days if start <= end]
    weekday_count = dates.weekdays_between(F.col("first"), F.col("last"))
    result_df = make_df(spark, "first date, last date", date_ranges).select(
        "*", weekday_count
    )
    for start, end, actual in result_df.collect():
        assert actual == sum(start <= day <= end and day.weekday() < 5 for day in days)
