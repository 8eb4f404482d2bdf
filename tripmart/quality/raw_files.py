"""Pre-ingestion audits of the raw CSV files.

Both audits take the lines of the raw zone: ``dataset``, ``file_name``, ``part``, ``line_no`` and
``line_text``. Each part of a file has a header, and the first part's is used as the file header.
Lines are aggregated map-side, so a large file is never shuffled to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.aggregates import sum_if
from tripmart.functions.csv_text import (
    field_count,
    is_blank,
    normalize_header,
    split_fields,
)
from tripmart.operators.lookup import lookup
from tripmart.runtime import materialize
from tripmart.sources.raw_csv import CSV_SUFFIX, first_line

_FILE_KEYS = ("dataset", "file_name")


def audit_headers(lines: DataFrame) -> DataFrame:
    """Return each header field's normalized column name, flagging collisions within a file."""
    csv_lines = _filter_csv_lines(lines).withColumn(
        "line_no", F.struct("part", "line_no")
    )
    headers = csv_lines.groupBy(*_FILE_KEYS).agg(
        first_line()["line_text"].alias("header")
    )
    fields = headers.select(
        *_FILE_KEYS,
        F.posexplode(split_fields(F.col("header"))).alias("index", "original"),
    )
    normalized_fields = fields.select(
        *_FILE_KEYS,
        (F.col("index") + 1).alias("position"),
        "original",
        normalize_header(F.col("original")).alias("normalized"),
    )
    name_count = F.count("*").over(Window.partitionBy(*_FILE_KEYS, "normalized"))
    return normalized_fields.withColumn("collides", name_count > 1)


def audit_files(lines: DataFrame) -> DataFrame:
    """Report blank lines, rows with fewer or more fields than the header, and header drift per file.

    A header has drifted if its normalized names differ from those of the dataset's first header in
    file-name order, which defines the schema when columns are loaded by position.
    """
    text = F.col("line_text")
    width_counts = (
        _filter_csv_lines(lines)
        .groupBy(
            *_FILE_KEYS,
            "part",
            F.when(~is_blank(text), field_count(text)).alias("width"),
        )
        .agg(F.count("*").alias("lines"), first_line().alias("first"))
        .withColumn(
            "header",
            F.min("first").over(Window.partitionBy(*_FILE_KEYS, "part"))["line_text"],
        )
    )

    header = F.col("header")
    width = F.col("width")
    line_count = F.col("lines")
    first_header = F.min_by(header, F.when(header.isNotNull(), F.col("part")))
    header_count = F.count_if(F.col("first.line_text") == header)
    counts = width_counts.groupBy(*_FILE_KEYS).agg(
        first_header.alias("header"),
        F.coalesce(field_count(first_header), F.lit(0)).alias("header_fields"),
        (sum_if(width.isNotNull(), line_count) - header_count).alias("data_rows"),
        sum_if(width < field_count(header), line_count).alias("short_rows"),
        sum_if(width > field_count(header), line_count).alias("long_rows"),
        sum_if(width.isNull(), line_count).alias("blank_lines"),
    )
    file_stats = materialize(counts, "file-audit")

    reference_headers = (
        file_stats.filter(header.isNotNull())
        .groupBy("dataset")
        .agg(F.min_by(header, "file_name").alias("standard"))
    )
    actual_names, expected_names = (
        F.transform(split_fields(line), normalize_header)
        for line in (header, F.col("standard"))
    )
    has_drift = (actual_names != expected_names).eqNullSafe(True)
    with_drift = lookup(file_stats, reference_headers, ["dataset"]).withColumn(
        "header_drift", has_drift
    )
    return with_drift.drop("header", "standard")


def _filter_csv_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("file_name").endswith(CSV_SUFFIX))
