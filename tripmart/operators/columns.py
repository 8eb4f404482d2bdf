"""Helpers for column naming, audit timestamps and schema alignment."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.csv_text import normalize_column_name
from tripmart.functions.dates import as_utc


class ColumnError(ValueError):
    """Raised when a required column is missing or two columns have the same name."""


def normalize_header_names(headers: Iterable[str]) -> list[str]:
    """Normalise header names, raising ``ColumnError`` if two map to the same name."""
    header_by_name: dict[str, str] = {}
    for header in headers:
        name = normalize_column_name(header)
        if name in header_by_name:
            raise ColumnError(
                f"Headers {header_by_name[name]!r} and {header!r} both become {name!r}"
            )
        header_by_name[name] = header
    return list(header_by_name)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalise the column names of ``df``, leaving the values unchanged."""
    return df.toDF(*normalize_header_names(df.columns))


def require_columns(
    df: DataFrame, col_names: Sequence[str], table_name: str
) -> DataFrame:
    """Select ``col_names`` from ``df``, or raise ``ColumnError`` listing all missing columns."""
    missing = [name for name in col_names if name not in df.columns]
    if missing:
        raise ColumnError(
            f"{table_name} lacks the columns {missing}; it has {df.columns}"
        )
    return df.select(*col_names)


def stamp(df: DataFrame, name: str, clock: datetime) -> DataFrame:
    """Add the run timestamp ``clock`` to ``df`` as the audit column ``name``."""
    return df.withColumn(name, F.lit(as_utc(clock)))


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    With ``withColumn``, the optimiser inlines the expression into every filter that references it,
    which multiplies the scan cost when parsing text. A single-row generator acts as an optimisation
    barrier that prevents this. Filters on other columns are still pushed down to the scan.
    """
    fields = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    packed = df.withColumn("_computed", fields)
    return packed.select("*", F.inline(F.array("_computed"))).drop("_computed")


def all_not_null(*col_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, supports predicate pushdown."""
    return reduce(and_, (F.col(name).isNotNull() for name in col_names))


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
