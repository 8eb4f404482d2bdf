"""Aggregates with fixed-size state, allowing partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum the values where ``condition`` is true, returning 0 if there are none."""
    return total(F.when(condition, value))


def sum_non_negative(value: Column) -> Column:
    """Sum the non-negative values, returning 0 if there are none."""
    return total(F.greatest(value, F.lit(0)))


def max_by_weight(value: Column, weight: Column) -> Column:
    """Return the non-null value with the highest weight, breaking ties by smallest value."""
    candidate = F.struct((-weight).alias("lightness"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), candidate))["value"]
