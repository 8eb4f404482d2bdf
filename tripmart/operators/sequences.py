"""Operators on ordered data: a skew-resistant lag and an as-of join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block_expr: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with ``order`` and ``value_cols`` from the key's preceding row.

    Equivalent to ``lag``, for keys with too many rows for one task. ``block_expr`` partitions the
    ordering into contiguous blocks, such as days. Each block is sorted independently and receives
    only the last row of the previous block. ``order`` must be non-null and unique within a key.
    """
    blocks_df = df.withColumns(
        {"_block": block_expr, "_row": F.struct(order, *value_cols)}
    )
    last_rows_df = blocks_df.groupBy(*keys, "_block").agg(F.max("_row").alias("_row"))
    key_window = Window.partitionBy(*keys).orderBy("_block")
    boundary_rows_df = last_rows_df.withColumn("_row", F.lag("_row").over(key_window))

    block_window = Window.partitionBy(*keys, "_block").orderBy(F.asc_nulls_first(order))
    return (
        blocks_df.unionByName(boundary_rows_df, allowMissingColumns=True)
        .withColumn("previous", F.lag("_row").over(block_window))
        .filter(F.col(order).isNotNull())
        .drop("_block", "_row")
    )


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    sequence_col: str,
) -> DataFrame:
    """Add an ``event`` struct with the key's latest event at or before each row's ``time_col``.

    ``sequence_col`` breaks ties between simultaneous events. Both sides are unioned and sorted
    together, so each row matches at most one event. All rows for a key go to one task, so
    pre-aggregate them to one row per key and time.
    """
    packed_events_df = events_df.select(
        *join_keys,
        time_col,
        F.col(sequence_col).alias("_sequence"),
        F.struct(*events_df.columns).alias("event"),
    )
    running_window = (
        Window.partitionBy(*join_keys)
        .orderBy(time_col, F.asc_nulls_last("_sequence"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(packed_events_df, allowMissingColumns=True)
        .withColumn("event", F.last("event", ignorenulls=True).over(running_window))
        .filter(F.col("_sequence").isNull())
        .drop("_sequence")
    )
