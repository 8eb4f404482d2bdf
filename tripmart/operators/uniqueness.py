"""Key uniqueness checks. Null is treated as a value: one null key passes and two fail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.aggregates import total

DUPLICATE_SAMPLE_SIZE = 50


def count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key with its row count in ``copies``."""
    return df.groupBy(*keys).agg(F.count("*").alias("copies"))


def summarize_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with ``total_rows``, ``distinct_keys`` and ``passed``, using a single scan."""
    summary_df = count_rows_per_key(df, keys).agg(
        total(F.col("copies")).alias("total_rows"), F.count("*").alias("distinct_keys")
    )
    return summary_df.withColumn(
        "passed", F.col("total_rows") == F.col("distinct_keys")
    )


def get_top_duplicate_keys(
    df: DataFrame, keys: Sequence[str], limit: int = DUPLICATE_SAMPLE_SIZE
) -> DataFrame:
    """Return the ``limit`` most duplicated keys with their ``position``; ties sort by ascending key."""
    order = [F.desc("copies"), *(F.asc_nulls_last(key) for key in keys)]
    duplicates_df = (
        count_rows_per_key(df, keys)
        .filter(F.col("copies") > 1)
        .orderBy(*order)
        .limit(limit)
    )
    # The unpartitioned window runs in one task, but only on the rows left after the limit.
    row_number = F.row_number().over(Window.orderBy(*order))
    return duplicates_df.select(row_number.alias("position"), *keys, "copies")
