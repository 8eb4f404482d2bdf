"""Skew detection, to decide whether rows can be shuffled by key without pre-aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A single task easily handles this many rows, even if they are a large fraction of a small table.
SKEW_THRESHOLD_ROWS = 50_000
_BUCKETS_PER_TASK = 16


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return True if any key may exceed a quarter of the average rows per shuffle partition.

    Triggers a scan of ``df``. Rows are counted per hash bucket rather than per key, so the shuffle
    is minimal. Hash collisions can cause false positives, but there are no false negatives.
    """
    num_partitions = (
        df.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()
    )
    bucket_counts_df = df.groupBy(
        F.pmod(F.hash(*keys), _BUCKETS_PER_TASK * num_partitions)
    ).count()
    max_bucket_rows, total_rows = bucket_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    return total_rows is not None and max_bucket_rows > max(
        total_rows / num_partitions / 4, SKEW_THRESHOLD_ROWS
    )
