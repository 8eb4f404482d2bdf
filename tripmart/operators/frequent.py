"""Find frequent values in a single scan, shuffling only mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A frequent-items sketch with m entries has a count error of at most 3.5 / m of the rows.
_SKETCH_ERROR = 3.5
# Pre-aggregate sketches into this many buckets so that no task receives one per input split.
_LANES = 512


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float, max_error: float
) -> DataFrame:
    """Return each string column's non-null values with a frequency of at least ``min_support``.

    The result has ``field``, ``value``, a row count ``estimate`` and the exact ``total_rows``.
    ``min_support`` and ``max_error`` are fractions of all rows, and estimates are accurate to
    within ``max_error``. Every value that reaches ``min_support`` is returned, and none below
    ``min_support - max_error``.
    """
    if not 0 < max_error < min_support:
        raise ValueError(
            f"The error must be above 0 and below the share {min_support}: {max_error}"
        )
    margin = max_error / 2
    sketch_size = math.ceil(_SKETCH_ERROR / margin)
    top_k = math.ceil(1 / (min_support - max_error)) + 1
    unpivoted_df = df.unpivot([], list(columns), "field", "value")
    grouped = unpivoted_df.withColumn("lane", F.spark_partition_id() % _LANES).groupBy(
        "field", "lane"
    )
    partial_df = grouped.agg(
        F.expr(f"approx_top_k_accumulate(value, {sketch_size})").alias("sketch"),
        F.count("*").alias("total_rows"),
    )
    merged_df = partial_df.groupBy("field").agg(
        F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
        F.sum("total_rows").alias("total_rows"),
    )
    top_values = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
        "value", "estimate"
    )
    is_frequent = F.col("estimate") >= F.col("total_rows") * (min_support - margin)
    return merged_df.select("field", top_values, "total_rows").filter(
        F.col("value").isNotNull() & is_frequent
    )
