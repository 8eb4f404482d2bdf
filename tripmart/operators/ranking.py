"""Top-N, deduplication and ranking per group without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.lookup import lookup
from tripmart.runtime import materialize


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    Spark also applies a row number limit before the shuffle (``WindowGroupLimit``), so a hot key
    shuffles at most ``limit`` rows from each input partition. Null keys form one group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def deduplicate(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column] = ()
) -> DataFrame:
    """Deterministically keep one whole row per key.

    The first row by ``order`` is kept. Ties are broken by the non-key columns from left to right,
    ascending with nulls last.
    """
    tiebreakers = [F.asc_nulls_last(name) for name in df.columns if name not in keys]
    if not tiebreakers:
        return df.distinct()
    return top_per_key(df, keys, [*order, *tiebreakers], 1, "_position").drop(
        "_position"
    )


def rank_descending(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add the per-key sum (``total``) and descending rank (``position``) of ``value_col``.

    Ties share a rank. Only a key's distinct values are sorted in one task, so this suits
    low-cardinality values such as counts and coarse scores: counts that sum to n have fewer than
    ``sqrt(2n)`` distinct values. Keys and values must not be null.
    """
    df = materialize(df, "ranked")
    tie_count = F.col("_tied")
    key_window = Window.partitionBy(*keys)
    value_counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("_tied"))
    ranks_df = value_counts_df.select(
        *keys,
        value_col,
        F.sum(tie_count * F.col(value_col)).over(key_window).alias("total"),
        (
            F.sum(tie_count).over(key_window.orderBy(F.desc(value_col))) - tie_count + 1
        ).alias("position"),
    )
    return lookup(df, ranks_df, [*keys, value_col])
