"""A many-to-one left join that handles large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.columns import all_not_null
from tripmart.runtime import materialize

# A key is hot if it exceeds this fraction of the rows, so there are fewer than 2,000 hot keys.
HOT_KEY_SHARE = 0.0005


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    costly: bool = False,
    hot_share: float = HOT_KEY_SHARE,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` on ``join_keys``.

    ``lookup_df`` must be unique on the join keys. All rows of ``df`` are preserved, and null keys
    never match.

    A lookup table within the session's broadcast threshold is joined without shuffling ``df``.
    A larger one is first pruned to the keys present in ``df``, which takes an extra pass. If it is
    still too large, a shuffle join with salted hot keys is used. Set ``costly`` when ``df`` comes
    from an aggregation or a join, to materialize it instead of computing it twice.
    """
    join_keys = list(join_keys)
    if not _fits_broadcast(lookup_df):
        # The optimizer's size estimate can be far too high. Materializing gives the actual size.
        lookup_df = materialize(lookup_df, "members")
    if _fits_broadcast(lookup_df):
        return df.join(lookup_df, join_keys, "left")

    df = materialize(df, "rows") if costly else df
    value_cols = [name for name in lookup_df.columns if name not in join_keys]
    packed_df = lookup_df.select(*join_keys, F.struct(*value_cols).alias("_member"))
    pruned_df = materialize(
        _get_matched_or_hot_keys(df, packed_df, join_keys, hot_share), "members"
    )
    if _fits_broadcast(pruned_df):
        joined_df = df.join(pruned_df, join_keys, "left")
    else:
        joined_df = _salted_join(df, pruned_df, join_keys)
    unpacked_df = joined_df.withColumns(
        {name: F.col("_member")[name] for name in value_cols}
    )
    return unpacked_df.drop("_hot", "_member")


def _get_matched_or_hot_keys(
    df: DataFrame, packed_df: DataFrame, join_keys: list[str], hot_share: float
) -> DataFrame:
    """Return the keys of ``df`` that have a lookup match (``_member``) or are hot (``_hot``)."""
    key_counts_df = df.groupBy(*join_keys).agg(F.count("*").alias("_rows"))
    is_hot = F.col("_rows") > key_counts_df.agg(F.sum("_rows")).scalar() * hot_share
    joined_df = key_counts_df.select(*join_keys, is_hot.alias("_hot")).join(
        packed_df, join_keys, "left"
    )
    return joined_df.filter(F.col("_hot") | all_not_null("_member"))


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Resolve hot keys with a broadcast join so their rows can be salted in the shuffle join."""
    hot_df = lookup_df.filter("_hot").withColumnRenamed("_member", "_hot_member")
    flagged_df = df.join(F.broadcast(hot_df), join_keys, "left")

    # Salting by input partition distributes even identical rows and is stable across task retries.
    key_hash = F.hash(*join_keys)
    salt = F.when(
        all_not_null("_hot") | ~all_not_null(*join_keys), F.spark_partition_id()
    ).otherwise(key_hash)
    non_hot_df = lookup_df.filter("NOT _hot").select(
        key_hash.alias("_salt"), *join_keys, "_member"
    )
    joined_df = flagged_df.withColumn("_salt", salt).join(
        non_hot_df, ["_salt", *join_keys], "left"
    )
    resolved_df = joined_df.withColumn("_member", F.coalesce("_hot_member", "_member"))
    return resolved_df.drop("_salt", "_hot_member")


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
