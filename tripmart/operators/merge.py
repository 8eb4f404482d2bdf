"""Merge a source into a target by key: an upsert with optional deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.lookup import lookup

IN_TARGET = "_in_target"
SOURCE_ROW = "_source_row"


def join_source_to_target(
    target_df: DataFrame, source_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the equivalent of a full outer join between the target and the source.

    The result has the target's columns, the flag ``IN_TARGET`` and the matching source row as
    the struct ``SOURCE_ROW``. Source-only rows have nulls in all non-key target columns.
    Null keys never match. The target may have duplicate keys; the source must not.

    This is a lookup plus an anti-join because Spark can neither broadcast a side of a full outer
    join nor split its skewed partitions.
    """
    join_keys = list(join_keys)
    packed_df = source_df.select(
        *join_keys, F.struct(*source_df.columns).alias(SOURCE_ROW)
    )
    existing_df = lookup(target_df, packed_df, join_keys).withColumn(
        IN_TARGET, F.lit(True)
    )
    source_only_df = packed_df.join(
        target_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return existing_df.unionByName(
        source_only_df.withColumn(IN_TARGET, F.lit(False)), allowMissingColumns=True
    )


def merge(
    target_df: DataFrame,
    source_df: DataFrame,
    join_keys: Sequence[str],
    delete_when: Column | None = None,
) -> DataFrame:
    """Merge the source into the target and return the result in the target's schema.

    Matched rows are updated with the source's values, including nulls; columns missing from the
    source are unchanged. Source-only rows are inserted. Target-only rows are deleted where
    ``delete_when``, a condition on the target's columns, is true. Without it, this is an upsert.
    """
    joined_df = join_source_to_target(target_df, source_df, join_keys)
    in_source = F.col(SOURCE_ROW).isNotNull()
    if delete_when is not None:
        joined_df = joined_df.filter(in_source | ~delete_when.eqNullSafe(True))

    def merge_column(name: str) -> Column:
        if name not in source_df.columns:
            return F.col(name)
        return F.when(in_source, F.col(SOURCE_ROW)[name]).otherwise(F.col(name))

    return joined_df.select(
        *(
            merge_column(field.name).cast(field.dataType).alias(field.name)
            for field in target_df.schema
        )
    )
