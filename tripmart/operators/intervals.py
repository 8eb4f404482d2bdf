"""Overlap detection, sessionization and peak concurrency for intervals.

Intervals have integer ``start`` and ``end`` columns. Each operator buckets by time or
pre-aggregates first, so that a hot key's rows do not all end up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.aggregates import max_by_weight
from tripmart.runtime import materialize

# Number of buckets in each block used to pre-filter for overlaps.
_BUCKETS_PER_BLOCK = 24


def find_overlapping_pairs(
    intervals_df: DataFrame, key_col: str, bucket: int
) -> DataFrame:
    """Return each key's pairs of distinct intervals where the second starts before the first ends.

    The result has ``first_start``, ``first_end``, ``second_start`` and ``second_end``. An interval
    is joined only to those that start in a time bucket it covers, so the cost scales with the
    number of actual overlaps. Set ``bucket`` to roughly the typical interval length. Empty
    intervals are ignored.
    """
    start, end = F.col("start"), F.col("end")
    candidates_df = _filter_blocks_with_overlaps(
        intervals_df.filter(end > start), key_col, bucket * _BUCKETS_PER_BLOCK
    )
    interval = F.struct(start, end)
    left_df = candidates_df.select(
        key_col, _explode_time_buckets(bucket).alias("bucket"), interval.alias("first")
    )
    right_df = candidates_df.select(
        key_col, F.floor(start / bucket).alias("bucket"), interval.alias("second")
    )

    first, second = F.col("first"), F.col("second")
    pairs_df = left_df.join(right_df.hint("merge"), [key_col, "bucket"])
    return pairs_df.filter((first < second) & (second["start"] < first["end"])).select(
        key_col,
        first["start"].alias("first_start"),
        first["end"].alias("first_end"),
        second["start"].alias("second_start"),
        second["end"].alias("second_end"),
    )


def sessionize(
    intervals_df: DataFrame, key_col: str, max_gap: int, label_col: str
) -> DataFrame:
    """Group each key's intervals into sessions separated by more than ``max_gap``.

    Each session has a ``start``, an ``end``, a count of ``intervals`` and a count of distinct
    ``labels``. Intervals that start within ``max_gap`` of each other always share a session, so
    they are pre-aggregated into time slots of that width before sorting. The slots per key are
    therefore bounded by the time range, regardless of row count. Sessions are built per label
    first, and that much smaller result is then merged across labels.
    """
    if max_gap < 0:
        raise ValueError(f"The gap cannot be negative: {max_gap}")
    slot = F.floor(F.col("start") / (max_gap + 1)).alias("slot")
    bounds_aggs = (F.min("start").alias("start"), F.max("end").alias("end"))
    session_aggs = (*bounds_aggs, F.sum("intervals").alias("intervals"))

    label_slots_df = intervals_df.groupBy(key_col, label_col, slot).agg(
        *bounds_aggs, F.count("*").alias("intervals")
    )
    label_sessions_df = (
        _with_session(label_slots_df, [key_col, label_col], max_gap)
        .groupBy(key_col, label_col, "session")
        .agg(*session_aggs)
    )
    label_sessions_df = materialize(
        label_sessions_df.drop("session"), "stints"
    ).withColumn("slot", slot)

    slots_df = _with_session(
        label_sessions_df.groupBy(key_col, "slot").agg(*bounds_aggs), [key_col], max_gap
    )
    return (
        label_sessions_df.join(
            slots_df.select(key_col, "slot", "session").hint("merge"), [key_col, "slot"]
        )
        .groupBy(key_col, "session")
        .agg(*session_aggs, F.count_distinct(label_col).alias("labels"))
        .drop("session")
    )


def peak_concurrency(
    intervals_df: DataFrame, keys: Sequence[str], member_col: str
) -> DataFrame:
    """Return each key's distinct ``members`` count, ``peak`` concurrency and earliest ``peak_at``.

    Intervals are half-open, ``[start, end)``, and a member with overlapping intervals counts once.
    The keys must limit each group to a short time range, such as the minutes of one day. This
    bounds both the distinct intervals per member and the number of sweep-line points.
    """
    start, end = F.col("start"), F.col("end")
    deduped_df = (
        intervals_df.filter(end > start)
        .groupBy(*keys, member_col)
        .agg(F.collect_set(F.struct(start, end)).alias("spans"))
        .select(*keys, member_col, F.inline("spans"))
    )
    member_window = Window.partitionBy(*keys, member_col).orderBy(start, end)
    previous_max_end = F.max(end).over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_first = F.col("reach").isNull()
    extending_intervals_df = deduped_df.withColumn("reach", previous_max_end).filter(
        is_first | (end > F.col("reach"))
    )

    def make_event(event_time: Column, delta: int, is_new_member: Column) -> Column:
        return F.struct(
            event_time.alias("moment"),
            F.lit(delta).alias("step"),
            is_new_member.alias("joins"),
        )

    events = F.array(
        make_event(F.greatest(start, "reach"), 1, is_first),
        make_event(end, -1, F.lit(False)),
    )
    concurrency_df = (
        extending_intervals_df.select(*keys, F.inline(events))
        .groupBy(*keys, "moment")
        .agg(F.sum("step").alias("step"), F.count_if("joins").alias("members"))
        .withColumn(
            "active", F.sum("step").over(Window.partitionBy(*keys).orderBy("moment"))
        )
    )
    return concurrency_df.groupBy(*keys).agg(
        F.sum("members").alias("members"),
        F.max("active").alias("peak"),
        max_by_weight(F.col("moment"), F.col("active")).alias("peak_at"),
    )


def _explode_time_buckets(length: int) -> Column:
    """Explode an interval into one row per time bucket of size ``length`` that it overlaps."""
    start = F.col("start")
    inclusive_end = F.col("end") - 1
    return F.explode(
        F.sequence(F.floor(start / length), F.floor(inclusive_end / length))
    )


def _filter_blocks_with_overlaps(
    intervals_df: DataFrame, key_col: str, block_size: int
) -> DataFrame:
    """Return the distinct intervals from each key's time blocks that contain an overlap.

    Overlaps are rare, so this removes nearly all rows before the join. The collected set is
    bounded by the block size and the maximum interval length.
    """
    sorted_intervals = F.sort_array(F.collect_set(F.struct("start", "end"))).alias(
        "spans"
    )
    blocks_df = (
        intervals_df.withColumn("block", _explode_time_buckets(block_size))
        .groupBy(key_col, "block")
        .agg(sorted_intervals)
    )

    def overlaps_next(interval: Column, index: Column) -> Column:
        return interval["end"] > F.get("spans", index + 1)["start"]

    overlap_blocks_df = blocks_df.filter(F.size(F.filter("spans", overlaps_next)) > 0)
    return materialize(
        overlap_blocks_df.select(key_col, F.inline("spans")).distinct(), "crowded"
    )


def _with_session(slots_df: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Add a ``session`` column: each key's running count of gaps longer than ``max_gap``."""
    key_window = Window.partitionBy(*keys).orderBy("slot")
    previous_max_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged_df = slots_df.withColumn(
        "opens", F.col("start") > previous_max_end + max_gap
    )
    return flagged_df.withColumn("session", F.count_if("opens").over(running_window))
