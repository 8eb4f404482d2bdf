"""Cataloging, retention and size drift checks for snapshot runs across datasets.

A *listing* has one row per file: ``dataset``, ``run_id``, ``file_name`` and ``size_bytes``.
A *runs* table has one row per directory: ``dataset``, ``run_id``, ``run_ts`` and ``complete``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dates import as_utc, utc_date
from tripmart.functions.run_ids import parse_run_id
from tripmart.operators.lookup import lookup
from tripmart.operators.ranking import top_per_key
from tripmart.operators.sequences import with_previous

SUCCESS_MARKER = "_SUCCESS"
RUN_KEYS = ("dataset", "run_id")


@dataclass(frozen=True)
class Retention:
    """Policy that retains the last ``days`` days of runs and at least ``min_runs`` complete runs."""

    days: int = 3
    min_runs: int = 3

    def __post_init__(self) -> None:
        if self.days < 0 or self.min_runs < 0:
            raise ValueError(f"Retention cannot be negative: {self}")

    def cutoff(self, now: datetime) -> datetime:
        """Return the earliest run timestamp that falls within the retention period."""
        return as_utc(now) - timedelta(days=self.days)


def is_usable() -> Column:
    """Return a predicate for complete runs with a valid ID. Only these runs may be read."""
    return F.col("complete") & F.col("run_ts").isNotNull()


def catalog_runs(listing_df: DataFrame) -> DataFrame:
    """Aggregate a listing to one row per run, with its ``files`` count and ``total_bytes``."""
    runs_df = listing_df.groupBy(*RUN_KEYS).agg(
        F.bool_or(F.col("file_name") == SUCCESS_MARKER).alias("complete"),
        F.count("*").alias("files"),
        F.sum("size_bytes").alias("total_bytes"),
    )
    run_ts = parse_run_id(F.col("run_id")).alias("run_ts")
    return runs_df.select(*RUN_KEYS, run_ts, "complete", "files", "total_bytes")


def get_latest_runs(runs_df: DataFrame) -> DataFrame:
    """Return each dataset's latest usable run (null if none) and its ``usable_runs`` count."""
    usable_run_id = F.when(is_usable(), F.col("run_id"))
    latest_df = runs_df.groupBy("dataset").agg(
        F.max(usable_run_id).alias("run_id"),
        F.count(usable_run_id).alias("usable_runs"),
    )
    return latest_df.select(
        *RUN_KEYS, parse_run_id(F.col("run_id")).alias("run_ts"), "usable_runs"
    )


def decide_retention(
    runs_df: DataFrame, now: datetime, retention: Retention
) -> DataFrame:
    """Add an ``action`` column: ``keep``, ``expire``, or ``ignore`` for an invalid run ID.

    Future runs are kept. Incomplete runs expire by age alone and do not count towards the minimum.
    """
    usable_df = runs_df.filter(is_usable()).select(*RUN_KEYS)
    latest_df = top_per_key(
        usable_df, ["dataset"], [F.desc("run_id")], retention.min_runs
    )
    is_retained = (F.col("run_ts") >= retention.cutoff(now)) | F.col(
        "position"
    ).isNotNull()
    action = (
        F.when(F.col("run_ts").isNull(), "ignore")
        .when(is_retained, "keep")
        .otherwise("expire")
    )
    return (
        runs_df.join(latest_df, list(RUN_KEYS), "left")
        .withColumn("action", action)
        .drop("position")
    )


def get_expired_files(listing_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Filter ``listing_df`` to the files of runs that :func:`decide_retention` marked ``expire``."""
    expired_df = decisions_df.filter(F.col("action") == "expire").select(
        *RUN_KEYS, "action"
    )
    return (
        lookup(listing_df, expired_df, RUN_KEYS)
        .filter(F.col("action").isNotNull())
        .drop("action")
    )


def detect_size_drift(runs_df: DataFrame, max_ratio: float = 2.0) -> DataFrame:
    """Compare each usable run's size with that of the previous usable run.

    A run is flagged ``suspicious`` if either size is more than ``max_ratio`` times the other.
    """
    usable_df = runs_df.filter(is_usable())
    lagged_df = with_previous(
        usable_df, ["dataset"], "run_id", utc_date(F.col("run_ts")), ["total_bytes"]
    )
    size = F.col("total_bytes")
    previous_size = F.col("previous.total_bytes")
    has_drift = (size > previous_size * float(max_ratio)) | (
        previous_size > size * float(max_ratio)
    )
    return lagged_df.select(
        *RUN_KEYS,
        size,
        F.col("previous.run_id").alias("previous_run_id"),
        previous_size.alias("previous_bytes"),
        F.try_divide(size, previous_size).alias("ratio"),
        has_drift.eqNullSafe(True).alias("suspicious"),
    )
