"""Change feeds and SCD Type 2 history derived from consecutive full snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.dates import utc_date
from tripmart.functions.run_ids import parse_run_id
from tripmart.operators.columns import all_not_null
from tripmart.operators.lookup import lookup
from tripmart.operators.sequences import with_previous

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def build_change_feed(
    snapshots_df: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Diff consecutive runs, returning ``run_id``, the key, ``change``, ``old`` and ``new``.

    Within a run, null keys are dropped and duplicate keys keep their minimum value. The first run
    is compared with an empty snapshot, and rows with an invalid ``run_id`` are ignored. Each record
    is emitted as the new state of its own run and the old state of the next, so no group has more
    than two rows.
    """
    run_ts = parse_run_id(F.col("run_id"))
    valid_df = snapshots_df.filter(run_ts.isNotNull())
    runs_df = with_previous(
        valid_df.select("run_id").distinct(), [], "run_id", utc_date(run_ts), []
    )
    next_runs_df = runs_df.select(
        F.col("previous.run_id"), F.col("run_id").alias("next_run_id")
    )

    deduped_df = (
        valid_df.filter(all_not_null(key_col))
        .groupBy("run_id", key_col)
        .agg(F.min(value_col).alias("value"))
    )
    comparison_runs = F.array(
        F.struct(F.col("run_id"), F.lit(True).alias("is_new")),
        F.struct(F.col("next_run_id").alias("run_id"), F.lit(False).alias("is_new")),
    )
    is_new = F.col("is_new")
    change_type = (
        F.when(F.every(is_new), INSERT).when(F.some(is_new), UPDATE).otherwise(DELETE)
    )
    diff_df = (
        lookup(deduped_df, next_runs_df, ["run_id"])
        .select(key_col, "value", F.inline(comparison_runs))
        .filter(all_not_null("run_id"))
        .groupBy("run_id", key_col)
        .agg(
            change_type.alias("change"),
            F.min(F.when(~is_new, F.col("value"))).alias("old"),
            F.min(F.when(is_new, F.col("value"))).alias("new"),
        )
    )
    return diff_df.filter(
        (F.col("change") != UPDATE) | ~F.col("old").eqNullSafe(F.col("new"))
    )


def build_scd2_history(
    changes_df: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Build SCD Type 2 history from :func:`build_change_feed` output, one row per key and version.

    ``valid_to`` is exclusive, and null for the current version. A deleted and reinserted key
    starts a new version. A key has at most one change per run, which bounds its window partition.
    """
    key_window = Window.partitionBy(key_col).orderBy("run_id")
    is_new_version = F.col("change") != DELETE
    versioned_df = changes_df.withColumn(
        "valid_from", parse_run_id(F.col("run_id"))
    ).withColumns(
        {
            "version": F.count_if(is_new_version).over(key_window).cast("int"),
            "valid_to": F.lead("valid_from").over(key_window),
        }
    )
    return versioned_df.filter(is_new_version).select(
        key_col,
        "version",
        F.col("new").alias(value_col),
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
