"""Data quality and audit queries. They never modify the lake or export at ``folder``."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import layout
from tripmart.functions import trip
from tripmart.layout import CAUSE_LIST, COMPANY_LIST, DAY_TYPE_LIST, TRIP_LOG
from tripmart.operators import runs
from tripmart.operators.columns import union_all
from tripmart.operators.profile import profile_text_columns
from tripmart.operators.uniqueness import get_top_duplicate_keys, summarize_uniqueness
from tripmart.plans import gold, rehearsal, silver
from tripmart.plans.refresh import refresh
from tripmart.plans.rehearsal import CLOCK
from tripmart.quality import checks, cleanup_trial, raw_files, trip_log
from tripmart.runtime import scratch_folder
from tripmart.sources.exports import (
    with_small_partitions,
    open_source,
    read_latest_snapshots,
)
from tripmart.sources.raw_csv import UTF_8

log = logging.getLogger(__name__)


def normalize_headers(
    spark: SparkSession, folder: str, encoding: str = UTF_8
) -> DataFrame:
    """Return the normalized column name of each raw header field, with collisions flagged."""
    return raw_files.audit_headers(open_source(spark, folder, encoding).raw_headers())


def csv_file_audit(
    spark: SparkSession, folder: str, encoding: str = UTF_8
) -> DataFrame:
    """Report malformed rows, blank lines and header drift for each raw file."""
    return raw_files.audit_files(open_source(spark, folder, encoding).raw_lines())


def run_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List every bronze run folder with its timestamp, size and completion status."""
    return runs.catalog_runs(open_source(spark, folder).bronze_listing())


def latest_run_per_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bronze run that silver should read for each dataset."""
    return runs.get_latest_runs(run_catalog(spark, folder))


def snapshot_retention(
    spark: SparkSession,
    folder: str,
    clock: datetime = CLOCK,
    retention: runs.Retention = runs.Retention(),
    removal_list: str | None = None,
) -> DataFrame:
    """Return the retention action (keep or expire) and the bytes freed for each bronze run.

    Writes a listing of the expired runs' files to the new Parquet folder ``removal_list``, by
    default in the shared working folder. Deleting the files is left to the storage owner.
    """
    listing = open_source(spark, folder).bronze_listing()
    decisions = runs.decide_retention(runs.catalog_runs(listing), clock, retention)
    removal_list = removal_list or scratch_folder(spark, "files-to-remove")
    runs.get_expired_files(listing, decisions).write.parquet(removal_list)
    log.info("The files of expired runs are listed in %s", removal_list)

    bytes_freed = F.when(F.col("action") == "expire", F.col("total_bytes")).otherwise(0)
    return decisions.select(*runs.RUN_KEYS, "action", bytes_freed.alias("bytes_freed"))


def bronze_zone_cleanup(
    spark: SparkSession,
    folder: str,
    clock: datetime = CLOCK,
    retention: runs.Retention = runs.Retention(),
) -> DataFrame:
    """Simulate deleting the expired bronze runs and return the files that remain."""
    listing = open_source(spark, folder).bronze_listing()
    return cleanup_trial.simulate_cleanup(listing, clock, retention).drop("size_bytes")


def snapshot_size_drift(
    spark: SparkSession, folder: str, factor: float = 2.0
) -> DataFrame:
    """Compare each bronze run's size with the previous run's and flag spikes and drops."""
    return runs.detect_size_drift(run_catalog(spark, folder), factor)


def unique_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the candidate keys of the main tables are unique."""
    source = with_small_partitions(open_source(spark, folder))
    dimension = source.company_dimension()
    candidate_keys = {
        "dim_key": (dimension, ["sk_empresa"]),
        "dim_code": (dimension, ["codigo_empresa"]),
        "company_code": (source.snapshot(COMPANY_LIST), ["tipo_de_dia"]),
        "trip_key": (source.snapshot(TRIP_LOG), trip.KEY_COLUMNS),
        "file_key": (source.bronze_listing(), [*runs.RUN_KEYS, "file_name"]),
    }
    return union_all(
        summarize_uniqueness(df, keys).select(F.lit(name).alias("check_name"), "*")
        for name, (df, keys) in candidate_keys.items()
    )


def duplicate_keys_top50(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 trip keys with the most duplicates."""
    source = with_small_partitions(open_source(spark, folder))
    return get_top_duplicate_keys(source.snapshot(TRIP_LOG), trip.KEY_COLUMNS, 50)


def gold_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run the gold suite after an initial load of the company dimension and after a merge into it."""
    source = open_source(spark, folder)
    lake = rehearsal.lake_with_silver(source, [silver.COMPANIES])

    def publish_and_check(state: str) -> DataFrame:
        gold.publish_companies(lake, CLOCK)
        return (
            checks.gold_suite_report(lake)
            .drop("table")
            .select(F.lit(state).alias("state"), "*")
        )

    first_load = publish_and_check("first_load")
    lake.table(layout.DIM_COMPANY).replace(source.company_dimension())
    return first_load.unionByName(publish_and_check("merged"))


def star_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check a star schema built from the latest snapshots for duplicate, orphan and unknown keys."""
    lake = rehearsal.lake_with_silver(open_source(spark, folder), rehearsal.STAR_INPUTS)
    refresh(lake, "gold", CLOCK)
    return checks.count_integrity_violations(gold.Star.stored(lake))


def refresh_reconciliation(
    spark: SparkSession, folder: str, encoding: str = UTF_8
) -> DataFrame:
    """Reconcile each dataset's row counts across layers after a full refresh to detect data loss."""
    lake = rehearsal.lake_with_raw_files(open_source(spark, folder, encoding))
    refresh(lake, clock=CLOCK)
    return checks.reconcile(lake)


def trips_dedupe_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the trip log, keeping the most recently closed record of each trip."""
    source = with_small_partitions(open_source(spark, folder))
    return trip_log.get_latest_records(source.snapshot(TRIP_LOG))


def trips_validate_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the trip log and return the quarantined trips with their reject reasons."""
    source = open_source(spark, folder)
    lake = source.scratch_lake()
    trip_log.publish_validated(lake, source)
    quarantine = lake.table(layout.QUARANTINED_TRIPS).read()
    return quarantine.select(
        "viagem", "linha", "empresa_operadora", "veiculo", "saida", "reasons"
    )


def trip_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each trip log column: nulls, distinct values, lengths and most frequent value."""
    return profile_text_columns(*read_latest_snapshots(spark, folder, TRIP_LOG))


def unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trip codes missing from their code list, and which ones cleaning would repair."""
    inputs = read_latest_snapshots(
        spark, folder, TRIP_LOG, COMPANY_LIST, DAY_TYPE_LIST, CAUSE_LIST
    )
    return trip_log.find_unmatched_codes(*inputs)


def day_type_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's most frequent day type and the number of trips with a different one."""
    return trip_log.summarize_day_type_consistency(
        *read_latest_snapshots(spark, folder, TRIP_LOG, DAY_TYPE_LIST)
    )


def closing_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report trip record closing delays, which show how long a load must wait for late data."""
    return trip_log.summarize_closing_delays(
        *read_latest_snapshots(spark, folder, TRIP_LOG)
    )
