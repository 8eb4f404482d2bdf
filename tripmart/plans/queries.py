"""Dry-run queries for the load jobs, using a lake or an export at ``folder`` as input.

Each query runs the real job in a scratch lake and returns its output without modifying the source.
Use them to preview a load or to test a change against real data.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import layout
from tripmart.functions import trip
from tripmart.functions.run_ids import format_run_id
from tripmart.operators.columns import stamp
from tripmart.plans import (
    bronze,
    companies,
    gold,
    maintenance,
    marts,
    rehearsal,
    silver,
    summaries,
)
from tripmart.plans.curation import publish_trip_history
from tripmart.plans.gold import Star
from tripmart.plans.refresh import refresh
from tripmart.plans.rehearsal import CLOCK, DELIVERY_CUTOFF, STAR_INPUTS
from tripmart.sources.exports import (
    Source,
    with_small_partitions,
    open_source,
    restore_runs,
)
from tripmart.sources.lake import Lake
from tripmart.sources.raw_csv import UTF_8


def bronze_trips(
    spark: SparkSession, folder: str, clock: datetime = CLOCK, encoding: str = UTF_8
) -> DataFrame:
    """Ingest the trip log CSV files and return the bronze snapshot."""
    source = open_source(spark, folder, encoding)
    return _ingest_and_read(source, layout.TRIP_LOG, trip.COLUMNS, clock)


def bronze_companies(
    spark: SparkSession, folder: str, clock: datetime = CLOCK, encoding: str = UTF_8
) -> DataFrame:
    """Ingest the company list CSV files and return the bronze snapshot."""
    source = open_source(spark, folder, encoding)
    return _ingest_and_read(
        source, layout.COMPANY_LIST, silver.COMPANIES.sources, clock
    )


def bronze_interruptions(
    spark: SparkSession, folder: str, clock: datetime = CLOCK, encoding: str = UTF_8
) -> DataFrame:
    """Ingest the interruption code CSV files and return the bronze snapshot."""
    source = open_source(spark, folder, encoding)
    return _ingest_and_read(source, layout.CAUSE_LIST, silver.CAUSES.sources, clock)


def bronze_day_types(
    spark: SparkSession, folder: str, clock: datetime = CLOCK, encoding: str = UTF_8
) -> DataFrame:
    """Ingest the day-type CSV files and return the bronze snapshot."""
    source = open_source(spark, folder, encoding)
    return _ingest_and_read(
        source, layout.DAY_TYPE_LIST, silver.DAY_TYPES.sources, clock
    )


def csv_ingest_by_header(
    spark: SparkSession, folder: str, encoding: str = UTF_8
) -> DataFrame:
    """Return the trip snapshot with each file's columns matched by header instead of position."""
    lake = rehearsal.lake_with_raw_files(
        open_source(spark, folder, encoding), [layout.TRIP_LOG]
    )
    run_id = bronze.ingest_by_header(lake, layout.TRIP_LOG, trip.COLUMNS, CLOCK)
    return (
        lake.bronze(layout.TRIP_LOG).read(run_id).drop(layout.BRONZE_TIMESTAMP_COLUMN)
    )


def latest_snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows from the latest valid run of the company list."""
    source = lake = open_source(spark, folder)
    if not isinstance(source, Lake):
        lake = source.scratch_lake()
        restore_runs(lake, layout.COMPANY_LIST, source.company_runs())
    store = lake.bronze(layout.COMPANY_LIST)
    run_id = store.latest_run_id()
    return store.read(run_id).select(
        F.lit(run_id).alias("run_id"), *silver.COMPANIES.sources
    )


def silver_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver trips with a date key and the raw line, company and day type."""
    return _publish_and_read(spark, folder, silver.TRIPS)


def silver_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver company table of integer codes and names."""
    return _publish_and_read(spark, folder, silver.COMPANIES)


def silver_interruptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver interruption table of integer codes and decoded outcomes."""
    return _publish_and_read(spark, folder, silver.CAUSES)


def silver_day_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver day-type table of integer codes and names."""
    return _publish_and_read(spark, folder, silver.DAY_TYPES)


def gold_dim_company(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Return the company dimension after its initial load."""
    lake = rehearsal.lake_with_silver(open_source(spark, folder), [silver.COMPANIES])
    gold.publish_companies(lake, clock)
    return lake.table(layout.DIM_COMPANY).read()


def gold_dim_company_merge(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Return the existing company dimension after synchronising it with the current list."""
    source = open_source(spark, folder)
    lake = rehearsal.lake_with_silver(source, [silver.COMPANIES])
    dim_table = lake.table(layout.DIM_COMPANY)
    dim_table.replace(source.company_dimension())
    gold.publish_companies(lake, clock)
    return dim_table.read()


def company_merge_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the merge action for each row of the existing company dimension."""
    source = open_source(spark, folder)
    current_companies = silver.COMPANIES.project(source.snapshot(layout.COMPANY_LIST))
    return companies.preview_sync(source.company_dimension(), current_companies)


def company_upsert(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Seed the dimension from the oldest company list, upsert the current list and return it."""
    source = open_source(spark, folder)
    lake = rehearsal.lake_with_silver(source, [silver.COMPANIES])
    oldest_snapshot, run_timestamp = rehearsal.read_oldest_company_list(source)
    members = companies.build_members(silver.COMPANIES.project(oldest_snapshot))
    dim_table = lake.table(layout.DIM_COMPANY)
    dim_table.replace(
        stamp(members, layout.GOLD_TIMESTAMP_COLUMN, run_timestamp or clock)
    )
    gold.upsert_companies(lake, clock)
    return dim_table.read()


def company_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts, renames and deletes between consecutive company list snapshots."""
    return companies.detect_changes(open_source(spark, folder).company_runs())


def company_history_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 company dimension: each code's names and their validity periods."""
    source = open_source(spark, folder)
    lake = source.scratch_lake()
    marts.publish_company_history(lake, source)
    return lake.table(layout.DIM_COMPANY_HISTORY).read()


def dim_line(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bus line dimension derived from the trip log."""
    source = open_source(spark, folder)
    lake = source.scratch_lake()
    marts.publish_lines(lake, source)
    return lake.table(layout.DIM_LINE).read()


def gold_fact_trips(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Return the date-partitioned trip fact table with company keys resolved."""
    lake = rehearsal.lake_with_silver(open_source(spark, folder), STAR_INPUTS)
    gold.publish_companies(lake, clock)
    gold.publish_fact(lake, clock)
    return lake.table(layout.FACT_TRIPS).read()


def fact_trip_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wide trip fact table with typed measures and labels."""
    source = open_source(spark, folder)
    lake = source.scratch_lake()
    marts.publish_trip_details(lake, source)
    return lake.table(layout.FACT_TRIP_DETAILS).read()


def curate_trip_history(
    spark: SparkSession, folder: str, encoding: str = UTF_8
) -> DataFrame:
    """Return a cleaned, deduplicated trip history built from the stored log and the raw files."""
    source = with_small_partitions(open_source(spark, folder, encoding))
    lake = rehearsal.lake_with_raw_files(source, [layout.TRIP_LOG, layout.COMPANY_LIST])
    publish_trip_history(lake, source)
    return lake.table(layout.TRIP_HISTORY).read()


def fact_incremental_load(
    spark: SparkSession, folder: str, cutoff: datetime = DELIVERY_CUTOFF
) -> DataFrame:
    """Return fact table growth per day after submitting the trips closed since ``cutoff`` twice."""
    source = open_source(spark, folder)
    initial_trips, new_trips = rehearsal.split_at_cutoff(
        source.snapshot(layout.TRIP_LOG), cutoff
    )
    lake = rehearsal.lake_with_silver(source, [silver.COMPANIES])
    silver.TRIPS.publish(lake, initial_trips)
    gold.publish_companies(lake, CLOCK)
    gold.publish_fact(lake, CLOCK)
    fact_table = lake.table(layout.FACT_TRIPS)
    fact_before = fact_table.read()
    for _ in range(2):
        maintenance.load_trips(lake, new_trips, format_run_id(cutoff), CLOCK)
    return summaries.summarize_fact_growth(fact_before, fact_table.read())


def fact_rekey_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return changes per day when facts are re-keyed from the oldest to the current company list."""
    source = open_source(spark, folder)
    lake = rehearsal.lake_with_silver(source, STAR_INPUTS)
    oldest_snapshot, _ = rehearsal.read_oldest_company_list(source)
    gold.publish_companies(lake, CLOCK, silver.COMPANIES.project(oldest_snapshot))
    gold.publish_fact(lake, CLOCK)

    gold.publish_companies(lake, CLOCK)
    drift = maintenance.rekey_fact(lake, CLOCK)
    return summaries.summarize_rekey(lake.table(layout.FACT_TRIPS).read(), drift)


def refresh_bronze_layer(
    spark: SparkSession, folder: str, clock: datetime = CLOCK, encoding: str = UTF_8
) -> DataFrame:
    """Refresh the bronze layer and return the row counts and columns of its four snapshots."""
    lake = rehearsal.lake_with_raw_files(open_source(spark, folder, encoding))
    refresh(lake, "Bronze", clock)
    return summaries.summarize_bronze_runs(lake)


def refresh_silver_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the silver layer and return the row counts and key ranges of its four tables."""
    lake = rehearsal.lake_with_snapshots(
        open_source(spark, folder), layout.DATASETS, CLOCK
    )
    refresh(lake, "silver", CLOCK)
    return summaries.summarize_silver_tables(lake)


def refresh_gold_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the gold layer and return trip and company counts per day."""
    lake = rehearsal.lake_with_silver(open_source(spark, folder), STAR_INPUTS)
    refresh(lake, "GOLD", CLOCK)
    return summaries.summarize_star_by_day(Star.stored(lake))


def gold_dim_date_usage(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Return the date dimension with daily trip counts, to reveal days with no data."""
    lake = rehearsal.lake_with_silver(open_source(spark, folder), [silver.TRIPS])
    gold.publish_calendar(lake, clock)
    calendar_table = lake.table(layout.DIM_DATE)
    trips_table = lake.table(layout.SILVER_TRIPS)
    return summaries.summarize_calendar_usage(calendar_table.read(), trips_table.read())


def refresh_all_layers(
    spark: SparkSession, folder: str, encoding: str = UTF_8
) -> DataFrame:
    """Run a full refresh from the raw files and return trip counts per day, company and line."""
    lake = rehearsal.lake_with_raw_files(open_source(spark, folder, encoding))
    refresh(lake, clock=CLOCK)
    return summaries.summarize_star_by_day_company_and_line(Star.stored(lake))


def refresh_existing_lake(
    spark: SparkSession, folder: str, encoding: str = UTF_8
) -> DataFrame:
    """Refresh a populated lake from its new raw files and return the changes per company."""
    source = open_source(spark, folder, encoding)
    previous_day = CLOCK - timedelta(days=1)
    lake = rehearsal.lake_with_snapshots(source, layout.DATASETS, previous_day)
    refresh(lake, "silver", previous_day)
    refresh(lake, "gold", previous_day)
    star_before = Star.stored(lake)

    lake = rehearsal.with_raw_files(lake, source)
    refresh(lake, clock=CLOCK)
    return summaries.summarize_company_changes(star_before, Star.stored(lake))


def _ingest_and_read(
    source: Source, dataset: str, columns: tuple[str, ...], clock: datetime
) -> DataFrame:
    """Ingest a dataset and return ``columns`` (null if missing) plus the ingestion timestamp."""
    lake = rehearsal.lake_with_raw_files(source, [dataset])
    snapshot = lake.bronze(dataset).read(bronze.ingest(lake, dataset, clock))
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in columns
        if name not in snapshot.columns
    }
    return snapshot.withColumns(missing_columns).select(
        *columns, layout.BRONZE_TIMESTAMP_COLUMN
    )


def _publish_and_read(
    spark: SparkSession, folder: str, job: silver.SilverJob
) -> DataFrame:
    lake = rehearsal.lake_with_snapshots(
        open_source(spark, folder), [job.dataset], CLOCK
    )
    job.publish(lake)
    return lake.table(job.table).read()
