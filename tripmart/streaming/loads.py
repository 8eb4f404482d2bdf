"""Streaming loads for CSV files, the trip fact table, current trips and the company dimension."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart import layout
from tripmart.functions import trip
from tripmart.functions.run_ids import parse_run_id
from tripmart.operators.ranking import deduplicate
from tripmart.operators.skew import has_hot_key
from tripmart.plans import companies, gold, maintenance, silver
from tripmart.sources.lake import Lake
from tripmart.sources.tables import PrepartitionedTable
from tripmart.streaming import batches

# Value columns stored in the current trips table, in tie-breaking order.
VALUE_COLUMNS = ("empresa_operadora", "chegada", "total_usuarios", "ocorrencia")


def ingest_csv(lake: Lake, interval: str | None = None) -> StreamingQuery:
    """Ingest each raw trip file into a silver table exactly once, recording its file name."""
    raw_source = lake.raw(layout.TRIP_LOG)
    table = lake.table(layout.LANDED_TRIPS)
    columns = [F.col("file_name"), *(field.column() for field in silver.TRIPS.fields)]

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.append(
            raw_source.once_per_file(batch_df, trip.COLUMNS).select(*columns),
            batch_name,
        )

    raw_df = raw_source.stream(trip.COLUMNS)
    table.create_if_absent(raw_df.select(*columns).schema)
    stream_df = raw_df.select("file_name", "origin", *silver.TRIPS.sources)
    return batches.start(lake, "csv_ingest", stream_df, write_batch, interval)


def load_fact(lake: Lake, interval: str | None = None) -> StreamingQuery:
    """Append new trips to the silver and fact tables, looking up dimension keys at load time."""

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        maintenance.load_trips(lake, batch_df, batch_name, datetime.now(timezone.utc))

    stream_df = batches.read_trip_stream(lake).select(*silver.TRIPS.sources)
    return batches.start(lake, "fact_load", stream_df, write_batch, interval)


def upsert_trips(lake: Lake, interval: str | None = None) -> StreamingQuery:
    """Upsert trips, keeping the most recently closed record per key regardless of arrival order.

    The trip key starts with the day, so a single range shuffle serves both deduplication and the
    write: a small day is written by one or two tasks, and a skewed day by many. Range partitioning
    cannot split a single key, so a batch with a hot key is deduplicated before it is rebalanced.
    """
    table = PrepartitionedTable.of(lake.table(layout.CURRENT_TRIPS))

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        if has_hot_key(batch_df, trip.KEY_COLUMNS):
            changes_df = _deduplicate_and_rebalance(_parse_records(batch_df))
        else:
            changes_df = _deduplicate_trips(
                _parse_records(batch_df.repartitionByRange(*trip.KEY_COLUMNS))
            )
        batches.append_changes(
            table, _deduplicate_and_rebalance, changes_df, batch_name
        )

    stream_df = batches.read_trip_stream(lake).select(
        *trip.KEY_COLUMNS, "data_fechamento", *VALUE_COLUMNS
    )
    return batches.start(lake, "trip_upsert", stream_df, write_batch, interval)


def current_trips(lake: Lake) -> DataFrame:
    """Return the latest record for each trip written by :func:`upsert_trips`.

    Filtering on ``sk_data`` enables partition pruning.
    """
    # Trips for the same day, line and vehicle are stored together; keeping them colocated helps
    # compression. These groups are small, as each batch writes at most one row per departure.
    stored_df = lake.table(layout.CURRENT_TRIPS).read()
    return _deduplicate_trips(stored_df.repartition("viagem", "linha", "veiculo"))


def sync_companies(lake: Lake, interval: str | None = None) -> StreamingQuery:
    """Synchronise the company dimension with each new bronze snapshot of the company list.

    The stream reads run completion events rather than snapshot rows, because merging a partial
    snapshot would delete the companies missing from it. Each run writes its timestamp to the
    dimension and is merged only if it is newer than the stored timestamp, so replayed or older runs
    are no-ops. If a batch contains several runs, only the latest needs to be merged.
    """
    snapshots = lake.bronze(layout.COMPANY_LIST)
    dimension = lake.table(layout.DIM_COMPANY)

    def write_batch(completed_runs_df: DataFrame, _batch_name: str) -> None:
        run_epoch_seconds = F.unix_seconds(parse_run_id(F.col("run_id"))).alias(
            "second"
        )
        latest_run = (
            completed_runs_df.select("run_id", run_epoch_seconds)
            .dropna()
            .orderBy(F.desc("second"))
            .first()
        )
        high_water_mark = (
            dimension.read()
            .agg(F.unix_seconds(F.max(layout.GOLD_TIMESTAMP_COLUMN)))
            .first()[0]
        )
        if latest_run and (
            high_water_mark is None or latest_run.second > high_water_mark
        ):
            companies_df = silver.COMPANIES.project(snapshots.read(latest_run.run_id))
            run_timestamp = datetime.fromtimestamp(latest_run.second, timezone.utc)
            gold.publish_companies(lake, run_timestamp, companies_df)

    dimension.create_if_absent(companies.SCHEMA)
    return batches.start(
        lake, "company_sync", snapshots.announcements(), write_batch, interval
    )


def _parse_records(records: DataFrame) -> DataFrame:
    return records.select(
        *trip.KEY_COLUMNS,
        trip.closed_at().alias("closed_at"),
        *VALUE_COLUMNS,
        trip.day_key().alias("sk_data"),
    )


def _deduplicate_trips(records: DataFrame) -> DataFrame:
    return deduplicate(
        records, ["sk_data", *trip.KEY_COLUMNS], [F.desc_nulls_last("closed_at")]
    )


def _deduplicate_and_rebalance(records: DataFrame) -> DataFrame:
    return _deduplicate_trips(records).hint("rebalance", "sk_data")
