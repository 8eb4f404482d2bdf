"""Bronze layer: ingest raw datasets as-is into versioned Parquet snapshots with audit timestamps."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tripmart.layout import BRONZE_TIMESTAMP_COLUMN
from tripmart.operators.columns import ColumnError, stamp
from tripmart.sources.lake import Lake

log = logging.getLogger(__name__)


def ingest(lake: Lake, dataset: str, clock: datetime) -> str:
    """Snapshot a dataset's CSV files, matching columns by position, and return the run ID."""
    return _write_snapshot(lake, dataset, lake.raw(dataset).read(), clock)


def ingest_by_header(
    lake: Lake, dataset: str, columns: Sequence[str], clock: datetime
) -> str:
    """Like :func:`ingest`, but match columns by each file's header to handle differing schemas."""
    return _write_snapshot(
        lake, dataset, lake.raw(dataset).read_by_header(columns), clock
    )


def _write_snapshot(lake: Lake, dataset: str, df: DataFrame, clock: datetime) -> str:
    if BRONZE_TIMESTAMP_COLUMN in df.columns:
        raise ColumnError(
            f"{dataset} has a column named like the audit stamp, {BRONZE_TIMESTAMP_COLUMN!r}"
        )
    store = lake.bronze(dataset)
    run_id = store.write(stamp(df, BRONZE_TIMESTAMP_COLUMN, clock), clock)
    log.info("Stored run %s of %s", run_id, dataset)
    expired_manifest_path = store.list_expired(clock, lake.retention)
    if expired_manifest_path:
        log.info(
            "The expired runs of %s are listed in %s", dataset, expired_manifest_path
        )
    return run_id
