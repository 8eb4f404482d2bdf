"""Run ids, the names of snapshot folders: ``2026-02-20T12-00-00Z``. Text order is time order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.dates import as_utc, epoch_minute
from tripmart.functions.parsing import matches_pattern, parse_iso_date, parse_two_digits

_RUN_ID_PATTERN = r".{10}T(?:[01][0-9]|2[0-3])-[0-5][0-9]-[0-5][0-9]Z"


def format_run_id(clock: datetime) -> str:
    """Format the start time ``clock`` as a run ID."""
    utc_time = as_utc(clock).replace(tzinfo=None)
    return utc_time.isoformat(timespec="seconds").replace(":", "-") + "Z"


def parse_run_id(run_id: Column) -> Column:
    """Parse a run ID into a timestamp. Return null for malformed IDs and invalid dates."""
    run_date = parse_iso_date(F.substring(run_id, 1, 10))
    epoch_minutes = epoch_minute(
        run_date, parse_two_digits(run_id, 12) * 60 + parse_two_digits(run_id, 15)
    )
    run_timestamp = F.timestamp_seconds(
        epoch_minutes * 60 + parse_two_digits(run_id, 18)
    )
    return F.when(matches_pattern(run_id, _RUN_ID_PATTERN), run_timestamp)
