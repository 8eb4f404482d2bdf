"""Build a standardised trip history from the stored trip log and newly delivered raw files."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tripmart import layout
from tripmart.functions import dates, parsing, trip
from tripmart.functions.aggregates import total
from tripmart.functions.keys import key_or_unknown, surrogate_key
from tripmart.operators.columns import compute_once, all_not_null
from tripmart.operators.lookup import lookup
from tripmart.runtime import materialize
from tripmart.sources.exports import Source
from tripmart.sources.lake import Lake

SNAPSHOT_ORIGIN = "snapshot"
# Fast path: days 1-28 are valid in every month, so one regex match validates most records without
# parsing their date.
_CANONICAL_START_PATTERN = r"(?:0[1-9]|1[0-9]|2[0-8])/(?:0[1-9]|1[0-2])/[1-9][0-9]{3} (?:[01][0-9]|2[0-3]):[0-5][0-9]"
# The ``age`` assigned to records with no closing time, so they rank last in deduplication.
_NEVER_CLOSED_SENTINEL = 2**62
# For duplicates with the same closing time, keep the record that sorts first by these columns.
_TIE_BREAKERS = (
    "empresa_operadora",
    "tipo_dia",
    "chegada",
    "extensao",
    "total_usuarios",
    "ocorrencia",
)


class RecordCountMismatchError(RuntimeError):
    """Raised when the history and rejected record counts do not reconcile with the input count."""


def publish_trip_history(lake: Lake, source: Source) -> None:
    """Overwrite the trip history and rejected records from ``source`` snapshots and ``lake`` raw
    files. A rejected record's ``origin`` is its file name or ``SNAPSHOT_ORIGIN``.

    Record counts are reconciled after writing and before publishing. On a mismatch, the previous
    history is left in place.
    """
    snapshot_records = source.snapshot(layout.TRIP_LOG).select(
        F.lit(SNAPSHOT_ORIGIN), *trip.COLUMNS
    )
    raw_records = materialize(
        lake.raw(layout.TRIP_LOG).read_by_header(trip.COLUMNS), "delivery"
    )
    records = snapshot_records.union(raw_records).toDF("origin", *trip.COLUMNS)
    company_lists = source.snapshot(layout.COMPANY_LIST).select("tipo_de_dia")
    company_lists = company_lists.unionByName(
        lake.raw(layout.COMPANY_LIST).read(), True
    )

    # Count the input in the same pass that finds rejected records. There is no shuffle, so Spark
    # applies each task's count only once, even if the task is retried.
    rejects_table = lake.table(layout.REJECTED_RECORDS)
    observation = Observation()
    rejects_table.replace(get_rejected_records(records, observation))
    expected_count = observation.get["records"] - rejects_table.read().count()

    def validate_record_count(history: DataFrame) -> None:
        actual_count = history.agg(total(F.col("records"))).first()[0]
        if actual_count != expected_count:
            raise RecordCountMismatchError(
                f"The history has {actual_count} of {expected_count} records"
            )

    lake.table(layout.TRIP_HISTORY).replace(
        trip_history(records, company_lists), check=validate_record_count
    )


def get_rejected_records(
    records: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Return the original records that lack a valid start or line after cleaning, with a ``reason``.

    Once the result is computed, ``observation`` holds the total input count under ``records``.
    """
    missing_start = _day().isNull() | _parse_departure().isNull()
    missing_line = _trim_to_null("linha").isNull()
    reason = F.concat_ws(
        ",", F.when(missing_start, "no_start"), F.when(missing_line, "no_line")
    )
    has_canonical_start = parsing.matches_pattern(
        F.concat_ws(" ", "viagem", "saida"), _CANONICAL_START_PATTERN
    )
    needs_validation = (
        ~(all_not_null("viagem", "saida") & has_canonical_start) | missing_line
    )
    # Spark copies every observed row, so keep column values only for rows needing full validation.
    screened_records = records.select(
        F.when(needs_validation, F.struct("*")).alias("record")
    )
    if observation is not None:
        screened_records = screened_records.observe(
            observation, F.count("*").alias("records")
        )
    reject_candidates = screened_records.filter(all_not_null("record")).select(
        "record.*"
    )
    return reject_candidates.filter(missing_start | missing_line).withColumn(
        "reason", reason
    )


def trip_history(records: DataFrame, company_lists: DataFrame) -> DataFrame:
    """Return typed trips deduplicated by cleaned line, bus and start, keeping the latest by closing
    time. The ``records`` column counts source rows per trip. Company codes are matched as integers.
    """
    # This runs as a sort-based aggregate, so a leading numeric key resolves most comparisons.
    dedup_keys = ("start", "line", "bus")
    tie_breakers = (
        sort_key
        for name in _TIE_BREAKERS
        for sort_key in _nulls_last(F.col(name), name)
    )
    valid_records = _with_cleaned_fields(records).filter(all_not_null("start", "line"))
    deduplicated_trips = valid_records.groupBy(*dedup_keys).agg(
        F.min(F.struct("age", *tie_breakers)).alias("survivor"),
        F.count("*").alias("records"),
    )
    arrival = parsing.parse_clock(F.col("chegada"))
    typed_trips = compute_once(
        deduplicated_trips.select(*dedup_keys, "survivor.*", "records"),
        code=parsing.parse_integer(F.col("empresa_operadora")),
        minutes=F.pmod(arrival - F.col("start"), dates.MINUTES_PER_DAY).cast("int"),
        metres=trip.distance_metres(),
        riders=trip.rider_count(),
    )
    projected_trips = typed_trips.select(
        *dedup_keys, "code", "minutes", "metres", "riders", "ocorrencia", "records"
    )

    # Omit the hash keys, which do not compress, so many more companies fit in a broadcast join.
    company_codes = company_lists.select(
        parsing.parse_integer(F.col("tipo_de_dia")).alias("code")
    )
    company_codes = company_codes.distinct().withColumn("listed", F.lit(True))
    trips = lookup(projected_trips, company_codes, ["code"], costly=True)

    start_ts = dates.minute_timestamp(F.col("start"))
    return trips.select(
        F.col("line").alias("linha"),
        F.col("bus").alias("veiculo"),
        start_ts.alias("start_ts"),
        dates.date_key(dates.utc_date(start_ts)).alias("sk_data"),
        key_or_unknown(F.when(F.col("listed"), surrogate_key(F.col("code")))).alias(
            "sk_empresa"
        ),
        "minutes",
        *(
            F.when(F.col(name) >= 0, F.col(name)).alias(name)
            for name in ("metres", "riders")
        ),
        "ocorrencia",
        "records",
    )


def _with_cleaned_fields(records: DataFrame) -> DataFrame:
    """Add normalised ``line``, ``bus`` and ``start`` columns, handling padding, lower case and ISO
    dates. ``start`` is in minutes since the epoch. Also add an ``age`` sort key, which is smallest
    for the most recently closed record."""
    line = _trim_to_null("linha")
    # translate() is slow, so apply it only to the few line codes that are not already upper case.
    uppercase_line = F.translate(line, string.ascii_lowercase, string.ascii_uppercase)
    return compute_once(
        records,
        line=F.when(F.upper(line) == line, line).otherwise(uppercase_line),
        bus=_trim_to_null("veiculo"),
        start=dates.epoch_minute(_day(), _parse_departure()),
        age=F.coalesce(
            -F.unix_seconds(trip.closed_at()), F.lit(_NEVER_CLOSED_SENTINEL)
        ),
    )


def _trim_to_null(name: str) -> Column:
    return F.nullif(F.trim(name), F.lit(""))


def _day() -> Column:
    date_str = F.trim("viagem")
    return F.coalesce(parsing.parse_date(date_str), parsing.parse_iso_date(date_str))


def _parse_departure() -> Column:
    return parsing.parse_clock(F.trim("saida"))


def _nulls_last(value: Column, name: str) -> tuple[Column, Column]:
    return value.isNull().alias(f"no_{name}"), value.alias(name)
