"""Column expressions that derive typed values from the raw trip log columns.

A parsed value is null if any of its source columns cannot be parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions import dates, parsing

# Trip log columns, in source file order.
COLUMNS = (
    "viagem",
    "linha",
    "empresa_operadora",
    "tipo_dia",
    "veiculo",
    "saida",
    "chegada",
    "extensao",
    "total_usuarios",
    "ocorrencia",
    "justificativa",
    "data_fechamento",
    "observacao",
)
# Business key: rows that match on these columns describe the same trip.
KEY_COLUMNS = ("viagem", "linha", "veiculo", "saida")

# The incident codes and their published labels.
NOT_RUN = "VN"
INTERRUPTED = "VI"
OUTCOME_LABELS = {NOT_RUN: "Viagem Não Realizada", INTERRUPTED: "Viagem Interrompida"}
UNKNOWN_OUTCOME = "Desconhecido"


def day() -> Column:
    """Return the trip's start date."""
    return parsing.parse_date(F.col("viagem"))


def day_key() -> Column:
    """Return the trip's start date as the star schema's ``yyyyMMdd`` date key."""
    return parsing.parse_date_key(F.col("viagem"))


def month() -> Column:
    """Return the first day of the trip's month."""
    return dates.month_start(day())


def departure_minute() -> Column:
    """Return the departure time in minutes since midnight."""
    return parsing.parse_clock(F.col("saida"))


def hour() -> Column:
    """Return the departure hour of day."""
    return (departure_minute() / 60).cast("int")


def duration_minutes() -> Column:
    """Return the duration in minutes. An arrival time before departure counts as the next day."""
    return F.pmod(
        parsing.parse_clock(F.col("chegada")) - departure_minute(),
        dates.MINUTES_PER_DAY,
    )


def start_epoch_minute() -> Column:
    """Return the trip's start time in minutes since the epoch."""
    return dates.epoch_minute(day(), departure_minute())


def start() -> Column:
    """Return the trip's start timestamp."""
    return dates.minute_timestamp(start_epoch_minute())


def closed_at() -> Column:
    """Return the timestamp at which the record was closed."""
    return parsing.parse_date_time(F.col("data_fechamento"))


def distance_metres() -> Column:
    """Return the logged distance in metres, which may be zero or negative."""
    return parsing.parse_integer(F.col("extensao"))


def rider_count() -> Column:
    """Return the logged rider count, which may be negative."""
    return parsing.parse_integer(F.col("total_usuarios"))


def ran_normally() -> Column:
    """Return true if no incident was logged."""
    return F.col("ocorrencia").isNull()


def failed() -> Column:
    """Return true if the trip was not run or was interrupted. The result is never null."""
    return F.col("ocorrencia").isin(NOT_RUN, INTERRUPTED).eqNullSafe(True)


def outcome_label(code: Column) -> Column:
    """Map an incident code to its published label."""
    return parsing.decode(code, OUTCOME_LABELS, UNKNOWN_OUTCOME)
