"""Strict parsers for raw string columns. Malformed values are parsed as null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.dates import epoch_minute, minute_timestamp

_INTEGER_PATTERN = r"\s*[+-]?[0-9]+(?:\.[0-9]*)?\s*"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_DATE_PATTERN = rf"[0-9]{{2}}/[0-9]{{2}}/{_YEAR_PATTERN}"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the regular expression ``pattern`` matches the entire string."""
    return text.rlike(rf"\A{pattern}\z")


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer, allowing padding and a sign and truncating any fractional part."""
    return F.when(
        matches_pattern(text, _INTEGER_PATTERN),
        F.substring_index(text, ".", 1).try_cast("int"),
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``dd/MM/yyyy`` format."""
    return F.when(matches_pattern(text, _DATE_PATTERN), _parse_date_prefix(text))


def parse_date_key(text: Column) -> Column:
    """Parse a date accepted by :func:`parse_date` into an integer ``yyyyMMdd`` key."""
    return F.when(
        parse_date(text).isNotNull(), _format_year_first(text, "").try_cast("int")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(matches_pattern(text, _ISO_DATE_PATTERN), text.try_cast("date"))


def parse_clock(text: Column) -> Column:
    """Parse an ``HH:mm`` time into minutes since midnight (0 to 1439)."""
    return F.when(
        matches_pattern(text, _TIME_PATTERN), _parse_minute_of_day_at(text, 1)
    )


def parse_date_time(text: Column) -> Column:
    """Parse a UTC timestamp in ``dd/MM/yyyy HH:mm`` format."""
    epoch_minutes = epoch_minute(
        _parse_date_prefix(text), _parse_minute_of_day_at(text, 12)
    )
    return F.when(
        matches_pattern(text, f"{_DATE_PATTERN} {_TIME_PATTERN}"),
        minute_timestamp(epoch_minutes),
    )


def parse_two_digits(text: Column, position: int) -> Column:
    """Parse the two characters starting at the 1-based ``position`` as an integer."""
    return F.substring(text, position, 2).try_cast("int")


def decode(code: Column, labels: Mapping[str, str], default: str) -> Column:
    """Map a code to its label by exact match. Unknown and null codes map to ``default``."""
    matches = [
        F.when(code == known_code, label) for known_code, label in labels.items()
    ]
    return F.coalesce(*matches, F.lit(default))


def _parse_date_prefix(text: Column) -> Column:
    # Casting is twice as fast as parsing with a date pattern and is independent of the parser policy.
    return _format_year_first(text, "-").try_cast("date")


def _format_year_first(text: Column, separator: str) -> Column:
    year = F.substring(text, 7, 4)
    month = F.substring(text, 4, 2)
    day = F.substring(text, 1, 2)
    return F.concat_ws(separator, year, month, day)


def _parse_minute_of_day_at(text: Column, position: int) -> Column:
    return parse_two_digits(text, position) * 60 + parse_two_digits(text, position + 3)
