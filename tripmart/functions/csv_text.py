"""Line and header parsing for jobs that inspect the structure of ``;``-delimited files."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = f"({_QUOTED_FIELD_PATTERN}|[^{SEPARATOR}]*+){SEPARATOR}"
# Match Unicode whitespace. Exclude the four extra control characters that Python's \s matches.
_JAVA_WHITESPACE_PATTERN = r"\p{IsWhite_Space}+"
_PYTHON_WHITESPACE_PATTERN = re.compile(r"[^\S\x1c-\x1f]+")


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only spaces and tabs."""
    return F.ltrim(line, F.lit(" \t")) == ""


def split_fields(line: Column) -> Column:
    """Split a line into fields. Fully quoted fields may contain the separator and are unquoted."""

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(
            field
        )

    return F.transform(
        F.regexp_extract_all(_append_separator(line), F.lit(_FIELD_PATTERN), 1), unquote
    )


def field_count(line: Column) -> Column:
    """Count the fields in a line, including empty ones."""
    separator_count = F.octet_length(line) - F.octet_length(
        F.replace(line, F.lit(SEPARATOR))
    )
    quote_aware_count = F.regexp_count(_append_separator(line), F.lit(_FIELD_PATTERN))
    return F.when(line.contains('"'), quote_aware_count).otherwise(separator_count + 1)


def normalize_column_name(header: str) -> str:
    """Convert a header field to a lowercase column name with words joined by ``_``.

    Byte order marks are removed; accents and punctuation are preserved.
    """
    words = _PYTHON_WHITESPACE_PATTERN.split(
        header.replace(BYTE_ORDER_MARK, "").lower()
    )
    return "_".join(filter(None, words))


def normalize_header(header: Column) -> Column:
    """Normalize a column of header fields using the rules of :func:`normalize_column_name`."""
    words = F.split(
        lower_case(F.replace(header, F.lit(BYTE_ORDER_MARK))), _JAVA_WHITESPACE_PATTERN
    )
    return F.array_join(F.array_remove(words, ""), "_")


def lower_case(text: Column) -> Column:
    """Lowercase text using Unicode rules. Without the collation, Spark uses the JVM locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def _append_separator(line: Column) -> Column:
    return F.concat(line, F.lit(SEPARATOR))
