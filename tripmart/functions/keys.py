"""Surrogate keys for dimension members."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key and code of the unknown member, used when a dimension lookup finds no match.
UNKNOWN_KEY = -1
UNKNOWN_CODE = "UNKNOWN"


def surrogate_key(code: Column) -> Column:
    """Return the signed XXH64 hash (seed 42) of the code as a string; null hashes to the seed.

    Hash keys are deterministic across loads and need no counter shared between tasks.
    """
    return F.xxhash64(code.cast("string"))


def key_or_unknown(key: Column) -> Column:
    """Return the key, falling back to ``UNKNOWN_KEY`` if it is null."""
    return F.coalesce(key, F.lit(UNKNOWN_KEY)).cast("bigint")
