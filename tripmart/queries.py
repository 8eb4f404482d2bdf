"""Registry of named queries. Each takes a SparkSession and the folder of a lake or an export."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmart.models import queries as models
from tripmart.plans import queries as plans
from tripmart.quality import queries as quality
from tripmart.reports import queries as reports
from tripmart.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, quality, reports, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
