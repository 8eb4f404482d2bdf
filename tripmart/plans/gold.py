"""Gold layer: a star schema with a trip fact table and date and company dimensions."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import layout
from tripmart.functions.keys import key_or_unknown
from tripmart.layout import GOLD_TIMESTAMP_COLUMN
from tripmart.operators.calendar import calendar
from tripmart.operators.columns import stamp
from tripmart.operators.lookup import lookup
from tripmart.operators.ranking import deduplicate
from tripmart.plans import companies
from tripmart.sources.lake import Lake

log = logging.getLogger(__name__)

STAR_TABLES = (layout.FACT_TRIPS, layout.DIM_COMPANY, layout.DIM_DATE)


@dataclass(frozen=True)
class Star:
    """The trip fact table and its company and date dimensions."""

    fact: DataFrame
    companies: DataFrame
    calendar: DataFrame

    @classmethod
    def stored(cls, lake: Lake) -> Star:
        """Read the current star schema tables from the lake."""
        return cls(*(lake.table(table).read() for table in STAR_TABLES))

    def company_labels(self) -> DataFrame:
        """Return company codes and names, deduplicated by surrogate key."""
        labels = self.companies.select("sk_empresa", "codigo_empresa", "nome_empresa")
        return deduplicate(labels, ["sk_empresa"])


def with_company_key(
    trips: DataFrame, dim_company: DataFrame, *, costly: bool = False
) -> DataFrame:
    """Add ``sk_empresa`` by exact match on ``codigo_empresa``, defaulting to the unknown key.

    The dimension is deduplicated by code, so duplicates from manual edits cannot fan out the join.
    """
    company_keys = dim_company.groupBy("codigo_empresa").agg(
        F.min("sk_empresa").alias("sk_empresa")
    )
    joined_trips = lookup(trips, company_keys, ["codigo_empresa"], costly=costly)
    return joined_trips.withColumn("sk_empresa", key_or_unknown(F.col("sk_empresa")))


def trip_fact(trips: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Build one fact row per silver trip, including duplicates and trips with a null date."""
    return with_company_key(trips, dim_company).select(
        F.col("data_viagem").alias("sk_data"),
        "sk_empresa",
        F.col("numero_linha").alias("codigo_linha"),
    )


def fact_counts(trips: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Return partial counts that sum to the :func:`trip_fact` row count per day and company.

    Aggregating before the key lookup is much cheaper than building the full fact table.
    """
    date_key = F.col("data_viagem").alias("sk_data")
    counts_by_code = trips.groupBy(date_key, "codigo_empresa").agg(
        F.count("*").alias("trips")
    )
    counts_with_keys = with_company_key(counts_by_code, dim_company, costly=True)
    return counts_with_keys.select("sk_data", "sk_empresa", "trips")


def publish_calendar(lake: Lake, clock: datetime) -> None:
    """Rebuild the date dimension."""
    _publish(
        lake, layout.DIM_DATE, stamp(calendar(lake.spark), GOLD_TIMESTAMP_COLUMN, clock)
    )


def publish_companies(
    lake: Lake, clock: datetime, listed: DataFrame | None = None
) -> None:
    """Create or synchronise the company dimension from ``listed`` (default: the silver table).

    The unknown member is published in the same write as the other rows, so readers always see it.
    """
    if listed is None:
        listed = lake.table(layout.SILVER_COMPANIES).read()
    dim_table = lake.table(layout.DIM_COMPANY)
    if dim_table.exists():
        dim_company = companies.synchronize(dim_table.read(), listed, clock)
    else:
        dim_company = stamp(
            companies.build_dimension(listed), GOLD_TIMESTAMP_COLUMN, clock
        )
    _publish(lake, layout.DIM_COMPANY, dim_company)


def upsert_companies(lake: Lake, clock: datetime) -> None:
    """Upsert the silver company table into the existing dimension without deleting rows."""
    dim_company = lake.table(layout.DIM_COMPANY).read()
    silver_companies = lake.table(layout.SILVER_COMPANIES).read()
    _publish(
        lake, layout.DIM_COMPANY, companies.upsert(dim_company, silver_companies, clock)
    )


def publish_fact(lake: Lake, clock: datetime) -> None:
    """Rebuild the trip fact table from the silver trips and the stored company dimension.

    The table records exactly the batches loaded into silver, so retried loads stay idempotent.
    """
    trips_table = lake.table(layout.SILVER_TRIPS)
    trips_table.finish_appends()
    fact = stamp(
        trip_fact(trips_table.read(), lake.table(layout.DIM_COMPANY).read()),
        GOLD_TIMESTAMP_COLUMN,
        clock,
    )
    lake.table(layout.FACT_TRIPS).replace(fact, appended=trips_table.appended_batches())
    log.info("Published %s", layout.FACT_TRIPS.name)


def _publish(lake: Lake, table: layout.Table, df: DataFrame) -> None:
    lake.table(table).replace(df)
    log.info("Published %s", table.name)
