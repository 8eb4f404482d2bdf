"""Silver layer: publish each dataset's latest snapshot as a typed, renamed catalog table.

No filtering, trimming or deduplication is applied. Unparseable values become null instead of
raising an error.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart import layout
from tripmart.functions.parsing import parse_date_key, parse_integer
from tripmart.functions.trip import outcome_label
from tripmart.operators.columns import require_columns
from tripmart.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Field:
    """A mapping from bronze column ``source`` to silver column ``name``, with an optional parser."""

    name: str
    source: str
    parse: Callable[[Column], Column] | None = None

    def column(self) -> Column:
        """Return the column expression for this field."""
        raw_value = F.col(self.source).cast("string")
        return (self.parse(raw_value) if self.parse else raw_value).alias(self.name)


@dataclass(frozen=True)
class SilverJob:
    """A job that transforms a bronze dataset into a silver table."""

    dataset: str
    table: layout.Table
    fields: tuple[Field, ...]

    @property
    def sources(self) -> tuple[str, ...]:
        """The bronze columns required by this job."""
        return tuple(field.source for field in self.fields)

    def project(self, snapshot: DataFrame) -> DataFrame:
        """Project a bronze snapshot onto the silver schema, raising if a column is missing."""
        validated_snapshot = require_columns(snapshot, self.sources, self.dataset)
        return validated_snapshot.select(*(field.column() for field in self.fields))

    def publish(self, lake: Lake, snapshot: DataFrame | None = None) -> None:
        """Overwrite the table from ``snapshot`` (default: the lake's latest complete run)."""
        if snapshot is None:
            snapshot = lake.snapshot(self.dataset)
        lake.table(self.table).replace(self.project(snapshot))
        log.info("Published %s", self.table.name)


TRIPS = SilverJob(
    layout.TRIP_LOG,
    layout.SILVER_TRIPS,
    (
        Field("data_viagem", "viagem", parse_date_key),
        Field("numero_linha", "linha"),
        Field("codigo_empresa", "empresa_operadora"),
        Field("tipo_dia", "tipo_dia"),
    ),
)
COMPANIES = SilverJob(
    layout.COMPANY_LIST,
    layout.SILVER_COMPANIES,
    (
        # The source company list uses the day-type header for its company code column.
        Field("codigo_empresa", "tipo_de_dia", parse_integer),
        Field("nome_empresa", "descricao"),
    ),
)
CAUSES = SilverJob(
    layout.CAUSE_LIST,
    layout.SILVER_CAUSES,
    (
        Field("codigo_evento", "codigo_evento", parse_integer),
        Field("realizacao_viagem", "codigo_viagem", outcome_label),
        Field("descricao", "descricao"),
    ),
)
DAY_TYPES = SilverJob(
    layout.DAY_TYPE_LIST,
    layout.SILVER_DAY_TYPES,
    (
        Field("codigo_tipo_dia", "tipo_de_dia", parse_integer),
        Field("tipo_dia", "descricao"),
    ),
)
JOBS = (COMPANIES, CAUSES, TRIPS, DAY_TYPES)
