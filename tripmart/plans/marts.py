"""Additional gold tables: a wide fact table, a line dimension and the company history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import layout
from tripmart.functions import trip
from tripmart.functions.keys import UNKNOWN_CODE, key_or_unknown, surrogate_key
from tripmart.functions.parsing import parse_integer
from tripmart.operators.lookup import lookup
from tripmart.plans import code_lists, companies, gold, silver
from tripmart.runtime import literal_rows
from tripmart.sources.exports import Source
from tripmart.sources.lake import Lake


def trip_details(
    trip_log: DataFrame,
    company_list: DataFrame,
    day_type_list: DataFrame,
    cause_list: DataFrame,
) -> DataFrame:
    """Build one row per trip with dimension keys, typed measures and labels from lookup tables."""
    incident = F.col("ocorrencia")
    typed_trips = trip_log.select(
        trip.day_key().alias("sk_data"),
        F.col("empresa_operadora").alias("codigo_empresa"),
        F.col("linha").alias("codigo_linha"),
        "veiculo",
        trip.start().alias("start_ts"),
        trip.duration_minutes().alias("minutes"),
        trip.distance_metres().alias("metres"),
        trip.rider_count().alias("riders"),
        F.when(incident.isNotNull(), trip.outcome_label(incident)).alias(
            "realizacao_viagem"
        ),
        parse_integer(F.col("tipo_dia")).alias("codigo_tipo_dia"),
        parse_integer(F.col("justificativa")).alias("codigo_evento"),
    )
    enriched_trips = gold.with_company_key(
        typed_trips, companies.build_members(silver.COMPANIES.project(company_list))
    )
    enriched_trips = lookup(
        enriched_trips, code_lists.day_type_names(day_type_list), ["codigo_tipo_dia"]
    )
    return lookup(
        enriched_trips, code_lists.cause_names(cause_list), ["codigo_evento"]
    ).select(
        "sk_data",
        "sk_empresa",
        "codigo_linha",
        "veiculo",
        "start_ts",
        "minutes",
        "metres",
        "riders",
        "realizacao_viagem",
        F.col("tipo_dia").alias("day_type"),
        F.col("descricao").alias("cause"),
    )


def build_line_dimension(trip_log: DataFrame) -> DataFrame:
    """Build one dimension row per bus line, with its vehicle count and service date range.

    Trips with a null line map to the unknown member, which is included even if it has no trips.
    """
    trips = trip_log.select(
        "linha", "veiculo", trip.day().alias("day"), F.lit(1).alias("trips")
    )
    unknown_placeholder = literal_rows(
        trip_log.sparkSession, [{"trips": 0}], "trips int"
    )
    line = F.col("linha")
    line_stats = (
        trips.unionByName(unknown_placeholder, allowMissingColumns=True)
        .groupBy(line)
        .agg(
            F.sum("trips").alias("trips"),
            F.count_distinct("veiculo").alias("vehicles"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count_distinct("day").alias("service_days"),
        )
    )
    return line_stats.select(
        key_or_unknown(F.when(line.isNotNull(), surrogate_key(line))).alias("sk_linha"),
        F.coalesce(line, F.lit(UNKNOWN_CODE)).alias("codigo_linha"),
        *line_stats.columns[1:],
    )


def publish_trip_details(lake: Lake, source: Source) -> None:
    """Overwrite the wide fact table from the latest snapshots in ``source`` (often ``lake``)."""
    datasets = (
        layout.TRIP_LOG,
        layout.COMPANY_LIST,
        layout.DAY_TYPE_LIST,
        layout.CAUSE_LIST,
    )
    lake.table(layout.FACT_TRIP_DETAILS).replace(
        trip_details(*map(source.snapshot, datasets))
    )


def publish_lines(lake: Lake, source: Source) -> None:
    """Overwrite the line dimension in ``lake`` from the trip log in ``source``."""
    lake.table(layout.DIM_LINE).replace(
        build_line_dimension(source.snapshot(layout.TRIP_LOG))
    )


def publish_company_history(lake: Lake, source: Source) -> None:
    """Overwrite the company history in ``lake`` from the snapshots in ``source``."""
    lake.table(layout.DIM_COMPANY_HISTORY).replace(
        companies.build_name_history(source.company_runs())
    )
