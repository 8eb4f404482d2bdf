"""Cleaning and auditing the trip log. Every function takes bronze snapshots."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart import layout
from tripmart.functions import dates, trip
from tripmart.functions.aggregates import max_by_weight, sum_if
from tripmart.functions.keys import UNKNOWN_CODE
from tripmart.functions.parsing import parse_integer
from tripmart.operators.calendar import in_calendar
from tripmart.operators.columns import compute_once, named, all_not_null, union_all
from tripmart.operators.lookup import lookup
from tripmart.operators.ranking import deduplicate
from tripmart.plans import code_lists
from tripmart.sources.exports import Source
from tripmart.sources.lake import Lake


def get_latest_records(
    trip_log: DataFrame,
    keys: Sequence[str] = trip.KEY_COLUMNS,
    columns: Sequence[str] = trip.COLUMNS,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate the trip log, keeping the most recently closed record of each trip.

    Returns ``columns``, which must include ``keys``; the other columns break ties, left to right.
    Set ``partition_by`` to a subset of ``keys`` so that downstream steps on those columns avoid
    another shuffle. Duplicates are then dropped only after the shuffle, so it must have no hot keys.
    """
    records = trip_log.select(*columns, trip.closed_at().alias("_closed_at"))
    if partition_by:
        records = records.repartition(*partition_by)
    return deduplicate(records, keys, [F.desc_nulls_last("_closed_at")]).drop(
        "_closed_at"
    )


def with_reject_reasons(trip_log: DataFrame, company_list: DataFrame) -> DataFrame:
    """Add ``reasons``: the comma-separated star schema rules each trip fails, empty if valid."""
    reject_rules = {
        "bad_date": F.col("_day").isNull(),
        "outside_calendar": ~in_calendar(F.col("_day")),
        "no_line": F.coalesce(F.trim("linha"), F.lit("")) == "",
        "unknown_company": F.col("codigo_empresa") == UNKNOWN_CODE,
    }
    reasons = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in reject_rules.items())
    )
    enriched = code_lists.with_company(
        compute_once(trip_log, _day=trip.day()), company_list
    )
    return enriched.select(*map(named, trip_log.columns), reasons.alias("reasons"))


def publish_validated(lake: Lake, source: Source) -> None:
    """Split the trip log of ``source`` into the accepted and quarantine tables of ``lake``.

    Validation runs once, in a single write partitioned by the validation result.
    """
    validated = with_reject_reasons(
        source.snapshot(layout.TRIP_LOG), source.snapshot(layout.COMPANY_LIST)
    )
    staging = lake.path(f"staging/{uuid.uuid4().hex}")
    flagged = validated.withColumn("is_accepted", F.col("reasons") == "")
    flagged.write.partitionBy("is_accepted").parquet(staging.uri)
    accepted_table, quarantine_table = map(
        lake.table, (layout.ACCEPTED_TRIPS, layout.QUARANTINED_TRIPS)
    )
    quarantine_table.adopt(staging / "is_accepted=false", validated.schema)
    accepted_table.adopt(staging / "is_accepted=true", validated.drop("reasons").schema)


def find_unmatched_codes(
    trip_log: DataFrame,
    company_list: DataFrame,
    day_type_list: DataFrame,
    cause_list: DataFrame,
) -> DataFrame:
    """Return the trip codes that have no exact match in their code list.

    ``repaired_code`` is set when the value matches after parsing it as an integer, e.g. ``012``.
    """
    lookups_by_field = {
        "empresa_operadora": code_lists.company_names(company_list),
        "tipo_dia": code_lists.day_type_names(day_type_list),
        "justificativa": code_lists.cause_names(cause_list),
    }
    valid_codes = union_all(
        lookup_df.toDF("code", "name").select(F.lit(field).alias("field"), "code")
        for field, lookup_df in lookups_by_field.items()
    )
    observed_codes = (
        trip_log.select(trip.day().alias("day"), *lookups_by_field)
        .unpivot("day", list(lookups_by_field), "field", "raw_value")
        .filter(all_not_null("raw_value"))
        .groupBy("field", "raw_value")
        .agg(
            F.count("*").alias("trips"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .withColumn("code", parse_integer(F.col("raw_value")))
    )
    repairs = valid_codes.withColumn("repaired_code", F.col("code"))
    joined = lookup(observed_codes, repairs, ["field", "code"], costly=True)
    is_exact_match = F.col("raw_value").eqNullSafe(
        F.col("repaired_code").cast("string")
    )
    return joined.filter(~is_exact_match).select(
        "field", "raw_value", "trips", "repaired_code", "first_day", "last_day"
    )


def summarize_day_type_consistency(
    trip_log: DataFrame, day_type_list: DataFrame
) -> DataFrame:
    """Find each day's most frequent day type and count trips with a different or unparseable one."""
    raw_counts = trip_log.groupBy("viagem", "tipo_dia").count()
    day_type_counts = (
        compute_once(raw_counts, day=trip.day(), code=parse_integer(F.col("tipo_dia")))
        .filter(all_not_null("day"))
        .groupBy("day", "code")
        .agg(F.sum("count").alias("votes"))
    )
    code, trip_count = F.col("code"), F.col("votes")
    parsed_count = F.when(code.isNotNull(), trip_count).otherwise(0)
    daily_summary = day_type_counts.groupBy("day").agg(
        max_by_weight(code, trip_count).alias("codigo_tipo_dia"),
        F.sum(trip_count).alias("trips"),
        (F.sum(parsed_count) - F.max(parsed_count)).alias("disagreeing"),
        sum_if(code.isNull(), trip_count).alias("unreadable"),
    )
    return daily_summary.join(
        code_lists.day_type_names(day_type_list), "codigo_tipo_dia", "left"
    ).select(
        "day",
        dates.is_weekend(F.col("day")).alias("fim_de_semana"),
        "codigo_tipo_dia",
        F.col("tipo_dia").alias("label"),
        "trips",
        "disagreeing",
        "unreadable",
    )


def summarize_closing_delays(trip_log: DataFrame) -> DataFrame:
    """Count records by month and closing delay in days, with each month's cumulative share."""
    day = F.col("day")
    counts = (
        compute_once(trip_log, day=trip.day(), closed=dates.utc_date(trip.closed_at()))
        .filter(all_not_null("day", "closed"))
        .withColumns(
            {"month": dates.month_start(day), "delay_days": F.datediff("closed", day)}
        )
        .groupBy("month", "delay_days")
        .agg(F.count("*").alias("trips"))
    )
    month_window = Window.partitionBy("month")
    cumulative_share = F.sum("trips").over(month_window.orderBy("delay_days")) / F.sum(
        "trips"
    ).over(month_window)
    return counts.withColumn("cumulative_share", cumulative_share)
