"""Trip reports by company. Trips with an unmatched company code are assigned to ``UNKNOWN``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import dates, trip
from tripmart.functions.keys import UNKNOWN_CODE
from tripmart.functions.run_ids import parse_run_id
from tripmart.operators.calendar import calendar, in_calendar, with_calendar
from tripmart.operators.columns import compute_once, all_not_null
from tripmart.operators.history import DELETE
from tripmart.operators.ranking import rank_descending, top_per_key
from tripmart.operators.sequences import as_of_join
from tripmart.plans import companies, gold, silver
from tripmart.plans.code_lists import aggregate_by_company, with_company

ALL_COMPANIES = "ALL"


def monthly_trips(star: gold.Star) -> DataFrame:
    """Count fact table trips by company and month; ``mes_ano`` is null outside the calendar."""
    daily_counts = star.fact.groupBy("sk_data", "sk_empresa").agg(
        F.count("*").alias("trips")
    )
    return _aggregate_by_month(daily_counts, star.company_labels(), star.calendar)


def monthly_trips_of_snapshots(
    trip_log: DataFrame, company_list: DataFrame
) -> DataFrame:
    """Compute :func:`monthly_trips` directly from snapshots, without building the star schema."""
    company_dim = companies.build_dimension(silver.COMPANIES.project(company_list))
    daily_counts = gold.fact_counts(silver.TRIPS.project(trip_log), company_dim)
    return _aggregate_by_month(
        daily_counts, company_dim, calendar(trip_log.sparkSession)
    )


def _aggregate_by_month(
    daily_counts: DataFrame, company_dim: DataFrame, date_dim: DataFrame
) -> DataFrame:
    return (
        with_calendar(daily_counts, date_dim, "mes_ano")
        .groupBy("sk_empresa", "mes_ano")
        .agg(F.sum("trips").alias("trips"))
        .join(company_dim, "sk_empresa", "left")
        .select("codigo_empresa", "nome_empresa", "mes_ano", "trips")
    )


def monthly_trips_as_of(trip_log: DataFrame, company_runs: DataFrame) -> DataFrame:
    """Count monthly trips by the company code and name in effect on each trip's date."""
    raw_counts = trip_log.groupBy(
        F.col("empresa_operadora").alias("code"), "viagem"
    ).count()
    daily_counts = compute_once(raw_counts, day=trip.day()).filter(all_not_null("day"))
    changes = companies.detect_changes(company_runs).select(
        F.col("codigo_empresa").cast("string").alias("code"),
        dates.utc_date(parse_run_id(F.col("run_id"))).alias("day"),
        "run_id",
        "change",
        "new_name",
    )
    is_active = F.col("event.change") != DELETE
    company_name = F.when(is_active, F.col("event.new_name")).otherwise(
        companies.UNKNOWN_NAME
    )
    return (
        as_of_join(daily_counts, changes, ["code"], "day", "run_id")
        .groupBy(
            dates.month_start(F.col("day")).alias("month"),
            F.when(is_active, F.col("code"))
            .otherwise(UNKNOWN_CODE)
            .alias("codigo_empresa"),
            company_name.alias("nome_empresa"),
        )
        .agg(F.sum("count").alias("trips"))
    )


def calendar_rollup(trip_log: DataFrame, company_list: DataFrame) -> DataFrame:
    """Roll up trips and distinct lines by month, quarter, year and total, per company and ``ALL``."""
    month = F.col("month")
    dated_trips = compute_once(trip_log, month=trip.month()).filter(in_calendar(month))
    line_counts = dated_trips.groupBy("empresa_operadora", month, "linha").count()
    date_parts = {
        "ano": F.year(month),
        "trimestre": F.quarter(month),
        "mes": F.month(month),
    }
    rollup_levels = [list(date_parts)[:depth] for depth in range(len(date_parts) + 1)]
    period = (
        F.when(F.grouping("ano") == 1, "total")
        .when(F.grouping("trimestre") == 1, "year")
        .when(F.grouping("mes") == 1, "quarter")
        .otherwise("month")
    )
    return (
        with_company(line_counts, company_list, costly=True)
        .withColumns(date_parts)
        .groupingSets(
            rollup_levels + [["codigo_empresa", *level] for level in rollup_levels],
            "codigo_empresa",
            *date_parts,
        )
        .agg(
            period.alias("period"),
            F.sum("count").alias("trips"),
            F.count_distinct("linha").alias("lines"),
        )
        .fillna({"codigo_empresa": ALL_COMPANIES})
        .select("period", "codigo_empresa", *date_parts, "trips", "lines")
    )


def share_and_growth(trip_log: DataFrame, company_list: DataFrame) -> DataFrame:
    """Return each company's monthly share of trips, rank and month-over-month growth."""
    dated_trips = compute_once(trip_log, month=trip.month()).filter(
        all_not_null("month")
    )
    monthly_counts = aggregate_by_company(
        dated_trips, company_list, ["month"], {"trips": F.count("*")}
    )

    trips = F.col("trips")
    previous_trips = F.col("previous_trips")
    company_window = Window.partitionBy("codigo_empresa").orderBy("month")
    is_consecutive = F.lag("month").over(company_window) == F.add_months("month", -1)
    return (
        rank_descending(monthly_counts, ["month"], "trips")
        .withColumn(
            "previous_trips",
            F.when(is_consecutive, F.lag(trips).over(company_window)).otherwise(0),
        )
        .select(
            "month",
            "codigo_empresa",
            trips,
            (trips / F.col("total")).alias("share"),
            F.col("position").cast("int"),
            previous_trips,
            F.try_divide(trips - previous_trips, previous_trips).alias("growth"),
        )
    )


def activity(trip_log: DataFrame, company_list: DataFrame) -> DataFrame:
    """Count trips, lines and active days for each listed company, including those with no trips."""
    day = F.col("day")
    daily_counts = trip_log.groupBy(
        "empresa_operadora", "linha", trip.day().alias("day")
    ).count()
    totals = (
        with_company(daily_counts, company_list, costly=True)
        .groupBy("codigo_empresa")
        .agg(
            F.sum("count").alias("trips"),
            F.count_distinct("linha").alias("lines"),
            F.count_distinct(day).alias("active_days"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )
    company_dim = companies.build_dimension(silver.COMPANIES.project(company_list))
    listed_companies = company_dim.drop("sk_empresa").dropna(subset="codigo_empresa")
    return listed_companies.join(totals, "codigo_empresa", "left").fillna(0)


def top_lines(
    trip_log: DataFrame, company_list: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each company's ``top_n`` busiest lines per month, with their share of its trips."""
    dated_trips = compute_once(trip_log, month=trip.month()).filter(
        all_not_null("month", "linha")
    )
    line_counts = aggregate_by_company(
        dated_trips, company_list, ["month", "linha"], {"trips": F.count("*")}
    )
    group_keys = ["month", "codigo_empresa"]
    busiest_lines = top_per_key(
        line_counts, group_keys, [F.desc("trips"), F.asc("linha")], top_n
    )
    totals = line_counts.groupBy(*group_keys).agg(F.sum("trips").alias("total"))
    share = (F.col("trips") / F.col("total")).alias("share")
    return busiest_lines.join(totals.hint("merge"), group_keys).select(
        *group_keys, "position", "linha", "trips", share
    )


def interruption_rates(trip_log: DataFrame, company_list: DataFrame) -> DataFrame:
    """Return each company's monthly share of trips that were not run or were interrupted."""
    incident = F.col("ocorrencia")
    aggregations = {
        "trips": F.count("*"),
        "not_run": F.count_if(incident == trip.NOT_RUN),
        "interrupted": F.count_if(incident == trip.INTERRUPTED),
        "undecoded": F.count_if(incident.isNotNull() & ~trip.failed()),
    }
    dated_trips = trip_log.withColumn("month", trip.month())
    failure_rate = (F.col("not_run") + F.col("interrupted")) / F.col("trips")
    return aggregate_by_company(
        dated_trips, company_list, ["month"], aggregations
    ).withColumn("failure_rate", failure_rate)
