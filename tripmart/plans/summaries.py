"""Post-load summaries, computed from the stored output, for validation and sign-off."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import layout
from tripmart.functions.keys import UNKNOWN_KEY
from tripmart.operators.calendar import with_calendar
from tripmart.operators.columns import union_all
from tripmart.operators.lookup import lookup
from tripmart.plans import silver
from tripmart.plans.gold import Star
from tripmart.sources.lake import Lake


def summarize_bronze_runs(lake: Lake) -> DataFrame:
    """Return the run ID, row count and column names of each dataset's latest run."""

    def summarize_dataset(dataset: str) -> DataFrame:
        store = lake.bronze(dataset)
        run_id = store.latest_run_id()
        snapshot = store.read(run_id)
        return snapshot.select(
            F.lit(dataset).alias("dataset"),
            F.lit(run_id).alias("run_id"),
            F.count("*").alias("row_count"),
            F.lit(";".join(snapshot.columns)).alias("column_names"),
        )

    return union_all(map(summarize_dataset, layout.DATASETS))


def summarize_silver_tables(lake: Lake) -> DataFrame:
    """Return each silver table's row count and statistics for its key (the first column)."""

    def summarize_table(job: silver.SilverJob) -> DataFrame:
        key = F.col(job.fields[0].name)
        df = lake.table(job.table).read()
        return df.select(
            F.lit(job.table.short_name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if(key.isNull()).alias("null_keys"),
            F.count_distinct(key).alias("distinct_keys"),
            F.min(key).alias("min_key"),
            F.max(key).alias("max_key"),
        )

    return union_all(map(summarize_table, silver.JOBS))


def summarize_fact_by_day(fact: DataFrame) -> DataFrame:
    """Count trips, unknown-company trips and distinct known companies per ``sk_data``."""
    is_unknown_company = F.col("sk_empresa") == UNKNOWN_KEY
    return fact.groupBy("sk_data").agg(
        F.count("*").alias("trips"),
        F.count_if(is_unknown_company).alias("unknown_trips"),
        F.count_distinct(F.when(~is_unknown_company, F.col("sk_empresa"))).alias(
            "companies"
        ),
    )


def summarize_star_by_day(star: Star) -> DataFrame:
    """Return :func:`summarize_fact_by_day` with the date (null if not in the date dimension)."""
    daily_counts = with_calendar(
        summarize_fact_by_day(star.fact), star.calendar, "data"
    )
    return daily_counts.select("sk_data", "data", "trips", "unknown_trips", "companies")


def summarize_calendar_usage(dim_date: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the full date dimension with the silver trip count for each day."""
    counts = trips.groupBy(F.col("data_viagem").alias("sk_data")).agg(
        F.count("*").alias("trips")
    )
    return dim_date.join(counts, "sk_data", "left").fillna({"trips": 0})


def summarize_star_by_day_and_company(star: Star) -> DataFrame:
    """Count trips and distinct lines per day and company."""
    counts = star.fact.groupBy("sk_data", "sk_empresa").agg(
        F.count("*").alias("trips"), F.count_distinct("codigo_linha").alias("lines")
    )
    counts_with_company = lookup(
        counts, star.company_labels(), ["sk_empresa"], costly=True
    )
    return counts_with_company.select(
        "sk_data", "sk_empresa", "codigo_empresa", "trips", "lines"
    )


def summarize_star_by_day_company_and_line(star: Star) -> DataFrame:
    """Count trips per day, company and line, with labels from both dimensions."""
    grain = ["sk_data", "sk_empresa", "codigo_linha"]
    counts = star.fact.groupBy(*grain).agg(F.count("*").alias("trips"))
    counts_with_company = lookup(
        counts, star.company_labels(), ["sk_empresa"], costly=True
    )
    counts_with_month = with_calendar(counts_with_company, star.calendar, "mes_ano")
    return counts_with_month.select(*grain, "nome_empresa", "mes_ano", "trips")


def summarize_company_changes(star_before: Star, star_after: Star) -> DataFrame:
    """Compare each company's name and trip count before and after a refresh, with a status of
    ``added``, ``removed`` or ``kept``."""

    def get_company_state(star: Star, alias: str) -> DataFrame:
        trip_counts = star.fact.groupBy("sk_empresa").agg(F.count("*").alias("trips"))
        members = star.company_labels().join(trip_counts, "sk_empresa", "left")
        state = F.struct("codigo_empresa", "nome_empresa", "trips")
        return members.select("sk_empresa", state.alias(alias))

    old, new = F.col("before"), F.col("after")
    status = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("kept")
    )
    joined_states = get_company_state(star_before, "before").join(
        get_company_state(star_after, "after"), "sk_empresa", "full"
    )
    return joined_states.select(
        "sk_empresa",
        F.coalesce(new, old)["codigo_empresa"].alias("codigo_empresa"),
        status.alias("status"),
        old["nome_empresa"].alias("name_before"),
        new["nome_empresa"].alias("name_after"),
        F.coalesce(old["trips"], F.lit(0)).alias("trips_before"),
        F.coalesce(new["trips"], F.lit(0)).alias("trips_after"),
    )


def summarize_fact_growth(fact_before: DataFrame, fact_after: DataFrame) -> DataFrame:
    """Compare fact table row counts per ``sk_data`` before and after a load."""
    is_after = F.col("is_after")
    combined_facts = fact_before.withColumn("is_after", F.lit(False)).unionByName(
        fact_after.withColumn("is_after", F.lit(True))
    )
    return combined_facts.groupBy("sk_data").agg(
        F.count_if(~is_after).alias("rows_before"),
        (F.count_if(is_after) - F.count_if(~is_after)).alias("rows_added"),
        F.count_if(is_after).alias("rows_after"),
        F.count_if(is_after & (F.col("sk_empresa") == UNKNOWN_KEY)).alias(
            "unknown_rows"
        ),
    )


def summarize_rekey(fact: DataFrame, drift: DataFrame) -> DataFrame:
    """Count reassigned trips and unknown-company trips per ``sk_data`` after re-keying."""
    grouped_by_day = (
        summarize_fact_by_day(fact)
        .unionByName(drift, allowMissingColumns=True)
        .groupBy("sk_data")
    )
    totals = grouped_by_day.agg(
        F.sum("trips").alias("trips"),
        F.sum("adopted").alias("adopted"),
        F.sum("orphaned").alias("orphaned"),
        F.sum("unknown_trips").alias("unknown_after"),
    )
    return totals.fillna(0, ["adopted", "orphaned"])
