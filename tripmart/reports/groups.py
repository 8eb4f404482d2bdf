"""Connected components of lines that share vehicles and of company codes that share names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.csv_text import lower_case
from tripmart.functions.run_ids import parse_run_id
from tripmart.operators.columns import all_not_null
from tripmart.operators.components import find_connected_components
from tripmart.operators.lookup import lookup
from tripmart.plans import silver


def line_fleets(trip_log: DataFrame) -> DataFrame:
    """Group lines by shared vehicles and return each line's group ID (smallest line) and size."""
    edges = trip_log.select("linha", "veiculo").filter(all_not_null("linha")).distinct()
    components = find_connected_components(edges, "linha", "veiculo").withColumnRenamed(
        "group", "group_line"
    )
    group_sizes = components.groupBy("group_line").agg(
        F.count_distinct("linha").alias("group_lines"),
        F.count_distinct("veiculo").alias("group_vehicles"),
    )
    lines = components.select("linha", "group_line").distinct()
    return lookup(lines, group_sizes, ["group_line"], costly=True).select(
        "linha", *group_sizes.columns
    )


def company_identities(company_runs: DataFrame, company_list: DataFrame) -> DataFrame:
    """Assign a stable ``company_id`` to codes transitively linked by a current or past name.

    Names are trimmed and lowercased before comparison. ``current_code`` is the group's
    highest code in the current company list.
    """
    valid_runs = company_runs.filter(parse_run_id(F.col("run_id")).isNotNull())
    company_records = (
        silver.COMPANIES.project(valid_runs)
        .withColumn("listed", F.lit(False))
        .unionByName(
            silver.COMPANIES.project(company_list).withColumn("listed", F.lit(True))
        )
    )
    code = F.col("codigo_empresa")
    normalized_name = F.nullif(lower_case(F.trim("nome_empresa")), F.lit("")).alias(
        "name"
    )
    edges = (
        company_records.filter(code.isNotNull())
        .groupBy(code, normalized_name)
        .agg(F.max("listed").alias("listed"))
    )

    codes = (
        find_connected_components(edges, "codigo_empresa", "name")
        .groupBy(code, F.col("group").alias("company_id"))
        .agg(F.max("listed").alias("listed"))
    )
    groups = codes.groupBy("company_id").agg(
        F.count("*").alias("group_codes"),
        F.max(F.when(F.col("listed"), code)).alias("current_code"),
    )
    return lookup(codes, groups, ["company_id"], costly=True).select(
        code, *groups.columns
    )
