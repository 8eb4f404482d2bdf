"""Build the company dimension, merge new company lists into it, and track their change history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.keys import UNKNOWN_CODE, UNKNOWN_KEY, surrogate_key
from tripmart.functions.parsing import parse_integer
from tripmart.layout import GOLD_TIMESTAMP_COLUMN
from tripmart.operators import history
from tripmart.operators.columns import stamp
from tripmart.operators.merge import IN_TARGET, SOURCE_ROW, merge, join_source_to_target
from tripmart.runtime import literal_rows

# The published name of the unknown member.
UNKNOWN_NAME = "Empresa Desconhecida"
_MEMBER_SCHEMA = "sk_empresa bigint, codigo_empresa string, nome_empresa string"
SCHEMA = f"{_MEMBER_SCHEMA}, {GOLD_TIMESTAMP_COLUMN} timestamp"


def build_members(companies_df: DataFrame) -> DataFrame:
    """Build one dimension member per code in the silver company table, including the null code.

    Each member has the code as a string, its hash as the surrogate key, and its minimum name.
    """
    code = F.col("codigo_empresa")
    deduped_df = companies_df.groupBy(code).agg(
        F.min("nome_empresa").alias("nome_empresa")
    )
    return deduped_df.select(
        surrogate_key(code).alias("sk_empresa"), code.cast("string"), "nome_empresa"
    )


def build_unknown_member(spark: SparkSession) -> DataFrame:
    """Build the unknown member, referenced by trips with no matching company."""
    row = {
        "sk_empresa": UNKNOWN_KEY,
        "codigo_empresa": UNKNOWN_CODE,
        "nome_empresa": UNKNOWN_NAME,
    }
    return literal_rows(spark, [row], _MEMBER_SCHEMA)


def build_dimension(companies_df: DataFrame) -> DataFrame:
    """Build the initial load: all members plus the unknown member, without the audit timestamp."""
    return build_members(companies_df).unionByName(
        build_unknown_member(companies_df.sparkSession)
    )


def synchronize(
    dimension_df: DataFrame, companies_df: DataFrame, clock: datetime
) -> DataFrame:
    """Synchronize the dimension with the silver company table, keeping no history (SCD Type 1).

    Rows are matched by code. Companies in the source are upserted, the rest are deleted, and the
    unknown member is reinserted or corrected. Every row gets the new audit timestamp.
    """
    is_not_unknown = F.col("sk_empresa") != UNKNOWN_KEY
    merged_df = merge(
        dimension_df,
        build_members(companies_df),
        ["codigo_empresa"],
        delete_when=is_not_unknown,
    )
    synced_df = merge(
        merged_df, build_unknown_member(dimension_df.sparkSession), ["sk_empresa"]
    )
    return stamp(synced_df, GOLD_TIMESTAMP_COLUMN, clock)


def upsert(
    dimension_df: DataFrame, companies_df: DataFrame, clock: datetime
) -> DataFrame:
    """Upsert the silver company table into the dimension by surrogate key.

    Companies missing from the source are retained with their existing audit timestamp, so that
    historical facts can still be resolved.
    """
    return merge(
        dimension_df,
        stamp(build_dimension(companies_df), GOLD_TIMESTAMP_COLUMN, clock),
        ["sk_empresa"],
    )


def preview_sync(dimension_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Return the action :func:`synchronize` would apply to each row, as a dry run.

    ``action`` is ``same``, ``rename``, ``insert``, ``delete``, or ``protect`` for the unknown key.
    """
    old_name = F.col("nome_empresa")
    new_name = F.col(SOURCE_ROW)["nome_empresa"]
    matched_action = F.when(old_name.eqNullSafe(new_name), "same").otherwise("rename")
    target_only_action = F.when(
        F.col("sk_empresa") == UNKNOWN_KEY, "protect"
    ).otherwise("delete")
    action = (
        F.when(~F.col(IN_TARGET), "insert")
        .when(F.col(SOURCE_ROW).isNotNull(), matched_action)
        .otherwise(target_only_action)
    )
    return join_source_to_target(
        dimension_df, build_members(companies_df), ["codigo_empresa"]
    ).select(
        "codigo_empresa",
        action.alias("action"),
        F.col("sk_empresa").alias("old_key"),
        old_name.alias("old_name"),
        new_name.alias("new_name"),
    )


def detect_changes(snapshots_df: DataFrame) -> DataFrame:
    """Return each ``insert``, ``rename`` and ``delete`` between consecutive company snapshots."""
    changes_df = _build_company_change_feed(snapshots_df).replace(
        history.UPDATE, "rename", "change"
    )
    return changes_df.withColumnsRenamed({"old": "old_name", "new": "new_name"})


def build_name_history(snapshots_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of names per company code, with their validity periods."""
    return history.build_scd2_history(
        _build_company_change_feed(snapshots_df), "codigo_empresa", "nome_empresa"
    )


def _build_company_change_feed(snapshots_df: DataFrame) -> DataFrame:
    parsed_df = snapshots_df.withColumn(
        "codigo_empresa", parse_integer(F.col("tipo_de_dia"))
    )
    return history.build_change_feed(parsed_df, "codigo_empresa", "descricao")
