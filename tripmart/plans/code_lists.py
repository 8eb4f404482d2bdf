"""The three code lists, deduplicated to one row per parseable code to prevent join fan-out.

Each lookup table is built from the list's bronze snapshot. Duplicate codes keep the minimum name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.keys import UNKNOWN_CODE
from tripmart.operators.columns import all_not_null
from tripmart.operators.lookup import lookup
from tripmart.plans import silver


def company_names(company_list_df: DataFrame) -> DataFrame:
    """Return the lookup table from ``codigo_empresa`` to ``nome_empresa``."""
    return _deduplicate_by_code(
        silver.COMPANIES.project(company_list_df), "codigo_empresa", "nome_empresa"
    )


def day_type_names(day_type_list_df: DataFrame) -> DataFrame:
    """Return the lookup table from ``codigo_tipo_dia`` to ``tipo_dia``."""
    return _deduplicate_by_code(
        silver.DAY_TYPES.project(day_type_list_df), "codigo_tipo_dia", "tipo_dia"
    )


def cause_names(cause_list_df: DataFrame) -> DataFrame:
    """Return the lookup table from ``codigo_evento`` to ``descricao``."""
    return _deduplicate_by_code(
        silver.CAUSES.project(cause_list_df), "codigo_evento", "descricao"
    )


def listed_codes(company_list_df: DataFrame) -> DataFrame:
    """Return each company code as a string in both ``empresa_operadora`` and ``codigo_empresa``."""
    code = F.col("codigo_empresa").cast("string")
    return company_names(company_list_df).select(code.alias("empresa_operadora"), code)


def with_company(
    trips_df: DataFrame, company_list_df: DataFrame, *, costly: bool = False
) -> DataFrame:
    """Add ``codigo_empresa``: ``empresa_operadora`` if it is in the company list, else ``UNKNOWN``.

    As in the trip fact table, the value must equal the integer code cast to a string, so ``07``
    does not match 7.
    """
    return _with_company_code(trips_df, listed_codes(company_list_df), costly)


def aggregate_by_company(
    trips_df: DataFrame,
    company_list_df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute additive measures, such as counts, grouped by ``codigo_empresa`` and ``group_cols``.

    Trips are pre-aggregated by raw code, so only the totals are joined to the company list.
    """
    return aggregate_by_listed_code(
        trips_df, listed_codes(company_list_df), group_cols, measures
    )


def aggregate_by_listed_code(
    trips_df: DataFrame,
    codes_df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Like :func:`aggregate_by_company`, for callers that reuse a :func:`listed_codes` result."""
    agg_exprs = (expr.alias(name) for name, expr in measures.items())
    partial_df = trips_df.groupBy("empresa_operadora", *group_cols).agg(*agg_exprs)
    grouped = _with_company_code(partial_df, codes_df, costly=True).groupBy(
        *group_cols, "codigo_empresa"
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in measures))


def _with_company_code(
    trips_df: DataFrame, codes_df: DataFrame, costly: bool
) -> DataFrame:
    joined_df = lookup(trips_df, codes_df, ["empresa_operadora"], costly=costly)
    return joined_df.fillna({"codigo_empresa": UNKNOWN_CODE})


def _deduplicate_by_code(df: DataFrame, code_col: str, name_col: str) -> DataFrame:
    return (
        df.filter(all_not_null(code_col))
        .groupBy(code_col)
        .agg(F.min(name_col).alias(name_col))
    )
