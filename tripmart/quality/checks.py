"""Data quality checks that gate a release of the star schema."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart import layout
from tripmart.functions.aggregates import total, sum_if
from tripmart.functions.keys import UNKNOWN_KEY
from tripmart.operators.columns import union_all
from tripmart.operators.uniqueness import (
    DUPLICATE_SAMPLE_SIZE,
    count_rows_per_key,
    get_top_duplicate_keys,
    summarize_uniqueness,
)
from tripmart.plans import silver
from tripmart.plans.gold import Star
from tripmart.quality.raw_files import audit_files
from tripmart.sources.lake import Lake
from tripmart.sources.tables import StoredTable

log = logging.getLogger(__name__)

# Gold-layer uniqueness checks, as (table, key columns) pairs.
GOLD_SUITE = ((layout.DIM_COMPANY, ("sk_empresa",)),)


class CheckFailedError(RuntimeError):
    """Raised when stored data fails a quality check."""


def check_unique(
    table: StoredTable, keys: Sequence[str], sample_size: int = DUPLICATE_SAMPLE_SIZE
) -> None:
    """Show the top ``sample_size`` duplicates and raise if ``keys`` are not unique in ``table``."""
    df = table.read()
    summary = summarize_uniqueness(df, keys).first()
    key_label = f"{table.name}.{'+'.join(keys)}"
    if not summary.passed:
        get_top_duplicate_keys(df, keys, sample_size).show(sample_size, truncate=False)
        raise CheckFailedError(
            f"{key_label} is not unique: {summary.total_rows} rows, {summary.distinct_keys} distinct"
        )
    log.info("%s is unique in %d rows", key_label, summary.total_rows)


def run_gold_suite(lake: Lake) -> None:
    """Run the gold suite, raising :class:`CheckFailedError` on the first failure."""
    for table, keys in GOLD_SUITE:
        check_unique(lake.table(table), keys)


def gold_suite_report(lake: Lake) -> DataFrame:
    """Return the counts and pass/fail status of each gold check without raising on failure."""
    return union_all(
        summarize_uniqueness(lake.table(table).read(), keys).select(
            F.lit(table.name).alias("table"), "*"
        )
        for table, keys in GOLD_SUITE
    )


def reconcile(lake: Lake) -> DataFrame:
    """Return each dataset's row count per layer and whether the counts match.

    Raw files are counted as text lines, independently of the reader that loaded them. Only the trip
    log keeps all its rows through gold; ``gold_rows`` is null for the code lists. ``loaded_rows``
    counts the trips appended to silver and gold since the last refresh, bypassing the raw files.
    """

    def count_rows(dataset: str, layer: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(dataset), F.lit(layer), F.count("*")).toDF(
            "dataset", "layer", "n"
        )

    raw_audit = audit_files(lake.raw_lines()).filter(
        F.col("dataset").isin(*layout.DATASETS)
    )
    counts = [
        raw_audit.select(
            "dataset", F.lit("raw_rows").alias("layer"), F.col("data_rows").alias("n")
        ),
        *(
            count_rows(dataset, "bronze_rows", lake.snapshot(dataset))
            for dataset in layout.DATASETS
        ),
        *(
            count_rows(job.dataset, "silver_rows", lake.table(job.table).read())
            for job in silver.JOBS
        ),
        count_rows(layout.TRIP_LOG, "gold_rows", lake.table(layout.FACT_TRIPS).read()),
    ]
    layers = ["raw_rows", "bronze_rows", "silver_rows", "gold_rows"]
    pivoted_counts = (
        union_all(counts).groupBy("dataset").pivot("layer", layers).sum("n")
    )
    appended_count = sum(lake.table(layout.SILVER_TRIPS).appended_batches().values())
    loaded_rows = (
        F.when(F.col("dataset") == layout.TRIP_LOG, appended_count)
        .otherwise(0)
        .cast("bigint")
    )
    refresh_counts = [
        *layers[:2],
        *(F.col(layer) - loaded_rows for layer in layers[2:]),
    ]
    is_balanced = F.least(*refresh_counts) == F.greatest(*refresh_counts)
    return pivoted_counts.withColumns(
        {"loaded_rows": loaded_rows, "balanced": is_balanced}
    )


def count_integrity_violations(star: Star) -> DataFrame:
    """Count the rows that violate each star schema integrity rule that reports rely on.

    Dimension keys must be unique and foreign keys must exist in their dimension. Trips with a null
    date key or an unknown company are allowed, but are counted because reports cannot attribute them.
    """

    def evaluate_rules(key_counts: DataFrame, rules: dict[str, Column]) -> DataFrame:
        row_count = F.col("copies")
        violation_counts = (
            sum_if(is_violation, row_count).alias(rule)
            for rule, is_violation in rules.items()
        )
        totals = key_counts.agg(
            total(row_count).alias("checked_rows"), *violation_counts
        )
        return totals.unpivot("checked_rows", list(rules), "rule", "failed_rows")

    def check_key(
        key: str, dimension: DataFrame, entity: str, is_unknown: Column
    ) -> DataFrame:
        dim_counts = count_rows_per_key(dimension, [key])
        dim_keys = dim_counts.select(key, F.lit(True).alias("listed"))
        fact_counts = count_rows_per_key(star.fact, [key]).join(dim_keys, key, "left")
        is_orphan = F.col(key).isNotNull() & F.col("listed").isNull()
        return evaluate_rules(
            dim_counts, {f"{entity}_key_unique": F.col("copies") > 1}
        ).unionByName(
            evaluate_rules(
                fact_counts,
                {
                    f"trip_{entity}_resolves": is_orphan,
                    f"trip_{entity}_known": is_unknown,
                },
            )
        )

    date_results = check_key("sk_data", star.calendar, "day", F.col("sk_data").isNull())
    company_results = check_key(
        "sk_empresa", star.companies, "company", F.col("sk_empresa") == UNKNOWN_KEY
    )
    return date_results.unionByName(company_results).select(
        "rule",
        "checked_rows",
        "failed_rows",
        (F.col("failed_rows") == 0).alias("passed"),
    )
