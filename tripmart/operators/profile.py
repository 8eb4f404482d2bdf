"""Column profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.aggregates import max_by_weight, total, sum_if
from tripmart.operators.columns import named
from tripmart.runtime import literal_rows


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return one row per string column with null and distinct counts, length range and mode.

    The statistics are exact and computed in a single scan. Null counts as one distinct value.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted_df = df.unpivot(
        [], [named(name) for name in string_cols], "column_name", "value"
    )
    value_counts_df = unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("rows")
    )
    # Placeholder rows keep every column in the result when the input is empty.
    placeholder_rows = [{"column_name": name} for name in string_cols]
    placeholders_df = literal_rows(
        df.sparkSession, placeholder_rows, "column_name string"
    )

    value, row_count = F.col("value"), F.col("rows")
    return (
        value_counts_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total(row_count).alias("total_rows"),
            sum_if(value.isNull(), row_count).alias("null_rows"),
            F.count(row_count).alias("distinct_values"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            max_by_weight(value, row_count).alias("top_value"),
            F.max(F.when(value.isNotNull(), row_count).otherwise(0)).alias("top_rows"),
        )
    )
