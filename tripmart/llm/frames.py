"""DataFrame helpers shared by the LLM operators."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.llm.texts import iter_batch_slices
from tripmart.operators.lookup import lookup
from tripmart.runtime import materialize

# Broadcast threshold for tables with a few numeric columns: about 100 MB as a hash table.
MAX_BROADCAST_ROWS = 2_000_000


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string such as ``"id long, name string"`` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def annotate(
    docs: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    inputs: Sequence[Column],
    slice_size: int = 1 << 20,
) -> DataFrame:
    """Add the columns in ``schema`` to ``docs`` by applying ``func`` to ``inputs`` in an Arrow UDF.

    ``func`` takes one Arrow array per input and returns one array per new column. The first input
    must be non-null and is passed in slices of about ``slice_size`` bytes. Only ``inputs`` are
    transferred from the JVM to Python.
    """
    fields = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch.field(0), slice_size):
                result_batch = pa.record_batch(
                    list(func(*batch[row_slice].flatten())), schema=fields
                )
                yield result_batch.to_struct_array()

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    annotate_udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    input_struct = F.struct(
        *(column.alias(f"input{n}") for n, column in enumerate(inputs))
    )
    result_col = temp_column_name("result")
    docs = docs.withColumn(result_col, annotate_udf(input_struct))
    return docs.withColumns(
        {name: F.col(result_col)[name] for name in fields.names}
    ).drop(result_col)


def compute_group_count(spark: SparkSession, total_size: int, group_size: int) -> int:
    """Return the group count needed to stay within ``group_size``, at least one per shuffle partition."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(math.ceil(total_size / group_size), shuffle_partitions)


def join_numeric_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have unique keys and only a few numeric columns.

    The lookup table is materialized and counted, then broadcast if it has at most
    ``max_broadcast_rows`` rows. Otherwise, a skew-aware shuffle join produces the same result.
    """
    lookup_df = materialize(lookup_df.hint("rebalance"), "members")
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup_df), list(join_keys), "left")
    return lookup(df, lookup_df, join_keys)


def document_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate IDs by text hash.

    The key sorts by ID, with nulls last.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnumbered"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
