"""Corpus-wide lookups for fine-grained document keys, such as windows or n-grams.

Using one Spark row per key would shuffle many times more data than the text itself. Instead,
documents are grouped into *blocks* of bounded size and keys are range-partitioned into *shards*:

1. Each block pre-aggregates its keys and sends each shard one request row with that shard's keys.
2. Each shard processes the requests from all blocks and responds with one integer per key.
3. The responses are cogrouped with the blocks, which recompute their keys to interpret them.

A shard receives each key at most once per block, regardless of key skew. All passes are part of one
query plan, in which Spark shuffles the text once and reuses that exchange. Every step depends only
on row content, so partitions can be safely recomputed after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.llm.arrays import (
    from_varints,
    lengths_to_offsets,
    run_offsets,
    to_varints,
)
from tripmart.llm.frames import (
    arrow_schema,
    compute_group_count,
    temp_column_name,
    sanitized_text,
)
from tripmart.llm.texts import ROW_BYTES, from_bytes, to_bytes

BLOCK_BYTES = 4 << 20
# Exclusive upper bound for hash keys, so that keys and key ranges fit in signed 64-bit integers.
HASH_RANGE = 1 << 62
MESSAGE_SCHEMA = "block long, shard long, numbers binary"


class DocumentBlock(NamedTuple):
    """One block's documents in deterministic order. Null IDs become the maximum int64 value."""

    number: int
    ids: np.ndarray
    texts: pa.Array
    tags: np.ndarray


class BlockedCorpus:
    """A corpus hash-partitioned into blocks of about ``block_bytes`` of text.

    ``size`` is the total size in bytes. ``tag`` is an extra non-null integer per document that is
    available to every pass. ``docs`` must be deterministic. Duplicate texts are distributed across
    blocks by ID; only rows with the same ID and text are guaranteed to share a block.
    """

    def __init__(
        self, docs: DataFrame, block_bytes: int = BLOCK_BYTES, tag: Column | int = 0
    ) -> None:
        row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
        self.size = docs.agg(F.sum(row_bytes)).first()[0] or 0
        num_blocks = compute_group_count(docs.sparkSession, self.size, block_bytes)
        self._rows = docs.select(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks)).alias("block"),
            F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"),
            sanitized_text().alias("body"),
            F.lit(tag).alias("tag"),
            # Preserve the original row, replacing its text with an is-not-null flag.
            F.struct("*").withField("text", F.isnotnull("text")).alias("original"),
        )

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *responses: DataFrame
    ) -> DataFrame:
        """Apply ``func`` to each ``DocumentBlock`` and its decoded values from each response."""
        return self._visit(lambda _, *args: func(*args), schema, responses)

    def ask(
        self,
        request_func: Callable[..., Sequence[np.ndarray]],
        shard_width: int,
        *responses: DataFrame,
    ) -> DataFrame:
        """Build request messages for the shards, each of which covers ``shard_width`` keys.

        ``request_func`` takes the same arguments as ``func`` in ``apply``. It must return distinct,
        ascending, non-negative keys, followed by any value arrays with one integer per key.
        """

        def build_requests(
            block: DocumentBlock, *response_values: np.ndarray
        ) -> pa.Table:
            keys, *values = request_func(block, *response_values)
            shard_ids, keys = np.divmod(keys, shard_width)
            offsets = run_offsets(shard_ids)
            shard_starts = offsets[:-1]
            key_deltas = np.diff(keys, prepend=0)
            key_deltas[shard_starts] = keys[shard_starts]
            block_ids = np.full(len(shard_starts), block.number)
            return encode_messages(
                block_ids, shard_ids[shard_starts], offsets, key_deltas, *values
            )

        return self.apply(build_requests, MESSAGE_SCHEMA, *responses)

    def annotate(
        self, func: Callable[..., Sequence], schema: str, *responses: DataFrame
    ) -> DataFrame:
        """Add the columns in ``schema`` to the documents. ``func`` returns one array per column."""
        fields = arrow_schema(schema)
        result_col = temp_column_name("result")
        output_schema = StructType(list(self._rows.schema)).add(
            result_col, StructType.fromDDL(schema)
        )
        # Timestamps arrive in the session time zone but must be returned in UTC.
        output_arrow_schema = to_arrow_schema(output_schema)

        def append_result(rows: pa.Table, *args) -> pa.Table:
            result_batch = pa.record_batch(list(func(*args)), schema=fields)
            return rows.append_column(result_col, result_batch.to_struct_array()).cast(
                output_arrow_schema
            )

        text = F.when(F.col("original.text"), F.col("body"))
        original = F.col("original").withField("text", text).alias("original")
        docs = self._visit(append_result, output_schema, responses).select(
            original, result_col
        )
        new_columns = {name: F.col(result_col)[name] for name in fields.names}
        return (
            docs.select("original.*", result_col)
            .withColumns(new_columns)
            .drop(result_col)
        )

    def _visit(
        self,
        func: Callable[..., pa.Table],
        schema: str | StructType,
        responses: Sequence[DataFrame],
    ) -> DataFrame:
        topics = range(len(responses))

        def process_block(rows: pa.Table, messages: pa.Table | None) -> pa.Table:
            rows = rows.sort_by([("id", "ascending"), ("body", "ascending")])
            block_id = rows["block"][0].as_py()
            texts = rows["body"].combine_chunks()
            block = DocumentBlock(
                block_id, rows["id"].to_numpy(), texts, rows["tag"].to_numpy()
            )
            by_topic = (
                messages.filter(pc.equal(messages["topic"], topic)) for topic in topics
            )
            return func(
                rows,
                block,
                *(_decode_messages(table.sort_by("shard"))[0] for table in by_topic),
            )

        # Re-alias the columns to avoid ambiguous references, as the responses share this lineage.
        blocks = self._rows.toDF(*self._rows.columns).groupBy("block")
        if not responses:
            return blocks.applyInArrow(lambda rows: process_block(rows, None), schema)
        tagged_dfs = (
            df.withColumn("topic", F.lit(topic)) for topic, df in enumerate(responses)
        )
        messages_df = reduce(DataFrame.unionByName, tagged_dfs)
        return blocks.cogroup(messages_df.groupBy("block")).applyInArrow(
            process_block, schema
        )


def process_requests(
    requests: DataFrame, handler: Callable[..., np.ndarray], arrays: int
) -> DataFrame:
    """Compute the responses to requests built by ``BlockedCorpus.ask``.

    ``arrays`` is the number of arrays the request function returned, including the keys.
    ``handler`` receives those arrays for one shard, with keys relative to the start of the shard's
    range, and returns one integer per entry. Each block receives its responses in key order.
    """
    by_shard = requests.groupBy("shard")
    return by_shard.applyInArrow(
        lambda messages: process_shard_requests(messages, handler, arrays),
        MESSAGE_SCHEMA,
    )


def process_shard_requests(
    messages: pa.Table, handler: Callable[..., np.ndarray], arrays: int
) -> pa.Table:
    """Process one shard for ``process_requests``. ``handler`` receives entries sorted by block."""
    messages = messages.sort_by("block")
    decoded, offsets = _decode_messages(messages)
    key_deltas, *values = decoded.reshape(-1, arrays).T
    offsets //= arrays
    prefix_sums = lengths_to_offsets(key_deltas)
    keys = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    return encode_messages(
        messages["block"], messages["shard"], offsets, handler(keys, *values)
    )


def encode_messages(
    block_ids: Sequence, shard_ids: Sequence, offsets: np.ndarray, *arrays: np.ndarray
) -> pa.Table:
    """Interleave and varint-encode ``arrays`` into ``MESSAGE_SCHEMA`` rows, split at ``offsets``."""
    data, byte_offsets = to_varints(np.column_stack(arrays).ravel())
    payloads = from_bytes(data, byte_offsets[offsets * len(arrays)])
    return pa.table({"block": block_ids, "shard": shard_ids, "numbers": payloads})


def hash_shard_width(num_shards: int) -> int:
    """Return the shard width that splits ``HASH_RANGE`` into ``num_shards`` shards."""
    return -(-HASH_RANGE // num_shards)


def to_shard_key(hashes: np.ndarray) -> np.ndarray:
    """Convert unsigned 64-bit hashes to keys below ``HASH_RANGE``."""
    return (hashes >> 2).view(np.int64)


def _decode_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode message payloads into a flat integer array and per-message offsets."""
    data, byte_offsets = to_bytes(messages["numbers"].combine_chunks())
    values, varint_offsets = from_varints(data)
    return values, np.searchsorted(varint_offsets, byte_offsets)
