"""Per-language interpolated modified Kneser-Ney language models (Chen and Goodman, 1998).

Tokens are UTF-8 bytes, which supports every script and avoids out-of-vocabulary words. Spark counts
every n-gram of every document and derives continuation counts, discounts and interpolation weights,
without pruning. The model is sharded by hash range. Each shard holds a sorted array of hashes and a
parallel array of weights, and lookups use binary search.

A model within the size limit is broadcast. A larger one stays distributed, and each document block
fetches the entries it needs. Both strategies produce identical results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    pack_uint64_windows,
    run_offsets,
    splitmix64,
    segment_sums,
)
from tripmart.llm.blocks import (
    MESSAGE_SCHEMA,
    DocumentBlock,
    BlockedCorpus,
    to_shard_key,
    hash_shard_width,
    process_shard_requests,
)
from tripmart.llm.frames import annotate, join_numeric_lookup, sanitized_text
from tripmart.llm.texts import add_boundary_markers, iter_batch_slices, to_bytes
from tripmart.runtime import materialize

# A model with this many entries takes 96 MB.
MAX_BROADCAST_ENTRIES = 8_000_000
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Start- and end-of-text markers. Neither byte occurs in valid UTF-8.
_START, _END = b"\xff", b"\xfe"
# All non-ASCII characters are treated as letters. The second table is indexed by byte pair.
_IS_WORD_BYTE = np.array(
    [bytes([byte]).isalnum() or 0x80 <= byte < ord(_END) for byte in range(256)]
)
_IS_WORD_START = np.outer(~_IS_WORD_BYTE, _IS_WORD_BYTE).ravel()
_GRAM, _CONTEXT = 0, 1
_SLICE_BYTES = 1 << 20
_MAX_BUFFERED_NGRAMS = 1 << 20


@dataclass(frozen=True)
class NgramModel:
    """A sharded n-gram model. ``arrays`` has one row per ``shard``, with sorted ``hashes`` and their
    ``weights``: the discounted probability of an n-gram, or the backoff weight of a context.
    """

    order: int
    entries: int
    shard_width: int
    arrays: DataFrame


class TextMeasure(NamedTuple):
    """An output ``schema`` and a function to ``compute`` its columns from an Arrow array of texts."""

    schema: str
    compute: Callable[[pa.Array], list[np.ndarray]]


def language_key() -> Column:
    """Hash ``lang`` to a numeric key. Null is treated as a separate language."""
    return F.xxhash64(F.col("lang").cast("string"))


def train_model(
    docs: DataFrame, order: int = 5, shard_entries: int = 1 << 18
) -> NgramModel:
    """Train on all of ``docs`` per ``lang``, storing about ``shard_entries`` entries per shard."""
    if not 2 <= order <= 7:
        raise ValueError("order must be from 2 to 7")
    texts = docs.select(
        sanitized_text().alias("text"), language_key().alias("language")
    )
    counts = texts.mapInArrow(
        partial(_count_ngrams, order=order), "language long, gram long, count long"
    )
    counts = counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))
    counts = materialize(
        _with_lower_orders(materialize(counts, "ngrams"), order), "ngrams"
    )
    entries = materialize(_compute_weights(counts), "weights")
    num_entries = entries.count()
    shard_width = hash_shard_width(max(1, math.ceil(num_entries / shard_entries)))
    shards = entries.groupBy(F.expr(f"hash div {shard_width}").alias("shard"))
    sorted_entries = shards.agg(
        F.sort_array(F.collect_list(F.struct("hash", "weight"))).alias("entries")
    )
    arrays = sorted_entries.select("shard", "entries.hash", "entries.weight")
    arrays = materialize(arrays.toDF("shard", "hashes", "weights"), "language-model")
    return NgramModel(order, num_entries, shard_width, arrays)


def add_perplexity(
    docs: DataFrame,
    model: NgramModel,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    along: Sequence[TextMeasure] = (),
) -> DataFrame:
    """Add ``log_perplexity`` to ``docs``, in nats per word under the model for each row's ``lang``.

    Every byte is scored, but only alphanumeric sequences count as words, so markup between them
    increases perplexity. The end-of-text marker counts as both a byte and a word, so null and empty
    texts also get a value. Languages not seen in training use a uniform distribution over bytes.

    The measures in ``along`` are computed in the same pass to avoid a second worker per task.
    """
    order = model.order
    schema = ", ".join(
        [*(measure.schema for measure in along), "log_perplexity double"]
    )

    def compute_measures(
        texts: pa.Array, languages: np.ndarray, *arrays: np.ndarray
    ) -> list[np.ndarray]:
        extra_cols = (column for measure in along for column in measure.compute(texts))
        return [
            *extra_cols,
            _compute_log_perplexities(
                texts, languages, order, partial(_lookup_weights, *arrays)
            ),
        ]

    if model.entries <= broadcast_entries:
        model_table = model.arrays.toArrow().sort_by("shard")
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            _to_lookup_arrays(model_table)
        )

        def score_batch(texts: pa.Array, languages: pa.Array) -> list[np.ndarray]:
            return compute_measures(texts, languages.to_numpy(), *broadcast_model.value)

        return annotate(
            docs, score_batch, schema, [sanitized_text(), language_key()], _SLICE_BYTES
        )

    blocks = BlockedCorpus(docs, tag=language_key())
    shard_width = model.shard_width

    def handle_requests(messages: pa.Table, shard_table: pa.Table) -> pa.Table:
        hashes, weights = _to_lookup_arrays(shard_table)
        return process_shard_requests(
            messages,
            lambda keys: _lookup_weights(hashes % shard_width, weights, keys).view(
                np.int32
            ),
            1,
        )

    def score_block(block: DocumentBlock, responses: np.ndarray) -> list[np.ndarray]:
        weights = responses.astype(np.int32).view(np.float32)
        return compute_measures(
            block.texts, block.tags, _collect_lookup_hashes(block, order), weights
        )

    requests = blocks.ask(
        lambda block: [_collect_lookup_hashes(block, order)], shard_width
    ).groupBy("shard")
    responses = requests.cogroup(model.arrays.groupBy("shard")).applyInArrow(
        handle_requests, MESSAGE_SCHEMA
    )
    return blocks.annotate(score_block, schema, responses)


def _ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer-packed n-gram ending at each byte or end marker, and per-text offsets."""
    data, offsets = to_bytes(add_boundary_markers(texts, _START * (order - 1), _END))
    is_target = data[order - 1 :] != ord(_START)
    ngrams = pack_uint64_windows(data)[: len(is_target)][is_target] >> 64 - 8 * order
    return ngrams.view(np.int64), offsets - (order - 1) * np.arange(len(offsets))


def _iter_language_batches(
    texts: pa.Array, languages: np.ndarray
) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
    """Yield size-bounded, single-language batches as (language, row indices, texts)."""
    for language in np.unique(languages):
        row_indices = np.flatnonzero(languages == language)
        language_texts = texts.take(row_indices)
        for batch_slice in iter_batch_slices(language_texts, _SLICE_BYTES):
            yield language, row_indices[batch_slice], language_texts[batch_slice]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's highest-order n-grams, pre-aggregating in a bounded buffer."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by(
            ["language", "gram"], use_threads=False
        )
        totals = groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        return totals.to_batches(1 << 16)

    buffer: list[pa.Table] = []
    for batch in batches:
        for language, _, texts in _iter_language_batches(
            batch["text"], batch["language"].to_numpy()
        ):
            ngrams, counts = np.unique(_ngrams(texts, order)[0], return_counts=True)
            languages = np.full(len(ngrams), language)
            buffer.append(
                pa.table({"language": languages, "gram": ngrams, "count": counts})
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_NGRAMS:
                yield from merge_counts(buffer)
                buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _with_lower_orders(counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (distinct preceding bytes)."""
    length = F.col("length")
    suffix = F.expr("gram & (shiftleft(1L, 8 * length) - 1)")
    higher_order = counts.withColumn(
        "length", F.explode(F.sequence(F.lit(2), F.lit(order)))
    )
    higher_order = higher_order.select(
        "language", suffix.alias("gram"), length
    ).distinct()
    lower_order = higher_order.withColumn("length", length - 1).withColumn(
        "gram", suffix
    )
    lower_order = lower_order.groupBy("language", "gram", "length").count()
    return counts.withColumn("length", F.lit(order)).unionByName(lower_order)


def _compute_weights(counts: DataFrame) -> DataFrame:
    """Compute the ``hash`` and ``weight`` of each n-gram and each context."""
    count = F.col("count")
    discounts = counts.groupBy("language", "length").agg(
        _estimate_discounts(count).alias("discounts")
    )
    discount = F.col("discounts")[F.least(count, F.lit(3)).cast("int") - 1]
    ngrams = join_numeric_lookup(counts, discounts, ["language", "length"])
    ngrams = ngrams.withColumns(
        {"discount": discount, "context": F.shiftright("gram", 8)}
    )
    # A context has at most 256 continuations, so window partitions stay small.
    context_window = Window.partitionBy("language", "length", "context")
    context_total = F.sum(count).over(context_window)
    ngrams = ngrams.withColumns(
        {
            "share": (count - F.col("discount")) / context_total,
            "left_over": F.sum("discount").over(context_window) / context_total,
            "is_first": F.col("gram") == F.min("gram").over(context_window),
        }
    )
    stacked = F.stack(
        F.lit(2),
        *(F.lit(_GRAM), F.col("gram"), F.col("share")),
        *(
            F.lit(_CONTEXT),
            F.col("context"),
            F.when(F.col("is_first"), F.col("left_over")),
        ),
    )
    entries = ngrams.select(
        "language", "length", stacked.alias("kind", "gram", "weight")
    ).dropna()

    def hash_entries(fields: pa.Array) -> pa.Array:
        return pa.array(_hash_ngrams(*(field.to_numpy() for field in fields.flatten())))

    entry_hash = F.arrow_udf(hash_entries, "long")(
        F.struct("language", "length", "kind", "gram")
    )
    return entries.select(entry_hash.alias("hash"), F.col("weight").cast("float"))


def _estimate_discounts(count: Column) -> Column:
    """Estimate the three discounts from the number of n-grams with counts of 1, 2, 3 and 4."""
    count_of_counts = {k: F.count_if(count == k) for k in (1, 2, 3, 4)}
    scale = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    discounts = []
    for k, fallback in enumerate(FALLBACK_DISCOUNTS, 1):
        estimate = k - (k + 1) * scale * F.try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        discounts.append(
            F.when((estimate > 0) & (estimate < k), estimate).otherwise(fallback)
        )
    return F.array(*discounts)


def _hash_ngrams(language, length, kind, ngrams: np.ndarray) -> np.ndarray:
    """Hash each n-gram or context to a lookup key. The other arguments may be scalars or arrays."""
    tagged = ngrams | (2 * np.int64(length) + kind) << 56
    return to_shard_key(
        splitmix64(
            splitmix64(tagged.view(np.uint64)) ^ np.int64(language).view(np.uint64)
        )
    )


def _to_lookup_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        table[name].combine_chunks().flatten().to_numpy()
        for name in ("hashes", "weights")
    )


def _lookup_weights(
    hashes: np.ndarray, weights: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return the weight of each key, or 0 if it is missing. Stored weights are always positive."""
    result = np.zeros(len(keys), np.float32)
    if len(hashes):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        positions = np.searchsorted(hashes, keys).clip(max=len(hashes) - 1)
        result[sort_order] = weights[positions] * (hashes[positions] == keys)
    return result


def _interpolate_probabilities(
    ngrams: np.ndarray, length: int, language: int, lookup: Callable
) -> np.ndarray:
    """Return P(last byte | context) per n-gram, interpolated down to a uniform distribution."""
    if not length:
        return np.full(len(ngrams), 1 / 256)
    encoded = pa.array(ngrams).dictionary_encode()
    ngrams = encoded.dictionary.to_numpy()
    discounted_probs = lookup(_hash_ngrams(language, length, _GRAM, ngrams))
    backoff = lookup(_hash_ngrams(language, length, _CONTEXT, ngrams >> 8))
    lower_order_probs = _interpolate_probabilities(
        ngrams & (1 << 8 * (length - 1)) - 1, length - 1, language, lookup
    )
    return (
        discounted_probs + np.where(backoff > 0, backoff, 1) * lower_order_probs
    ).take(encoded.indices.to_numpy())


def _compute_log_perplexities(
    texts: pa.Array, languages: np.ndarray, order: int, lookup: Callable
) -> np.ndarray:
    log_perplexities = np.empty(len(texts))
    for language, row_indices, batch_texts in _iter_language_batches(texts, languages):
        ngrams, offsets = _ngrams(batch_texts, order)
        log_probs = np.log(_interpolate_probabilities(ngrams, order, language, lookup))
        word_counts = segment_sums(_IS_WORD_START.take(ngrams & 0xFFFF), offsets)
        log_perplexities[row_indices] = -segment_sums(log_probs, offsets) / (
            word_counts + 1
        )
    return log_perplexities


def _collect_lookup_hashes(block: DocumentBlock, order: int) -> np.ndarray:
    """Return the sorted, distinct keys needed to score the block, recorded during a dry run."""
    requested_keys = []

    def record_keys(keys: np.ndarray) -> np.ndarray:
        requested_keys.append(keys)
        return np.zeros(len(keys))

    _compute_log_perplexities(block.texts, block.tags, order, record_keys)
    keys = np.sort(np.concatenate(requested_keys))
    return keys[run_offsets(keys)[:-1]]
