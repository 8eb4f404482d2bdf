"""Pack documents into training sequences using best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Only documents longer
than a sequence are split. Chunks are assigned longest first, each to the fullest sequence with
enough remaining capacity, which a segment tree finds in logarithmic time.

Chunks are hash-partitioned into batches that are packed independently. Each batch follows the
corpus's length distribution, so the overhead is about one partially filled sequence per batch.
"""

from __future__ import annotations

import math
import os
import zlib
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tripmart.llm.arrays import lengths_to_offsets, segment_ids
from tripmart.llm.frames import annotate, temp_column_name, sanitized_text
from tripmart.llm.texts import to_list_array, split_words, to_bytes
from tripmart.runtime import materialize

SEQUENCE_LENGTH = 4096
# Memory budget for each Python worker's word-to-token cache: about two million words.
_MEMO_BYTES = 80 << 20
_WHITE_SPACE_PROBE = " It's  a\tcafé,\r\n\n12 o'clock \x0b\x0c. "


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    *,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of up to ``capacity`` tokens.

    Returns one row per chunk with ``doc_id``, ``piece`` (the chunk index), ``start`` (its offset in
    the document), ``length``, ``ids_crc32`` (the CRC-32 of its ids as little-endian 32-bit
    integers) and, if ``with_ids`` is set, ``ids``. Null or empty text produces one chunk containing
    only ``end_id``, and duplicate rows produce duplicate chunks. Other columns are ignored. Empty
    input produces empty output.

    The tokenizer is loaded on the driver and broadcast to the executors.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer = Tokenizer.from_file(os.fspath(tokenizer_file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    by_word = _ignores_white_space(tokenizer)
    # Workers reuse broadcast values across tasks, so the token cache persists between tasks too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))

    def chunk_batch(texts: pa.Array) -> list[pa.Array]:
        encoder, cache = broadcast_state.value
        if by_word:
            data, offsets = _encode_by_word(encoder, texts, cache)
        else:
            data, offsets = to_bytes(pa.array(_encode(encoder, texts.to_pylist())))
        ids = np.insert(data.view(np.int32), offsets[1:] // 4, end_id)
        return [
            _chunk_token_ids(
                ids, offsets // 4 + np.arange(len(offsets)), capacity, with_ids
            )
        ]

    fields = "piece: int, start: long, length: long, ids_crc32: long"
    schema = f"pieces array<struct<{fields}{', ids: array<int>' if with_ids else ''}>>"
    chunks_df = annotate(
        docs, chunk_batch, schema, [sanitized_text()], 1 << 22 if by_word else 1 << 19
    )
    return chunks_df.select("doc_id", F.inline("pieces"))


def pack_chunks(
    chunks_df: DataFrame, capacity: int = SEQUENCE_LENGTH, batch_pieces: int = 50_000
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk from ``tokenize_and_chunk``.

    Sequences are filled contiguously from offset 0, up to ``capacity`` tokens. Equal-length chunks
    are ordered by their key columns, so the result does not depend on input row order.
    Each task packs about ``batch_pieces`` chunks at a time.
    """
    chunks_df = materialize(chunks_df.drop("sequence_id", "offset"), "pieces")
    batch_col = temp_column_name("batch")
    num_batches = max(1, math.ceil(chunks_df.count() / batch_pieces))
    key_cols = ["doc_id", "piece", "ids_crc32"]

    def pack_batch(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("length", "descending"), *((name, "ascending") for name in key_cols)]
        )
        bins, offsets = best_fit(table["length"].to_pylist(), capacity)
        sequence_ids = np.array(bins) * num_batches + table[batch_col][0].as_py()
        table = table.drop_columns(batch_col).append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return table.append_column("offset", pa.array(offsets))

    schema = (
        StructType(list(chunks_df.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    batched_df = chunks_df.withColumn(
        batch_col, F.pmod(F.xxhash64(*key_cols), F.lit(num_batches))
    )
    return batched_df.groupBy(batch_col).applyInArrow(pack_batch, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks (created with ``with_ids=True``) into one row per ``sequence_id``,
    with its token ``ids`` and the chunk ``doc_ids`` and ``offsets`` used for attention masks.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    grouped_df = packed.groupBy("sequence_id").agg(sorted_chunks)
    return grouped_df.select(
        "sequence_id",
        F.flatten("pieces.ids").alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length, in order, to its best-fit bin and return the bin ids and offsets."""
    open_bins, num_bins = _OpenBins(capacity), 0
    bins, offsets = [], []
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit sequences of {capacity}"
            )
        bin_id, remaining = open_bins.take(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bins.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > length:
            open_bins.put(bin_id, remaining - length)
    return bins, offsets


class _OpenBins:
    """Segment tree over the open bins' remaining capacities. Nodes store their subtree maximum."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(capacity)]

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits ``length``, if any; return (id, remaining capacity)."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._by_room[remaining].pop()
        self._refresh(remaining)
        return bin_id, remaining

    def put(self, number: int, remaining: int) -> None:
        self._by_room[remaining].append(number)
        self._refresh(remaining)

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        largest = remaining if self._by_room[remaining] else 0
        while node and self._largest[node] != largest:
            self._largest[node] = largest
            largest = max(largest, self._largest[node ^ 1])
            node //= 2


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    """Encode each text as packed int32 ids. Encodings are large, so batch them to limit memory."""
    return [
        array("i", encoding.ids).tobytes()
        for start in range(0, len(texts), 2048)
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + 2048], False, False
        )
    ]


def _ignores_white_space(tokenizer: Tokenizer) -> bool:
    """Check whether whitespace only separates tokens, so words can be encoded independently."""
    text_ids, *word_ids = _encode(
        tokenizer, [_WHITE_SPACE_PROBE, *_WHITE_SPACE_PROBE.split()]
    )
    return text_ids == b"".join(word_ids)


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array, cache: dict[str, pa.Table]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token id bytes and per-text offsets, tokenizing only uncached words."""
    words, word_offsets = split_words(texts)
    dict_encoded = words.dictionary_encode()
    cached = cache.get(
        "words", pa.table({"word": words[:0], "ids": pa.array([], pa.binary())})
    )
    codes = pc.index_in(cached["word"], dict_encoded.dictionary)
    hits = codes.drop_null().to_numpy()
    misses = np.delete(np.arange(len(dict_encoded.dictionary)), hits)
    new_words = dict_encoded.dictionary.take(misses)
    new_entries = pa.table(
        [new_words, _encode(tokenizer, new_words.to_pylist())], schema=cached.schema
    )

    ids = pa.concat_tables([cached.filter(codes.is_valid()), new_entries])["ids"]
    indices = np.argsort(np.concatenate([hits, misses])).take(
        dict_encoded.indices.to_numpy()
    )
    data, offsets = to_bytes(ids.cast(pa.large_binary()).combine_chunks().take(indices))
    # Frequent words are cached early, so evict the newer half when the cache is full.
    retained = cached if cached.nbytes < _MEMO_BYTES else cached[: len(cached) // 2]
    cache["words"] = (
        pa.concat_tables([retained, new_entries]) if len(new_entries) else retained
    )
    return data, offsets[word_offsets]


def _chunk_token_ids(
    ids: np.ndarray, offsets: np.ndarray, capacity: int, with_ids: bool
) -> pa.Array:
    """Return a list of chunks for each document delimited by ``offsets``."""
    chunk_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
    doc_indices = segment_ids(chunk_offsets)
    chunk_indices = np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
    boundaries = np.append(offsets[doc_indices] + chunk_indices * capacity, len(ids))
    little_endian = ids.astype("<u4")
    fields = {
        "piece": chunk_indices.astype(np.int32),
        "start": chunk_indices * capacity,
        "length": np.diff(boundaries),
        "ids_crc32": [
            zlib.crc32(little_endian[start:stop])
            for start, stop in pairwise(boundaries)
        ],
    }
    if with_ids:
        fields["ids"] = to_list_array(ids, boundaries)
    return to_list_array(pa.record_batch(fields).to_struct_array(), chunk_offsets)
