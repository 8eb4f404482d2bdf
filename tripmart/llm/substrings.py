"""Cross-document substring deduplication with a count-min sketch prefilter.

Most word windows (n-grams) occur only once, and grouping all of them would dominate the cost.
Instead, each document block first counts its windows in a count-min sketch (Cormode and
Muthukrishnan, 2005), and the sketches are merged. The merged sketch never underestimates, so a
window with an estimated count of one is unique. Only the remaining candidates are grouped, by a
111-bit fingerprint, to find the earliest document containing each.

The sketch width scales with the corpus to avoid saturation, and the sketch stays distributed: each
block emits only its non-zero counters, and each task merges one shard of them.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    span_mask,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    splitmix64,
    segment_sums,
)
from tripmart.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlock,
    BlockedCorpus,
    process_requests,
    to_shard_key,
    hash_shard_width,
)
from tripmart.llm.frames import compute_group_count
from tripmart.llm.texts import from_bytes, split_words, to_bytes, window_starts

# Counters only need to distinguish one occurrence from more than one.
_COUNTER_CAP = 2
_COUNTERS_PER_SHARD = 1 << 23
_TEXT_BYTES_PER_SHARD = 8 << 20
_CHECK_BITS = 49


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 13,
    *,
    depth: int = 2,
    counters_per_byte: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove word windows seen in an earlier document and add ``n_words`` and ``n_removed``.

    Words are split on ASCII whitespace. A word and its trailing whitespace are removed from
    ``text`` if it is part of ``window`` consecutive words that also occur in a document with a
    smaller ``doc_id``. All windows are matched against the original input. Duplicates within a
    document or across rows with the same ID are kept, null IDs sort last, and null text stays null
    with a word count of zero. Other columns are preserved unless their names collide with the
    count columns. Empty input produces empty output.

    The sketch has ``depth`` rows, each with ``counters_per_byte`` counters per byte of the corpus.
    Its size affects how many candidates are grouped, but never the result.
    """
    if window < 1 or depth < 1:
        raise ValueError("window and depth must be at least 1")
    spark = docs.sparkSession
    blocks = BlockedCorpus(docs, block_bytes, tag=F.isnull("text").cast("int"))
    width = max(1, round(blocks.size * counters_per_byte))
    build_windows = partial(_Windows, length=window, depth=depth, width=width)

    shard_size = -(
        -depth * width // compute_group_count(spark, depth * width, _COUNTERS_PER_SHARD)
    )
    sketches = blocks.ask(
        lambda block: [build_windows(block).sketch()], _COUNTER_CAP * shard_size
    )
    estimates = process_requests(sketches, _merge_sketches, arrays=1)

    candidates = blocks.ask(
        lambda block, is_repeated: build_windows(block).distinct_suspects(is_repeated),
        hash_shard_width(
            compute_group_count(spark, blocks.size, _TEXT_BYTES_PER_SHARD)
        ),
        estimates,
    )
    return blocks.annotate(
        lambda block, is_repeated, has_earlier: build_windows(block).cut(
            is_repeated, has_earlier
        ),
        "text string, n_words long, n_removed long",
        estimates,
        process_requests(candidates, _has_earlier_document, arrays=3),
    )


class _Windows:
    """The word windows of one block, with their fingerprints and sketch counter indices."""

    def __init__(
        self, block: DocumentBlock, length: int, depth: int, width: int
    ) -> None:
        words, self.word_offsets = split_words(block.texts)
        self.texts = block.texts
        self.is_null = block.tags > 0
        self.length = length
        self.starts, offsets = window_starts(self.word_offsets, length)
        self.ids = block.ids[segment_ids(offsets)]
        high, low = _hash_windows(words, length)[self.starts].T
        self.keys = to_shard_key(high)
        self.checks = (low >> 64 - _CHECK_BITS).view(np.int64)
        rows = [(high + row * low) % width + row * width for row in range(depth)]
        self.counters = np.stack(rows).view(np.int64)

    def sketch(self) -> np.ndarray:
        """Return the block's non-zero counters, packing each index and count into one integer."""
        indices, counts = np.unique(self.counters, return_counts=True)
        return indices * _COUNTER_CAP + np.minimum(counts, _COUNTER_CAP) - 1

    def distinct_suspects(self, is_repeated: np.ndarray) -> list[np.ndarray]:
        """Return each distinct candidate's fingerprint and earliest document ID in this block."""
        candidates, offsets = self._suspects(is_repeated)
        first_indices = candidates[offsets[:-1]]
        return [
            self.keys[first_indices],
            self.checks[first_indices],
            self.ids[first_indices],
        ]

    def cut(self, is_repeated: np.ndarray, has_earlier: np.ndarray) -> list:
        """Return the deduplicated texts with their original and removed word counts.

        ``has_earlier`` flags the candidates that occur in an earlier document in another block.
        """
        candidates, offsets = self._suspects(is_repeated)
        group = segment_ids(offsets)
        ids = self.ids[candidates]
        starts = self.starts[
            candidates[(has_earlier[group] > 0) | (ids > ids[offsets[group]])]
        ]
        remove_mask = span_mask(starts, starts + self.length, self.word_offsets[-1])
        deduplicated = pc.if_else(
            self.is_null, None, _remove_words(self.texts, remove_mask)
        )
        return [
            deduplicated,
            np.diff(self.word_offsets),
            segment_sums(remove_mask, self.word_offsets),
        ]

    def _suspects(self, is_repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate window indices, sorted by fingerprint then ID, and the group offsets.

        A window is a duplicate candidate if ``is_repeated`` is set for all of its counters.
        """
        _, inverse = np.unique(self.counters.ravel(), return_inverse=True)
        candidates = np.flatnonzero(
            is_repeated[inverse].reshape(self.counters.shape).all(axis=0)
        )
        order, offsets = _group_by_fingerprint(
            self.keys[candidates], self.checks[candidates]
        )
        return candidates[order], offsets


def _hash_windows(words: pa.Array, length: int) -> np.ndarray:
    """Compute two independent 64-bit hashes for each sliding window of ``length`` words."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    digests = b"".join(map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(False)))
    hashes = (
        np.frombuffer(digests, "<u8")
        .reshape(-1, 2)
        .take(encoded.indices.to_numpy(), axis=0)
    )
    combined = np.zeros((max(len(hashes) - length + 1, 0), 2), np.uint64)
    for offset in range(length):
        combined *= 0xD1342543DE82EF95
        combined += hashes[offset : offset + len(combined)]
    return splitmix64(combined)


def _merge_sketches(entries: np.ndarray) -> np.ndarray:
    """Merge one shard of all block sketches and flag entries whose total count exceeds one."""
    indices, counts = np.divmod(entries, _COUNTER_CAP)
    merged = np.zeros(indices.max() + 1, np.uint32)
    np.add.at(merged, indices, counts.astype(np.uint32) + 1)
    return merged[indices] >= _COUNTER_CAP


def _has_earlier_document(
    keys: np.ndarray, checks: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    order, offsets = _group_by_fingerprint(keys, checks)
    min_ids = np.empty_like(ids)
    min_ids[order] = np.minimum.reduceat(ids[order], offsets[:-1])[segment_ids(offsets)]
    return min_ids < ids


def _group_by_fingerprint(
    keys: np.ndarray, checks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a stable sort by fingerprint and the offsets of each group."""
    order = np.lexsort((checks, keys))
    return order, run_offsets(keys[order], checks[order])


def _remove_words(texts: pa.Array, remove_mask: np.ndarray) -> pa.Array:
    """Remove the words flagged in ``remove_mask``, along with their trailing whitespace."""
    data, offsets = to_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[offsets] = False
    word_starts = np.append(np.flatnonzero(in_word & ~prev_in_word[:-1]), len(data))
    starts = word_starts[:-1][remove_mask]
    next_starts = word_starts[1:][remove_mask]
    stops = np.minimum(next_starts, offsets[np.searchsorted(offsets, starts, "right")])
    offset_shifts = lengths_to_offsets(stops - starts)[np.searchsorted(starts, offsets)]
    return from_bytes(
        data[~span_mask(starts, stops, len(data))], offsets - offset_shifts
    )
