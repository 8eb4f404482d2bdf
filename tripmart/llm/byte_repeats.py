"""Exact byte-level substring deduplication using run-length indexes.

A corpus is too large to index in one task, so the text is partitioned by content. Every window of
the minimum length has an *anchor*, its substring with the smallest hash (a minimizer; Roberts et
al., 2004), and consecutive windows that share an anchor form a *passage*. Identical windows have
the same anchor, so indexing the passages for a subset of anchors finds all of their duplicates.

1. Count anchors. A passage whose anchor occurs only once cannot contain a duplicate.
2. Split the passages of hot anchors, which would make an index too large. Each window becomes its
   own passage, anchored by the hash of all its bytes, and these new anchors are counted too. When
   duplicate windows overlap, a block emits only enough to cover them. For each window, two of the
   blocks containing it are *sampled* and always emit it.
3. Group passages by anchor into ``RunLengthIndex`` instances and find long matches from their
   matching statistics. Hashes are only used for routing; every match is verified on the bytes.
4. Send the matched spans back to their source documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tripmart.llm.arrays import (
    span_mask,
    merge_spans,
    pack_uint64_windows,
    lengths_to_offsets,
    segment_ids,
    iter_segment_batches,
    concat_ranges,
    run_offsets,
    splitmix64,
    segment_sums,
)
from tripmart.llm.blocks import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    DocumentBlock,
    BlockedCorpus,
    process_requests,
    to_shard_key,
    hash_shard_width,
    encode_messages,
)
from tripmart.llm.frames import compute_group_count
from tripmart.llm.run_index import RunLengthIndex
from tripmart.llm.texts import add_boundary_markers, from_bytes, to_list_array, to_bytes

_TEXT_BYTES_PER_SHARD = 4 << 20
_INDEX_BYTES = 1 << 19
# Windows per batch when selecting anchors, sized to keep the working set in the CPU cache.
_SCAN_WINDOWS = 1 << 15
_HASH_MULTIPLIER = 0xD1342543DE82EF95
_PASSAGE_SCHEMA = (
    "shard long, anchor long, passage binary, copies long, block long, number long"
)
_RESULT_SCHEMA = "kept binary, spans array<struct<start: long, stop: long>>, n_bytes long, n_removed long"


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 200,
    *,
    hot_anchor: int = 2000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove duplicate substrings of at least ``min_length`` bytes across the corpus.

    Adds the columns ``kept`` (the remaining UTF-8 bytes), ``spans``, ``n_bytes`` and ``n_removed``.

    A byte is removed if it is part of a ``min_length``-byte substring that also occurs at another
    position, in the same or another document. All occurrences are removed, including those in
    duplicate rows. Matches never cross document boundaries. ``spans`` holds the maximal removed
    ranges, half-open and 0-based. A span may split a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty, and IDs do not affect the result. Other columns are passed
    through unless an output column has the same name. Empty input produces an empty result.

    An anchor is hot if it occurs more than ``hot_anchor`` times. This only affects performance.
    """
    if min_length < 8 or hot_anchor < 1:
        raise ValueError("min_length must be at least 8, and hot_anchor at least 1")
    corpus = BlockedCorpus(docs, block_bytes)
    num_shards = compute_group_count(
        docs.sparkSession, corpus.size, _TEXT_BYTES_PER_SHARD
    )
    router = _Router(min_length, hot_anchor, num_shards)
    shard_width = hash_shard_width(num_shards)

    anchor_totals = process_requests(
        corpus.ask(router.count_anchors, shard_width), _sum_by_key, arrays=2
    )
    window_stats = process_requests(
        corpus.ask(router.count_hot_windows, shard_width, anchor_totals),
        _encode_totals_with_sample_flags,
        arrays=2,
    )
    passages = corpus.apply(router.route, _PASSAGE_SCHEMA, anchor_totals, window_stats)
    matches = passages.groupBy("shard").applyInArrow(
        lambda rows: _find_repeated_spans(rows, min_length), MESSAGE_SCHEMA
    )
    return corpus.annotate(
        router.cut, _RESULT_SCHEMA, anchor_totals, window_stats, matches
    )


class _Passages(NamedTuple):
    """Byte ranges within a block. ``windows`` holds the number of consecutive windows in each."""

    anchors: np.ndarray
    starts: np.ndarray
    windows: np.ndarray

    def spread(self, anchor_values: np.ndarray) -> np.ndarray:
        """Expand one value per distinct anchor, in ascending anchor order, to one per passage."""
        return anchor_values[np.unique(self.anchors, return_inverse=True)[1]]


class _Candidates(NamedTuple):
    """A block's candidate passages. ``numbers`` indexes into the deduplicated ``contents``."""

    contents: list[bytes]
    numbers: np.ndarray
    passages: _Passages
    totals: np.ndarray
    is_witness: np.ndarray


@dataclass(frozen=True)
class _Router:
    """Per-block deduplication passes.

    Positions refer to the block's concatenated texts, each followed by a separator byte.
    """

    length: int
    hot: int
    shards: int

    def count_anchors(self, block: DocumentBlock) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(self._scan(block)[1].anchors, return_counts=True)

    def count_hot_windows(
        self, block: DocumentBlock, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count hot windows, capped at 2 per block so totals reflect how many blocks contain each."""
        windows = self._hot_windows(*self._scan(block), totals)
        anchors, counts = np.unique(windows.anchors, return_counts=True)
        return anchors, np.minimum(counts, 2)

    def route(self, block: DocumentBlock, *responses: np.ndarray) -> pa.Table:
        """Assign the block's distinct candidate passages to shards.

        A window that occurs in many blocks is salted across several shards, and its sampled blocks
        replicate it to all of them.
        """
        candidates = self._candidates(block, *responses)
        _, first_indices, counts = np.unique(
            candidates.numbers, return_index=True, return_counts=True
        )
        num_salts = -(-candidates.totals[first_indices] // self.hot)
        content_ids = segment_ids(
            lengths_to_offsets(
                np.where(candidates.is_witness[first_indices], num_salts, 1)
            )
        )
        anchors = candidates.passages.anchors[first_indices[content_ids]]
        salt = (
            np.arange(len(content_ids)) + (splitmix64(block.number) >> 2)
        ) % num_salts[content_ids]
        return pa.table(
            {
                "shard": (anchors + salt) % self.shards,
                "anchor": anchors,
                "passage": pa.array(candidates.contents, pa.binary()).take(content_ids),
                "copies": counts[content_ids],
                "block": np.full(len(content_ids), block.number),
                "number": content_ids,
            }
        )

    def cut(self, block: DocumentBlock, *responses: np.ndarray) -> list:
        """Remove each distinct passage's matched spans from its candidate occurrences in the block."""
        candidates = self._candidates(block, *responses[:-1])
        matches = responses[-1].reshape(-1, 3)
        matches = matches[np.argsort(matches[:, 0])]
        counts = np.bincount(matches[:, 0], minlength=len(candidates.contents))
        spans = matches[
            concat_ranges(
                lengths_to_offsets(counts)[candidates.numbers],
                counts[candidates.numbers],
            )
        ]
        passage_starts = np.repeat(
            candidates.passages.starts, counts[candidates.numbers]
        )
        return _remove_spans(
            block.texts, passage_starts + spans[:, 1], passage_starts + spans[:, 2]
        )

    def _scan(self, block: DocumentBlock) -> tuple[bytes, _Passages]:
        data, offsets = to_bytes(add_boundary_markers(block.texts, b"", b"\xff"))
        return data.tobytes(), _split_anchored_passages(data, offsets, self.length)

    def _hot_windows(
        self, data: bytes, passages: _Passages, totals: np.ndarray
    ) -> _Passages:
        is_hot = passages.spread(totals) > self.hot
        starts = concat_ranges(passages.starts[is_hot], passages.windows[is_hot])
        windows = (data[start : start + self.length] for start in memoryview(starts))
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, windows), np.uint64, len(starts)
        )
        return _Passages(to_shard_key(hashes), starts, np.ones_like(starts))

    def _candidates(
        self, block: DocumentBlock, totals: np.ndarray, window_stats: np.ndarray
    ) -> _Candidates:
        data, passages = self._scan(block)
        windows = self._hot_windows(data, passages, totals)
        totals = passages.spread(totals)
        window_totals, is_sampled = np.divmod(windows.spread(window_stats), 2)
        selected = np.flatnonzero(window_totals > 1)
        selected = selected[
            (is_sampled[selected] > 0)
            | _select_covering_windows(windows.starts[selected], self.length)
        ]
        is_candidate = (totals > 1) & (totals <= self.hot)

        def concat_selected(
            passage_values: np.ndarray, window_values: np.ndarray
        ) -> np.ndarray:
            return np.concatenate(
                [passage_values[is_candidate], window_values[selected]]
            )

        candidates = _Passages(*map(concat_selected, passages, windows))
        stops = candidates.starts + candidates.windows + self.length - 1
        content_to_id: dict[bytes, int] = {}
        contents = map(
            data.__getitem__,
            map(slice, memoryview(candidates.starts), memoryview(stops)),
        )
        content_ids = np.fromiter(
            (
                content_to_id.setdefault(content, len(content_to_id))
                for content in contents
            ),
            np.int64,
        )
        is_sampled = concat_selected(np.zeros_like(totals), is_sampled)
        return _Candidates(
            list(content_to_id),
            content_ids,
            candidates,
            concat_selected(totals, window_totals),
            is_sampled,
        )


def _select_covering_windows(starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask selecting enough windows to cover the same bytes. ``starts`` must be sorted."""
    is_selected = starts % length == 0
    offsets = run_offsets(starts - np.arange(len(starts)))
    is_selected[offsets[:-1]] = is_selected[offsets[1:] - 1] = True
    return is_selected


def _split_anchored_passages(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> _Passages:
    """Group ``length``-byte windows into passages, skipping those that cross a document boundary."""
    batch_starts = range(0, len(data) - length + 1, _SCAN_WINDOWS)
    if not batch_starts:
        return _Passages(*np.zeros((3, 0), np.int64))
    change_points, anchors = map(
        np.concatenate, zip(*map(partial(_find_minimizers, data, length), batch_starts))
    )
    window_stops = np.maximum(offsets[1:] - length, offsets[:-1])
    boundaries = np.sort(np.concatenate([change_points, offsets[:-1], window_stops]))
    starts = boundaries[:-1]
    window_counts = np.diff(boundaries)
    is_valid = (window_counts > 0) & (
        starts < window_stops[np.searchsorted(offsets, starts, "right") - 1]
    )
    starts = starts[is_valid]
    return _Passages(
        anchors[np.searchsorted(change_points, starts, "right") - 1],
        starts,
        window_counts[is_valid],
    )


def _find_minimizers(
    data: np.ndarray, length: int, first: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor change positions and new anchor hashes for the batch starting at ``first``."""
    hashes = pack_uint64_windows(data[first : first + _SCAN_WINDOWS + length - 1])[:-7]
    width = 8
    hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> 32
    while width < 32 and 4 * width <= length:
        hashes = hashes[:-width] * pow(_HASH_MULTIPLIER, width, 2**64) + hashes[width:]
        width = 2 * width
    # Pack the position into the low bits so the minimum includes its index and ties resolve leftmost.
    position_bits = len(hashes).bit_length()
    minima = hashes >> position_bits << position_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered, hashes_per_window = 1, length - width + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    change_points = run_offsets(minima)[:-1]
    return first + change_points, to_shard_key(
        splitmix64(hashes[minima[change_points] & (1 << position_bits) - 1])
    )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    group_ids = np.unique(keys, return_inverse=True)[1]
    return np.bincount(group_ids, counts).astype(np.int64)[group_ids]


def _encode_totals_with_sample_flags(
    keys: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return ``2 * total + is_sampled`` for each entry, where ``total`` is its key's total count.

    Up to two blocks are sampled per key, and the choice of blocks varies by key.
    """
    order = np.argsort(keys, kind="stable")
    offsets = run_offsets(keys[order])
    group_ids = segment_ids(offsets)
    is_sampled = (np.arange(len(keys)) + keys[order]) % np.diff(offsets)[group_ids] < 2
    responses = np.empty_like(keys)
    responses[order] = 2 * segment_sums(counts[order], offsets)[group_ids] + is_sampled
    return responses


def _find_repeated_spans(rows: pa.Table, length: int) -> pa.Table:
    """Return one shard's duplicate spans as per-block messages of (content ID, start, stop) triples."""
    rows = rows.sort_by("anchor")
    encoded = rows["passage"].combine_chunks().cast(pa.binary()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    counts = np.bincount(codes, rows["copies"].to_numpy()).astype(np.int64)
    anchors = rows["anchor"].to_numpy()[np.unique(codes, return_index=True)[1]]
    passage_indices, starts, stops = _find_long_matches(
        encoded.dictionary, counts, anchors, length
    )

    block_order = np.argsort(rows["block"].to_numpy())
    match_counts = np.bincount(passage_indices, minlength=len(counts))
    codes = codes[block_order]
    match_indices = concat_ranges(
        lengths_to_offsets(match_counts)[codes], match_counts[codes]
    )
    row_indices = np.repeat(block_order, match_counts[codes])
    block_ids, shard_ids, content_ids = (
        rows[name].to_numpy()[row_indices] for name in ("block", "shard", "number")
    )
    offsets = run_offsets(block_ids)
    block_starts = offsets[:-1]
    return encode_messages(
        block_ids[block_starts],
        shard_ids[block_starts],
        offsets,
        content_ids,
        starts[match_indices],
        stops[match_indices],
    )


def _find_long_matches(
    passages: pa.Array, counts: np.ndarray, anchors: np.ndarray, length: int
) -> np.ndarray:
    """Return the passage index, start and stop of each duplicate span.

    Passages are indexed in batches, and those that share an anchor are always in the same batch.
    """
    anchor_offsets, matches = run_offsets(anchors), []
    for batch in iter_segment_batches(
        to_bytes(passages)[1][anchor_offsets], _INDEX_BYTES
    ):
        first = anchor_offsets[batch.start]
        stop = anchor_offsets[batch.stop]
        index = RunLengthIndex(passages[first:stop], counts[first:stop])
        match_lengths = index.matching_statistics()
        positions = np.flatnonzero(match_lengths >= length)
        starts, stops = merge_spans(positions, positions + match_lengths[positions])
        passage_indices = np.searchsorted(index.offsets, starts, "right") - 1
        matches.append(
            [
                first + passage_indices,
                starts - index.offsets[passage_indices],
                stops - index.offsets[passage_indices],
            ]
        )
    return np.hstack(matches)


def _remove_spans(texts: pa.Array, starts: np.ndarray, stops: np.ndarray) -> list:
    """Remove the spans from ``texts`` and return the ``_RESULT_SCHEMA`` columns.

    Positions include a separator byte after each text, so spans never merge across documents.
    """
    data, offsets = to_bytes(texts)
    padded_offsets = offsets + np.arange(len(offsets))
    starts, stops = merge_spans(starts, stops)
    doc_indices = np.searchsorted(padded_offsets, starts, "right") - 1
    span_offsets = np.searchsorted(starts, padded_offsets)
    spans = [starts - padded_offsets[doc_indices], stops - padded_offsets[doc_indices]]
    cumulative_removed = lengths_to_offsets(stops - starts)[span_offsets]
    return [
        from_bytes(
            data[~span_mask(starts - doc_indices, stops - doc_indices, len(data))],
            offsets - cumulative_removed,
        ),
        to_list_array(
            pa.StructArray.from_arrays(spans, ["start", "stop"]), span_offsets
        ),
        np.diff(offsets),
        np.diff(cumulative_removed),
    ]
