"""Near-duplicate detection using SimHash (Charikar, 2002) and a binary trie self-join.

Fingerprints are deduplicated first. Two fingerprints within Hamming distance d agree on at least
one of any d + 1 disjoint bit sets, so partitioning on each set yields subtries that can be
self-joined independently. Subtries too large for a task are split recursively on their remaining
bits. Each task emits a spanning forest rather than every matching pair.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import lengths_to_offsets, run_offsets
from tripmart.llm.frames import (
    annotate,
    document_key,
    compute_group_count,
    join_numeric_lookup,
    sanitized_text,
)
from tripmart.llm.hamming_trie import (
    iter_pairs_within_distance,
    label_connected_components,
)
from tripmart.llm.texts import (
    add_boundary_markers,
    split_words,
    to_bytes,
    window_starts,
)
from tripmart.operators.components import contract_edges
from tripmart.operators.ranking import top_per_key
from tripmart.runtime import materialize

HASH_SEED = 42
TRIE_SIZE = 4096
_VALUES_PER_TASK = 1 << 16


def add_simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit ``simhash`` column: the bitwise majority of each text's shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words``
    consecutive words joined by spaces (or all words of a shorter text), hashed with XXH64. Every
    occurrence counts. Ties resolve to a 0 bit, and null or blank text has a fingerprint of 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        return [_majority_bits(*_shingle_hashes(texts, shingle_words))]

    return annotate(
        docs, compute_fingerprints, "simhash long", [sanitized_text()], 1 << 18
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    trie_size: int = TRIE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``simhash`` and ``component_id``: the minimum id in its
    connected component, where edges link fingerprints within Hamming distance ``max_distance``.

    All texts without words share one component. Rows with a null id still link other rows, but
    ``component_id`` is null only if every id in the component is null. Duplicate rows are preserved
    and other columns are ignored. Empty input produces empty output.
    """
    df = _with_component_roots(
        docs, F.col("doc_id"), shingle_words, max_distance, trie_size
    )
    groups_df = df.groupBy("root").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("rows")
    )
    labeled_df = join_numeric_lookup(
        df, groups_df.filter(F.col("rows") > 1).drop("rows"), ["root"]
    )
    return labeled_df.select(
        "doc_id", "simhash", F.coalesce("first", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    trie_size: int = TRIE_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the ``near_duplicate_groups``.

    Null ids sort last. Rows with the same id and text are deduplicated.
    """
    key = document_key().alias("key")
    df = _with_component_roots(docs, key, shingle_words, max_distance, trie_size)
    min_keys_df = df.groupBy("root").agg(F.min("key").alias("key")).select("key.*")
    keyed_df = docs.select(key, F.struct("*").alias("original")).select(
        "key.*", "original"
    )
    # Use the same top-level columns as join and deduplication keys to reuse the join's shuffle.
    deduped_df = top_per_key(
        keyed_df.join(min_keys_df, min_keys_df.columns),
        min_keys_df.columns,
        [F.lit(0)],
        1,
    )
    return deduped_df.select("original.*")


def build_fingerprint_edges(
    values_df: DataFrame, max_distance: int, trie_size: int = TRIE_SIZE
) -> DataFrame:
    """Build edges (``high``, ``low``) between the 64-bit values of a single-column DataFrame.

    The edges yield the same connected components as linking all pairs within Hamming distance
    ``max_distance``. Each trie holds at most ``trie_size`` values, regardless of data skew.
    """
    if not 0 <= max_distance < trie_size.bit_length():
        raise ValueError(
            "max_distance must be from 0 to the binary logarithm of trie_size"
        )
    values_df = materialize(values_df.toDF("value").dropna().distinct(), "fingerprints")
    num_tasks = compute_group_count(
        values_df.sparkSession, values_df.count() * (max_distance + 1), _VALUES_PER_TASK
    )
    entries_df = _partition_into_subtries(values_df, max_distance + 1, trie_size)
    bucketed_df = entries_df.withColumn(
        "task", F.pmod(F.xxhash64("mask", "prefix"), F.lit(num_tasks))
    )
    return bucketed_df.groupBy("task").applyInArrow(
        lambda table: _build_spanning_edges(table, max_distance), "high long, low long"
    )


def _with_component_roots(
    docs: DataFrame,
    key_col: Column,
    shingle_words: int,
    max_distance: int,
    trie_size: int,
) -> DataFrame:
    """Return each row's ``key_col``, ``simhash`` and ``root`` (its component's minimum SimHash)."""
    hashed_df = materialize(
        add_simhash(docs, shingle_words).select(key_col, "simhash"), "simhashes"
    )
    roots_df = contract_edges(
        build_fingerprint_edges(hashed_df.select("simhash"), max_distance, trie_size)
    )
    joined_df = join_numeric_lookup(
        hashed_df, roots_df.toDF("simhash", "root"), ["simhash"]
    )
    return joined_df.withColumn("root", F.coalesce("root", "simhash"))


def _partition_into_subtries(
    values_df: DataFrame, num_blocks: int, trie_size: int
) -> DataFrame:
    """Assign each ``value`` to its subtries, keyed by ``mask`` and ``prefix`` (the masked bits)."""
    pending_df, masks, completed_dfs = (
        values_df.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while True:
        child_masks = F.map_from_arrays(
            F.lit(masks).cast("array<long>"),
            F.lit([_refine_masks(mask, num_blocks) for mask in masks]).cast(
                "array<array<long>>"
            ),
        )
        entries_df = pending_df.select(
            "value", F.explode(child_masks[F.col("mask")]).alias("mask")
        )
        entries_df = entries_df.withColumn(
            "prefix", F.col("value").bitwiseAND(F.col("mask"))
        )
        sizes_df = entries_df.groupBy("mask", "prefix").agg(F.count("*").alias("size"))
        oversized_df = sizes_df.filter(F.col("size") > trie_size)
        masks = oversized_df.agg(F.collect_set("mask")).first()[0]
        if not masks:
            return reduce(DataFrame.unionByName, completed_dfs, entries_df)
        flagged_df = join_numeric_lookup(entries_df, oversized_df, ["mask", "prefix"])
        completed_dfs.append(flagged_df.filter(F.isnull("size")).drop("size"))
        pending_df = flagged_df.filter(F.isnotnull("size")).select("value", "mask")
        pending_df = materialize(pending_df.distinct(), "subtries")


def _refine_masks(mask: int, num_blocks: int) -> list[int]:
    """Split the unset bits evenly into blocks; return ``mask`` plus each block, as signed int64."""
    unset_bits = [
        -(1 << bit) if bit == 63 else 1 << bit
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[block::num_blocks]) for block in range(num_blocks)]


def _build_spanning_edges(table: pa.Table, max_distance: int) -> pa.Table:
    columns = [
        table[name].to_numpy().view(np.uint64) for name in ("value", "prefix", "mask")
    ]
    columns = np.stack(columns)[:, np.lexsort(columns)]
    values, prefixes, masks = columns[:, run_offsets(*columns)[:-1]]
    nodes, node_ids = np.unique(values.view(np.int64), return_inverse=True)
    pairs = iter_pairs_within_distance(
        values, run_offsets(masks, prefixes), max_distance
    )
    roots = nodes[
        label_connected_components(
            len(nodes), ((node_ids[a], node_ids[b]) for a, b in pairs)
        )
    ]
    return pa.table({"high": nodes[nodes != roots], "low": roots[nodes != roots]})


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and the per-text offsets into it."""
    words, word_offsets = split_words(pc.ascii_lower(texts))
    data, byte_offsets = to_bytes(add_boundary_markers(words, b"", b" "))
    start_indices, offsets = window_starts(word_offsets, width)
    is_short = (np.diff(word_offsets) > 0) & (np.diff(offsets) == 0)
    insert_at = offsets[:-1][is_short]
    starts = byte_offsets[
        np.insert(start_indices, insert_at, word_offsets[:-1][is_short])
    ]
    stops = (
        byte_offsets[
            np.insert(start_indices + width, insert_at, word_offsets[1:][is_short])
        ]
        - 1
    )
    shingles = map(
        data.tobytes().__getitem__, map(slice, memoryview(starts), memoryview(stops))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(starts)), offsets + lengths_to_offsets(
        is_short
    )


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.diff(offsets)
    non_empty = np.flatnonzero(counts)
    majority = np.zeros((len(counts), 64), bool)
    for bit in range(64):
        set_bit_counts = np.add.reduceat(hashes >> bit & 1, offsets[non_empty])
        majority[non_empty, bit] = 2 * set_bit_counts > counts[non_empty]
    return np.packbits(majority, bitorder="little").view("<i8")
