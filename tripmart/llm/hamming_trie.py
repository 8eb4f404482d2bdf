"""Binary trie self-join that finds all pairs of 64-bit values within a given Hamming distance.

A sorted array forms an implicit trie: a node is the range of values that share a prefix, and its
children are the subranges whose next bit is 0 or 1. Nodes are traversed in pairs. Each mismatched
bit adds one to the distance, and a pair is pruned once it exceeds the maximum distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Node pairs are expanded depth first in batches of up to this size to bound memory on dense tries.
_PAIRS_PER_STEP = 1 << 15


def iter_pairs_within_distance(
    values: np.ndarray, offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs from the same trie within Hamming distance ``max_distance``.

    ``offsets`` splits the unsigned ``values`` into tries. Each trie's values must be distinct and
    sorted in ascending order.
    """
    zero_prefix_counts = np.zeros((64, len(values) + 1), np.int32)
    for bit in range(64):
        np.cumsum(values >> bit & 1 == 0, out=zero_prefix_counts[bit, 1:])
    roots = [offsets[:-1], offsets[1:]]
    stack = [(63, np.stack([*roots, *roots, np.zeros_like(roots[0])]).astype(np.int32))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_STEP:
            stack += [(bit, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        left, left_end, right, right_end, _ = pairs
        # When both nodes hold a single value, compute the distance directly instead of descending.
        is_leaf_pair = (left_end - left == 1) & (right_end - right == 1)
        left = left[is_leaf_pair]
        right = right[is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(values[left] ^ values[right]) <= max_distance
        )
        if is_match.any():
            yield left[is_match], right[is_match]
        if not is_leaf_pair.all():
            stack.append(
                (
                    bit - 1,
                    _expand_child_pairs(
                        pairs[:, ~is_leaf_pair], zero_prefix_counts[bit], max_distance
                    ),
                )
            )


def label_connected_components(
    size: int, edges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest node index in its connected component."""
    roots = np.arange(size)
    for left, right in edges:
        while (needs_merge := roots[left] != roots[right]).any():
            left = roots[left[needs_merge]]
            right = roots[right[needs_merge]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots


def _expand_child_pairs(
    pairs: np.ndarray, zero_prefix_counts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the child node pairs that are non-empty, ordered and within ``max_distance``."""
    left, left_end, right, right_end, distances = pairs
    left_split = left + zero_prefix_counts[left_end] - zero_prefix_counts[left]
    right_split = right + zero_prefix_counts[right_end] - zero_prefix_counts[right]
    children = np.hstack(
        [
            [left, left_split, right, right_split, distances],
            [left_split, left_end, right_split, right_end, distances],
            [left, left_split, right_split, right_end, distances + 1],
            [left_split, left_end, right, right_split, distances + 1],
        ]
    )
    left, left_end, right, right_end, distances = children
    non_empty = (left < left_end) & (right < right_end)
    return children[:, non_empty & (left <= right) & (distances <= max_distance)]
