"""Test SimHash, the trie join and near-duplicate grouping against brute-force references."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    collect_multiset,
    get_executed_plan,
    make_df,
    collect_dicts,
    settings,
)
from tripmart.llm import hamming_trie
from tripmart.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)


def signed(value):
    return value - (value >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    set_bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return signed(sum(1 << bit for bit in set_bits))


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def close(hashes, max_distance):
    return [pair for pair in combinations(hashes, 2) if distance(*pair) <= max_distance]


def generate_nearby_hashes(seed, count):
    """Generate hashes by flipping 1-5 bits of earlier ones, so that some are near-duplicates."""
    rng = random.Random(seed)
    hashes = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(hashes) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 5))
        hashes.append(rng.choice(hashes) ^ sum(1 << bit for bit in bits_to_flip))
    return sorted(set(hashes))


@pytest.mark.parametrize("limit", [0, 1, 3, 6])
def test_trie_join_returns_each_pair_within_distance_once(monkeypatch, limit):
    monkeypatch.setattr(hamming_trie, "_PAIRS_PER_STEP", 500)
    tries = [generate_nearby_hashes(1, 200), [5], generate_nearby_hashes(2, 60)]
    hashes = np.array(sum(tries, []), np.uint64)
    offsets = np.cumsum([0, *map(len, tries)])
    batches = hamming_trie.iter_pairs_within_distance(hashes, offsets, limit)
    pairs = [
        pair for a, b in batches for pair in zip(hashes[a].tolist(), hashes[b].tolist())
    ]
    assert collect_multiset(pairs) == collect_multiset(
        pair for trie in tries for pair in close(trie, limit)
    )


def test_splitting_oversized_subtries_preserves_connected_components(spark):
    hashes = list(map(signed, generate_nearby_hashes(3, 400)))
    hashes_df = make_df(
        spark, "simhash long", [(value,) for value in [*hashes, *hashes[:9], None]]
    )
    edges = build_fingerprint_edges(hashes_df, max_distance=3, trie_size=16).collect()
    assert reference_components(hashes, edges) == reference_components(
        hashes, close(hashes, 3)
    )


@pytest.fixture(scope="module")
def corpus():
    """Return (doc_id, text, simhash, group ID) rows with duplicates and a chain of small edits."""
    words = generate_text(0, 400).split()
    revisions = []
    for step in range(24):
        words[16 * step] = "edit"
        revisions.append(" ".join(words))
    texts = [
        *revisions[::-1],
        "Two WORDS",
        "two\twords ",
        "É b",
        "é b",
        *(generate_text(n, 50) for n in range(1, 9)),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    hashes = {text: reference_simhash(text) for _, text in rows}
    groups = reference_components(hashes.values(), close(set(hashes.values()), 3))
    assert any(
        distance(*pair) > 3 for group in groups.values() for pair in pairwise(group)
    )

    def get_group_id(text):
        ids = {
            doc_id
            for doc_id, other_text in rows
            if hashes[other_text] in groups[hashes[text]]
        }
        return min(ids - {None}, default=None)

    return [(doc_id, text, hashes[text], get_group_id(text)) for doc_id, text in rows]


def test_near_duplicate_groups_are_transitive(spark, corpus):
    groups_df = near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, [row[:2] for row in corpus]))
    )
    assert collect_multiset(groups_df) == collect_multiset(
        (doc_id, simhash, group_id) for doc_id, _, simhash, group_id in corpus
    )


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, [row[:2] for row in corpus]))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            "Exchange"
            not in get_executed_plan(deduplicated_df).split("SortMergeJoin")[0]
        )
    results = collect_dicts(deduplicated_df)
    assert_columns_preserved(results)
    expected = {
        (doc_id, text) for doc_id, text, _, group_id in corpus if doc_id == group_id
    }
    assert collect_multiset(
        (row["doc_id"], row["text"]) for row in results
    ) == collect_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
