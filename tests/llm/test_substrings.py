"""Test substring deduplication over word windows against a brute-force reference."""

from __future__ import annotations

import math
import random

import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_multiset, collect_dicts
from tripmart.llm.substrings import remove_repeated_windows


def brute_force_substring_dedup(rows, window_size):
    def get_windows(words):
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    def sort_key(doc_id):
        return math.inf if doc_id is None else doc_id

    first_seen = {}
    for doc_id, text in sorted(rows, key=lambda row: sort_key(row[0])):
        for window in get_windows(words_of(text)):
            first_seen.setdefault(window, sort_key(doc_id))
    for doc_id, text in rows:
        words = words_of(text)
        starts = [
            i
            for i, window in enumerate(get_windows(words))
            if first_seen[window] < sort_key(doc_id)
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, remaining_words, len(words), len(removed_positions)


def generate_rows_with_duplicates():
    rng = random.Random(5)
    passages = [generate_text(size, size) for size in (12, 13, 14, 55)]
    for doc_id in rng.sample(range(5000), 90):
        parts = [generate_text(doc_id + 100, 9), *rng.sample(passages, 2)]
        yield doc_id, rng.choice([" ", "\n", " \t "]).join(parts)


@pytest.mark.parametrize(
    "options",
    [
        pytest.param({"block_bytes": 9000}, id="many blocks"),
        pytest.param(
            {"counters_per_byte": 1e-4, "depth": 3}, id="a sketch that is full"
        ),
        pytest.param({"window": 1}, id="single words"),
    ],
)
def test_substring_deduplication_matches_brute_force(spark, options):
    rows = [*generate_rows_with_duplicates(), *make_edge_case_rows()]
    results = collect_dicts(
        remove_repeated_windows(
            with_conflicting_columns(make_documents_df(spark, rows)), **options
        )
    )
    assert_columns_preserved(results, "n_words", "n_removed")
    actual = (
        (r["doc_id"], tuple(words_of(r["text"])), r["n_words"], r["n_removed"])
        for r in results
    )
    assert collect_multiset(actual) == collect_multiset(
        brute_force_substring_dedup(rows, options.get("window", 13))
    )


def test_whitespace_is_preserved_and_windows_do_not_span_documents(spark):
    rows = [
        (1, "a b c a b c"),
        (2, " x\n\na  b\tc\ny\n"),
        (3, "q a b"),
        (4, "c r"),
        (5, "b c a"),
        (6, None),
    ]
    result_df = remove_repeated_windows(
        make_documents_df(spark, rows), window=3
    ).select("doc_id", "text")
    assert dict(result_df.collect()) == dict(rows) | {2: " x\n\ny\n", 5: ""}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_windows_is_unchanged(spark, rows):
    assert collect_multiset(
        remove_repeated_windows(make_documents_df(spark, rows))
    ) == collect_multiset((*row, 0, 0) for row in rows)
