"""Tests for the run-length index and byte-level deduplication against brute-force references."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_dicts
from tripmart.llm import run_index
from tripmart.llm.byte_repeats import remove_repeated_bytes
from tripmart.llm.run_index import RunLengthIndex


@pytest.mark.parametrize("packed_bits", [21, 2])
@pytest.mark.parametrize("count", [1, 2, 8, 9, 70])
def test_matching_statistics_equal_longest_repeat_lengths(
    monkeypatch, count, packed_bits
):
    monkeypatch.setattr(run_index, "_PACKED_BITS", packed_bits)
    rng = random.Random(count)
    strings = [
        bytes(rng.choices(b"aaaab\x00\xc3", k=rng.randint(1, 40))) for _ in range(count)
    ]
    copy_counts = rng.choices([1, 1, 1, 2, 1000], k=count)
    occurrences = Counter()
    for string, n_copies in zip(strings, copy_counts):
        for start in range(len(string)):
            for stop in range(start, len(string)):
                occurrences[string[start : stop + 1]] += n_copies

    index = RunLengthIndex(pa.array(strings), np.array(copy_counts))
    statistics = index.matching_statistics()
    for string, offset in zip(strings, index.offsets):
        positions = range(len(string))
        expected = [
            sum(occurrences[string[pos : stop + 1]] > 1 for stop in positions[pos:])
            for pos in positions
        ]
        assert statistics[offset : offset + len(string)].tolist() == expected


def test_near_duplicates_add_few_runs():
    text = generate_text(1, 300).encode()
    variants = [text[:pos] + b"#" + text[pos + 1 :] for pos in range(0, 1500, 30)]
    assert len(RunLengthIndex(pa.array(variants), np.ones(50, int)).symbols) < len(text)


def brute_force_byte_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[pos : pos + length]
        for data in texts
        for pos in range(len(data) - length + 1)
    )
    for (doc_id, _), data in zip(rows, texts):
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if window_counts[data[pos : pos + length]] > 1:
                removal_mask[pos : pos + length] = b"\x01" * length
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        spans = tuple(match.span() for match in re.finditer(b"\x01+", removal_mask))
        yield doc_id, remaining_bytes, spans, len(data), sum(removal_mask)


def assert_equals_brute_force(spark, rows, length, **options):
    actual = collect_dicts(
        remove_repeated_bytes(
            with_conflicting_columns(make_documents_df(spark, rows)), length, **options
        )
    )
    for row in actual:
        row["spans"] = tuple((span["start"], span["stop"]) for span in row["spans"])
    columns = ("doc_id", "kept", "spans", "n_bytes", "n_removed")
    assert collect_multiset(
        tuple(map(row.get, columns)) for row in actual
    ) == collect_multiset(brute_force_byte_dedup(rows, length))
    return actual


@pytest.mark.parametrize(("length", "hot_anchor"), [(200, 2000), (21, 2000), (40, 1)])
def test_removes_exactly_the_repeated_bytes(spark, length, hot_anchor):
    texts = ["a" * length, "b" * (length + 1), "é" * 40_000, "xyz " * 300]
    for seed, size in enumerate([length - 1, length, length + 1, 3 * length]):
        cross_doc_repeat = generate_text(seed, 200)[:size]
        in_doc_repeat = generate_text(seed + 50, 200)[:size]
        texts += [
            f"{generate_text(seed + 10, 50, 'cc')}<{cross_doc_repeat}>",
            f"{cross_doc_repeat}]",
            f"({in_doc_repeat})[{in_doc_repeat}]",
        ]
    full_text = generate_text(99, 100)[: 2 * length - 2]
    texts += [full_text, full_text[: length - 1], full_text[length - 1 :]]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    options = {"hot_anchor": hot_anchor}
    actual = assert_equals_brute_force(
        spark, rows, length, block_bytes=30_000, **options
    )
    assert_columns_preserved(actual, "kept", "spans", "n_removed")


def test_splitting_hot_anchors_still_finds_adjacent_rare_repeats(spark):
    shared_text = generate_text(0, 40)[:70]
    rows = [
        (
            n,
            f"{generate_text(n % 590 + 1, 4)} {shared_text} {generate_text(-n % 595 + 700, 4)}",
        )
        for n in range(600)
    ]
    assert_equals_brute_force(spark, rows, 64, hot_anchor=256, block_bytes=500)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_input_without_a_full_window(spark, rows):
    assert_equals_brute_force(spark, rows, 200)
