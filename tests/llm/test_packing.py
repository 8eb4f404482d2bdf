"""Tests for tokenization, chunking and best-fit packing."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_dicts
from tripmart.llm import packing

CAPACITY = 256


def reference_best_fit(lengths, capacity):
    bin_loads, offsets = [], []
    for length in lengths:
        offset = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if offset:
            bin_loads.remove(offset)
        bin_loads.append(offset + length)
        offsets.append(offset)
    return sorted(bin_loads), offsets


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_matches_linear_scan(capacity):
    lengths = random.Random(capacity).choices(range(1, capacity + 1), k=500)
    for ordered_lengths in (lengths, sorted(lengths, reverse=True)):
        bin_ids, offsets = packing.best_fit(ordered_lengths, capacity)
        bin_loads = Counter()
        for bin_id, offset, length in zip(bin_ids, offsets, ordered_lengths):
            assert bin_loads[bin_id] == offset
            bin_loads[bin_id] += length
        assert (sorted(bin_loads.values()), offsets) == reference_best_fit(
            ordered_lengths, capacity
        )


def test_best_fit_rejects_chunk_larger_than_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        packing.best_fit([9], 8)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_contain_exactly_the_document_tokens(
    spark, vocabularies, vocabulary, monkeypatch
):
    monkeypatch.setattr(packing, "_MEMO_BYTES", 2000)
    tokenizer = Tokenizer.from_file(str(vocabularies / vocabulary))
    rows = [
        (seed, generate_text(seed, seed)) for seed in range(150)
    ] + make_edge_case_rows()
    rows += [(200 + delta, "a " * (CAPACITY + delta)) for delta in (-2, -1, 0)]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), CAPACITY)):
            chunk = ids[start : start + CAPACITY]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append(
                (doc_id, chunk_index, start, len(chunk), checksum, tuple(chunk))
            )

    docs = with_conflicting_columns(make_documents_df(spark, rows))
    chunks_df = packing.tokenize_and_chunk(
        docs, vocabularies / vocabulary, end_id=1, capacity=CAPACITY, with_ids=True
    )
    packed_df = packing.pack_chunks(chunks_df, CAPACITY, batch_pieces=400)
    assert collect_multiset(
        packed_df.drop("ids", "sequence_id", "offset")
    ) == collect_multiset(row[:-1] for row in expected)

    sequences = collect_dicts(packing.assemble_sequences(packed_df))
    unpacked = [
        (doc_id, tuple(row["ids"][start:stop]))
        for row in sequences
        for doc_id, start, stop in zip(
            row["doc_ids"], row["offsets"], [*row["offsets"][1:], None]
        )
    ]
    assert collect_multiset(unpacked) == collect_multiset(
        (row[0], row[-1]) for row in expected
    )
    assert max(len(row["ids"]) for row in sequences) == CAPACITY
    assert len(sequences) < 1.02 * sum(row[3] for row in expected) / CAPACITY


def test_handles_empty_input(spark, vocabularies):
    chunks_df = packing.tokenize_and_chunk(
        make_documents_df(spark, []), vocabularies / "word_bpe_49k.json", end_id=1
    )
    assert packing.pack_chunks(chunks_df).collect() == []
