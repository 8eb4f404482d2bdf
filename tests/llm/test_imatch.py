"""Tests for I-Match fingerprints against a pure Python reference."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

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
    hash_key,
    collect_dicts,
    settings,
)
from tripmart.llm.imatch import (
    SUBSET_FRACTIONS,
    build_lexicon,
    compute_fingerprints,
    fingerprint_similarity,
)

ROWS = [(seed, f"The, THE {generate_text(seed, 300)} typo{seed}") for seed in range(60)]
TEST_IDF_RANGE = (math.log(3), math.log(30))


def extract_term_ids(text):
    return set(map(hash_key, re.findall(r"[^\W_]+", text.lower())))


def chain_hashes(seed, values, size=8):
    for value in values:
        seed = xxhash.xxh64_intdigest(
            (value % 256**size).to_bytes(size, "little"), seed
        )
    return seed


def expected_fingerprint(text, lexicon):
    signatures = []
    for subset_id, fraction in enumerate(SUBSET_FRACTIONS):
        subset_seed = chain_hashes(42, [chain_hashes(42, [0, subset_id], size=4)])
        terms = sorted(extract_term_ids(text) & lexicon)
        sampled_terms = [
            term
            for term in terms
            if chain_hashes(subset_seed, [term]) ^ 2**63 <= int(fraction * 2**64)
        ]
        signatures.append(
            f"{chain_hashes(subset_seed, sampled_terms):016x}" if sampled_terms else ""
        )
    return ":".join(signatures)


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(make_documents_df(spark, ROWS), TEST_IDF_RANGE)


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_fingerprints_hash_sorted_terms_in_idf_range(spark, lexicon, broadcast_rows):
    doc_freqs = Counter(term for _, text in ROWS for term in extract_term_ids(text))
    expected_terms = {term for term, count in doc_freqs.items() if 2 <= count <= 20}
    assert {row.term_id for row in lexicon.collect()} == expected_terms
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = compute_fingerprints(
            make_documents_df(spark, ROWS), lexicon, broadcast_rows=broadcast_rows
        )
        assert collect_multiset(result_df) == collect_multiset(
            (seed, expected_fingerprint(text, expected_terms)) for seed, text in ROWS
        )
        assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_fingerprints_ignore_order_case_stop_words_and_rare_terms(spark, lexicon):
    text = ROWS[0][1]
    variants = [
        text,
        " ".join(reversed(text.upper().split())) + " the unheardof",
        ROWS[1][1],
    ]
    fingerprints = dict(
        compute_fingerprints(
            make_documents_df(spark, enumerate(variants)), lexicon
        ).collect()
    )
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]


def test_edge_case_fingerprints_depend_only_on_text(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()).withColumn(
            "body of text", F.col("text")
        )
    )
    actual = collect_dicts(
        compute_fingerprints(
            docs.withColumn("fingerprint", F.lit(0)), build_lexicon(docs)
        )
    )
    assert collect_multiset(
        (row["doc_id"], row["body of text"]) for row in actual
    ) == collect_multiset(make_edge_case_rows())
    assert_columns_preserved(actual)
    by_text = {row["body of text"]: row["fingerprint"] for row in actual}
    assert all(by_text[row["body of text"]] == row["fingerprint"] for row in actual)
    assert by_text[None] == by_text[""] != by_text["x"] != by_text["12 345 !?"]


def test_handles_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert compute_fingerprints(empty_df, build_lexicon(empty_df)).collect() == []


def test_similarity_ignores_subsets_empty_in_both_fingerprints(spark):
    pairs = [
        ("a:b::", "a:b::", 1.0),
        ("a:b:c::d", "x:b:::d", 0.5),
        ("a::", "b::", 0.0),
        ("a", None, None),
    ]
    pairs_df = make_df(spark, "one string, other string, expected double", pairs)
    assert collect_multiset(
        pairs_df.withColumn(
            "expected", fingerprint_similarity(F.col("one"), F.col("other"))
        )
    ) == collect_multiset(pairs)
