"""Test the language model and quality rules against pure-Python reference implementations."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import cache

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
from tripmart.llm.kneser_ney import add_perplexity, train_model
from tripmart.llm.quality import evaluate_quality

ORDER = 3
TRAINING_ROWS = [(seed, generate_text(seed, 6 + seed), "aa") for seed in range(12)]
TRAINING_ROWS += [
    (20, generate_text(0, 30, "bb"), "bb"),
    (21, "", "aa"),
    (22, "tiny", None),
]


class ReferenceNgramModel:
    def __init__(self, texts):
        counts = {ORDER: Counter(ngram for text in texts for ngram in self.grams(text))}
        for length in range(ORDER - 1, 0, -1):
            counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
        self.tallies = {
            length: Counter(freqs.values()) for length, freqs in counts.items()
        }
        self.following = defaultdict(Counter)
        for freqs in counts.values():
            for ngram, count in freqs.items():
                self.following[ngram[:-1]][ngram[-1]] = count

    @staticmethod
    def grams(text):
        padded = b"\xff" * (ORDER - 1) + (text or "").encode() + b"\xfe"
        return [
            padded[start : start + ORDER] for start in range(len(padded) - ORDER + 1)
        ]

    def discount(self, length, count):
        n, k = self.tallies[length], min(count, 3)
        if not n[k] or not n[1] + n[2]:
            return k / 2
        estimate = k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
        return estimate if 0 < estimate < k else k / 2

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        next_counts = self.following[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        if not next_counts:
            return lower_order_prob
        discounted = next_counts[ngram[-1]] - self.discount(
            len(ngram), next_counts[ngram[-1]]
        )
        backoff_mass = sum(
            self.discount(len(ngram), count) for count in next_counts.values()
        )
        return (discounted + backoff_mass * lower_order_prob) / next_counts.total()

    def log_perplexity(self, text):
        words = re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")
        neg_log_likelihood = -sum(
            math.log(self.probability(ngram)) for ngram in self.grams(text)
        )
        return neg_log_likelihood / (len(words) + 1)


@cache
def textbook_model(language):
    return ReferenceNgramModel(
        [text for _, text, lang in TRAINING_ROWS if lang == language]
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(
        make_documents_df(spark, TRAINING_ROWS, "lang string"), ORDER, shard_entries=100
    )


@pytest.mark.parametrize("broadcast_entries", [10**6, 0])
def test_perplexity_matches_reference_on_seen_and_unseen_text(
    spark, model, broadcast_entries
):
    next_byte_probs = (
        textbook_model("aa").probability(bytes([*b"ka", byte])) for byte in range(256)
    )
    assert sum(next_byte_probs) == pytest.approx(1)
    unseen_rows = [
        (30, generate_text(99, 9) + " 漢 *x*", "aa"),
        (31, None, "bb"),
        (32, "kata", "new"),
        (33, "tin", None),
    ]
    docs_df = make_documents_df(spark, TRAINING_ROWS + unseen_rows, "lang string")
    results = add_perplexity(docs_df, model, broadcast_entries).collect()
    assert collect_multiset(row[:3] for row in results) == collect_multiset(
        TRAINING_ROWS + unseen_rows
    )
    for row in results:
        expected = textbook_model(row.lang).log_perplexity(row.text)
        assert row.log_perplexity == pytest.approx(expected, rel=1e-5)


def test_model_shards_are_sorted_and_bounded_in_size(model):
    shards = model.arrays.orderBy("shard").collect()
    hashes = [value for shard in shards for value in shard.hashes]
    assert hashes == sorted(set(hashes)) and len(hashes) == model.entries
    assert len(shards) > 3 and max(len(shard.hashes) for shard in shards) < 150


def reference_text_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(windows)
    repeated_positions = {
        i + offset
        for i, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_quality_filter_rejects_rule_failures_and_outliers_and_keeps_clean_text(spark):
    clean = [
        (seed, generate_text(seed, 120, lang), lang)
        for seed in range(100, 160)
        for lang in ("aa", "bb")
    ]
    noisy = (1, generate_text(1, 40).replace(" ", " <|#> "), "aa")
    low_perplexity = (
        2,
        " ".join(word[:4] for word in generate_text(2, 60).split()),
        "aa",
    )
    mislabelled = (3, generate_text(3, 40, "cc"), "aa")
    repetitive = [
        (4, "a b c d e\n\na b c d e\n\n \n \nA b\n" + generate_text(4, size), "aa")
        for size in (37, 38)
    ]
    edge_cases = [(doc_id, text, None) for doc_id, text in make_edge_case_rows()]
    rows = [
        *clean,
        noisy,
        low_perplexity,
        mislabelled,
        *repetitive,
        *edge_cases,
        (5, "alone", "dd"),
    ]

    docs_df = with_conflicting_columns(make_documents_df(spark, rows, "lang string"))
    results = collect_dicts(
        evaluate_quality(docs_df, train_model(docs_df.filter("NOT doc_id <=> 3")))
    )
    assert_columns_preserved(results, "n_words", "kept", "band_low", "log_perplexity")
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    actual = collect_multiset(tuple(map(row.get, columns)) for row in results)
    assert actual == collect_multiset(
        (doc_id, *reference_text_counts(text)) for doc_id, text, _ in rows
    )

    by_id = {row["doc_id"]: row for row in results}
    assert all(row["kept"] for row in results if row["doc_id"] in range(100, 160))
    assert all(
        row["kept"] is False
        for row in results
        if row["base_failed"] or row["doc_id"] in (1, 2, 3)
    )
    assert by_id[2]["log_perplexity"] < by_id[2]["band_low"]
    assert (
        min(by_id[1]["log_perplexity"], by_id[3]["log_perplexity"])
        > by_id[1]["band_high"]
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [], "lang string")
    assert evaluate_quality(empty_df, train_model(empty_df)).collect() == []
