"""Tests for language identification using synthetic languages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_dicts
from tripmart.llm import language
from tripmart.llm.language import (
    NgramEncoder,
    identify_language,
    keep_known_languages,
    train_language_profiles,
)


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (seed, generate_text(seed, 80, lang), lang)
        for seed in range(8)
        for lang in SYLLABLES
    ]
    invalid_rows = [(1, "unlabelled", None), (2, None, "aa"), (3, "12 34", "digits")]
    return train_language_profiles(
        make_documents_df(spark, rows + invalid_rows, "lang string")
    )


def test_profile_sums_products_of_rotated_letter_vectors():
    encoder = NgramEncoder(dimensions=256)
    unrotated = encoder._letter_vectors(np.array([ord(letter) for letter in " abé"]))[0]
    signs = dict(
        zip(" abé", 1 - 2 * np.unpackbits(unrotated.view(np.uint8), axis=1).astype(int))
    )
    ngrams = [" ab", "aba", "bab", "ab ", "b é", " é ", "é  "]
    rotated = [
        [np.roll(signs[letter], 64 * pos) for pos, letter in enumerate(ngram)]
        for ngram in ngrams
    ]
    texts = pa.array(["ABabab-É", "42"])
    profile, digits_profile = encoder.profiles(texts)
    assert profile.tolist() == np.prod(rotated, axis=1).sum(axis=0).tolist()
    assert not digits_profile.any()
    assert encoder.bundle(texts).tolist() == profile.tolist()


def test_identifies_language_of_unseen_short_texts(spark, profiles):
    assert profiles.languages == tuple(SYLLABLES)
    rows = [
        (seed, generate_text(seed, 3, lang), lang)
        for seed in range(100, 130)
        for lang in SYLLABLES
    ]
    actual = collect_dicts(
        identify_language(make_documents_df(spark, rows, "truth string"), profiles)
    )
    assert all(
        row["lang_pred"] == row["truth"] and 0 < row["score"] <= 1 for row in actual
    )


def test_language_is_undetermined_iff_text_has_no_letters(spark, profiles):
    rows = [*make_edge_case_rows(), (1, "́ 5")]
    actual = collect_dicts(
        identify_language(
            with_conflicting_columns(make_documents_df(spark, rows)), profiles
        )
    )
    assert collect_multiset(
        (row["doc_id"], row["text"]) for row in actual
    ) == collect_multiset(rows)
    assert_columns_preserved(actual, "score", "lang_pred")
    for row in actual:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row["score"] <= has_letter


def test_filter_drops_unknown_scripts_and_fills_null_lang(spark, profiles):
    greek = "αβγ δεζηθ ικλμν ξοπρσ τυφχψ ωαγε"
    rows = [
        (1, generate_text(50, 9, "bb"), None),
        (2, generate_text(51, 9), "xx"),
        (3, greek, "aa"),
        (4, None, "aa"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows, "lang string"))
    filtered_df = keep_known_languages(docs, profiles)
    assert filtered_df.columns == docs.columns
    assert collect_multiset(
        filtered_df.select("doc_id", "lang", "score")
    ) == collect_multiset([(1, "bb", "score"), (2, "xx", "score")])


def test_empty_training_data_yields_undetermined_language(spark):
    empty_df = make_documents_df(spark, [], "lang string")
    empty_profiles = train_language_profiles(empty_df)
    assert identify_language(empty_df, empty_profiles).collect() == []
    assert collect_multiset(
        identify_language(make_documents_df(spark, [(1, "ab")]), empty_profiles)
    ) == collect_multiset([(1, "ab", "und", 0)])


def test_training_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="has 2 values"):
        train_language_profiles(
            make_documents_df(spark, [(1, "a", "aa"), (2, "b", "bb")], "lang string")
        )
