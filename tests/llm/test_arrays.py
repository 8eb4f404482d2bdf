"""Tests for the ragged array helpers against pure Python references."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words_of
from tripmart.llm import arrays, texts

fast_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)


@fast_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)))
def test_varints_round_trip(values):
    data, offsets = arrays.to_varints(np.array(values, np.int64))
    decoded, decoded_offsets = arrays.from_varints(data)
    assert (decoded.tolist(), decoded_offsets.tolist()) == (values, offsets.tolist())


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 9))))
def test_span_mask_and_merge_spans_match_set_union(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    expected = {pos for start, length in spans for pos in range(start, start + length)}
    assert (
        set(np.flatnonzero(arrays.span_mask(starts, starts + lengths, 40))) == expected
    )
    merged_starts, _ = arrays.merge_spans(starts, starts + lengths)
    assert set(merged_starts) == {pos for pos in expected if pos - 1 not in expected}


@fast_settings
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aé", max_size=8), min_size=1))
def test_split_words_splits_on_ascii_whitespace_only(strings):
    words, offsets = texts.split_words(pa.array(["skipped text", *strings])[1:])
    assert texts.to_list_array(words, offsets).to_pylist() == list(
        map(words_of, strings)
    )
