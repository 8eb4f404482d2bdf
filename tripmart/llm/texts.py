"""Helpers for processing text batches as NumPy arrays. Input Arrow arrays must have no nulls."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmart.llm.arrays import lengths_to_offsets, iter_segment_batches, concat_ranges

# Fixed per-row overhead, so that batches of empty texts stay bounded in size.
ROW_BYTES = 64


def iter_batch_slices(values: pa.Array, batch_size: int) -> Iterator[slice]:
    """Yield slices of whole rows, each about ``batch_size`` bytes or elements, to bound memory."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return iter_segment_batches(
        lengths_to_offsets(length_fn(values).to_numpy() + ROW_BYTES), batch_size
    )


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of a string or binary array."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a flat byte buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def add_boundary_markers(texts: pa.Array, prefix: bytes, suffix: bytes) -> pa.Array:
    """Cast each text to binary and wrap it in ``prefix`` and ``suffix``."""
    return pc.binary_join_element_wise(prefix, texts.cast(pa.binary()), suffix, b"")


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of Unicode code points and the per-text offsets."""
    utf32_bytes = to_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    lengths = pc.utf8_length(texts.cast(pa.large_string())).to_numpy()
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(lengths)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return a flat array of words and the per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    words = tokens.flatten()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    non_empty = pc.binary_length(words).to_numpy() > 0
    if non_empty.all():
        return words, offsets
    return words.filter(non_empty), lengths_to_offsets(non_empty)[offsets]


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each ``width``-element window within a text, and the per-text offsets."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and their offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
