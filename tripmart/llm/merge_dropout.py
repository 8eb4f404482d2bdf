"""SentencePiece byte-pair encoding (BPE) with seeded merge dropout and lossless decoding.

Encoding starts from single characters. Each adjacent pair that forms a vocabulary piece is a merge
candidate, and candidates are merged in priority order until none remain. BPE-dropout (Provilkov,
Emelianenko and Voita, 2020) skips candidates at random, so that a model sees varied segmentations
of each word.

Dropout is determined by a hash of the seed, document, position and piece, so results do not depend
on partitioning or task retries. Pieces never cross word boundaries, so merging is vectorized across
all words in a batch, with one merge per word per step.
"""

from __future__ import annotations

import heapq
import os
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripmart.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64
from tripmart.llm.frames import annotate, sanitized_text
from tripmart.llm.texts import (
    code_points,
    add_boundary_markers,
    from_bytes,
    to_list_array,
    to_bytes,
)

# SentencePiece represents a space with this character.
_SPACE_MARK = "▁"
_NO_PIECE, _MERGED_AWAY = -1, -2
# A candidate's priority is its rank, with its position in the low bits to break ties left to right.
_POSITION_BITS = 32
_NO_CANDIDATE = np.iinfo(np.int64).max
# Longer words would need too many vectorized steps, so each is merged using its own heap.
_MAX_VECTORIZED_LENGTH = 64

_IntOrArray = int | np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for a SentencePiece BPE model with byte fallback."""

    surfaces: pa.Array
    adds_space: bool
    byte_pieces: np.ndarray
    character_pieces: np.ndarray
    neighbours: pd.Index
    pairs: pd.Index
    merged: np.ndarray
    ranks: np.ndarray

    @classmethod
    def load(cls, model_file: str | os.PathLike) -> PieceModel:
        """Load a ``.model`` file. Its normalization rules are skipped because they are lossy."""
        processor = SentencePieceProcessor(model_file=os.fspath(model_file))
        all_ids = range(processor.get_piece_size())
        byte_pieces = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_pieces)):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode losslessly"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(piece).replace(_SPACE_MARK, " "): piece
            for piece in all_ids
            if not any(check(piece) for check in special_checks)
        }
        surfaces = {piece: text.encode() for text, piece in vocab.items()}
        surfaces |= {piece: bytes([byte]) for byte, piece in enumerate(byte_pieces)}
        char_to_id = {
            ord(text): piece for text, piece in vocab.items() if len(text) == 1
        }
        character_pieces = np.full(max(char_to_id) + 2, _NO_PIECE, np.int32)
        character_pieces[list(char_to_id)] = list(char_to_id.values())
        merges = {
            vocab[text[:split]] << 32 | vocab[text[split:]]: piece
            for text, piece in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        bigrams = {
            ord(left) << 32 | ord(right)
            for text in vocab
            for left, right in pairwise(text)
        }
        scores = np.array([processor.get_score(piece) for piece in all_ids])
        return cls(
            surfaces=pa.array(
                [surfaces.get(piece, b"") for piece in all_ids], pa.large_binary()
            ),
            adds_space=processor.encode("a", out_type=str)[0].startswith(_SPACE_MARK),
            byte_pieces=np.array(byte_pieces),
            character_pieces=character_pieces,
            neighbours=pd.Index(sorted(bigrams)),
            pairs=pd.Index(list(merges)),
            merged=np.array(list(merges.values())),
            ranks=np.unique(-scores, return_inverse=True)[1],
        )


def encode(
    docs: DataFrame,
    model: PieceModel,
    dropout: float = 0.1,
    seed: int = 0,
    *,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text into an ``ids`` column: empty for empty text and null for null text.

    Each candidate merge is skipped with probability ``dropout``. At 0 the ids match SentencePiece,
    except that a literal U+2581 is preserved by encoding it as bytes. Rows with the same ``doc_id``
    and text get the same ids; changing ``seed`` resamples them. Input columns are preserved unless
    they share a name with an output column. Empty input produces empty output.

    If ``round_trip`` is set, the same task also decodes the ids into a ``decoded`` column.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be from 0 to 1")
    threshold = round(dropout * 2**63)

    def encode_batch(
        texts: pa.Array, doc_hashes: pa.Array, is_null: pa.Array
    ) -> list[pa.Array]:
        if model.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), b"", add_boundary_markers(texts, b" ", b"")
            )
        ids = _Segmentation(model, texts, doc_hashes.to_numpy(), threshold).ids()
        decoded = (
            _decode_pieces(model.surfaces, model.adds_space, ids, is_null)
            if round_trip
            else []
        )
        return [
            pa.ListArray.from_arrays(ids.offsets, ids.values, mask=is_null),
            *decoded,
        ]

    inputs = [sanitized_text(), F.xxhash64(F.lit(seed), "doc_id"), F.isnull("text")]
    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return annotate(docs, encode_batch, schema, inputs, 1 << 17)


def decode(df: DataFrame, model: PieceModel, output_col: str = "text") -> DataFrame:
    """Decode the ``ids`` column into text, stored in ``output_col``.

    A null array decodes to null. Control pieces and null elements are skipped, invalid UTF-8 is
    replaced with U+FFFD, and an out-of-vocabulary id raises an error.
    """
    decode_batch = partial(_decode_pieces, model.surfaces, model.adds_space)
    inputs = [F.coalesce("ids", F.array()).cast("array<int>"), F.isnull("ids")]
    decoded_df = annotate(df, decode_batch, f"`{output_col}` binary", inputs, 1 << 18)
    return decoded_df.withColumn(
        output_col, F.make_valid_utf8(F.col(output_col).cast("string"))
    )


def _decode_pieces(
    surfaces: pa.Array, adds_space: bool, ids: pa.Array, is_null: pa.Array
) -> list[pa.Array]:
    data, byte_offsets = to_bytes(surfaces.take(ids.flatten()))
    texts = from_bytes(
        data, byte_offsets[lengths_to_offsets(pc.list_value_length(ids).to_numpy())]
    )
    if adds_space:
        stripped = pc.binary_replace_slice(texts, 0, 1, "")
        texts = pc.if_else(pc.starts_with(texts, " "), stripped, texts)
    return [pc.if_else(is_null, None, texts)]


class _Segmentation:
    """BPE merge state for a batch: a linked list of symbols, indexed by start position."""

    def __init__(
        self, model: PieceModel, texts: pa.Array, doc_hashes: np.ndarray, threshold: int
    ) -> None:
        self._model, self._threshold = model, threshold
        self._points, self._offsets = code_points(texts)
        size = len(self._points)
        self._salts = splitmix64(
            concat_ranges(doc_hashes, np.diff(self._offsets)).view(np.uint64)
        )
        self._symbols = model.character_pieces.take(self._points, mode="clip").astype(
            np.int64
        )
        self._next = np.arange(1, size + 2)
        self._previous = np.arange(-1, size)
        self._agenda = np.full(size + 1, _NO_CANDIDATE)
        self._outcome = np.zeros(size, np.int64)
        # Split words at every character bigram that does not occur in any vocabulary piece.
        chars = self._points.astype(np.int64)
        self._starts_word = np.ones(size + 1, bool)
        self._starts_word[1:size] = (
            model.neighbours.get_indexer(chars[:-1] << 32 | chars[1:]) < 0
        )
        self._starts_word[self._offsets] = True

    def ids(self) -> pa.Array:
        """Apply merges until no candidates remain and return the token ids for each text."""
        self._offer(np.flatnonzero(~self._starts_word[1:]))
        boundaries = np.flatnonzero(self._starts_word)
        word_spans = np.column_stack([boundaries[:-1], boundaries[1:]])
        is_long = np.diff(boundaries) > _MAX_VECTORIZED_LENGTH
        self._merge_side_by_side(word_spans[~is_long])
        for start, stop in word_spans[is_long].tolist():
            self._merge_by_heap(start, stop)
        return self._with_byte_fallback()

    def _pair_at(self, pos: _IntOrArray) -> _IntOrArray:
        return self._symbols[pos] << 32 | self._symbols[self._next[pos]]

    def _survives(self, salts: _IntOrArray, pieces: _IntOrArray) -> bool | np.ndarray:
        return splitmix64(salts ^ pieces) >> 1 >= self._threshold

    def _offer(self, positions: np.ndarray) -> None:
        """Enqueue the pairs at ``positions`` that form a piece and are not skipped by dropout."""
        model = self._model
        pair_indices = model.pairs.get_indexer(self._pair_at(positions))
        pieces = model.merged[pair_indices]
        is_candidate = (pair_indices >= 0) & self._survives(
            self._salts[positions], pieces.view(np.uint64)
        )
        priorities = model.ranks[pieces] << _POSITION_BITS | positions
        self._agenda[positions] = np.where(is_candidate, priorities, _NO_CANDIDATE)
        self._outcome[positions] = pieces

    def _merge_side_by_side(self, word_spans: np.ndarray) -> None:
        while len(word_spans):
            best = np.minimum.reduceat(self._agenda, word_spans.ravel())[::2]
            active = np.flatnonzero(best != _NO_CANDIDATE)
            word_spans = word_spans.take(active, axis=0)
            left = best[active] & (1 << _POSITION_BITS) - 1
            next_pos = self._merge(left)
            prev_pos = self._previous[left[~self._starts_word[left]]]
            self._offer(np.concatenate([prev_pos, left[~self._starts_word[next_pos]]]))

    def _merge_by_heap(self, start: int, stop: int) -> None:
        """Merge one word using a min-heap, skipping stale entries that differ from ``_agenda``."""
        model, priorities = self._model, self._agenda
        heap = sorted(set(priorities[start:stop].tolist()) - {_NO_CANDIDATE})

        def push_candidate(pos: int) -> None:
            pair, priorities[pos] = self._pair_at(pos), _NO_CANDIDATE
            if pair in model.pairs:
                piece = self._outcome[pos] = int(
                    model.merged[model.pairs.get_loc(pair)]
                )
                if self._survives(int(self._salts[pos]), piece):
                    priorities[pos] = model.ranks[piece] << _POSITION_BITS | pos
                    heapq.heappush(heap, int(priorities[pos]))

        while heap:
            priority = heapq.heappop(heap)
            left = priority & (1 << _POSITION_BITS) - 1
            if priorities[left] == priority:
                next_pos = self._merge(left)
                if left > start:
                    push_candidate(self._previous[left])
                if next_pos < stop:
                    push_candidate(left)

    def _merge(self, left: _IntOrArray) -> _IntOrArray:
        """Merge each symbol at ``left`` with its successor; return the new successor positions."""
        right = self._next[left]
        next_pos = self._next[left] = self._next[right]
        self._previous[next_pos] = left
        self._symbols[left], self._symbols[right] = self._outcome[left], _MERGED_AWAY
        self._agenda[left] = self._agenda[right] = _NO_CANDIDATE
        return next_pos

    def _with_byte_fallback(self) -> pa.Array:
        positions = np.flatnonzero(self._symbols != _MERGED_AWAY)
        symbols = self._symbols[positions]
        widths = np.ones(len(positions), np.int64)
        unknown = self._points[positions[symbols == _NO_PIECE]]
        widths[symbols == _NO_PIECE] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown, "right"
        )
        ids = np.repeat(symbols.astype(np.int32), widths)
        utf8_bytes = np.frombuffer(
            unknown.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == _NO_PIECE] = self._model.byte_pieces[utf8_bytes]
        return to_list_array(
            ids, lengths_to_offsets(widths)[np.searchsorted(positions, self._offsets)]
        )
