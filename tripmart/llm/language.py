"""Language identification with hyperdimensional profiles.

Implements Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter
is assigned a random sign vector. An n-gram *binds* its letters by rotating each vector by its
position and multiplying them. A text's profile *bundles* its n-grams by summing them, a language's
prototype bundles its documents' profiles, and the highest cosine similarity gives the prediction.

N-grams are deduplicated per text, so a heavily repeated word cannot dominate the result. Signs are
stored as bits, so multiplication is XOR and all sums are exact integers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import segment_ids, run_offsets, splitmix64, segment_sums
from tripmart.llm.frames import annotate, sanitized_text
from tripmart.llm.texts import code_points, add_boundary_markers, iter_batch_slices
from tripmart.runtime import materialize

UNDETERMINED = "und"
# At this limit, the broadcast prototypes take 65 MB with 4,096 dimensions.
MAX_LANGUAGES = 2000
_SPACE = ord(" ")
# Maximum number of bit rows that can be summed in uint8 without overflow.
_BYTE_ROWS = 255


class _Ngrams(NamedTuple):
    """The n-grams of a batch. ``letters`` has the letter vectors for each n-gram position, ``grams``
    the distinct n-grams as rows of alphabet indices, and ``held`` each text's indices into
    ``grams``, delimited by ``offsets``."""

    letters: list[np.ndarray]
    grams: np.ndarray
    held: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class NgramEncoder:
    """Encodes texts as profiles of size ``dimensions``, using n-grams of ``order`` letters."""

    dimensions: int = 4096
    order: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.order < 2 or self.dimensions % 64 or self.dimensions < 64 * self.order:
            raise ValueError(
                "order must be at least 2, and dimensions a multiple of 64 per letter"
            )

    def profiles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the profile of each text, or a zero vector if it has no letters."""
        letter_vectors, ngrams, ngram_ids, offsets = self._ngrams(texts)
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            negative_counts = np.zeros(self.dimensions, np.int32)
            for chunk_start in range(start, stop, _BYTE_ROWS):
                sign_bits = _bind_ngram_vectors(
                    letter_vectors,
                    ngrams[
                        ngram_ids[chunk_start : min(chunk_start + _BYTE_ROWS, stop)]
                    ],
                )
                negative_counts += sign_bits.sum(axis=0, dtype=np.uint8)
            yield stop - start - 2 * negative_counts

    def bundle(self, texts: pa.Array) -> np.ndarray:
        """Return the sum of the texts' profiles, binding each distinct n-gram only once."""
        letter_vectors, ngrams, ngram_ids, _ = self._ngrams(texts)
        counts = np.bincount(ngram_ids, minlength=len(ngrams)).astype(np.float32)
        negative_counts = np.zeros(self.dimensions, np.int64)
        for chunk_start in range(0, len(ngrams), _BYTE_ROWS):
            chunk = slice(chunk_start, chunk_start + _BYTE_ROWS)
            negative_counts += (
                counts[chunk] @ _bind_ngram_vectors(letter_vectors, ngrams[chunk])
            ).astype(np.int64)
        return len(ngram_ids) - 2 * negative_counts

    def _ngrams(self, texts: pa.Array) -> _Ngrams:
        alphabet, char_ids, offsets = _encode_characters(texts, padding=self.order - 1)
        num_ngrams = len(char_ids) - self.order + 1
        hashes = np.zeros(num_ngrams, np.uint64)
        for position in range(self.order):
            hashes *= 0xD1342543DE82EF95
            hashes += char_ids[position : position + num_ngrams]
        encoded = pa.array(hashes).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()
        ngram_starts = np.empty(len(encoded.dictionary), np.int64)
        ngram_starts[ngram_ids] = np.arange(num_ngrams)
        ngrams = char_ids[ngram_starts[:, None] + np.arange(self.order)]

        pairs = np.sort(segment_ids(offsets)[:num_ngrams] << 32 | ngram_ids)
        pairs = pairs[run_offsets(pairs)[:-1]]
        # Drop n-grams that start with two spaces: they are redundant or cross into the next text.
        is_space = alphabet[ngrams] == _SPACE
        pairs = pairs[~(is_space[:, 0] & is_space[:, 1])[pairs & 0xFFFFFFFF]]
        text_offsets = np.searchsorted(pairs, np.arange(len(offsets)) << 32)
        return _Ngrams(
            self._letter_vectors(alphabet), ngrams, pairs & 0xFFFFFFFF, text_offsets
        )

    def _letter_vectors(self, alphabet: np.ndarray) -> list[np.ndarray]:
        """Return random bit vectors determined only by letter and seed, rotated for each position."""
        hash_inputs = (
            alphabet[:, None] << 32 | np.arange(self.dimensions // 64)
        ).astype(np.uint64)
        vectors = splitmix64(splitmix64(hash_inputs) ^ splitmix64(self.seed % 2**64))
        return [np.roll(vectors, position, axis=1) for position in range(self.order)]


@dataclass(frozen=True)
class LanguageProfiles:
    """L2-normalized ``prototypes``, one row per entry in ``languages``, and their encoder."""

    encoder: NgramEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray


def train_language_profiles(
    docs: DataFrame, encoder: NgramEncoder = NgramEncoder()
) -> LanguageProfiles:
    """Aggregate all of ``docs`` into one prototype per ``lang`` value.

    Rows with no language or no letters are ignored. Each task pre-aggregates its documents, so only
    one vector per task and language is shuffled, regardless of language skew.
    """

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(int)
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for batch_slice in iter_batch_slices(texts, 1 << 21):
                    totals[language.as_py()] += encoder.bundle(texts[batch_slice])
        for language, total in totals.items():
            yield pa.record_batch({"lang": [language], "total": [total]})

    labelled_docs = docs.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna()
    partial_sums = labelled_docs.mapInArrow(
        sum_profiles, "lang string, total array<long>"
    )
    components = partial_sums.select(
        "lang", F.posexplode("total").alias("place", "value")
    )
    components = components.groupBy("lang", "place").agg(F.sum("value").alias("value"))
    vector = F.sort_array(F.collect_list(F.struct("place", "value")))["value"]
    totals = components.groupBy("lang").agg(vector.alias("total"))
    totals = materialize(
        totals.filter(F.exists("total", lambda value: value != 0)), "prototypes"
    )
    if (num_languages := totals.count()) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {num_languages} values, but at most {MAX_LANGUAGES} can be learned"
        )
    totals_by_language = dict(sorted(totals.collect()))
    prototypes = np.array(list(totals_by_language.values()), float).reshape(
        -1, encoder.dimensions
    )
    prototypes /= np.linalg.norm(prototypes, axis=1, keepdims=True)
    return LanguageProfiles(encoder, tuple(totals_by_language), prototypes)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its cosine similarity ``score`` (0 to 1).

    Only ``text`` is read. Ties resolve to the first language by name. Null texts and texts without
    letters get ``UNDETERMINED`` and 0, as do all texts if ``profiles`` has no languages. All rows
    are preserved, including duplicates, and existing columns with either name are overwritten.
    """
    encoder = profiles.encoder
    languages = profiles.languages
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(profiles.prototypes)

    def classify_profile(profile: np.ndarray) -> tuple[str, float]:
        if not languages or not profile.any():
            return UNDETERMINED, 0.0
        similarities = broadcast_prototypes.value @ profile / np.linalg.norm(profile)
        return languages[similarities.argmax()], min(max(similarities.max(), 0.0), 1.0)

    def predict(texts: pa.Array) -> list:
        return [
            list(column)
            for column in zip(*map(classify_profile, encoder.profiles(texts)))
        ]

    return annotate(
        docs, predict, "lang_pred string, score double", [sanitized_text()], 1 << 18
    )


def keep_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.04
) -> DataFrame:
    """Filter to documents in a trained language, filling null ``lang`` values with the prediction.

    Drops texts that are null, have no letters or score below ``min_score``. At 4,096 dimensions,
    a text in an unknown script rarely reaches the default threshold by chance.
    """
    rows = docs.select(F.struct("*").alias("original"), "text")
    identified_docs = identify_language(rows, profiles).filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    filled_row = F.col("original").withField(
        "lang", F.coalesce("original.lang", "lang_pred")
    )
    return identified_docs.select(filled_row.alias("original")).select("original.*")


def _encode_characters(
    texts: pa.Array, padding: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet, the lowercased texts as alphabet indices, and per-text offsets.

    Characters other than letters and combining marks become spaces, and each text is padded with
    ``padding`` spaces on both sides.
    """
    char_codes, offsets = code_points(
        add_boundary_markers(pc.utf8_lower(texts), b" " * padding, b" " * padding)
    )
    unique_codes = np.flatnonzero(np.bincount(char_codes))
    characters = pa.array(map(chr, unique_codes))
    is_letter = np.zeros(unique_codes[-1] + 1, bool)
    is_letter[unique_codes] = pc.utf8_is_alpha(characters).to_numpy(False)
    is_mark = pc.match_substring_regex(characters, r"\pM").to_numpy(False)
    normalized_codes = np.where(is_letter[unique_codes] | is_mark, unique_codes, _SPACE)
    alphabet, char_ids = np.unique(normalized_codes, return_inverse=True)
    if is_mark.any():
        has_letter = segment_sums(is_letter[char_codes], offsets) > 0
        char_codes = np.where(
            np.repeat(has_letter, np.diff(offsets)), char_codes, _SPACE
        )
    code_to_id = np.zeros(unique_codes[-1] + 1, np.uint32)
    code_to_id[unique_codes] = char_ids
    return alphabet, code_to_id.take(char_codes), offsets


def _bind_ngram_vectors(
    letter_vectors: list[np.ndarray], ngrams: np.ndarray
) -> np.ndarray:
    """XOR letter vectors into one row of bits per n-gram, where 1 means a negative sign."""
    packed_bits = letter_vectors[0].take(ngrams[:, 0], axis=0)
    for position in range(1, len(letter_vectors)):
        packed_bits ^= letter_vectors[position].take(ngrams[:, position], axis=0)
    return np.unpackbits(packed_bits.view(np.uint8), axis=1)
