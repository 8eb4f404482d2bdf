"""A toxicity classifier regularised with counterfactual logit pairing.

Abusive text often mentions identity groups, so a naive classifier learns to treat the mention
itself as toxic. Following Garg et al., "Counterfactual Fairness in Text Classification through
Robustness" (2019), each labelled sentence containing an identity term is paired with copies in
which the term is replaced, and training penalises the difference between their logits.

The model is a logistic regression on binary word and prefix features, so an insult carries the
same weight regardless of text length. Spark extracts, counts and selects the features and builds
the pairs. The weights are fitted on a sample of configurable size.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from tripmart.llm.frames import annotate, sanitized_text
from tripmart.llm.logit_pairing import SparseRows, fit, sigmoid
from tripmart.llm.texts import to_list_array, iter_batch_slices, split_words
from tripmart.runtime import materialize

# English identity terms covering gender, orientation, religion, origin and disability.
IDENTITY_TERMS = (
    *"woman women man men female male transgender trans nonbinary".split(),
    *"gay lesbian bisexual queer homosexual heterosexual straight".split(),
    *"muslim muslims christian christians jewish jews hindu buddhist sikh catholic atheist".split(),
    *"black white asian african arab european hispanic latino indian chinese mexican".split(),
    *"immigrant immigrants refugee refugees blind deaf disabled autistic elderly".split(),
)
# Neutral replacements stop the model from scoring all identity terms as equally toxic.
NEUTRAL_TERMS = (
    "people",
    "person",
    "local",
    "tall",
    "other",
    "ordinary",
    "several",
    "typical",
)
STEM_LENGTHS = (4, 5, 6, 7)
_SWAPS_PER_SENTENCE = 2
_MIN_LIFT = 2
_SLICE_BYTES = 1 << 21


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and regularisation strengths for training.

    Training uses at most ``max_examples`` labelled documents, sampled by ID hash, the same number
    of their most frequent distinct counterfactual deltas, and ``max_features`` features.
    ``pairing`` scales the per-sentence counterfactual penalty, and ``sparsity`` and ``ridge`` scale
    the weight penalties. All three are relative to the loss of a single document.
    """

    max_examples: int = 50_000
    max_features: int = 2_000
    pairing: float = 5.0
    sparsity: float = 0.1
    ridge: float = 0.02
    identity_terms: tuple[str, ...] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose logit is ``bias`` plus the ``weights`` of the ``features`` present."""

    features: pa.Array
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the texts in ``docs`` and the 0/1 ``toxic`` column of ``labels``.

    The inputs are joined on ``doc_id``. Null IDs and null labels are ignored, an ID with multiple
    labels is toxic if any of them is, and texts are deduplicated. With no training examples, the
    model scores every text 0.1.
    """
    examples = materialize(
        _sample_labelled_examples(docs, labels, config.max_examples), "examples"
    )
    n_toxic, n_total = examples.agg(F.count_if("toxic"), F.count("*")).first()
    if not n_total:
        return ToxicityModel(pa.array([], pa.string()), np.zeros(0), math.log(1 / 9))
    features = _select_features(examples, n_toxic, n_total, config.max_features)

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        return [
            to_list_array(*_encode_known_features(texts, features)),
            _compute_counterfactual_deltas(texts, features, config),
        ]

    schema = "has array<int>, swaps array<array<int>>"
    vectors = annotate(examples, vectorize, schema, [F.col("text")])
    vectors = materialize(vectors.drop("text"), "vectors")
    vector_counts = vectors.groupBy("has").agg(
        F.count_if("toxic").alias("toxic"), F.count("*").alias("count")
    )
    vector_counts = vector_counts.orderBy("has").toArrow()
    deltas = (
        vectors.select(F.explode("swaps").alias("changes")).groupBy("changes").count()
    )
    deltas = (
        deltas.orderBy(F.desc("count"), "changes").limit(config.max_examples).toArrow()
    )

    n_features = len(features)
    weights = fit(
        _with_intercept(_to_sparse_matrix(vector_counts["has"]), n_features),
        vector_counts["toxic"].to_numpy(),
        vector_counts["count"].to_numpy(),
        _to_sparse_matrix(deltas["changes"]),
        deltas["count"].to_numpy() * config.pairing / _SWAPS_PER_SENTENCE,
        np.append(np.full(n_features, config.sparsity), 0),
        config.ridge,
    )
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(features.take(nonzero), weights[nonzero], float(weights[-1]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0) to ``docs``.

    Only ``text`` is read. Null texts and texts with no known features are scored on the bias alone.
    All rows are kept, including duplicates, and existing columns with either name are overwritten.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        feature_ids, offsets = _encode_known_features(texts, model.features)
        return [sigmoid(model.bias + segment_sums(model.weights[feature_ids], offsets))]

    scored = annotate(
        docs, score_batch, "score double", [sanitized_text()], _SLICE_BYTES
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def generate_counterfactuals(
    text: str, identity_terms: tuple[str, ...]
) -> Iterator[tuple[str, str]]:
    """Yield two (original, counterfactual) pairs per sentence with an identity term: one using
    other identity terms and one using neutral terms. The sentence hash picks the replacements.
    """
    pattern = re.compile(_build_term_pattern(identity_terms), re.IGNORECASE)
    for sentence in filter(pattern.search, re.split(r"[.!?\n]+", text)):
        sentence_hash = zlib.crc32(sentence.encode())
        for terms in (identity_terms, NEUTRAL_TERMS):
            yield sentence, pattern.sub(
                partial(_pick_replacement_term, terms, sentence_hash), sentence
            )


def _build_term_pattern(terms: tuple[str, ...]) -> str:
    return rf"\b(?:{'|'.join(map(re.escape, terms))})\b"


def _pick_replacement_term(terms: tuple[str, ...], draw: int, found: re.Match) -> str:
    candidates = [term for term in terms if term != found[0].lower()] or NEUTRAL_TERMS
    return candidates[(draw + found.start()) % len(candidates)]


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_size
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return labelled.groupBy(sanitized_text().alias("text")).agg(
        F.max("toxic").alias("toxic")
    )


def _extract_word_features(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the features of each distinct word, each feature's source word ID, the texts encoded
    as word IDs, and the per-text offsets. A feature is a lowercase alphanumeric token, or a prefix
    of one followed by a hyphen."""
    words, offsets = split_words(texts)
    encoded = words.cast(pa.string()).dictionary_encode()
    tokens = pc.split_pattern_regex(pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+")
    terms = tokens.flatten()
    parent_ids = tokens.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(terms).to_numpy()
    features = [terms.filter(lengths > 0)]
    source_word_ids = [parent_ids[lengths > 0]]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(terms.filter(lengths >= length), 0, length)
        features.append(pc.binary_join_element_wise(stems, "-", ""))
        source_word_ids.append(parent_ids[lengths >= length])
    return (
        pa.concat_arrays(features),
        np.concatenate(source_word_ids),
        encoded.indices.to_numpy(),
        offsets,
    )


def _group_features_by_text(
    feature_ids: np.ndarray,
    source_word_ids: np.ndarray,
    word_ids: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct feature IDs as a flat array with per-text offsets."""
    counts = np.bincount(source_word_ids, minlength=word_ids.max(initial=0) + 1)
    matched_positions = np.flatnonzero(counts[word_ids])
    word_ids = word_ids[matched_positions]
    text_ids = segment_ids(offsets)[matched_positions]
    matched_ids = feature_ids[np.argsort(source_word_ids)][
        concat_ranges(lengths_to_offsets(counts)[word_ids], counts[word_ids])
    ]
    pairs = np.sort(np.repeat(text_ids, counts[word_ids]) << 32 | matched_ids)
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs.astype(np.int32), np.searchsorted(pairs, np.arange(len(offsets)) << 32)


def _encode_known_features(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    features, source_word_ids, word_ids, offsets = _extract_word_features(texts)
    feature_ids = pc.index_in(features, vocabulary).fill_null(-1).to_numpy()
    return _group_features_by_text(
        feature_ids[feature_ids >= 0],
        source_word_ids[feature_ids >= 0],
        word_ids,
        offsets,
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"], _SLICE_BYTES):
            features, *word_arrays = _extract_word_features(batch["text"][row_slice])
            encoded = features.dictionary_encode()
            feature_ids, offsets = _group_features_by_text(
                encoded.indices.to_numpy(), *word_arrays
            )
            toxic_mask = np.repeat(
                batch["toxic"][row_slice].to_numpy(False), np.diff(offsets)
            )
            count_by_id = partial(np.bincount, minlength=len(encoded.dictionary))
            counts = {
                "toxic": count_by_id(feature_ids[toxic_mask]),
                "total": count_by_id(feature_ids),
            }
            yield pa.record_batch({"feature": encoded.dictionary, **counts})


def _select_features(
    examples: DataFrame, n_toxic: int, n_total: int, max_features: int
) -> pa.Array:
    """Select features that are significantly more frequent in toxic texts, using the G-test.

    The largest G among n uninformative features is about 2 ln n, so that is the threshold. In a
    large sample even common words pass it, so a feature must also have a minimum lift in toxic texts.
    """
    counts = examples.mapInArrow(
        _count_features, "feature string, toxic long, total long"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )
    counts = materialize(counts.filter(F.col("toxic") > 1), "features")
    toxic_freq = F.col("toxic")
    doc_freq = F.col("total")
    alt_log_likelihood = _log_likelihood(toxic_freq, doc_freq) + _log_likelihood(
        n_toxic - toxic_freq, n_total - doc_freq
    )
    g_statistic = 2 * (
        alt_log_likelihood - _log_likelihood(F.lit(n_toxic), F.lit(n_total))
    )
    has_min_lift = (
        toxic_freq * (n_total - n_toxic)
        >= _MIN_LIFT * (doc_freq - toxic_freq) * n_toxic
    )
    is_informative = has_min_lift & (g_statistic >= 2 * math.log(1 + counts.count()))
    top_features = (
        counts.filter(is_informative)
        .orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
    )
    return pa.array([row.feature for row in top_features.collect()], pa.string())


def _log_likelihood(successes: Column, trials: Column) -> Column:
    outcome_counts = successes, trials - successes
    return sum(
        F.when(n > 0, n * F.log(n / trials)).otherwise(0) for n in outcome_counts
    )


def _compute_counterfactual_deltas(
    texts: pa.Array, features: pa.Array, config: TrainingConfig
) -> pa.Array:
    """Return the feature delta of each counterfactual, grouped by text. A delta lists the removed
    feature IDs, plus the added ones encoded as ``~id``. Empty deltas are omitted."""
    deltas: list[list[list[int]]] = [[] for _ in range(len(texts))]
    terms = config.identity_terms
    has_term = pc.match_substring_regex(
        texts, "|".join(map(re.escape, terms)), ignore_case=True
    )
    rows = np.flatnonzero(has_term.to_numpy(False)).tolist() if terms else []
    pairs = [
        (row, pair)
        for row in rows
        for pair in generate_counterfactuals(texts[row].as_py(), terms)
    ]
    sentences = pa.array(
        [sentence for _, pair in pairs for sentence in pair], pa.string()
    )
    feature_sets = list(
        map(
            set, to_list_array(*_encode_known_features(sentences, features)).to_pylist()
        )
    )
    for (row, _), before, after in zip(pairs, feature_sets[::2], feature_sets[1::2]):
        if before != after:
            deltas[row].append(
                sorted([*(before - after), *(~added for added in after - before)])
            )
    return pa.array(deltas, pa.list_(pa.list_(pa.int32())))


def _to_sparse_matrix(rows: pa.ChunkedArray) -> SparseRows:
    """Convert lists of column indices to sparse rows, with 1 for ``index`` and -1 for ``~index``."""
    indices = pc.list_flatten(rows).to_numpy().astype(np.int64)
    row_ids = segment_ids(lengths_to_offsets(pc.list_value_length(rows).to_numpy()))
    return SparseRows(
        len(rows),
        row_ids,
        np.maximum(indices, ~indices),
        np.where(indices < 0, -1.0, 1.0),
    )


def _with_intercept(matrix: SparseRows, column: int) -> SparseRows:
    intercept = (
        np.arange(matrix.height),
        np.full(matrix.height, column),
        np.ones(matrix.height),
    )
    return SparseRows(matrix.height, *map(np.append, matrix[1:], intercept))
