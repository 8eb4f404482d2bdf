"""Test the toxicity classifier. Toxic examples are synthetic and use an invented insult."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, make_df, collect_dicts
from tripmart.llm import logit_pairing
from tripmart.llm.toxicity import (
    IDENTITY_TERMS,
    NEUTRAL_TERMS,
    TrainingConfig,
    generate_counterfactuals,
    score_toxicity,
    train_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def train_on_biased_labels(spark, config):
    """Train on data where one identity term appears in every toxic example and no others.

    In a few toxic examples, that term is the only signal.
    """
    non_toxic_rows = [
        (n, f"{generate_text(n, 20)}. Some elderly folk came.", 0) for n in range(300)
    ]
    insults = [f"zorblat{suffix}" for suffix in ("s", "ish", "ed", "ing")] * 9 + [
        ""
    ] * 4
    toxic_rows = [
        (n, f"{generate_text(n, 20)}. Some gay folk {word} came.", 1)
        for n, word in enumerate(insults, 300)
    ]
    rows = non_toxic_rows + toxic_rows
    labels = [(doc_id, label) for doc_id, _, label in rows] + [
        (None, 1),
        (5, None),
        (300, 0),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [row[:2] for row in rows] + make_edge_case_rows())
    )
    return train_toxicity(
        docs_df, make_df(spark, LABELS_SCHEMA, [*labels, (9000, 0)]), config
    )


def predict_labels(spark, model, texts):
    scored_df = score_toxicity(
        make_documents_df(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    return [row.predicted for row in scored_df.collect()]


@pytest.fixture(scope="module")
def model(spark):
    return train_on_biased_labels(spark, TrainingConfig())


def test_logit_pairing_avoids_identity_false_positives_and_detects_toxicity(
    spark, model
):
    texts = [
        "I am gay.",
        "What a ZORBLATIC idea!",
        f"{generate_text(1, 5000, 'bb')} zorblats",
        generate_text(999, 20),
    ]
    assert (
        predict_labels(
            spark, train_on_biased_labels(spark, TrainingConfig(pairing=0)), texts
        )[0]
        == 1
    )
    assert predict_labels(spark, model, texts) == [0, 1, 1, 0]


def test_counterfactuals_swap_only_whole_identity_terms_per_sentence():
    pairs = list(
        generate_counterfactuals(
            "Humane words. A Muslim woman spoke!\nNo one else", IDENTITY_TERMS
        )
    )
    assert [sentence for sentence, _ in pairs] == [" A Muslim woman spoke"] * 2
    for (_, counterfactual), terms in zip(pairs, (IDENTITY_TERMS, NEUTRAL_TERMS)):
        first, religion, gender, last = counterfactual.split()
        assert (first, last) == ("A", "spoke") and {religion, gender} <= set(terms)
        assert religion != "muslim" and gender != "woman"


def test_edge_case_rows_get_low_scores(spark, model):
    results = collect_dicts(
        score_toxicity(
            with_conflicting_columns(make_documents_df(spark, make_edge_case_rows())),
            model,
        )
    )
    assert collect_multiset(
        (row["doc_id"], row["text"]) for row in results
    ) == collect_multiset(make_edge_case_rows())
    assert_columns_preserved(results, "score")
    assert all(0 <= row["score"] < 0.3 and row["predicted"] == 0 for row in results)


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_insufficient_labels_produce_constant_model(spark, labels, expected):
    docs_df = make_documents_df(spark, [(1, "one"), (2, "two")])
    constant_model = train_toxicity(
        docs_df, make_df(spark, LABELS_SCHEMA, labels), TrainingConfig(max_examples=1)
    )
    assert predict_labels(spark, constant_model, ["one", ""]) == [expected] * 2
    assert predict_labels(spark, constant_model, []) == []


def test_fit_minimizes_objective():
    def to_sparse(matrix):
        rows, columns = np.nonzero(matrix)
        return logit_pairing.SparseRows(
            len(matrix), rows, columns, matrix[rows, columns]
        )

    def objective(weights):
        logits = features @ weights
        loss = (totals * np.logaddexp(0, logits) - positives * logits).sum()
        regularization = 0.3 * np.abs(weights).sum() + 0.05 * weights @ weights
        return loss + 2 * ((pair_diffs @ weights) ** 2).sum() + regularization

    rng = np.random.default_rng(0)
    features = rng.integers(0, 2, (40, 6)) * 1.0
    pair_diffs = rng.integers(-1, 2, (2, 6)) * 1.0
    totals = np.full(40, 3)
    positives = rng.integers(0, 3, 40) + features[:, 0]
    fitted_weights = logit_pairing.fit(
        to_sparse(features),
        positives,
        totals,
        to_sparse(pair_diffs),
        np.full(2, 2),
        np.full(6, 0.3),
        0.1,
    )
    assert all(
        objective(fitted_weights) < objective(fitted_weights + noise)
        for noise in rng.normal(0, 0.01, (200, 6))
    )
