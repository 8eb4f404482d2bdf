"""Tests for BPE-dropout against SentencePiece, a pure Python reference and round-trip decoding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, make_df, collect_dicts
from tripmart.llm.arrays import splitmix64
from tripmart.llm.merge_dropout import PieceModel, decode, encode

SHORT_TEXTS = [
    "Internationalization is unbelievably straightforward, isn't it?",
    "a" * 150 + " " * 90 + "-" * 70,
    generate_text(1, 40).replace(" ", ""),
    *(generate_text(2, 12, lang) for lang in ("aa", "bb", "cc")),
]
ROWS = [*enumerate(SHORT_TEXTS), *make_edge_case_rows()]


@pytest.fixture(scope="module")
def model(vocabularies):
    return PieceModel.load(vocabularies / "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def original(vocabularies):
    return SentencePieceProcessor(model_file=str(vocabularies / "piece_bpe_32k.model"))


def test_ids_match_sentencepiece_without_dropout(spark, model, original):
    rows = [
        (doc_id, text.replace("▁", "")) for doc_id, text in ROWS if text is not None
    ]
    for row in collect_dicts(encode(make_documents_df(spark, rows), model, dropout=0)):
        assert row["ids"] == original.encode(row["text"])


def test_dropout_skips_exactly_the_hash_selected_merges(spark, model, original):
    def reference_encode(text, key):
        symbols = list(enumerate("▁" + text.replace(" ", "▁")))
        while True:
            candidates = []
            for index, ((pos, left), (_, right)) in enumerate(
                zip(symbols, symbols[1:])
            ):
                piece_id = original.piece_to_id(left + right)
                random_value = (
                    splitmix64(splitmix64((key + pos) % 2**64) ^ piece_id) / 2**64
                )
                if piece_id != original.unk_id() and random_value >= 0.25:
                    candidates.append(
                        (-original.get_score(piece_id), index, (pos, left + right))
                    )
            if not candidates:
                return [symbol for _, symbol in symbols]
            _, index, merged = min(candidates)
            symbols[index : index + 2] = [merged]

    docs = make_documents_df(spark, enumerate(SHORT_TEXTS)).withColumn(
        "key", F.xxhash64(F.lit(7), "doc_id")
    )
    for row in collect_dicts(encode(docs, model, dropout=0.25, seed=7)):
        assert original.id_to_piece(row["ids"]) == reference_encode(
            row["text"], row["key"]
        )


@pytest.mark.parametrize("dropout", [0.1, 1])
def test_encode_decode_round_trip_with_dropout(spark, model, original, dropout):
    encoded_df = encode(
        with_conflicting_columns(make_documents_df(spark, ROWS)),
        model,
        dropout,
        round_trip=True,
    )
    actual = collect_dicts(decode(encoded_df.drop("text"), model))
    assert collect_multiset(
        (row["doc_id"], row["text"]) for row in actual
    ) == collect_multiset(ROWS)
    assert all(row["decoded"] == row["text"] for row in actual)
    assert_columns_preserved(actual, "ids")
    assert all(
        original.decode(row["ids"]) == row["text"] for row in actual if row["ids"]
    )


def test_segmentations_vary_by_seed_and_document_but_not_by_partitioning(spark, model):
    def segment(docs, seed):
        return {
            row.doc_id: tuple(row.ids)
            for row in encode(docs, model, seed=seed).collect()
        }

    docs = make_documents_df(
        spark, [(doc_id, SHORT_TEXTS[0] * 5) for doc_id in range(6)]
    )
    baseline = segment(docs, seed=1)
    assert segment(docs.repartition(2), seed=1) == baseline
    assert len({*baseline.values(), *segment(docs, seed=2).values()}) == 12


def test_decode_handles_control_tokens_nulls_and_invalid_utf8(spark, model, original):
    ids = [
        original.bos_id(),
        *original.encode("ok"),
        None,
        original.piece_to_id("<0xFF>"),
    ]
    assert (
        decode(make_df(spark, "ids array<int>", [(ids,)]), model).first().text == "ok�"
    )


def test_handles_empty_input_and_batch_of_empty_texts(spark, model):
    for rows in ([], [(1, ""), (2, None)]):
        assert collect_multiset(
            decode(encode(make_documents_df(spark, rows), model), model).drop("ids")
        ) == collect_multiset(rows)
