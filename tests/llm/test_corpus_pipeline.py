"""End-to-end pipeline tests on a corpus with one targeted case per stage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts
from tripmart.runtime import materialize


def test_each_stage_processes_previous_stage_output(spark, vocabularies):
    clean_texts = {doc_id: generate_text(doc_id, 300) for doc_id in range(10)}
    texts = {
        doc_id: f"{text}\nkata maki {doc_id} lonu"
        for doc_id, text in clean_texts.items()
    }
    passage = " ".join(clean_texts[2].split()[:60])
    texts |= {
        20: "404 !!!",
        21: clean_texts[1].upper(),
        22: f"{passage} {generate_text(22, 200)}",
    }
    texts |= {23: "kata maki 23 lonu", 24: passage}
    rows = [(*row, "aa") for row in texts.items()] + [
        (*row, None) for row in make_edge_case_rows()
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows, "lang string").withColumn(
            "n_chars", F.lit(0).cast("long")
        )
    )

    dropped_ids, remaining_texts = {}, texts
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, ""), name)
        assert result_df.dtypes == docs.dtypes
        docs, actual = result_df, collect_dicts(result_df)
        assert_columns_preserved(actual)
        output_texts = {
            row["doc_id"]: row["text"] for row in actual if row["doc_id"] in texts
        }
        dropped_ids[name], remaining_texts = (
            remaining_texts.keys() - output_texts.keys(),
            output_texts,
        )
    assert dropped_ids == {
        "language_id": {20},
        "line_dedup": {23},
        "near_dedup": {21},
        "substring_dedup": {24},
    }
    assert remaining_texts == clean_texts | {0: texts[0], 22: generate_text(22, 200)}
    assert all(
        row["n_chars"] == len(row["text"]) and row["lang"] == "aa" for row in actual
    )

    tokenizer = Tokenizer.from_file(str(vocabularies / "word_bpe_49k.json"))
    n_tokens = sum(
        len(tokenizer.encode(row["text"], add_special_tokens=False)) + 1
        for row in actual
    )
    _, last_stage = corpus_pipeline.STAGES[-1]
    assert sum(row.length for row in last_stage(spark, docs, "").collect()) == n_tokens


@pytest.mark.usefixtures("vocabularies")
def test_pipeline_handles_empty_corpus(spark, tmp_path):
    empty_df = make_documents_df(spark, [], "lang string, source string, n_chars long")
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and packed_df.columns[-2:] == [
        "sequence_id",
        "offset",
    ]
