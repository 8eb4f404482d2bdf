"""Tests for the document queries on sample data, against reference SQL or held-out labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, get_executed_plan
from tripmart import sql
from tripmart.llm import queries

STATEMENTS = sql.load_statements("tripmart.llm")


def fraction_matching(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


def test_substring_dedup_matches_reference_sql(spark, data_dir):
    sf_dir = data_dir / "sf0.001"
    result_df = queries.substring_dedup(spark, str(sf_dir))
    assert_matches_sql(result_df, STATEMENTS["repeated_word_windows"], sf_dir)


def test_quality_rules_match_reference_sql_and_labels(spark, data_dir):
    sf_dir = data_dir / "sf0.01"
    result_df = queries.quality_rules(spark, str(sf_dir))
    assert_matches_sql(
        result_df.select(result_df.columns[:7]),
        STATEMENTS["quality_base_counts"],
        sf_dir,
    )
    labels_df = queries.read_table(spark, str(sf_dir), "labels")
    joined_df = result_df.filter("NOT base_failed").join(labels_df, "doc_id")
    assert fraction_matching(joined_df.filter("quality = 1"), "kept") > 0.95
    assert fraction_matching(joined_df.filter("quality = 0"), "kept") < 0.15


def test_language_id_accuracy_on_held_out_documents(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    predictions_df = queries.language_id(spark, sf_dir).join(
        queries.read_table(spark, sf_dir), "doc_id"
    )
    assert (
        fraction_matching(predictions_df.filter("held_out"), "lang = lang_pred") > 0.98
    )


def test_toxicity_predictions_agree_with_held_out_labels(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    labels_df = queries.read_table(spark, sf_dir, "labels")
    predictions_df = queries.toxicity(spark, sf_dir).join(labels_df, "doc_id")
    assert (
        fraction_matching(
            predictions_df.filter("held_out AND toxic + predicted > 0"),
            "toxic = predicted",
        )
        > 0.8
    )


@pytest.mark.parametrize("query", [queries.substring_dedup, queries.suffix_array_dedup])
def test_dedup_passes_share_a_single_file_scan(spark, data_dir, query):
    assert (
        get_executed_plan(query(spark, str(data_dir / "sf0.001"))).count("FileScan")
        == 1
    )
