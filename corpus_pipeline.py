"""Pipeline that cleans, deduplicates and packs raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output and the input data directory.
Every stage but the last preserves its input columns, regardless of their names, and keeps
``n_chars`` up to date. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.language import keep_known_languages, train_language_profiles
from tripmart.llm.line_templates import drop_recurring_lines
from tripmart.llm.packing import tokenize_and_chunk, pack_chunks
from tripmart.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    read_table,
    resolve_tokenizer_path,
)
from tripmart.llm.simhash import drop_near_duplicates
from tripmart.llm.substrings import remove_repeated_windows
from tripmart.runtime import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose detected language is one of the corpus's labelled languages.

    Texts that are null or have no letters are dropped, as is every document if none is labelled.
    A null ``lang`` is filled with the prediction, and duplicate rows are preserved.
    """
    return keep_known_languages(docs, train_language_profiles(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that contain only boilerplate.

    Each template is kept in the document with the smallest id (nulls last). Duplicate rows count
    once and get the same result. Null and empty texts pass through unchanged.
    """
    return _apply_text_removal(docs, drop_recurring_lines, "n_dropped")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster connected by SimHash Hamming distance <= 3.

    Null ids sort last, duplicate rows collapse to one, and texts without words form one cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 13-word windows seen in an earlier document, and drop documents this empties.

    Null ids sort last, and rows with the same id are not deduplicated against each other.
    Null and empty texts are preserved.
    """
    return _apply_text_removal(docs, remove_repeated_windows, "n_removed")


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk an offset in a 4,096-token sequence.

    A null or empty text yields a single one-token chunk. Duplicate rows are each packed.
    """
    return pack_chunks(
        tokenize_and_chunk(
            docs, resolve_tokenizer_path(PACKING_TOKENIZER), end_id=END_OF_DOCUMENT
        )
    )


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _apply_text_removal(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], removed_count_col: str
) -> DataFrame:
    """Apply a text-removal operator while preserving the columns of ``docs``.

    The operator reports how much it removed in ``removed_count_col``. Documents that lose all
    their words are dropped; those that had no words to begin with are kept.
    """
    text = F.col("text")
    passthrough = F.struct("*").withField("text", F.lit(""))
    cleaned_df = operator(docs.select("doc_id", "text", passthrough.alias("others")))
    restored = F.col("others").withField("text", text)
    if "n_chars" in docs.columns:
        restored = restored.withField("n_chars", F.length(text).cast("long"))
    filtered_df = cleaned_df.filter((F.col(removed_count_col) == 0) | text.rlike(r"\S"))
    return filtered_df.select(restored.alias("restored")).select("restored.*")
