"""Queries that run each operator on a folder's ``documents`` table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.byte_repeats import remove_repeated_bytes
from tripmart.llm.kneser_ney import train_model
from tripmart.llm.language import identify_language, train_language_profiles
from tripmart.llm.line_templates import drop_recurring_lines
from tripmart.llm.merge_dropout import PieceModel, encode
from tripmart.llm.packing import tokenize_and_chunk, pack_chunks
from tripmart.llm.quality import evaluate_quality
from tripmart.llm.simhash import near_duplicate_groups
from tripmart.llm.substrings import remove_repeated_windows
from tripmart.llm.toxicity import score_toxicity, train_toxicity

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``table_name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout split. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the training split."""
    docs = read_table(spark, folder)
    predictions_df = identify_language(
        docs, train_language_profiles(docs.filter(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document chunk a position in a 4,096-token training sequence."""
    docs = read_table(spark, folder)
    return pack_chunks(
        tokenize_and_chunk(
            docs, resolve_tokenizer_path(PACKING_TOKENIZER), end_id=END_OF_DOCUMENT
        )
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics and pass/fail flags, using a model trained on all documents."""
    docs = read_table(spark, folder).select("doc_id", "text", "lang")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    perplexity_cols = ["log_perplexity", "band_low", "band_high"]
    quality_df = evaluate_quality(docs, train_model(docs))
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", *perplexity_cols
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove spans seen in earlier documents; return word counts and a hash of the kept words."""
    deduped_df = remove_repeated_windows(
        read_table(spark, folder).select("doc_id", "text")
    )
    normalized = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    digest = F.sha2(F.trim(normalized), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with BPE-dropout and check that it decodes to the original text."""
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))
    decoded_df = encode(read_table(spark, folder), model, round_trip=True)
    return decoded_df.select(
        "doc_id",
        "ids",
        F.array_size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines matching recurring templates and count the removed lines per document."""
    return drop_recurring_lines(read_table(spark, folder).select("doc_id", "text"))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove long repeated byte spans; return per-document counts and a hash of the kept bytes."""
    deduped_df = remove_repeated_bytes(
        read_table(spark, folder).select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, folder))
    fingerprint = F.format_string("%016x", "simhash").alias("fingerprint")
    return groups_df.select("doc_id", fingerprint, "component_id")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a model fitted on the training split of ``labels``."""
    docs = read_table(spark, folder)
    labels_df = read_table(spark, folder, "labels")
    scored_df = score_toxicity(
        docs, train_toxicity(docs, labels_df.filter(~held_out()))
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )
