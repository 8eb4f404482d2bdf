"""Quality filtering based on word counts, repetition and per-language perplexity bounds.

Very high perplexity indicates noise or another language, and very low perplexity indicates
repetitive text. The bounds are Tukey's fences on the log perplexity of each language's documents,
so very few documents are rejected from a clean corpus.

A model trained on the corpus itself also learns any foreign scripts in that corpus. To reject such
text too, run language identification first or train the model on a trusted corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import span_mask, segment_ids, segment_sums
from tripmart.llm.frames import join_numeric_lookup, temp_column_name
from tripmart.llm.kneser_ney import (
    NgramModel,
    TextMeasure,
    add_perplexity,
    language_key,
)
from tripmart.llm.texts import split_words, to_bytes, window_starts
from tripmart.runtime import materialize

# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A text needs at least ``min_words`` words, with at most
    ``max_repeat_percent`` percent in repeated n-grams. ``below`` and ``above`` are the
    interquartile range (IQR) multipliers for the lower and upper perplexity bounds. The IQR is
    floored at ``min_spread`` so that a few similar texts cannot make the bounds too narrow.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    below: float = 3.5
    above: float = 3.5
    min_spread: float = 0.25


def evaluate_quality(
    docs: DataFrame, model: NgramModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules for each row, dropping ``text`` and adding:

    - ``n_words`` (split on ASCII whitespace), ``word_chars`` (their characters) and ``n_symbols``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words in 5-grams that occur more than once in the text;
    - ``base_failed``: too few words or too much repetition (null and empty texts fail too);
    - ``log_perplexity`` and its per-language bounds, ``band_low`` and ``band_high``;
    - ``kept``: the row passes the base rules and is within the bounds (inclusive).

    Each language's bounds come from its texts that pass the base rules, and are null if none do.
    Duplicate texts count once, and rows with a null ``lang`` form their own group. All rows are
    returned, including duplicates. Output columns overwrite input columns of the same name.
    """
    word_count = F.col("n_words")
    perplexity = F.col("log_perplexity")
    lang_col = temp_column_name("language")
    is_repetitive = (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    metrics_df = add_perplexity(
        docs, model, along=[TextMeasure(_COUNTS_SCHEMA, _compute_text_counts)]
    ).drop("text")
    metrics_df = metrics_df.withColumn(
        "base_failed", (word_count < rules.min_words) | is_repetitive
    )
    metrics_df = materialize(metrics_df.drop("band_low", "band_high"), "measures")
    metrics_df = metrics_df.withColumn(lang_col, language_key())

    # Rounding reduces cardinality, so computing exact quartiles needs little memory.
    quartiles = F.percentile(F.round(perplexity, 2), [0.25, 0.75])
    iqr = F.greatest(quartiles[1] - quartiles[0], F.lit(rules.min_spread))
    passed_df = (
        metrics_df.filter(~F.col("base_failed")).select(lang_col, perplexity).distinct()
    )
    bounds_df = passed_df.groupBy(lang_col).agg(
        (quartiles[0] - rules.below * iqr).alias("band_low"),
        (quartiles[1] + rules.above * iqr).alias("band_high"),
    )
    in_bounds = perplexity.between(F.col("band_low"), F.col("band_high"))
    joined_df = join_numeric_lookup(metrics_df, bounds_df, [lang_col]).drop(lang_col)
    return joined_df.withColumn("kept", ~F.col("base_failed") & in_bounds)


def _compute_text_counts(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = to_bytes(texts)
    words, word_offsets = split_words(texts)
    starts_word_character = np.ones(256, bool)
    starts_word_character[[*b" \t\n\v\f\r", *range(0x80, 0xC0)]] = False
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return [
        np.diff(word_offsets),
        segment_sums(starts_word_character.take(data), offsets),
        segment_sums(is_symbol.take(data), offsets),
        np.array(
            [
                _count_duplicate_lines(text)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ),
        segment_sums(_repeated_word_mask(words, word_offsets), word_offsets),
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _repeated_word_mask(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words in n-grams that repeat within the same text. N-grams are grouped
    by successively longer prefixes, and singleton groups are pruned at each step."""
    codes = words.dictionary_encode().indices.to_numpy()
    starts, window_offsets = window_starts(offsets, REPEAT_WINDOW)
    group_ids = segment_ids(window_offsets)
    for pos in range(REPEAT_WINDOW):
        group_ids = pa.array(group_ids << 32 | codes[starts + pos]).dictionary_encode()
        group_ids = group_ids.indices.to_numpy().astype(np.int64)
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    return span_mask(starts, starts + REPEAT_WINDOW, len(codes))
