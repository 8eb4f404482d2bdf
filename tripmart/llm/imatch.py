"""I-Match document fingerprints, using only built-in Spark functions.

I-Match (Chowdhury et al., 2002) hashes the sorted, distinct terms of a document that are in a
*lexicon*: the terms within an inverse document frequency (IDF) range that excludes stop words and
rare terms such as typos. Changing a single lexicon term changes that signature, so Kolcz, Chowdhury
and Alspector (2004) add signatures over random lexicon subsets, some of which omit the changed term.

Here the subset sizes decrease geometrically. Large subsets match only for near-duplicates, while
small ones also match for partially overlapping texts, so the fraction of matching signatures
serves as a similarity score.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import (
    MAX_BROADCAST_ROWS,
    join_numeric_lookup,
    temp_column_name,
    sanitized_text,
)

# Terms that occur in 0.01% to 10% of documents. Regardless of corpus size, this caps the lexicon
# at 10,000 times the average number of distinct terms per document.
IDF_RANGE = (math.log(10), math.log(10_000))
SUBSET_FRACTIONS = (1.0, *(0.5**exponent for exponent in range(1, 8) for _ in range(2)))
_SEPARATOR = ":"
# Listing a-z first avoids a Unicode property lookup for most characters.
_TERM_PATTERN = r"[a-z\p{IsAlphabetic}\p{N}]+"


def build_lexicon(
    docs: DataFrame, idf_range: tuple[float, float] = IDF_RANGE
) -> DataFrame:
    """Return the ``term_id`` and ``idf`` of each term within ``idf_range``.

    IDF is ln(total rows / rows containing the term). Terms are lowercased alphanumeric sequences,
    identified by their hash. Every row counts as a document, including empty and duplicate rows.
    Terms that occur in only one row cannot produce a match and are always excluded.
    """
    num_docs = docs.count()
    doc_freqs = (
        docs.select(F.explode(_term_ids()).alias("term_id")).groupBy("term_id").count()
    )
    lexicon = doc_freqs.filter(F.col("count") > 1).withColumn(
        "idf", F.log(num_docs / F.col("count"))
    )
    min_idf, max_idf = idf_range
    return lexicon.filter(F.col("idf").between(min_idf - 1e-9, max_idf + 1e-9)).drop(
        "count"
    )


def compute_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    *,
    fractions: Sequence[float] = SUBSET_FRACTIONS,
    seed: int = 0,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return ``docs`` with the ``text`` column replaced by its ``fingerprint``.

    A fingerprint is a colon-separated list of hex signatures, one per random lexicon subset, with
    subset sizes given by ``fractions``. A signature is empty if the text has no term in the subset.
    A text with no lexicon terms is hashed on all its terms instead, so such texts do not all match
    each other; null and empty texts do match. Identical texts have identical fingerprints. All
    rows, including duplicates, and all other columns are preserved, except that an existing
    ``fingerprint`` column is overwritten.

    Terms are grouped by ``keys``, which must not be heavily skewed. Term ids are shuffled instead
    of text, and no shuffle is needed if ``docs`` is partitioned by the keys and the lexicon has at
    most ``broadcast_rows`` terms.
    """
    key_aliases = {key: temp_column_name("key") for key in keys}
    term_ids = F.col("term_ids")
    rows = docs.select(
        *(F.col(key).alias(alias) for key, alias in key_aliases.items()),
        F.struct("*").dropFields("text").alias("row"),
        _term_ids().alias("term_ids"),
    )
    rows = rows.withColumn("all_terms", F.xxhash64(F.sort_array(term_ids)))
    terms = rows.select("*", F.posexplode_outer(term_ids).alias("place", "term_id"))
    terms = join_numeric_lookup(
        terms, lexicon.select("term_id", "idf"), ["term_id"], broadcast_rows
    )

    # Attach the original row only to each text's first term to keep the other rows narrow.
    is_first = F.coalesce("place", F.lit(0)) == 0
    in_lexicon = F.isnotnull("idf")
    pruned_terms = terms.filter(in_lexicon | is_first).withColumns(
        {
            "term_id": F.when(in_lexicon, F.col("term_id")),
            "row": F.when(is_first, F.col("row")),
        }
    )
    grouped = pruned_terms.groupBy("all_terms", *key_aliases.values()).agg(
        F.sort_array(F.collect_set("term_id")).alias("term_ids"),
        F.collect_list("row").alias("rows"),
    )
    signatures = [
        _signature(term_ids, seed, i, fraction) for i, fraction in enumerate(fractions)
    ]
    signatures[0] = F.when(F.size(term_ids) == 0, F.hex("all_terms")).otherwise(
        signatures[0]
    )
    fingerprint_col = temp_column_name("fingerprint")
    grouped = grouped.withColumn(
        fingerprint_col, F.lower(F.concat_ws(_SEPARATOR, *signatures))
    )

    # Use the grouping keys, not their copies in the row struct, so later steps reuse the partitioning.
    source_cols = {**key_aliases, "fingerprint": fingerprint_col}
    rows = grouped.withColumn("row", F.explode("rows")).select(
        "row.*", *source_cols.values()
    )
    output_cols = {name: F.col(source) for name, source in source_cols.items()}
    return rows.withColumns(output_cols).drop(*source_cols.values())


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures (0 to 1), ignoring those empty on both sides."""
    matches = F.zip_with(
        F.split(left, _SEPARATOR),
        F.split(right, _SEPARATOR),
        lambda a, b: F.when((a != "") | (b != ""), a == b),
    )
    num_matches = F.size(F.filter(matches, lambda is_match: is_match))
    similarity = num_matches / F.greatest(F.size(F.array_compact(matches)), F.lit(1))
    return F.when(left == right, 1.0).when(left != right, similarity)


def _term_ids() -> Column:
    terms = F.regexp_extract_all(F.lower(sanitized_text()), F.lit(_TERM_PATTERN), 0)
    return F.array_distinct(F.transform(terms, lambda term: F.xxhash64(term)))


def _signature(term_ids: Column, seed: int, subset_id: int, fraction: float) -> Column:
    """Hash the sorted terms sampled into the subset by a salted hash, or return "" if none are."""
    salt = F.xxhash64(F.lit(seed), F.lit(subset_id))
    threshold = min(int(fraction * 2**64) - 2**63, 2**63 - 1)
    sampled_ids = F.filter(
        term_ids, lambda term_id: F.xxhash64(salt, term_id) <= threshold
    )
    # An empty array leaves the hash unchanged, which detects an empty sample without filtering twice.
    hashes = F.xxhash64(salt, sampled_ids), F.xxhash64(salt)
    signature, empty_signature = (F.lpad(F.hex(value), 16, "0") for value in hashes)
    return F.replace(signature, empty_signature)
