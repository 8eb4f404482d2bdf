"""Template-based boilerplate line removal, using only built-in Spark functions.

Lines are parsed like log messages in He et al., "Drain" (2017). Tokens containing a digit are
masked as variables first. A fixed-depth parse tree then routes each line to a leaf by its token
count and leading tokens. Within a leaf, positions where similar lines differ become ``<*>``.

Drain compares each line with the clusters built from earlier lines, which is order-dependent and
cannot be distributed. This implementation uses token frequencies instead. A token's *support* is
the number of lines in the leaf that have it at the same position, and a line's cluster size is the
support reached by most of its tokens. A token is constant if its support exceeds half the cluster
size, and variable otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import MAX_BROADCAST_ROWS, document_key, join_numeric_lookup
from tripmart.runtime import materialize

WILDCARD = "<*>"
_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


@dataclass(frozen=True)
class TemplateRules:
    """Template mining settings. ``leading_tokens`` is the prefix length used to select a leaf,
    ``similarity`` the minimum fraction of a line's tokens that must be constant, and
    ``min_documents`` the number of distinct documents a template needs to count as recurring.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 5
    broadcast_rows: int = MAX_BROADCAST_ROWS

    def __post_init__(self) -> None:
        if (
            self.leading_tokens < 1
            or self.min_documents < 2
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "Need leading_tokens >= 1, min_documents >= 2, 0 < similarity <= 1"
            )


def drop_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules(), *, keep_first: bool = True
) -> DataFrame:
    """Remove lines that match recurring templates, and add ``n_lines`` and ``n_dropped``.

    With ``keep_first``, a template's lines are kept in the matching document with the smallest id
    (nulls last), so one copy of a duplicated text is retained. Rows with the same id and text count
    as one document. Texts are split on line feeds, and blank lines are always kept. Null texts stay
    null, null and empty texts have zero lines, and a text with all lines removed becomes empty.
    Other columns are preserved, except that existing ``n_lines`` and ``n_dropped`` columns are
    overwritten. Empty input produces empty output.
    """
    candidates = _find_candidate_lines(docs, rules)
    lines = _find_recurring_lines(
        candidates, _find_constant_positions(candidates, rules), rules
    )
    if keep_first:
        lines = lines.filter(F.col("key") != F.col("first"))
    lines_to_drop = lines.groupBy("key").agg(
        F.sort_array(F.collect_set("number")).alias("dropped")
    )
    rows = docs.select(document_key().alias("key"), F.struct("*").alias("original"))
    rows = rows.join(materialize(lines_to_drop, "dropped-lines"), "key", "left")

    text = F.col("original.text")
    dropped = F.col("dropped")
    cleaned_row = (
        F.col("original")
        .withField(
            "text",
            F.when(F.isnull(dropped), text).otherwise(_remove_lines(text, dropped)),
        )
        .withField(
            "n_lines",
            F.when(text != "", _count_fields(text, "\n")).otherwise(0).cast("long"),
        )
        .withField(
            "n_dropped", F.coalesce(F.array_size(dropped), F.lit(0)).cast("long")
        )
    )
    return rows.select(cleaned_row.alias("cleaned")).select("cleaned.*")


def find_recurring_templates(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each ``template`` that ``drop_recurring_lines`` matches and its ``documents`` count."""

    def mask_variable_token(token: Column, position: Column) -> Column:
        return F.when(F.array_contains("constants.place", position), token).otherwise(
            WILDCARD
        )

    candidates = _find_candidate_lines(docs, rules)
    constants = _find_constant_positions(candidates, rules)
    templates = _find_recurring_lines(candidates, constants, rules).groupBy(
        "template_id", "documents"
    )
    examples = templates.agg(F.min(F.struct("shape_id", "shape")).alias("line"))
    examples = examples.select("documents", "line.*").join(constants, "shape_id")
    template = F.array_join(
        F.transform(F.split("shape", " "), mask_variable_token), " "
    )
    return examples.select(template.alias("template"), "documents")


def _find_recurring_lines(
    lines: DataFrame, constants: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return lines with a recurring template, its ``documents`` count and ``first`` document key."""
    template_id = F.xxhash64(F.col("constants.field")).alias("template_id")
    lines = _skew_safe_join(
        lines, constants.select("shape_id", template_id), "shape_id", rules
    )
    docs_by_template = (
        lines.select("template_id", "key").distinct().groupBy("template_id")
    )
    template_stats = docs_by_template.agg(
        F.count("*").alias("documents"), F.min("key").alias("first")
    )
    recurring_templates = template_stats.filter(
        F.col("documents") >= rules.min_documents
    )
    return _skew_safe_join(lines, recurring_templates, "template_id", rules)


def _find_candidate_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the lines whose leaf is large enough to contain a recurring template.

    A line's ``shape`` is its text with whitespace normalized and tokens containing digits masked.
    """
    line, shape = F.col("line"), F.col("shape")
    masked = F.regexp_replace(
        F.regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD), r"\s+", " "
    )
    needs_normalization = line.contains("  ") | line.rlike(r"[0-9\t-\r]")
    lines = docs.select(document_key().alias("key"), "text")
    lines = lines.select(
        "key", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    # Emit the shape from a generator so Spark computes it once instead of once per filter.
    normalized = F.explode(
        F.array(F.trim(F.when(needs_normalization, masked).otherwise(line)))
    )
    lines = lines.select("key", "number", normalized.alias("shape")).filter(shape != "")
    tree_path = [
        _count_fields(shape, " "),
        F.substring_index(shape, " ", rules.leading_tokens),
    ]
    lines = lines.withColumn("leaf", F.xxhash64(*tree_path))
    frequent_leaves = (
        lines.groupBy("leaf").count().filter(F.col("count") >= rules.min_documents)
    )
    candidates = _skew_safe_join(lines, frequent_leaves, "leaf", rules).drop("count")
    return materialize(candidates.withColumn("shape_id", F.xxhash64(shape)), "lines")


def _find_constant_positions(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the ``constants`` of each shape with enough similar lines. Each constant has a token
    position (``place``) and a hash of its leaf, position and token (``field``)."""
    shapes = lines.groupBy("leaf", "shape_id", "shape").count()
    shapes = shapes.withColumn("tokens", _count_fields(F.col("shape"), " "))
    tokens = shapes.select(
        "*", F.posexplode(F.split("shape", " ")).alias("place", "token")
    )
    field_hash = F.xxhash64("leaf", "place", "token").alias("field")
    tokens = tokens.select("shape_id", "count", "tokens", "place", field_hash)
    support = tokens.groupBy("field").agg(F.sum("count").alias("support"))
    tokens = _skew_safe_join(
        tokens, support.filter(F.col("support") >= rules.min_documents), "field", rules
    )
    ranked_tokens = F.sort_array(
        F.collect_list(F.struct("support", "place", "field")), asc=False
    )
    shapes = tokens.groupBy("shape_id", "tokens").agg(ranked_tokens.alias("ballot"))
    min_constants = F.ceil(F.round(F.col("tokens") * rules.similarity, 9)).cast("int")
    shapes = shapes.withColumn(
        "cluster", F.get("ballot", min_constants - 1)["support"]
    ).dropna()
    constants = F.filter(
        "ballot", lambda token: 2 * token["support"] > F.col("cluster")
    )
    constants = F.sort_array(
        F.transform(constants, lambda token: token.dropFields("support"))
    )
    return shapes.select("shape_id", constants.alias("constants"))


def _skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, rules: TemplateRules
) -> DataFrame:
    """Inner join ``df`` to ``lookup_df``, tolerating skewed join keys."""
    value_col = next(name for name in lookup_df.columns if name != join_key)
    return join_numeric_lookup(df, lookup_df, [join_key], rules.broadcast_rows).filter(
        F.isnotnull(value_col)
    )


def _count_fields(text: Column, separator: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(separator))) + 1


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at ``line_numbers``, which must be sorted ascending, from ``text``."""

    def join_remaining_lines(lines: Column) -> Column:
        segments = F.zip_with(
            F.array_prepend(line_numbers, -1),
            F.array_append(line_numbers, F.size(lines)),
            lambda prev_idx, next_idx: F.slice(
                lines, prev_idx + 2, next_idx - prev_idx - 1
            ),
        )
        return F.array_join(F.flatten(segments), "\n")

    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
