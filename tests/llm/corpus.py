"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import NOW, make_df

SYLLABLES = {
    "aa": "ka ta ma ki lo nu sa ri pe yo".split(),
    "bb": "sch ung ver ein ach zü ber gen öt pf".split(),
    "cc": "ст ра но ви ко ль ше ду зя мы".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "12 345 !?",
    " leading  and\ttrailing \n",
    "no break em\x1cfs\x85nel sep",
    "İstanbul ΣΟΦΟΣ é ﬁ 漢字 🙂🙂 \x00 ▁mark <|endoftext|>",
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "block body key original others root value count line shape leaf place score lang_pred simhash "
    "ids n_words n_removed n_dropped kept spans band_low log_perplexity pieces offset position"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    """Generate one line of synthetic words. Texts from different seeds share no long substring."""
    rng = random.Random(f"{language}{seed}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering ``EDGE_CASE_TEXTS``, a very long text, duplicate rows and ids, and null ids."""
    duplicate_text = generate_text(-1, 60)
    return [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(-2, 30_000)], first_id),
        *[(-7, duplicate_text)] * 2,
        (-7, generate_text(-3, 60)),
        (None, duplicate_text),
        (None, generate_text(-4, 60)),
        (2**62, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and ``extra_schema``, coalesced to three partitions."""
    return make_df(
        spark, f"doc_id long, text string{extra_schema and ', '}{extra_schema}", rows
    ).coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMNS`` to ``docs``, plus a struct column with a dot in its name."""
    nested = F.struct(
        F.lit(NOW).alias("at"), F.create_map(F.lit(1), F.lit([2.5])).alias("map")
    )
    return docs.select(
        "*",
        *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS),
        nested.alias("a.b"),
    )


def assert_columns_preserved(rows: list[dict], *output_cols: str) -> None:
    """Assert that columns added by ``with_conflicting_columns`` are unchanged, except ``output_cols``."""
    passthrough_cols = set(CONFLICTING_COLUMNS) - set(output_cols)
    assert rows and all(row[name] == name for row in rows for name in passthrough_cols)
    assert all(row["a.b"] == {"at": NOW, "map": [(1, [2.5])]} for row in rows)
