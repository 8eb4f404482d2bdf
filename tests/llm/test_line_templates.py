"""Tests for template-based line deduplication. All log lines and names are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_multiset, get_executed_plan, collect_dicts, settings
from tripmart.llm.line_templates import (
    TemplateRules,
    drop_recurring_lines,
    find_recurring_templates,
)


def make_page(doc_id):
    author = generate_text(doc_id, 1, "bb")
    lines = [
        f"Posted by {author} in the forum on day {doc_id}",
        generate_text(doc_id, 30),
        "",
        " All rights\treserved.\r" if doc_id % 2 else "All rights reserved.",
        f"Posted by {generate_text(doc_id + 100, 7)}",
        *["Seen in only four documents"] * (2 if doc_id < 4 else 0),
    ]
    return "\n".join(lines)


def brute_force_line_dedup(rows, rules):
    def extract_fields(line):
        tokens = [
            "<*>" if re.search("[0-9]", token) else token for token in words_of(line)
        ]
        leaf_key = (len(tokens), *tokens[: rules.leading_tokens])
        return [(leaf_key, pos, token) for pos, token in enumerate(tokens)]

    def get_template(line):
        supports = sorted(
            (support[field] for field in extract_fields(line)), reverse=True
        )
        cluster_size = (
            supports
            and supports[math.ceil(round(len(supports) * rules.similarity, 9)) - 1]
        )
        if not supports or cluster_size < rules.min_documents:
            return None
        min_support = max(rules.min_documents, cluster_size // 2 + 1)
        return tuple(
            field for field in extract_fields(line) if support[field] >= min_support
        )

    lines = [(doc_id, line) for doc_id, text in rows for line in text.split("\n")]
    support = Counter(field for _, line in lines for field in extract_fields(line))
    doc_ids_by_template = defaultdict(set)
    for doc_id, line in lines:
        doc_ids_by_template[get_template(line)].add(doc_id)
    first_doc_ids = {
        key: min(ids)
        for key, ids in doc_ids_by_template.items()
        if key and len(ids) >= rules.min_documents
    }
    for doc_id, text in rows:
        remaining_lines = [
            line
            for line in text.split("\n")
            if first_doc_ids.get(get_template(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(remaining_lines), text.count("\n") + 1, text.count(
            "\n"
        ) + 1 - len(remaining_lines)


def test_templates_replace_variable_fields_with_wildcards(spark):
    docs = make_documents_df(
        spark, [(doc_id, make_page(doc_id)) for doc_id in range(12)]
    )
    assert dict(find_recurring_templates(docs).collect()) == {
        "Posted by <*> in the forum on day <*>": 12,
        "All rights reserved.": 12,
    }


def test_keep_first_false_drops_all_boilerplate_and_preserves_edge_cases(spark):
    rows = [(doc_id, make_page(doc_id)) for doc_id in range(12)] + [
        (None, "All rights reserved.")
    ] * 2
    docs = with_conflicting_columns(
        make_documents_df(spark, rows + make_edge_case_rows())
    )
    cleaned_df = drop_recurring_lines(docs, keep_first=False)
    actual = collect_dicts(cleaned_df)
    assert_columns_preserved(actual, "n_dropped")
    expected = [
        (doc_id, re.sub(r"(?m)^.*(forum|rights).*\n?", "", text))
        for doc_id, text in rows
    ]
    assert collect_multiset(
        (row["doc_id"], row["text"]) for row in actual
    ) == collect_multiset(expected + make_edge_case_rows())
    assert {
        row["n_lines"] for row in actual if not row["text"] and not row["n_dropped"]
    } == {0}
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(cleaned_df))


def test_matches_brute_force_on_random_lines_without_broadcast(spark):
    rng = random.Random(3)

    def generate_line():
        return " ".join(
            rng.choices(
                ["a", "a", "a", "b", "c", "7", "x9", *"defgh"], k=rng.randint(1, 7)
            )
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 20))))
        for doc_id in range(200)
    ]
    rules = TemplateRules(min_documents=3, broadcast_rows=0)
    expected = list(brute_force_line_dedup(rows, rules))
    assert 200 < sum(row[3] for row in expected) < 1500
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert collect_multiset(
            drop_recurring_lines(make_documents_df(spark, rows), rules)
        ) == collect_multiset(expected)


def test_handles_empty_input(spark):
    assert drop_recurring_lines(make_documents_df(spark, [])).collect() == []
