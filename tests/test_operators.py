"""Tests for the generic operators against hand-computed and brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import collect_multiset, make_df
from tripmart.operators import history, intervals
from tripmart.operators.calendar import calendar, date_spine
from tripmart.operators.columns import ColumnError, normalize_columns
from tripmart.operators.components import find_connected_components
from tripmart.operators.lookup import lookup
from tripmart.operators.merge import merge
from tripmart.operators.profile import profile_text_columns
from tripmart.operators.ranking import deduplicate, rank_descending
from tripmart.operators.sequences import as_of_join, with_previous
from tripmart.operators.uniqueness import get_top_duplicate_keys, summarize_uniqueness


def test_normalize_columns_renames_headers_and_reports_collisions(spark):
    df = spark.range(1).select("id", "id")
    assert normalize_columns(df.toDF(" A B", "Km. (Total)")).columns == [
        "a_b",
        "km._(total)",
    ]
    with pytest.raises(ColumnError, match="'A B' and 'a_b'"):
        normalize_columns(df.toDF("A B", "a_b"))


def test_calendar_date_range_and_attributes(spark):
    days = {row.sk_data: row for row in calendar(spark).collect()}
    assert len(days) == 14_976
    assert sum(day.fim_de_semana for day in days.values()) == 4_280
    assert days[20000101][1:] == (
        date(2000, 1, 1),
        2000,
        1,
        1,
        52,
        6,
        True,
        1,
        31,
        "01/2000",
    )
    assert days[20000229][5:] == (9, 2, False, 1, 29, "02/2000")
    assert days[20210103][5:] == (53, 7, True, 1, 31, "01/2021")
    assert days[20401231][5:] == (1, 1, False, 4, 31, "12/2040")
    assert date_spine(spark, date(2025, 1, 2), date(2025, 1, 1)).isEmpty()


@pytest.mark.parametrize("hot_share", [0.0, 0.1, 1.0])
def test_lookup_returns_each_input_row_once(spark, join_mode, hot_share):
    rng = random.Random(1)
    rows = [
        (rng.choice([1, 1, 1, 2, 3, 4, 5, None]), rng.choice("aab")) for _ in range(200)
    ]
    names_by_key = {
        (1, "a"): "hot",
        (3, "b"): "cold",
        (4, "a"): None,
        (9, "a"): "unused",
    }
    lookup_rows = [(*key, name) for key, name in names_by_key.items()] + [
        (None, "a", "never")
    ]
    joined_df = lookup(
        make_df(spark, "k int, j string", rows),
        make_df(spark, "k int, j string, name string", lookup_rows),
        ["k", "j"],
        hot_share=hot_share,
    )
    assert collect_multiset(joined_df) == collect_multiset(
        (*row, names_by_key.get(row)) for row in rows
    )


def test_merge_upserts_and_conditionally_deletes(spark, join_mode):
    target_rows = [
        (1, "old", True),
        (1, "twin", False),
        (2, "old", None),
        (3, "goes", False),
    ]
    target_rows += [
        (4, "guarded", True),
        (5, "undecided", None),
        (None, "no key", False),
    ]
    target_df = make_df(spark, "k int, name string, guard boolean", target_rows)
    source_df = make_df(
        spark, "name string, k bigint", [("new", 1), (None, 2), ("add", 6), ("n", None)]
    )

    merged_df = merge(target_df, source_df, ["k"], delete_when=~F.col("guard"))
    expected = [(1, "new", True), (1, "new", False), (2, None, None), *target_rows[4:6]]
    expected += [(6, "add", None), (None, "n", None)]
    assert merged_df.dtypes == target_df.dtypes
    assert collect_multiset(merged_df) == collect_multiset(expected)
    assert collect_multiset(merge(target_df, source_df, ["k"])) == collect_multiset(
        [*expected, target_rows[3], target_rows[6]]
    )


def test_deduplication_keeps_whole_rows(spark):
    rows = [(1, 5, None, "a"), (1, 5, "x", "z"), (1, 4, "a", "a"), (None, 1, "b", "b")]
    df = make_df(spark, "k int, version int, a string, position string", rows * 2)
    assert collect_multiset(
        deduplicate(df, ["k"], [F.desc("version")])
    ) == collect_multiset([rows[1], rows[3]])
    assert collect_multiset(deduplicate(df.select("k"), ["k"])) == collect_multiset(
        [(1,), (None,)]
    )


def test_ties_share_a_rank(spark, join_mode):
    df = make_df(spark, "k string, n int", [("a", 5), ("a", 5), ("a", 2), ("b", 2)])
    expected = [("a", 5, 12, 1), ("a", 5, 12, 1), ("a", 2, 12, 3), ("b", 2, 2, 1)]
    assert collect_multiset(rank_descending(df, ["k"], "n")) == collect_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("values", "verdict", "evidence"),
    [
        ([], (0, 0, True), []),
        ([1, 2, None], (3, 3, True), []),
        ([1, None, None], (3, 2, False), [(1, None, 2)]),
        ([None, None, 3, 3, 2, 2, 1, 1, 1], (9, 4, False), [(1, 1, 3), (2, 2, 2)]),
    ],
)
def test_uniqueness_summary_and_top_duplicate_keys(spark, values, verdict, evidence):
    df = make_df(spark, "k int", [(value,) for value in values])
    assert collect_multiset(summarize_uniqueness(df, ["k"])) == collect_multiset(
        [verdict]
    )
    assert collect_multiset(get_top_duplicate_keys(df, ["k"], 2)) == collect_multiset(
        evidence
    )


def test_profile_handles_null_columns_and_empty_tables(spark):
    df = make_df(
        spark, "`a.b` string, c string, n int", [("y", None, 1), ("", None, 2)]
    )
    expected = [("a.b", 2, 0, 2, 0, 1, "", 1), ("c", 2, 2, 1, None, None, None, 0)]
    assert collect_multiset(profile_text_columns(df)) == collect_multiset(expected)
    expected_empty = [(name, 0, 0, 0, None, None, None, 0) for name in ("a.b", "c")]
    assert collect_multiset(profile_text_columns(df.limit(0))) == collect_multiset(
        expected_empty
    )


def test_with_previous_finds_previous_row_across_empty_buckets(spark):
    times = sorted(random.Random(2).sample(range(-200, 200), 40))
    df = make_df(
        spark, "k string, t int, v int", [(k, t, -t) for k in "ab" for t in times]
    )
    lagged_df = with_previous(df, ["k"], "t", F.floor(F.col("t") / 10), ["v"])
    previous_values = [None, *(-t for t in times)]
    expected = [(k, t, v) for k in "ab" for t, v in zip(times, previous_values)]
    assert collect_multiset(
        lagged_df.select("k", "t", "previous.v")
    ) == collect_multiset(expected)


def test_as_of_join_picks_last_event_on_timestamp_tie(spark):
    df = make_df(
        spark, "k string, t int", [("a", 1), ("a", 2), ("a", 9), ("b", 9), (None, 9)]
    )
    events_df = make_df(
        spark, "k string, t int, n int", [("a", 2, 1), ("a", 2, 2), ("a", 10, 3)]
    )
    joined_df = as_of_join(df, events_df, ["k"], "t", "n").select("k", "t", "event.n")
    expected = [
        ("a", 1, None),
        ("a", 2, 2),
        ("a", 9, 2),
        ("b", 9, None),
        (None, 9, None),
    ]
    assert collect_multiset(joined_df) == collect_multiset(expected)


def test_change_feed_replay_reconstructs_every_snapshot(spark, join_mode):
    rng = random.Random(3)
    snapshots = {
        f"2025-01-{day:02d}T00-00-00Z": {
            key: rng.choice(["x", "y", None])
            for key in rng.sample(range(6), rng.randrange(6))
        }
        for day in range(1, 13)
    }
    rows = [
        (run_id, *entry)
        for run_id, snapshot in snapshots.items()
        for entry in snapshot.items()
    ]
    rows += [(run_id, None, "no key") for run_id in snapshots]
    feed_df = history.build_change_feed(
        make_df(spark, "run_id string, k int, v string", rows), "k", "v"
    )

    changes, state = feed_df.collect(), {}
    for run_id, snapshot in snapshots.items():
        for change in (change for change in changes if change.run_id == run_id):
            assert (change.k in state) == (change.change != history.INSERT)
            assert state.pop(change.k, None) == change.old
            assert change.change != history.UPDATE or change.old != change.new
            if change.change != history.DELETE:
                state[change.k] = change.new
        assert state == snapshot


@pytest.fixture(scope="module")
def spans():
    """Return random intervals, including duplicate, empty, adjacent, long and negative-time cases."""
    rng = random.Random(4)
    starts = [5 * rng.randrange(-60, 60) for _ in range(90)]
    rows = [
        (
            rng.choice("ab"),
            rng.choice("xyz"),
            start,
            start + rng.choice([0, 5, 5, 10, 11, 70]),
        )
        for start in starts
    ]
    return rows + rows[:10]


INTERVAL_SCHEMA = "k string, label string, start bigint, end bigint"


@pytest.mark.parametrize("bucket", [7, 1000])
def test_overlapping_pairs_match_brute_force(spark, spans, bucket):
    distinct_spans = sorted(
        {(k, start, end) for k, _, start, end in spans if end > start}
    )
    expected = [
        (*a, *b[1:])
        for a, b in combinations(distinct_spans, 2)
        if a[0] == b[0] and b[1] < a[2]
    ]
    assert collect_multiset(
        intervals.find_overlapping_pairs(
            make_df(spark, INTERVAL_SCHEMA, spans), "k", bucket
        )
    ) == collect_multiset(expected)


@pytest.mark.parametrize("gap", [0, 10])
def test_sessionize_matches_brute_force(spark, spans, gap):
    sessions = []
    for span in sorted(spans, key=lambda span: (span[0], span[2])):
        current = sessions[-1] if sessions else []
        if (
            current
            and current[0][0] == span[0]
            and span[2] <= max(other[3] for other in current) + gap
        ):
            current.append(span)
        else:
            sessions.append([span])
    expected = [
        (keys[0], min(starts), max(ends), len(keys), len(set(labels)))
        for keys, labels, starts, ends in (zip(*session) for session in sessions)
    ]
    assert collect_multiset(
        intervals.sessionize(make_df(spark, INTERVAL_SCHEMA, spans), "k", gap, "label")
    ) == collect_multiset(expected)


def test_peak_concurrency_matches_brute_force(spark, spans):
    expected = []
    for key in "ab":
        key_spans = [span[1:] for span in spans if span[0] == key]
        covered = {
            (t, label) for label, start, end in key_spans for t in range(start, end)
        }
        active_counts = Counter(sorted(t for t, _ in covered))
        peak_time, peak_count = active_counts.most_common(1)[0]
        expected.append(
            (key, len({label for _, label in covered}), peak_count, peak_time)
        )
    peaks_df = intervals.peak_concurrency(
        make_df(spark, INTERVAL_SCHEMA, spans), ["k"], "label"
    )
    assert collect_multiset(peaks_df) == collect_multiset(expected)


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(5).sample(range(100), 100)
    edges = [
        (node, f"link {i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(node, "hub") for node in range(200, 500)] + [
        (600, None),
        (601, None),
        (7, None),
    ]
    components_df = find_connected_components(
        make_df(spark, "member int, link string", edges), "member", "link"
    )
    expected = [
        (node, link, 0 if node < 100 else 200 if node < 500 else node)
        for node, link in edges
    ]
    assert collect_multiset(components_df) == collect_multiset(expected)
