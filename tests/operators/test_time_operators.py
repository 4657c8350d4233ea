"""Test as-of joins, next values, sessionization and interval overlaps against brute-force references."""

import random
from datetime import timedelta
from itertools import combinations, groupby, zip_longest

import pytest
from pyspark.sql.functions import lit

from lakeworks.operators.intervals import overlapping_pairs
from lakeworks.operators.timelines import (
    as_of_join,
    merge_sessions,
    build_session_fragments,
    with_next_value,
)
from tests.support.builders import assert_rows, parse_utc, table

pytestmark = pytest.mark.usefixtures("many_tasks")

SCHEMA = "key string, time timestamp"
MINUTE = timedelta(minutes=1)
MAX_GAP = 3 * MINUTE


def generate_random_events(seed: int, count: int = 250) -> list[tuple]:
    """Generate events on whole minutes around the Unix epoch, so exact boundary hits are common."""
    choice = random.Random(seed).choice
    return [
        (choice("aab"), parse_utc("1970-01-01") + choice(range(-300, 300)) * MINUTE)
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "reach", [MAX_GAP, -MAX_GAP, timedelta(0)], ids=["ahead", "back", "same"]
)
def test_as_of_join_matches_nearest_event_within_tolerance(spark, reach):
    left_events = generate_random_events(1)
    right_events = generate_random_events(2)
    expected = []
    for key, time in set(left_events):
        lower, upper = sorted([time, time + reach])
        candidates = [t for k, t in right_events if k == key and lower <= t <= upper]
        expected.append(
            (key, time, min(candidates, key=lambda t: abs(t - time), default=None))
        )
    rows_with_nulls = [(None, parse_utc("1970-01-01")), ("a", None)]
    input_dfs = (
        table(spark, SCHEMA, events + rows_with_nulls)
        for events in (left_events, right_events)
    )
    assert_rows(as_of_join(*input_dfs, ["key"], "time", reach), expected)


def test_with_next_value_respects_key_and_max_gap(spark):
    events = sorted(
        (*event, f"page {n}") for n, event in enumerate(generate_random_events(3))
    )
    expected = [
        (
            *event,
            (
                next_event[2]
                if next_event
                and next_event[0] == event[0]
                and next_event[1] - event[1] <= MAX_GAP
                else None
            ),
        )
        for event, next_event in zip_longest(events, events[1:])
    ]
    events_df = table(spark, f"{SCHEMA}, page string", events)
    assert_rows(with_next_value(events_df, ["key"], "time", "page", MAX_GAP), expected)


def test_tie_break_column_orders_simultaneous_events(spark):
    noon = parse_utc("2024-03-04 12:00")
    events_df = table(
        spark,
        f"{SCHEMA}, page string, n int",
        [("a", noon, "x", 2), ("a", noon, "y", 1)],
    )
    result_df = with_next_value(
        events_df, ["key"], "time", "page", MAX_GAP, tie_break="n"
    )
    assert_rows(result_df.select("page", "successor"), [("y", "x"), ("x", None)])


def test_incremental_sessionization_matches_full_recompute(spark):
    first_batch = generate_random_events(4, 120)
    second_batch = generate_random_events(5, 120)
    expected = []
    for key, events in groupby(
        sorted(first_batch + second_batch), key=lambda event: event[0]
    ):
        sessions = []
        for _, time in events:
            if not sessions or time - sessions[-1][-1] > MAX_GAP:
                sessions.append([])
            sessions[-1].append(time)
        expected += [(key, times[0], times[-1], len(times)) for times in sessions]

    def make_fragments_df(events):
        events_df = table(spark, SCHEMA, events).withColumn("n", lit(1))
        return build_session_fragments(events_df, ["key"], "time", MAX_GAP, ["n"])

    existing_sessions_df = merge_sessions(
        make_fragments_df(first_batch), ["key"], MAX_GAP, ["n"]
    )
    assert_rows(
        merge_sessions(
            existing_sessions_df.union(make_fragments_df(second_batch)),
            ["key"],
            MAX_GAP,
            ["n"],
        ),
        expected,
    )


def test_overlapping_pairs_with_widely_varying_durations(spark):
    choice = random.Random(6).choice
    durations = [MINUTE, 2 * MINUTE, 7 * MINUTE] * 9 + [timedelta(0), -MINUTE]
    durations += [
        timedelta(microseconds=1),
        timedelta(days=3),
        timedelta(days=2_500_000),
    ]
    intervals = [
        (k, f"n{choice(range(150))}", t, t + choice(durations))
        for k, t in generate_random_events(7)
    ]
    max_overlaps = {}
    for a, b in combinations(intervals, 2):
        overlap = (min(a[3], b[3]) - max(a[2], b[2])) // timedelta(microseconds=1)
        if a[0] == b[0] and a[1] != b[1] and overlap > 0:
            pair = (a[0], *sorted([a[1], b[1]]))
            max_overlaps[pair] = max(overlap, max_overlaps.get(pair, 0))
    intervals_df = table(
        spark, "key string, id string, opens timestamp, closes timestamp", intervals * 2
    )
    result_df = overlapping_pairs(intervals_df, ["key"], "id", "opens", "closes")
    assert_rows(result_df, [(*pair, overlap) for pair, overlap in max_overlaps.items()])
