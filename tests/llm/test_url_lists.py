"""Test validity intervals and the as-of join against hand-computed results and a change log replay."""

import random
from datetime import date, timedelta

import pytest

from lakeworks.llm.url_lists import flag_blocked_captures, build_validity_intervals
from lakeworks.session import setting
from tests.llm.support import with_conflicting_columns
from tests.support.builders import assert_rows, parse_utc, table


def day(day_of_month):
    return date(2024, 1, day_of_month)


def entries(spark, *rows):
    schema = "list_name string, pattern string, action string, listed_on date"
    return table(spark, schema, list(rows))


def make_captures_df(spark, rows):
    return table(spark, "url string, fetched_at timestamp", rows)


def test_builds_validity_intervals_from_change_history(spark):
    actions = {
        1: "remove",
        2: "block",
        3: " Block",
        5: "allow",
        7: "remove",
        9: "block",
    }
    history = [("spam", "a.example", action, day(n)) for n, action in actions.items()]
    same_day_entry = ("spam", "HTTP://*.A.example./", "remove", day(9))
    invalid_entries = [
        ("spam", None, "block", day(1)),
        ("spam", "/path", "block", day(1)),
    ]
    invalid_entries += [
        ("spam", "a.example", "mute", day(4)),
        ("spam", "a.example", "remove", None),
    ]
    null_list_entry = (None, "a.example/x//y/", "block", day(4))
    expected = [
        ("spam", "a.example", "block", day(2), day(5)),
        ("spam", "a.example", "allow", day(5), day(7)),
        ("spam", "a.example", "block", day(9), None),
        (None, "a.example/x/y", "block", day(4), None),
    ]
    assert_rows(
        build_validity_intervals(
            entries(
                spark, *history * 2, same_day_entry, *invalid_entries, null_list_entry
            )
        ),
        expected,
    )


def test_interval_start_is_inclusive_and_end_is_exclusive(spark):
    entries_df = entries(
        spark, ("x", "example", "block", day(2)), ("x", "example", "remove", day(4))
    )
    blocked_by_time = {
        "01 23:59:59.999999": False,
        "02": True,
        "03 23:59:59.999999": True,
        "04": False,
    }
    expected = [
        ("http://a.example", parse_utc(f"2024-01-{time}"), blocked)
        for time, blocked in blocked_by_time.items()
    ]
    flagged_df = flag_blocked_captures(
        make_captures_df(spark, [row[:2] for row in expected]), entries_df
    )
    assert_rows(flagged_df.select("url", "fetched_at", "blocked"), expected)
    plan = flagged_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "NestedLoop" not in plan


def test_url_variants_cause_no_false_negatives_or_positives(spark):
    patterns = ["bad.example", "ok.example/a b/c", "[2001:db8::1]"]
    entries_df = entries(
        spark, *(("x", pattern, "block", day(1)) for pattern in patterns)
    )
    blocked_urls = [
        "HTTPS://user:pw@WWW.Bad.Example.:8080/x",
        " bad.example",
        "//bad.example?q#f",
    ]
    blocked_urls += [
        "http://bad.example\\@ok.example",
        "http://ok.example//a%20b/./x/../c/d?q",
    ]
    blocked_urls += [
        "http://[2001:DB8::1]:80/",
        f"http://{'a.' * 5_000}bad.example/{'b/' * 5_000}%",
    ]
    allowed_urls = [
        "http://notbad.example",
        "http://bad.example.org",
        "http://bad.example@ok.example",
    ]
    allowed_urls += [
        "http://ok.example/a b/cd",
        "http://ok.example/?u=//bad.example",
        "",
        "://",
        None,
    ]
    rows = [
        (url, parse_utc("2024-01-05")) for url in [*blocked_urls * 2, *allowed_urls]
    ] + [("bad.example", None)]
    flagged_df = flag_blocked_captures(
        with_conflicting_columns(make_captures_df(spark, rows)), entries_df
    )
    expected = [(url, url in blocked_urls, "foreign", "foreign") for url, _ in rows]
    assert_rows(flagged_df.select("url", "blocked", "host", "_salt"), expected)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_blocked_flags_match_change_log_replay(spark, many_tasks, broadcast_limit):
    rng = random.Random(5)
    hosts = ["example", "a.example", "m.a.example", "b.example"]
    paths = ["", "/p", "/p/q", "/r"]
    actions = ["remove", "allow", "block"]
    changes = sorted(
        (
            day(rng.randint(2, 12)),
            rng.randrange(3),
            *map(rng.choice, ("xy", hosts, paths)),
        )
        for _ in range(70)
    )
    expected = []
    for hours in range(0, 14 * 24):
        host, path = rng.choice([*hosts, *["m.a.example"] * 4]), rng.choice(paths)
        fetched_at = parse_utc("2024-01-01") + timedelta(hours=hours)
        latest_actions = {
            tuple(rule): action
            for listed_on, action, *rule in changes
            if listed_on <= fetched_at.date()
        }
        matching_rules = [
            (len(domain), len(prefix), action, list_name, domain + prefix)
            for (list_name, domain, prefix), action in latest_actions.items()
            if action and f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, action, list_name, rule = max(matching_rules, default=(0, None, None))
        expected.append(
            (
                f"http://{host}{path}",
                fetched_at,
                action == 2,
                len(matching_rules),
                list_name,
                rule,
            )
        )

    entries_df = entries(
        spark,
        *(
            (list_name, h + p, actions[a], listed_on)
            for listed_on, a, list_name, h, p in changes
        ),
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        flagged_df = flag_blocked_captures(
            make_captures_df(spark, [row[:2] for row in expected]), entries_df
        )
        assert_rows(flagged_df.drop("valid_from", "valid_to"), expected)


def test_handles_empty_inputs(spark):
    capture = ("http://a.example/x", parse_utc("2024-01-05"))
    unmatched_df = flag_blocked_captures(
        make_captures_df(spark, [capture]), entries(spark)
    )
    assert_rows(unmatched_df, [(*capture, False, 0, None, None, None, None)])
    entries_df = entries(spark, ("x", "a.example", "block", day(1)))
    assert_rows(flag_blocked_captures(make_captures_df(spark, []), entries_df), [])
