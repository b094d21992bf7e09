"""Test point-in-time URL filtering against a Python reference. All sites and lists are synthetic."""

import random
from datetime import datetime, timedelta

from fleetmart.llm.url_filter import apply_url_filter, validity_intervals
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows

LIST_ENTRY_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"


def day(offset: int | None) -> datetime | None:
    return None if offset is None else datetime(2024, 1, 1) + timedelta(offset)


def make_filter_lists_df(spark, entries: list):
    return spark.createDataFrame(
        [(*e[:3], day(e[3]), day(e[4])) for e in entries], LIST_ENTRY_SCHEMA
    )


def run_url_filter(spark, captures: list, entries: list) -> list:
    rows = [(i, url, day(fetch_day)) for i, (url, fetch_day) in enumerate(captures)]
    captures_df = add_conflicting_columns(
        spark.createDataFrame(rows, "place int, url string, fetched_at timestamp")
    )
    return sorted(
        apply_url_filter(captures_df, make_filter_lists_df(spark, entries)).collect()
    )


def test_builds_validity_intervals_from_list_entries(spark):
    entries = [
        ("l", "HTTP://Bad.Example./x//", "block", 1, None),
        ("l", "bad.example/x", "block", 1, 2),
        ("l", "bad.example/x", "remove", 5, None),
        ("l", "bad.example/x", "block", 5, None),
        ("l", "bad.example/x", "ALLOW", 7, 9),
        ("l", "bad.example/x", "block", 12, 11),
        (None, "open.example", "block", 3, None),
        ("l", None, "block", 1, None),
        ("l", "a.example", "shrug", 1, None),
        ("l", "a.example", "block", None, None),
    ]
    expected = [
        ("l", "bad.example/x", "block", day(1), day(5)),
        ("l", "bad.example/x", "allow", day(7), day(9)),
        (None, "open.example", "block", day(3), None),
    ]
    assert_same_rows(validity_intervals(make_filter_lists_df(spark, entries)), expected)


def test_applies_most_specific_entry_active_at_fetch_time(spark):
    entries = [
        ("spam", "bad.example", "block", 10, 20),
        ("appeals", "bad.example/ok", "allow", 15, None),
        ("spam", "[::1]", "block", 0, None),
    ]
    cases = {
        ("https://bad.example/", 9): False,
        ("https://bad.example/", 10): True,
        ("https://bad.example/", 20): False,
        (" HTTPS://me:pw@WWW.Bad.Example.:8080/a?b#c", 12): True,
        ("https://bad.example@good.example/bad.example", 12): False,
        ("https://notbad.example/", 12): False,
        ("bad.example/ok/page", 14): True,
        ("bad.example/./%6Fk/page", 15): False,
        ("bad.example/ok/../page", 15): True,
        ("bad.example/ok/a/%2E%2e/../page", 15): True,
        ("bad.example/../../a/../ok/page", 15): False,
        ("bad.example/ok/.../page", 15): False,
        ("bad.example/okay/100%", 15): True,
        ("http://[::1]:80/", 1): True,
        ("http://" + "a." * 5000 + "bad.example" + "/b" * 5000, 12): True,
        ("https://bad.example/", None): False,
        (None, 12): False,
        ("", 12): False,
    }
    actual = run_url_filter(spark, list(cases) * 2, entries)
    assert [row.blocked for row in actual] == list(cases.values()) * 2
    assert_conflicting_columns_preserved(actual)


def test_matches_reference_with_skewed_hosts_and_frequent_list_updates(
    spark, as_if_huge
):
    rng = random.Random(0)
    patterns = [
        "example",
        "hot.example",
        "hot.example/a",
        "w.hot.example",
        "cold.example/a/b",
    ]
    actions = ["block", "allow", "remove"]
    entries = [
        (
            rng.choice("xy"),
            rng.choice(patterns),
            rng.choice(actions),
            start_day,
            end_day,
        )
        for start_day in range(80)
        for end_day in [rng.choice([None, start_day + 4])]
    ]
    hosts = ["hot.example", "hot.example", "w.hot.example", "cold.example"]
    paths = ["", "/a", "/a/b"]
    captures = [
        (rng.choice(hosts) + rng.choice(paths), rng.randrange(85)) for _ in range(400)
    ]

    def reference_url_filter(url: str, fetch_day: int) -> tuple:
        host, _, path = f"{url}/".partition("/")
        active_matches = []
        latest_entries = {
            entry[:2]: entry for entry in entries if entry[3] <= fetch_day
        }
        for name, pattern, action, start_day, end_day in latest_entries.values():
            domain, _, path_prefix = f"{pattern}/".partition("/")
            is_match = f".{host}".endswith(f".{domain}") and path.startswith(
                path_prefix
            )
            if (
                is_match
                and action != "remove"
                and (end_day is None or fetch_day < end_day)
            ):
                active_matches.append(
                    (
                        len(domain),
                        len(path_prefix),
                        action == "allow",
                        start_day,
                        name,
                        pattern,
                    )
                )
        *_, is_allowed, start_day, name, pattern = max(
            active_matches, default=(True, None, None, None)
        )
        return not is_allowed, name, pattern, day(start_day)

    actual = run_url_filter(spark, captures, entries)
    assert [tuple(row[-4:]) for row in actual] == [
        reference_url_filter(*capture) for capture in captures
    ]


def test_handles_empty_filter_lists_and_empty_captures(spark):
    assert [row.blocked for row in run_url_filter(spark, [("a.example", 1)], [])] == [
        False
    ]
    assert run_url_filter(spark, [], [("l", "a.example", "block", 1, None)]) == []
