"""Test the temporal blocklist join against a linear scan. All hosts and entries are synthetic."""

import re
from random import Random

from pyspark.sql.functions import lit

from priceloom.llm.url_filter import flag_blocked_captures
from tests.helpers import assert_same_rows, at, make_df, get_physical_plan
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES

ENTRY_SCHEMA = (
    "target string, action string, effective_at timestamp, expires_at timestamp"
)


def run_url_filter(spark, captures, entries):
    def to_timestamp(days):
        return None if days is None else at(days)

    capture_rows = [
        (n, url, to_timestamp(day)) for n, (url, day) in enumerate(captures)
    ]
    captures_df = make_df(
        spark, "n int, url string, fetched_at timestamp", capture_rows
    )
    entry_rows = [
        (target, action, to_timestamp(start), to_timestamp(end))
        for target, action, start, end in entries
    ]
    return flag_blocked_captures(
        captures_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))),
        make_df(spark, f"{ENTRY_SCHEMA}, category string", entry_rows),
    )


def test_most_specific_active_entry_takes_precedence(spark):
    entries = [
        ("Bad.example", "block", 10, None),
        ("bad.example", "block", 10, None),
        ("bad.example", "allow", 10, None),
        ("bad.example", "remove", 20, None),
        ("bad.example", "block", 30, None),
        ("https://bad.example/help/", "allow", None, 15),
        ("0.1", "block", None, None),
        ("[::1]", " BLOCK ", None, 5),
        (None, "block", 0, None),
        ("example", None, 0, None),
    ]
    cases = [
        ("http://bad.example/", 9.99, False, None),
        ("HTTPS://user@www.BAD.example.:8080/a?b#c", 10, True, "bad.example"),
        ("bad.example/help/page", 12, False, "bad.example/help"),
        ("bad.example/helpless", 12, True, "bad.example"),
        ("bad.example/help", 15, True, "bad.example"),
        ("bad.example/help", 15, True, "bad.example"),
        ("bad.example", 20, False, None),
        ("bad.example", None, True, "bad.example"),
        (f"http://{'a.' * 5000}bad.example{'/b' * 50_000}", 31, True, "bad.example"),
        ("http://notbad.example/bad.example", 12, False, None),
        ("http://bad.example@good.example/", 12, False, None),
        ("http://10.0.0.1/", 12, False, None),
        ("http://[::1]:80/", 1, True, "[::1]"),
        ("", 12, False, None),
        (None, None, False, None),
    ]
    result = run_url_filter(spark, [case[:2] for case in cases], entries)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result))
    expected = [(n, *case[2:]) for n, case in enumerate(cases)]
    assert_same_rows(result.select("n", "blocked", "target"), expected)


def test_skewed_host_results_match_linear_scan(spark, as_if_large):
    rng = Random(9)
    # Ordered from most to least specific.
    targets = ["a.hot.example/x", "a.hot.example", "hot.example/x", "hot.example"]
    entries = [
        (
            target,
            rng.choice(["block", "allow", "remove"]),
            day,
            rng.choice([None, day + 3]),
        )
        for target in targets
        for day in rng.sample(range(200), 40)
    ]
    captures = [(rng.choice(targets), rng.randrange(210)) for _ in range(500)]

    def is_blocked(url, day):
        for target in (target for target in targets if target in url):
            history = [
                entry for entry in entries if entry[0] == target and entry[2] <= day
            ]
            _, action, _, end = max(
                history, key=lambda e: e[2], default=(0, "remove", 0, None)
            )
            if action != "remove" and (end is None or day < end):
                return action == "block"
        return False

    expected = [(n, is_blocked(*capture)) for n, capture in enumerate(captures)]
    assert_same_rows(
        run_url_filter(spark, captures, entries).select("n", "blocked"), expected
    )


def test_empty_tables(spark):
    assert [
        row.blocked for row in run_url_filter(spark, [("a.example", 1)], []).collect()
    ] == [False]
    assert run_url_filter(spark, [], [("a.example", "block", 0, None)]).collect() == []
