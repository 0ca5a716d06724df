"""Tests for the as-of join of captures with timestamped URL list entries. All hosts are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from larder.llm.url_lists import flag_blocked_captures, build_validity_intervals
from tests.llm.corpus import collect_all, make_documents_df, same_rows

CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz"
ENTRIES_SCHEMA = "listed string, verdict string, dated timestamp_ntz"


def day(offset: float) -> datetime:
    return datetime(2024, 3, 1) + timedelta(days=offset)


LIST_ENTRIES = [
    ("bad.test", "block", day(1)),
    ("BAD.test.", " Block", day(2)),
    ("bad.test", "remove", day(5)),
    ("bad.test", "allow", day(8)),
    ("bad.test", "block", day(8)),
    ("https://bad.test/open/", "allow", day(3)),
    (None, "block", day(0)),
    ("test", None, day(0)),
    ("test", "frown", day(0)),
    ("test", "block", None),
]
EXPECTED = [
    ("http://bad.test/", day(1) - timedelta(microseconds=1), False),
    ("http://bad.test/", day(1), True),
    ("http://bad.test/", day(5), False),
    ("http://bad.test/", datetime(9999, 1, 1), True),
    ("HTTPS://user:pw@WWW.Bad.Test.:8080/a?b#c", day(4), True),
    ("http://notbad.test/", day(4), False),
    ("http://bad.test@good.test/bad.test?u=http://bad.test", day(4), False),
    ("bad.test/open/page", day(2), True),
    ("bad.test/open/page", day(3), False),
    ("bad.test/opened", day(3), True),
    ("http://" + "a." * 20_000 + "bad.test" + "/b" * 20_000, day(4), True),
    ("http://bad.test/", None, False),
    ("", day(4), False),
    (None, day(4), False),
]


def make_random_history() -> tuple[list[tuple], list[tuple]]:
    """Generate entries and captures skewed toward one site, with timestamps microseconds to decades apart."""
    rng = random.Random(0)
    hosts = ["hot.test"] * 6 + ["a.hot.test", "b.a.hot.test", "cold.test"]
    paths = ["", "", "/x", "/x/y"]
    timestamps = [
        day(rng.uniform(-1, 1) * 10 ** rng.uniform(-10, 4.5)) for _ in range(150)
    ]

    def make_random_url() -> str:
        return rng.choice(hosts) + rng.choice(paths)

    entries = [
        (
            make_random_url(),
            rng.choice(["block", "allow", "remove"]),
            rng.choice(timestamps),
        )
        for _ in range(300)
    ]
    return entries, [
        (page_id, make_random_url(), rng.choice(timestamps)) for page_id in range(400)
    ]


def reference_lookup(
    entries: list[tuple], url: str, fetched_at: datetime
) -> tuple[bool, int, str | None]:
    latest_actions, (host, _, path) = {}, url.partition("/")
    for pattern, action, effective_at in sorted(
        entries, key=lambda row: (row[2], ["remove", "allow", "block"].index(row[1]))
    ):
        domain, _, path_prefix = pattern.partition("/")
        if (
            effective_at <= fetched_at
            and f".{host}".endswith(f".{domain}")
            and path.startswith(path_prefix)
        ):
            latest_actions[len(domain), len(path_prefix), pattern] = action
    active = sorted(
        (key, action) for key, action in latest_actions.items() if action != "remove"
    )
    return (
        (active[-1][1] == "block", len(active), active[-1][0][2])
        if active
        else (False, 0, None)
    )


@pytest.fixture(scope="module")
def found(spark):
    def make_entries_df(rows: list[tuple]):
        entries = make_documents_df(spark, rows, ENTRIES_SCHEMA).drop(
            "pattern", "action"
        )
        return entries.withColumnsRenamed({"listed": "pattern", "verdict": "action"})

    def flag_captures(entries: list[tuple], captures: list[tuple]):
        return flag_blocked_captures(
            make_documents_df(spark, captures, CAPTURES_SCHEMA),
            make_entries_df(entries),
        )

    captures = [(None, url, fetched_at) for url, fetched_at, _ in EXPECTED] * 2
    return collect_all(
        spark,
        large=True,
        intervals=lambda: build_validity_intervals(make_entries_df(LIST_ENTRIES)),
        written=lambda: flag_captures(LIST_ENTRIES * 2, captures),
        random=lambda: flag_captures(*make_random_history()),
        no_list=lambda: flag_captures([], captures),
        no_captures=lambda: flag_captures(LIST_ENTRIES, []),
    )


def test_builds_validity_intervals_from_entries(found):
    expected = [
        ("bad.test", "block", day(1), day(5)),
        ("bad.test", "block", day(8), None),
    ]
    assert same_rows(
        found["intervals"], [*expected, ("bad.test/open", "allow", day(3), None)]
    )


def test_handles_interval_boundaries_lookalike_urls_nulls_and_duplicates(found):
    assert same_rows(
        ((row.url, row.fetched_at, row.blocked) for row in found["written"]),
        EXPECTED * 2,
    )


def test_skewed_site_with_long_history_matches_brute_force(found):
    entries, captures = make_random_history()
    expected = [
        (page_id, *reference_lookup(entries, url, fetched_at))
        for page_id, url, fetched_at in captures
    ]
    assert same_rows(
        (
            (row.page_id, row.blocked, row.n_active, row.pattern)
            for row in found["random"]
        ),
        expected,
    )


def test_empty_tables(found):
    assert [row.blocked for row in found["no_list"]] == [False] * 2 * len(EXPECTED)
    assert found["no_captures"] == []
