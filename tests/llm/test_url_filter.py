"""Test the point-in-time URL list join against a reference that replays changes per capture."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from gablemark.llm.url_filter import (
    CHANGES_SCHEMA,
    address_of,
    filter_urls,
    build_validity_intervals,
)
from tests.helpers import evaluate_column_function, records, table
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES

CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz"
ACTIONS_BY_STRICTNESS = ["remove", "allow", "block"]


def at(hours: float | None) -> datetime | None:
    return None if hours is None else datetime(2025, 3, 8) + timedelta(hours=hours)


def change(pattern, action, hours, expires=None, list_name="main") -> dict:
    timestamps = {"changed_at": at(hours), "expires_at": at(expires)}
    return {"list_name": list_name, "pattern": pattern, "action": action, **timestamps}


def run_url_filter(spark, captures: list[tuple], changes: list[dict]) -> list[dict]:
    rows = [
        {"page_id": page_id, "url": url, "fetched_at": at(hours)}
        for page_id, url, hours in captures
    ]
    pages_df = table(spark, CAPTURES_SCHEMA, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clash"))
    )
    return records(
        filter_urls(pages_df, table(spark, CHANGES_SCHEMA, changes)).orderBy("page_id")
    )


def reference_active_entries(
    address: str, as_of: datetime, changes: list[dict]
) -> list[dict]:
    def get_expiry(entry: dict) -> datetime:
        return entry["expires_at"] or datetime.max

    def matches_address(pattern: str) -> bool:
        (host, _, path), (domain, _, prefix) = (
            f"{a}/".partition("/") for a in (address, pattern)
        )
        return f".{host}".endswith(f".{domain}") and path.startswith(prefix)

    history = [
        e for e in changes if e["changed_at"] <= as_of and matches_address(e["pattern"])
    ]
    history.sort(
        key=lambda e: (
            e["changed_at"],
            ACTIONS_BY_STRICTNESS.index(e["action"]),
            get_expiry(e),
        )
    )
    latest = {
        (entry["list_name"], entry["pattern"]): entry for entry in history
    }.values()
    return [
        entry
        for entry in latest
        if entry["action"] != "remove" and as_of < get_expiry(entry)
    ]


def test_normalizes_urls(spark):
    expected = {
        " HTTPS://me:x@WWW.Site.example.:8080//A/b/?q=/x#top": "www.site.example/a/b",
        "site.example/path/": "site.example/path",
        "//site.example?to=me@other.example": "site.example",
        "http://[2001:db8::1]:80/": "[2001:db8::1]",
        **dict.fromkeys(["http:///path", "/path", "", None]),
    }
    assert evaluate_column_function(spark, address_of, expected) == expected


def test_builds_validity_intervals_from_changes(spark):
    changes = [
        *[change("a.example", "block", 0)] * 2,
        change("A.example/", "remove", 5),
        change("a.example", "allow", 50, expires=60),
        change("a.example", "remove", 70),
        change("a.example", "block", 70),
        change("b.example", "block", 9, expires=9),
        change(None, "block", 1),
        change("a.example", None, 2),
        change("a.example", "block", None),
    ]
    intervals_df = build_validity_intervals(
        table(spark, CHANGES_SCHEMA, changes)
    ).orderBy("valid_from")
    actual = [
        (row["action"], row["valid_from"], row["valid_to"])
        for row in records(intervals_df)
    ]
    assert actual == [
        ("block", at(0), at(5)),
        ("allow", at(50), at(60)),
        ("block", at(70), None),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_captures_join_entries_active_at_fetch_time(spark, set_conf, broadcast_limit):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng = random.Random(0)

    def random_address() -> str:
        host = rng.choice(["", "", "", "a.", "s", "b.a."]) + "hot.example"
        return host + rng.choice(["", "", "/x", "/xy", "/x/y"])

    changes = [
        change(
            random_address(),
            rng.choice(ACTIONS_BY_STRICTNESS),
            hours,
            rng.choice([None, hours + 7]),
            name,
        )
        for name in ("first", "second")
        for hours in rng.choices(range(10, 150), k=80)
    ]
    captures = [
        (page_id, random_address(), rng.randrange(170)) for page_id in range(1500)
    ]
    actual = run_url_filter(
        spark, [(page_id, f"https://{a}?p=1", t) for page_id, a, t in captures], changes
    )

    def precedence(entry: dict) -> tuple:
        specificity = entry["pattern"].count("."), entry["pattern"].count("/")
        return (
            *specificity,
            entry["action"],
            entry["list_name"],
            entry["pattern"],
            entry["changed_at"],
        )

    for (_, address, hours), row in zip(captures, actual, strict=True):
        active = reference_active_entries(address, at(hours), changes)
        _, _, action, *entry = max(map(precedence, active), default=[None] * 6)
        assert row["verdict"] == (f"{action}ed" if active else "unlisted")
        assert [row["list_name"], row["pattern"], row["valid_from"]] == entry
        assert row["n_entries"] == len(active)


def test_edge_case_captures(spark):
    hosts = ("a.example", "0.1", "10.0.0.2")
    changes = [change(host, "block", 0, list_name=None) for host in hosts]
    long_url = "http://" + "w." * 20_000 + "a.example" + "/p" * 50_000
    expected = [
        ((None, "a.example", 1), "blocked"),
        *[((1, "http://a.example", 0), "blocked")] * 2,
        ((2, long_url, 1), "blocked"),
        ((3, "http://10.0.0.1/", 1), "unlisted"),
        ((4, "http://10.0.0.2/", 1), "blocked"),
        *[
            (row, "unchecked")
            for row in [(5, None, 1), (6, "", 1), (7, "http://a.example", None)]
        ],
    ]
    captures, verdicts = map(list, zip(*expected, strict=True))
    assert [
        row["verdict"] for row in run_url_filter(spark, captures, changes)
    ] == verdicts
    assert [row["verdict"] for row in run_url_filter(spark, captures[:1], [])] == [
        "unlisted"
    ]
    assert run_url_filter(spark, [], changes) == []
