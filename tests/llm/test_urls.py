"""Block lists over time against a replay of the list for every capture. Hosts are made up."""

from __future__ import annotations

import datetime as dt
import random

from starforge.llm.urls import judged_captures

START = dt.datetime(2024, 1, 15)


def covers(entry: str, url: str) -> bool:
    rest = url.split("://")[1].lower().split("?")[0].split("#")[0]
    host, _, path = rest.partition("/")
    domain, _, prefix = entry.lower().rstrip("/").partition("/")
    parts, wanted = [p for p in path.split("/") if p], [p for p in prefix.split("/") if p]
    return (host == domain or host.endswith("." + domain)) and parts[:len(wanted)] == wanted


def test_captures_equal_a_replay_of_the_list(spark):
    rng = random.Random(8)
    entries = ["bad.example", "ads.bad.example/", "fine.example/Spam", "fine.example/spam/deep", "example"]
    changes = [(rng.choice(entries), START + dt.timedelta(days=rng.randrange(300)), rng.random() < 0.6) for _ in range(40)]
    changes += [(None, START, True), ("bad.example", None, True), changes[0]]
    hosts = ["bad.example", "x.ads.bad.example", "fine.example", "notbad.example2"]
    captures = [(i, f"https://{rng.choice(hosts)}/{rng.choice(['', 'spam/a', 'spam/deep/b?q=/x', 'spammer'])}",
                 START + dt.timedelta(days=rng.randrange(-20, 400), hours=1)) for i in range(150)]
    found = {r.page_id: r for r in judged_captures(
        spark.createDataFrame([(*c, "x") for c in captures], "page_id long, url string, fetched_at timestamp, entry string"),
        spark.createDataFrame(changes, "entry string, changed_at timestamp, listed boolean")).collect()}
    assert len(found) == len(captures)
    blocked = 0
    for page_id, url, time in captures:
        listed = {}
        for entry, at, on in sorted((c for c in changes if c[0] and c[1]), key=lambda c: (c[1], not c[2])):
            if at <= time:
                listed[entry.lower().rstrip("/")] = on
        hits = [e for e, on in listed.items() if on and covers(e, url)]
        assert found[page_id].entry == max(hits, key=lambda e: (len(e), e), default=None), (url, time)
        assert found[page_id].blocked == bool(hits)
        blocked += bool(hits)
    assert 20 < blocked < 140


def test_odd_captures(spark):
    changes = spark.createDataFrame([("a.example", START, True)], "entry string, changed_at timestamp, listed boolean")
    rows = [(1, None, START), (2, "http://a.example", None), (3, "", START), (4, "http://a.example", START), (4, "http://a.example", START),
            (None, "http://A.EXAMPLE:80/x", START), (None, None, START), (None, None, START)]
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp")
    found = sorted((r.page_id or 0, r.blocked) for r in judged_captures(captures, changes).collect())
    assert found == [(0, False), (0, False), (0, True), (1, False), (2, False), (3, False), (4, True), (4, True)]
    assert judged_captures(captures.limit(0), changes).count() == 0
    assert not any(r.blocked for r in judged_captures(captures, changes.limit(0)).collect())
