"""Captures judged by the list entries of their time, against a plain search."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from storeledger.llm.url_filter import judge_captures

CAPTURES = "page_id long, url string, fetched_at timestamp, domain string, action string"
ENTRIES = "domain string, action string, listed_at timestamp, part int"
START = datetime(2024, 1, 1)


def plain_verdict(host, fetched_at, entries):
    """The longest domain above the host with an entry by then, and its latest action."""
    active = {}
    for domain, action, listed_at, _ in sorted((e for e in entries if None not in e[:3]), key=lambda e: (e[2], e[1])):
        if fetched_at and listed_at <= fetched_at and ("." + host).endswith("." + domain.lower()):
            active[domain.lower()] = action
    domain = max(active, key=len, default=None)
    return domain, active.get(domain)


def test_entries_hold_from_their_date_until_the_next(spark):
    rng = random.Random(7)
    hosts = [".".join(rng.choice("abc") for _ in range(rng.randrange(1, 4))) + ".org" for _ in range(40)]
    moment = lambda: START + timedelta(days=rng.randrange(60))
    entries = [(rng.choice(hosts).upper(), rng.choice(["allow", "block"]), moment(), 0) for _ in range(80)]
    entries += [(None, "block", START, 0), ("org", None, START, 0), ("org", "block", None, 0)]
    rows = [(i, rng.choice(hosts), rng.choice([moment(), moment(), None])) for i in range(400)]
    forms = ["http://{}/x", "https://u:p@{}:8080/?q=http://b.org", "HTTPS://{}.#top"]
    captures = [(i, forms[i % 3].format(h), t, "x", "x") for i, h, t in rows]
    captures += [captures[0], (900, None, START, "x", "x"), (901, "no url", START, "x", "x"), (902, "", START, "x", "x")]
    got = judge_captures(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(entries, ENTRIES)).collect()
    assert len(got) == 403
    got = {r.page_id: (r.rule_domain, r.action, r.kept) for r in got}
    for i, host, fetched_at in rows:
        domain, action = plain_verdict(host, fetched_at, entries)
        assert got[i] == (domain, action, action != "block")
    assert all(got[i] == (None, None, True) for i in (900, 901, 902))


def test_empty_tables(spark):
    captures = spark.createDataFrame([(1, "http://a.org", START, "x", "x")], CAPTURES)
    nothing = spark.createDataFrame([], ENTRIES)
    assert [r.kept for r in judge_captures(captures, nothing).collect()] == [True]
    assert judge_captures(captures.limit(0), nothing).count() == 0
