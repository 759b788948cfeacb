"""Captures are judged by the list entries active when they were fetched."""

import random
from datetime import datetime, timedelta

from tillroll.llm import url_filter

DAY = datetime(2024, 1, 1)


def listed_since(changes, domain, category, at):
    """Start of the current listing at a moment, by replaying all changes."""
    state = None
    for moment in sorted({c[3] for c in changes if c[:2] == (domain, category) and c[3] <= at}):
        on = any(c[2] for c in changes if c[:2] == (domain, category) and c[3] == moment)
        state = (state or moment) if on else None
    return state


def test_verdicts_equal_replaying_the_list(spark):
    pick = random.Random(3)
    domains = ["bad.example", "a.bad.example", "x.org", "org", "ok.net"]
    changes = [(pick.choice(domains), pick.choice(["ads", "spam"]), pick.random() < 0.6, DAY + timedelta(pick.randrange(20)))
               for _ in range(60)]
    hosts = ["a.bad.example", "deep.a.bad.example", "notbad.example", "x.org", "ok.net", "fine.com"]
    captures = [(i, f"https://u@{pick.choice(hosts).upper()}:80/p?q=http://x.org", DAY + timedelta(pick.randrange(22)), "m")
                for i in range(300)]
    odd = [(900, None, DAY, "m"), (901, "not a url", DAY, "m"), (902, "http://x.org", None, "m"), (902, "http://x.org", None, "m")]
    rows = spark.createDataFrame(captures + odd, "page_id long, url string, fetched_at timestamp, entry string")
    lists = spark.createDataFrame(changes + [(None, "ads", True, DAY), ("x.org", "ads", True, None)],
                                  "domain string, category string, listed boolean, changed_at timestamp")
    found = url_filter.evaluate(rows, lists).collect()
    assert len(found) == len(captures) + len(odd)
    for r in found:
        at, host = r.capture.fetched_at, (r.host or "").split(".")
        active = [(-len(d), since, d, c) for i in range(len(host)) for d in [".".join(host[i:])] for c in ("ads", "spam")
                  if at and (since := listed_since(changes, d, c, at))]
        assert r.blocked == bool(active)
        assert (r.domain, r.category, r.listed_since) == ((lambda e: (e[2], e[3], e[1]))(min(active)) if active else (None,) * 3)


def test_empty_tables(spark):
    captures = spark.createDataFrame([(1, "http://x.org", DAY)], "page_id long, url string, fetched_at timestamp")
    lists = spark.createDataFrame([], "domain string, category string, listed boolean, changed_at timestamp")
    assert [r.blocked for r in url_filter.evaluate(captures, lists).collect()] == [False]
    assert url_filter.evaluate(captures.limit(0), lists).count() == 0
