"""Domain lists as they stood at fetch time, against a day-by-day replay of the entries."""

import datetime as dt
import random

from marketlens.llm.url_lists import drop_listed, match_lists

DAY = dt.date(2025, 3, 1)


def replay(entries, host, day):
    """Lists that name ``host`` or a parent on ``day``, and the longest domain that does."""
    found = set()
    for name, domain, on, listed in sorted(
        (e for e in entries if None not in e), key=lambda e: (e[2], e[3])
    ):
        if on <= day and (host == domain.lower() or host.endswith(f".{domain.lower()}")):
            (found.add if listed else found.discard)((name, domain.lower()))
    return sorted({n for n, _ in found}), max((d for _, d in found), key=len, default=None)


def test_matches_a_replay(spark):
    rng = random.Random(2)
    domains = ["a.example", "Example", "b.a.example", "other.test", "test"]
    entries = [
        (rng.choice(["ads", "spam"]), rng.choice(domains), DAY + dt.timedelta(rng.randrange(30)),
         rng.random() < 0.6) for _ in range(60)
    ] + [("ads", None, DAY, True), (None, "test", DAY, True), ("ads", "test", None, True)]
    hosts = ["a.example", "b.a.example", "xa.example", "other.test", "none.org"]
    captures = [
        (i, f"https://me@{h.upper()}.:80/x?y#z", DAY + dt.timedelta(rng.randrange(-2, 33)), "clash")
        for i, h in enumerate(rng.choices(hosts, k=200))
    ]
    odd = [(900, None, DAY, None), (901, "no url", DAY, None), (902, "http://a.example", None, None),
           (902, "http://a.example", None, None)]
    pages = spark.createDataFrame(captures + odd, "id long, url string, fetched_on date, lists string")
    dated = spark.createDataFrame(entries, "list string, domain string, changed_on date, listed boolean")
    got = match_lists(pages, dated).collect()
    assert len(got) == len(captures) + len(odd)
    for r in got:
        known = r.host and r.fetched_on
        want = replay(entries, r.host, r.fetched_on) if known else ([], None)
        assert (r.lists, r.listed_domain) == want, r
    kept = drop_listed(pages, dated)
    assert kept.columns == pages.columns
    assert kept.count() == sum(not r.lists for r in got)
    assert drop_listed(pages, dated.limit(0)).count() == len(got)
    assert match_lists(pages.limit(0), dated).count() == 0
