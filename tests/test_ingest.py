"""Price polls, news payloads, scoring and labels on hand-made rows."""

import json

import pytest
from pyspark.sql import functions as F
from marketlens.operators import bars as bar_ops
from marketlens.operators import ingest as ing
from marketlens.operators.watchlist import filter_watchlist, watchlist_tickers
from tests import builders as b

NAN = float("nan")


@pytest.fixture
def small_lexicon(spark):
    return (
        b.lexicon(spark, [("good", 2.0), ("bad", -2.0)]),
        b.modifiers(spark, [("very", "increase"), ("not", "negate"), ("barely", "decrease")]),
    )


PHRASES = [
    ("good", 0.4588),
    ("bad", -0.4588),
    ("not good", -0.3570),
    ("very good", 0.5095),
    ("good!", 0.5093),
    ("GOOD quarter", 0.5766),
    ("good but bad", -0.4588),
    ("quarter ends", 0.0),
    ("GOOD", 0.4588),
    ("  $good,  ", 0.4588),
    ("", 0.0),
    ("good!!!!!!", round(3.168 / (3.168 ** 2 + 15) ** 0.5, 4)),
]


def _body(articles=None, **extra):
    doc = dict(status="ok", totalResults=3, **extra)
    if articles is not None:
        doc["articles"] = articles
    return json.dumps(doc)


@pytest.fixture
def payloads(spark):
    # Invented provider responses for the test.
    arts = [
        {"title": "good", "source": {"id": None, "name": "Wire"}, "publishedAt": "2024-01-02T10:00:00Z"},
        {"title": "", "source": {"name": "Wire"}},
        {"title": None, "source": None},
        {"source": {"name": "Wire"}},
        {"title": " ", "publishedAt": "2024-01-02T11:00:00Z"},
    ]
    polled = b.ts("2024-01-02 12:00:00")
    return b.responses(spark, [
        ("AAA", 1, polled, 200, _body(arts)),
        ("AAA", 1, polled, 200, _body(arts)),
        ("BBB", 1, polled, 200, _body()),
        ("CCC", 1, polled, 429, '{"status":"error","code":"rateLimited"}'),
        ("DDD", 1, polled, 200, "<html>oops</html>"),
        ("EEE", 1, polled, None, None),
        ("FFF", 1, polled, 200, '{"articles": [{"title": "good"'),
        ("AAA", 2, b.ts("2024-01-02 13:00:00"), 200, _body(arts[:1])),
    ])


def test_news_batch_stores_each_poll_again(spark, payloads, small_lexicon):
    lex, mods = small_lexicon
    batch = ing.prepare_news(payloads, b.watchlist(spark, ["aaa ", "BBB", "CCC"]), lex, mods, 500)
    rows = batch.accepted.orderBy("id").collect()
    assert [r.headline for r in rows] == ["good", " ", "good"]
    assert all(r.id > 500 for r in rows) and len({r.id for r in rows}) == 3
    assert rows[0].sentiment_score == pytest.approx(0.4588) and rows[0].sentiment_label == "positive"
    assert rows[1].sentiment_score == 0 and rows[1].sentiment_label == "neutral"
    assert rows[0].fetched_at == "2024-01-02 12:00:00"
    assert {r.ticker for r in batch.rejected.collect()} == {"CCC"}


@pytest.fixture
def polls(spark):
    t = b.ts
    return b.bars(spark, [
        ("AAA", 1, t("2024-01-02 09:41:00"), t("2024-01-02 09:30:00"), 1.0, 1.0, 1.0, 1.0, 10.0),
        ("AAA", 1, t("2024-01-02 09:41:00"), t("2024-01-02 09:35:00"), 1.0, 1.0, 1.0, 1.0, 10.0),
        ("AAA", 1, t("2024-01-02 09:41:00"), t("2024-01-02 09:40:00"), 2.0, 3.0, 1.5, 2.5, 7.0),
        ("AAA", 1, t("2024-01-02 09:41:00"), t("2024-01-02 09:40:00"), 2.0, 3.0, 1.5, 2.5, 7.0),
        ("BBB", 1, t("2024-01-02 09:41:00"), t("2024-01-02 09:35:00"), 1.0, 1.0, 1.0, 1.0, 5.0),
        ("BBB", 1, t("2024-01-02 09:41:00"), t("2024-01-02 09:40:00"), 1.0, NAN, 1.0, 1.0, NAN),
        ("ZZZ", 1, t("2024-01-02 09:41:00"), t("2024-01-02 09:40:00"), 1.0, 1.0, 1.0, 1.0, 5.0),
        ("AAA", 2, t("2024-01-02 16:30:00"), t("2024-01-02 09:40:00"), 2.0, 3.0, 1.5, 2.5, 7.0),
    ])


def test_price_polls(spark, polls):
    wl = b.watchlist(spark, ["AAA", " bbb", "CCC", "AAA"])
    latest = bar_ops.latest_bar(filter_watchlist(polls, wl))
    got = {(r.ticker, r.poll_id): r for r in latest.collect()}
    assert set(got) == {("AAA", 1), ("BBB", 1), ("AAA", 2)}
    assert got[("AAA", 1)].bar_time == b.ts("2024-01-02 09:40:00")
    rejected = bar_ops.quarantine_price_bars(latest).collect()
    assert [(r.ticker, r.bad_columns, r.reason) for r in rejected] == [
        ("BBB", ["High", "Volume"], "missing_value")]
    batch = ing.prepare_prices(polls, wl, 1000)
    stored = batch.accepted.orderBy("id").collect()
    assert [(r.ticker, r.timestamp, r.volume) for r in stored] == [
        ("AAA", "2024-01-02 09:40:00", 7), ("AAA", "2024-01-02 09:40:00", 7)]
    assert stored[0].id > 1000 and stored[1].id > stored[0].id
    missing = bar_ops.tickers_without_data(wl, polls).collect()
    assert [r.ticker for r in missing] == ["CCC"]
    assert watchlist_tickers(wl).count() == 3


def test_normalize_bars(spark, polls):
    rows = {(r.ticker, r.bar_time): r for r in bar_ops.normalize_bars(polls).collect()}
    bad = rows[("BBB", b.ts("2024-01-02 09:40:00"))]
    assert bad.high is None and bad.volume is None and bad.open == 1.0
    assert bar_ops.normalize_bars(polls).count() == polls.count()


def test_assign_ids_laws(spark, data_root):
    import os

    from marketlens.plans import ingest as jobs
    from marketlens.sources.tables import read_table

    folder = os.path.join(data_root, "odd")
    stored_max = read_table(spark, folder, "stock_prices").agg(F.max("id")).first()[0]
    rows = sorted(jobs.assign_ids_job(spark, folder).collect(), key=lambda r: (r.polled_at, r.id))
    ids = [r.id for r in rows]
    assert len(set(ids)) == len(ids) and min(ids) > stored_max
    latest_bars = jobs.latest_bar(spark, folder).count()
    assert len(rows) == latest_bars
    highest_before = None
    for i, r in enumerate(rows):
        if i and r.polled_at > rows[i - 1].polled_at:
            highest_before = max(x.id for x in rows[:i])
        if highest_before is not None:
            assert r.id > highest_before


def test_append_keeps_earlier_rows(spark, data_root):
    import os

    from marketlens.plans import ingest as jobs
    from marketlens.sources.tables import read_table

    folder = os.path.join(data_root, "odd")
    before = read_table(spark, folder, "news_sentiment")
    after = jobs.append_news(spark, folder)
    assert before.exceptAll(after).count() == 0
    added = after.exceptAll(before)
    assert added.count() == after.count() - before.count() > 0
    assert after.select("id").distinct().count() == after.count()
