"""Small tables built in the tests, in the stored and landed schemas."""

from __future__ import annotations

import datetime as dt

from marketlens import schemas


def prices(spark, rows):
    """rows: (id, ticker, timestamp, open, high, low, close, volume)."""
    return spark.createDataFrame(rows, schemas.STOCK_PRICES)


def news(spark, rows):
    """rows: (id, ticker, headline, source, published_at, score, label, fetched_at)."""
    return spark.createDataFrame(rows, schemas.NEWS_SENTIMENT)


def bars(spark, rows):
    """rows: (ticker, poll_id, polled_at, bar_time, Open, High, Low, Close, Volume)."""
    return spark.createDataFrame(rows, schemas.PRICE_BARS)


def responses(spark, rows):
    """rows: (ticker, poll_id, polled_at, http_status, body)."""
    return spark.createDataFrame(rows, schemas.NEWS_RESPONSES)


def watchlist(spark, tickers):
    return spark.createDataFrame([(t,) for t in tickers], schemas.WATCHLIST)


def lexicon(spark, pairs):
    return spark.createDataFrame(pairs, schemas.LEXICON)


def modifiers(spark, pairs):
    return spark.createDataFrame(pairs, schemas.MODIFIERS)


def weekdays(start: dt.date, n: int) -> list[dt.date]:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
