"""Whole jobs on the test tables, against brute-force versions in plain Python."""

import math
import os

import pandas as pd
from pyspark.sql import functions as F

from marketlens.plans import ingest as ingest_jobs
from marketlens.plans import model as model_jobs
from marketlens.plans import reports as report_jobs


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def test_price_ingest_equals_a_plain_python_version(spark, data_root):
    folder = os.path.join(data_root, "odd")
    bars = pd.read_parquet(os.path.join(folder, "price_bars.parquet"))
    watch = pd.read_parquet(os.path.join(folder, "watchlist.parquet"))
    listed = {t.strip().upper() for t in watch["ticker"].dropna()}
    newest = {}
    for rec in bars.itertuples(index=False):
        if rec.ticker not in listed:
            continue
        key = (rec.poll_id, rec.ticker)
        if key not in newest or rec.bar_time > newest[key].bar_time:
            newest[key] = rec
    want = []
    for rec in newest.values():
        values = [rec.Open, rec.High, rec.Low, rec.Close, rec.Volume]
        if any(_missing(v) for v in values):
            continue
        want.append((rec.ticker, rec.bar_time.strftime("%Y-%m-%d %H:%M:%S"), rec.Open, rec.High,
                     rec.Low, rec.Close, int(rec.Volume)))
    got = ingest_jobs.ingest_prices_batch(spark, folder)
    rows = [(r.ticker, r.timestamp, r.open, r.high, r.low, r.close, r.volume)
            for r in got.collect()]
    assert sorted(rows) == sorted(want)
    stored_max = pd.read_parquet(os.path.join(folder, "stock_prices.parquet"))["id"].max()
    assert got.agg(F.min("id")).first()[0] > stored_max


def test_dashboard_agrees_with_its_parts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    board = {r.ticker: r for r in model_jobs.ticker_dashboard(spark, folder).collect()}
    tickers = [r.ticker for r in report_jobs.distinct_tickers(spark, folder).collect()]
    assert sorted(board) == sorted(tickers)
    for k in report_jobs.ticker_kpis(spark, folder).collect():
        r = board[k.ticker]
        assert (r.date, r.close_text, r.return_text, r.sentiment_text, r.articles_today) == (
            k.date, k.close_text, k.return_text, k.sentiment_text, k.articles_today)
    recent = {}
    for h in report_jobs.recent_headlines(spark, folder).orderBy("rank").collect():
        recent.setdefault(h.ticker, []).append(h.headline)
    for t, r in board.items():
        assert r.headlines == recent.get(t, [])
        if r.status == "ok":
            assert r.direction in ("UP", "DOWN") and 50.0 <= r.confidence <= 100.0
        else:
            assert r.status == "insufficient_history"
            assert r.direction is None and r.confidence is None


def test_model_roundtrip_and_training_summary(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = model_jobs.model_roundtrip(spark, folder).collect()
    assert rows and all(r.same for r in rows)
    summary = model_jobs.train_direction_model(spark, folder).collect()[0]
    assert 0 < summary.up_rows < summary.training_rows
    assert summary.feature_names[:8] == ["avg_sentiment", "num_articles", "positive_ratio",
                                          "day_volume", "daily_return", "ma_7", "ma_14",
                                          "volatility_7"]
    assert summary.feature_names[8:] == [f"ticker_{t}" for t in summary.tickers]
    assert summary.tickers == sorted(summary.tickers)


def test_predictions_follow_the_rules(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = model_jobs.predict_direction(spark, folder).collect()
    features = report_jobs.ticker_history(spark, folder).count()
    assert len(rows) == features
    for r in rows:
        if r.status == "ok":
            assert 0 <= r.prob_up <= 1
            assert r.prediction == (1 if r.prob_up > 0.5 else 0) or r.prob_up == 0.5
        else:
            assert r.prediction is None and r.prob_up is None
