"""A ticker holding a third of all rows: results stay exact and plans pre-aggregate."""

import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from marketlens.plans import features, features_sql, reports, reports_sql
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def skewed_folder():
    # Generated prices and headlines; one ticker has a third of the rows and many repeats.
    rng = np.random.default_rng(7)
    n = 30_000
    hot = rng.random(n) < 1 / 3
    tickers = np.where(hot, "HOTT", np.array([f"T{i:03d}" for i in range(200)])[
        rng.integers(0, 200, n)])
    day = rng.integers(0, 40, n)
    minute = rng.integers(0, 390, n)
    stamps = [f"2025-02-{1 + d % 28:02d} {9 + m // 60:02d}:{m % 60:02d}:00"
              for d, m in zip(day, minute)]
    ids = rng.permutation(n * 3)[:n] + 1_000
    base = rng.uniform(10, 500, n).round(2)
    prices = pd.DataFrame({
        "id": ids.astype("int64"), "ticker": tickers, "timestamp": stamps,
        "open": base, "high": base + 1, "low": base - 1,
        "close": (base + rng.normal(0, 1, n)).round(2),
        "volume": rng.integers(0, 1000, n).astype("int64"),
    })
    m = 9_000
    news_hot = rng.random(m) < 1 / 3
    news = pd.DataFrame({
        "id": np.arange(m, dtype="int64"),
        "ticker": np.where(news_hot, "HOTT", "T001"),
        "headline": [f"headline {i % 50}" for i in range(m)],
        "source": "wire",
        "published_at": [f"2025-02-{1 + i % 28:02d}T{i % 24:02d}:00:00Z" for i in range(m)],
        "sentiment_score": rng.uniform(-1, 1, m).round(4),
        "sentiment_label": rng.choice(["positive", "negative", "neutral"], m),
        "fetched_at": "2025-03-01 00:00:00",
    })
    folder = tempfile.mkdtemp(prefix="marketlens-skew-")
    prices.to_parquet(os.path.join(folder, "stock_prices.parquet"), index=False)
    news.to_parquet(os.path.join(folder, "news_sentiment.parquet"), index=False)
    return folder


@pytest.mark.parametrize("job,sql", [
    (features.daily_features, features_sql.DAILY_FEATURES_SQL),
    (features.daily_features_deduplicated, features_sql.DAILY_FEATURES_DEDUPLICATED_SQL),
    (reports.repolled_bars_report, reports_sql.REPOLLED_BARS_REPORT_SQL),
    (reports.recent_headlines, reports_sql.RECENT_HEADLINES_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_hot_ticker_results_are_exact(spark, skewed_folder, job, sql):
    assert_same_rows(job(spark, skewed_folder), skewed_folder, sql)


def test_late_rows_with_many_chunks(spark, skewed_folder):
    from marketlens.operators import reports as rep
    from marketlens.operators.features import with_price_time
    from marketlens.sources.tables import read_table

    rows = with_price_time(read_table(spark, skewed_folder, "stock_prices"))
    chunked = rep.prior_max(rows.select("id", "ticker", "ts"), "ts", rows_per_chunk=500)
    single = rep.prior_max(rows.select("id", "ticker", "ts"), "ts", rows_per_chunk=10 ** 9)
    assert chunked.exceptAll(single).count() == 0 and single.exceptAll(chunked).count() == 0
