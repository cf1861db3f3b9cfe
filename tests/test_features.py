"""Daily bars, windows, sentiment and the feature join on hand-made rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketlens.operators import cleanup
from marketlens.operators import features as feat
from tests import builders as b


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


@pytest.fixture
def repolled(spark):
    # One ticker and day; id 3 re-polls the 11:00 bar and id 4 arrives late.
    return b.prices(spark, [
        (1, "AAA", "2024-01-02 10:00:00", 100.0, 102.0, 99.0, 101.0, 10),
        (2, "AAA", "2024-01-02 11:00:00", 101.0, 104.0, 100.0, 103.0, 20),
        (3, "AAA", "2024-01-02 11:00:00", 101.0, 105.0, 100.0, 104.0, 25),
        (4, "AAA", "2024-01-02 09:30:00", 98.0, 100.0, 97.0, 100.0, 5),
    ])


def test_daily_bar_follows_arrival_order(repolled):
    r = _one(feat.with_return(feat.daily_ohlcv(repolled)))
    assert (r.day_open, r.day_close, r.day_high, r.day_low, r.day_volume) == (
        100.0, 100.0, 105.0, 97.0, 60)
    assert r.daily_return == 0.0


def test_daily_bar_in_event_time(repolled):
    r = _one(feat.with_return(feat.daily_ohlcv(repolled, order="event_time")))
    assert (r.day_open, r.day_close, r.day_volume) == (98.0, 104.0, 60)
    assert round(r.daily_return, 6) == 0.061224


def test_daily_bar_event_time_deduplicated(repolled):
    r = _one(feat.daily_ohlcv(cleanup.dedupe_stored_prices(repolled), order="event_time"))
    assert (r.day_open, r.day_close, r.day_high, r.day_volume) == (98.0, 104.0, 105.0, 40)


def test_unknown_order_is_rejected(repolled):
    with pytest.raises(ValueError):
        feat.daily_ohlcv(repolled, order="bar")


def _fifteen_days(spark, null_close_row=None):
    days = b.weekdays(dt.date(2024, 1, 1), 15)
    rows = []
    for i, d in enumerate(days, start=1):
        close = None if i == null_close_row else 100.0 + i
        rows.append((i, "AAA", f"{d} 10:00:00", 100.0, 120.0, 90.0, close, 1))
        # A second ticker with other prices must not change the first one.
        rows.append((100 + i, "BBB", f"{d} 10:00:00", 50.0, 60.0, 40.0, 50.0 - i, 1))
    return b.prices(spark, rows)


def test_rolling_windows_count_rows_and_need_full_windows(spark):
    daily = feat.price_indicators(_fifteen_days(spark)).where(F.col("ticker") == "AAA")
    rows = daily.orderBy("date").collect()
    for r in rows[:6]:
        assert r.ma_7 is None and r.ma_14 is None and r.volatility_7 is None
    assert rows[6].ma_7 == 104.0 and rows[6].ma_14 is None
    assert round(rows[6].volatility_7, 6) == 0.021602
    assert rows[13].ma_7 == 111.0 and rows[13].ma_14 == 107.5
    assert rows[14].ma_7 == 112.0 and rows[14].ma_14 == 108.5
    assert round(rows[14].volatility_7, 6) == 0.021602


def test_null_close_blanks_every_window_holding_it(spark):
    daily = feat.price_indicators(_fifteen_days(spark, null_close_row=8))
    rows = daily.where(F.col("ticker") == "AAA").orderBy("date").collect()
    assert all(r.ma_7 is None for r in rows[7:14])
    assert rows[14].ma_7 == 112.0


def test_moving_average_of_length_one_is_the_close(spark):
    rows = feat.moving_average(_fifteen_days(spark), 1).where(F.col("ticker") == "AAA").collect()
    assert sorted(r.ma for r in rows) == [100.0 + i for i in range(1, 16)]
    with pytest.raises(ValueError):
        feat.moving_average(_fifteen_days(spark), 0)


def test_daily_sentiment_counts_and_ratio(spark):
    n = b.news(spark, [
        (1, "AAA", "h1", "s", "2024-01-02T10:00:00Z", 0.5, "positive", None),
        (2, "AAA", "h2", "s", "2024-01-02T11:00:00Z", -0.25, "negative", None),
        (3, "AAA", "h3", "s", "2024-01-02T12:00:00Z", 0.0, "neutral", None),
        (4, "AAA", "h4", "s", "2024-01-02T13:00:00Z", None, None, None),
        (5, "AAA", "h5", "s", None, 0.9, "positive", None),
    ])
    r = _one(feat.daily_sentiment(n))
    assert round(r.avg_sentiment, 6) == 0.083333
    assert r.num_articles == 3
    assert r.positive_ratio == 0.25


def test_join_keeps_price_days_and_fills_sentiment(spark):
    p = b.prices(spark, [
        (1, "AAA", "2024-01-02 10:00:00", 10.0, 11.0, 9.0, 10.5, 5),
        (2, "AAA", "2024-01-03 10:00:00", 10.0, 11.0, 9.0, 10.5, 5),
    ])
    n = b.news(spark, [
        (1, "AAA", "h", "s", "2024-01-02T10:00:00Z", 0.5, "positive", None),
        (2, "AAA", "h", "s", "2024-01-06T10:00:00Z", 0.5, "positive", None),
        (3, "ZZZ", "h", "s", "2024-01-02T10:00:00Z", 0.5, "positive", None),
    ])
    joined = feat.joined_features(p, n).orderBy("date").collect()
    assert [r.date for r in joined] == [dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    assert joined[1].avg_sentiment is None
    filled = feat.daily_features(p, n).orderBy("date").collect()
    assert (filled[1].avg_sentiment, filled[1].num_articles, filled[1].positive_ratio) == (0, 0, 0)
    assert filled[0].num_articles == 1


def test_times_and_odd_numbers(spark):
    n = b.news(spark, [(1, "AAA", "h", "s", "2024-01-01T23:30:00-05:00", 0.1, "positive", None)])
    r = _one(feat.with_news_time(n))
    assert r.published_utc == dt.datetime(2024, 1, 2, 4, 30) and r.date == dt.date(2024, 1, 2)
    p = b.prices(spark, [
        (1, "AAA", "2024-03-10 02:30:00", None, float("nan"), 1.0, 2.0, None),
        (2, "AAA", "2024-03-10 03:00:00", 2.0, 3.0, 1.0, 2.0, None),
        (3, "AAA", "2024-03-10 04:00:00", float("nan"), None, 1.0, 2.0, None),
        (4, "BBB", "2024-03-10 04:00:00", 0.0, 1.0, 0.0, 1.0, 7),
        (5, "CCC", "2024-03-10 24:00:00", 1.0, 1.0, 1.0, 1.0, 7),
        (6, "CCC", "2024-02-30 10:00:00", 1.0, 1.0, 1.0, 1.0, 7),
        (7, "CCC", "03/04/2025 10:05:00", 1.0, 1.0, 1.0, 1.0, 7),
    ])
    times = {r.id: r.ts for r in feat.with_price_time(p).collect()}
    assert times[1] == dt.datetime(2024, 3, 10, 2, 30)
    assert times[5] is None and times[6] is None and times[7] is None
    daily = {r.ticker: r for r in feat.with_return(feat.daily_ohlcv(p)).collect()}
    assert daily["AAA"].day_open == 2.0 and daily["AAA"].day_high == 3.0
    assert daily["AAA"].day_volume == 0
    assert daily["BBB"].daily_return is None
    assert "CCC" not in daily


def test_session_zone_does_not_move_times(spark):
    p = b.prices(spark, [(1, "AAA", "2024-03-10 02:30:00", 1.0, 1.0, 1.0, 1.0, 1)])
    n = b.news(spark, [(1, "AAA", "h", "s", "2024-03-10T02:30:00-05:00", 0.1, "positive", None)])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert _one(feat.with_price_time(p)).ts == dt.datetime(2024, 3, 10, 2, 30)
        assert _one(feat.with_news_time(n)).published_utc == dt.datetime(2024, 3, 10, 7, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_features_do_not_depend_on_input_order(spark, data_root):
    from marketlens.sources.tables import read_table

    folder = f"{data_root}/odd"
    p, n = read_table(spark, folder, "stock_prices"), read_table(spark, folder, "news_sentiment")
    def rounded(df):
        return df.select(
            *[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]
        )

    one = rounded(feat.daily_features(p, n))
    two = rounded(feat.daily_features(p.repartition(7).orderBy(F.rand(3)), n.repartition(5)))
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
    ratios = one.agg(F.min("positive_ratio"), F.max("positive_ratio")).first()
    assert 0 <= ratios[0] and ratios[1] <= 1


def test_later_rows_never_change_earlier_windows(spark):
    p = _fifteen_days(spark)
    full = {(r.ticker, r.date): r for r in feat.price_indicators(p).collect()}
    cut = b.weekdays(dt.date(2024, 1, 1), 15)[9]
    early = p.where(F.col("timestamp") < F.lit(f"{cut} 00:00:00"))
    for r in feat.price_indicators(early).collect():
        other = full[(r.ticker, r.date)]
        for c in ("ma_7", "ma_14", "volatility_7"):
            a, z = getattr(r, c), getattr(other, c)
            assert (a is None and z is None) or math.isclose(a, z)
