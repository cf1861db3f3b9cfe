"""Stored tables that several jobs extend, and the jobs that read them afterwards."""

import datetime as dt
import os
import shutil

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from marketlens.operators import features as feat
from marketlens.operators import model as mdl
from marketlens.operators.bars import with_final_values
from marketlens.plans import features, ingest, model
from marketlens.session import run_dir
from marketlens.sources.batches import current_batches, read_batches
from marketlens.sources.store import replace_table
from marketlens.sources.stored import model_path, read_added, read_features, read_stored, stored_path
from marketlens.sources.tables import read_table
from tests import builders as b

TABLES = ("stock_prices", "news_sentiment")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_second_scheduled_run_changes_nothing(spark, data_root):
    folder, store = os.path.join(data_root, "sf0.001"), run_dir(spark, "test-store")
    first = ingest.scheduled_refresh(spark, folder, store).collect()
    added = [read_added(spark, store, t).count() for t in TABLES]
    assert all(added)
    assert sorted(ingest.scheduled_refresh(spark, folder, store).collect()) == sorted(first)
    assert [read_added(spark, store, t).count() for t in TABLES] == added
    forecasts = model.stored_feature_forecasts(spark, folder, store)
    assert forecasts.count() == len({r.ticker for r in first})


def test_backfill_equals_features_over_all_rows(spark, data_root):
    folder, store = os.path.join(data_root, "sf0.001"), run_dir(spark, "test-store")
    got = ingest.backfill_daily_features(spark, folder, store).collect()
    rows = [read_stored(spark, folder, t, store) for t in TABLES]
    assert sorted(map(str, got)) == sorted(map(str, feat.daily_features(*rows).collect()))
    late = read_table(spark, folder, "stock_prices").count() < rows[0].count()
    assert late and sorted(ingest.backfill_daily_features(spark, folder, store).collect()) == sorted(got)


def test_backfill_leaves_the_files_of_other_tickers_alone(spark, data_root):
    folder, store = os.path.join(data_root, "sf0.01"), run_dir(spark, "test-store")
    before = ingest.refresh_features(spark, folder, store)
    got = ingest.backfill_daily_features(spark, folder, store)
    late = {r.ticker for t in ("late_prices", "late_news")
            for r in spark.read.parquet(f"{folder}/{t}.parquet").select("ticker").distinct().collect()}
    path, schema = stored_path(store, "daily_features"), before.schema
    written = read_batches(spark, path, schema, [2])
    assert 0 < written.count() < before.count() and current_batches(spark, path) == [1, 2]
    assert {r.ticker for r in written.select("ticker").distinct().collect()} <= late
    others = ~F.col("ticker").isin(*late)
    assert before.where(others).count() > 0 and same(got.where(others), before.where(others))


def test_stored_forecasts_follow_the_stored_model_and_features(spark, data_root):
    folder, store = os.path.join(data_root, "sf0.001"), run_dir(spark, "test-store")
    got = model.stored_feature_forecasts(spark, folder, store)
    table = f"{run_dir(spark, 'test-table')}/features"
    replace_table(read_features(spark, store), table)
    want = model.predict_latest_direction(spark, folder, model_path(spark, store), table)
    assert same(got, want) and got.where("status = 'ok'").count() > 0


def test_rescored_headlines_replace_the_stored_ones(spark, data_root):
    folder, store = os.path.join(data_root, "sf0.001"), run_dir(spark, "test-store")
    rescored = ingest.rescore_stored_news(spark, folder, store)
    assert same(read_stored(spark, folder, "news_sentiment", store), rescored)
    new = ingest.ingest_news_batch(spark, folder, store).count()
    assert read_stored(spark, folder, "news_sentiment", store).count() == rescored.count() + new


def test_stored_prices_get_the_values_of_the_finished_bar(spark):
    def at(minute):
        return b.ts(f"2025-01-02 10:{minute:02}:00")

    prices = b.prices(spark, [
        (1, "AAA", "2025-01-02 10:00:00", 1.0, 1.0, 1.0, 1.0, 1),
        (2, "AAA", "2025-01-02 10:00:00", 2.0, 2.0, 2.0, 2.0, 2),
        (3, "AAA", "2025-01-02 10:05:00", 3.0, 3.0, float("nan"), 3.0, 3),
        (4, "BBB", "2025-01-02 10:00:00", 4.0, 4.0, 4.0, 4.0, 4),
        (5, "AAA", "no time", 5.0, 5.0, 5.0, 5.0, None),
    ])
    bars = b.bars(spark, [
        ("AAA", 1, at(4), at(0), 7.0, 7.0, 7.0, 7.0, 7.0),
        ("AAA", 2, at(5), at(0), 8.0, 8.0, 8.0, 8.0, 8.0),
        ("AAA", 3, at(9), at(0), 9.0, None, 9.0, float("nan"), 90.0),
        ("AAA", 3, at(9), at(5), 6.0, 6.0, 6.0, 6.0, 6.0),
    ])
    fixed = with_final_values(prices, bars)
    got = {r.id: tuple(r)[3:] for r in fixed.collect()}
    assert got == {
        1: (9.0, 1.0, 9.0, 1.0, 90), 2: (9.0, 2.0, 9.0, 2.0, 90), 3: (3.0, 3.0, None, 3.0, 3),
        4: (4.0, 4.0, 4.0, 4.0, 4), 5: (5.0, 5.0, 5.0, 5.0, None),
    }
    assert fixed.schema == prices.schema and same(with_final_values(fixed, bars), fixed)


def _days(n, start=dt.date(2025, 1, 1)):
    return [start + dt.timedelta(i) for i in range(n)]


def _training_rows(spark, flip_after=None):
    """Made-up days on which the sentiment tells the next direction."""
    rows = []
    for ticker in ("AAA", "BBB"):
        for i, day in enumerate(_days(90)):
            label = (i * 7 + len(ticker) + ord(ticker[0])) % 3 % 2
            mood = 0.5 if label else -0.5
            if flip_after and day >= flip_after:
                mood = -mood
            rows.append((ticker, day, mood, 1, 0.5, 10, 0.0, 1.0, 1.0, 0.1, label, day + dt.timedelta(1)))
    return spark.createDataFrame(
        rows, "ticker string, date date, avg_sentiment double, num_articles long, "
              "positive_ratio double, day_volume long, daily_return double, ma_7 double, "
              "ma_14 double, volatility_7 double, label int, next_date date")


def test_backtest_finds_a_signal_and_never_learns_from_later_days(spark):
    got = mdl.direction_backtest(_training_rows(spark), num_trees=20).orderBy("cut").collect()
    assert [(r.cut, r.test_rows) for r in got] == [(dt.date(2025, 2, 1), 56), (dt.date(2025, 3, 1), 62)]
    assert [r.train_rows for r in got] == [60, 116]  # the last day before a cut is decided on it
    assert all(r.accuracy > 0.9 for r in got)
    flipped = mdl.direction_backtest(_training_rows(spark, dt.date(2025, 3, 1)), num_trees=20)
    march = flipped.orderBy(F.desc("cut")).first()
    assert march.train_rows == 116 and march.accuracy < 0.1


def test_the_most_accurate_forest_is_chosen(spark):
    rows = _training_rows(spark)
    compared, best = mdl.compare_forests(rows, [(4, 2), (2, 2), (2, 1)])
    got = compared.orderBy("trees", "depth").collect()
    for r in got:
        months = mdl.direction_backtest(rows, num_trees=r.trees, max_depth=r.depth).collect()
        tested = [m for m in months if m.correct is not None]
        assert r.test_rows == sum(m.test_rows for m in tested) > 0
        assert r.correct == sum(m.correct for m in tested) and r.accuracy == r.correct / r.test_rows
    first = min(got, key=lambda r: (-r.accuracy, r.trees, r.depth))
    assert best == (first.trees, first.depth) and [r for r in got if r.chosen] == [first]
    compared, best = mdl.compare_forests(rows.where(F.lit(False)), [(2, 1)])
    assert best is None and [tuple(r) for r in compared.collect()] == [(2, 1, 0, 0, None, False)]


def test_the_tuned_forest_serves_the_forecasts(spark, data_root):
    folder, store = os.path.join(data_root, "sf0.001"), run_dir(spark, "test-store")
    model.stored_feature_forecasts(spark, folder, store)
    before = model_path(spark, store)
    model.tune_direction_model(spark, folder, store, [(3, 2)])
    assert model_path(spark, store) != before
    assert PipelineModel.load(model_path(spark, store)).stages[-1].getNumTrees == 3


def _never_falling(points):
    """The non-decreasing step values with the least squared error: {x: value}."""
    by_x = {}
    for x, y in points:
        by_x.setdefault(x, []).append(y)
    pools = []
    for x in sorted(by_x):
        pools.append(([x], by_x[x]))
        while len(pools) > 1 and (sum(pools[-2][1]) / len(pools[-2][1])
                                  >= sum(pools[-1][1]) / len(pools[-1][1])):
            (xs, ys), (more_xs, more_ys) = pools[-2:]
            pools[-2:] = [(xs + more_xs, ys + more_ys)]
    return {x: sum(ys) / len(ys) for xs, ys in pools for x in xs}


def test_confidence_is_learned_from_earlier_months(spark):
    # Every fifth label is turned round, so that raw votes are too sure of themselves.
    noisy = F.when(F.dayofmonth("date") % 5 == 0, 1 - F.col("label")).otherwise(F.col("label"))
    training = _training_rows(spark).withColumn("label", noisy.cast("int"))
    result, calibration = mdl.calibrated_backtest(training, num_trees=20)
    rows = result.collect()
    decided = {(r.ticker, r.date): r.next_date for r in training.collect()}
    first, march = dt.date(2025, 2, 1), dt.date(2025, 3, 1)
    assert [sum(r.cut == cut for r in rows) for cut in (first, march)] == [56, 62]
    assert all(r.calibrated_up is None and r.confidence is None for r in rows if r.cut == first)
    steps = _never_falling([(r.prob_up, r.label) for r in rows
                            if r.cut == first and decided[r.ticker, r.date] < march])
    xs = sorted(steps)
    for r in (r for r in rows if r.cut == march):
        want = np.interp(r.prob_up, xs, [steps[x] for x in xs])
        assert r.calibrated_up == pytest.approx(want)
        assert r.confidence == pytest.approx(100 * (want if r.prediction == 1 else 1 - want), abs=0.051)
    unscored = result.limit(1).select("ticker", F.lit(None).cast("int").alias("prediction"),
                                      F.lit(None).cast("double").alias("prob_up"))
    assert mdl.calibrate(unscored, calibration).first().calibrated_up is None


def test_sentiment_and_forest_do_not_depend_on_row_order(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    prices, news = (read_table(spark, folder, t) for t in TABLES)

    def trained(rows):
        labelled = mdl.next_day_label(feat.daily_features(prices, rows))
        rows = mdl.training_set(labelled, feat.daily_sentiment(rows))
        return mdl.train_direction_model(rows, num_trees=5).model.stages[-1].toDebugString

    mixed = news.repartition(13, F.xxhash64("headline")).orderBy(F.rand(3))
    assert same(feat.daily_sentiment(news), feat.daily_sentiment(mixed))
    # The debug text starts with a run's own name.
    first, again = (t.split("\n", 1)[1] for t in (trained(news), trained(mixed)))
    assert first == again
