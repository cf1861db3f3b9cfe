"""Direction model: labels, encoding, training checks and scoring rules."""

import datetime as dt
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from marketlens.operators import features as feat
from marketlens.operators import model as mdl
from marketlens.operators import reports as rep
from marketlens.session import run_dir
from marketlens.sources.tables import read_table
from tests import builders as b


def test_next_day_label(spark):
    days = b.weekdays(dt.date(2024, 1, 1), 4)
    prices = b.prices(spark, [(i, "AAA", f"{d} 10:00:00", 10.0, 12.0, 8.0, c, 1)
                              for i, (d, c) in enumerate(zip(days, [10.0, 11.0, 11.0, 9.0]))])
    daily = feat.daily_features(prices, b.news(spark, []))
    got = [r.label for r in mdl.next_day_label(daily).orderBy("date").collect()]
    assert got == [1, 0, 0, None]


def _planted(spark, tickers=("AAA", "BBB", "CCC"), n=40):
    """Features whose label is up exactly when avg_sentiment is positive."""
    rows = []
    for t in tickers:
        for i in range(n):
            s = 0.5 if (i * 7 + len(t)) % 3 else -0.5
            rows.append((t, dt.date(2024, 1, 1) + dt.timedelta(days=i), s, 3, 0.5, 100, 0.01,
                         10.0, 10.0, 0.02, 1 if s > 0 else 0))
    return spark.createDataFrame(
        rows,
        "ticker string, date date, avg_sentiment double, num_articles long, "
        "positive_ratio double, day_volume long, daily_return double, ma_7 double, "
        "ma_14 double, volatility_7 double, label int",
    )


@pytest.fixture(scope="module")
def trained(spark):
    return mdl.train_direction_model(_planted(spark))


def test_forest_learns_a_planted_signal(spark, trained):
    scored = mdl.score(trained.model, _planted(spark).drop("label"))
    joined = scored.join(_planted(spark).select("ticker", "date", "label"), ["ticker", "date"])
    accuracy = joined.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert accuracy > 0.95
    assert trained.tickers == ["AAA", "BBB", "CCC"]
    assert trained.feature_names[-3:] == ["ticker_AAA", "ticker_BBB", "ticker_CCC"]


def test_probabilities_and_confidence_rules(spark, trained):
    rows = mdl.score(trained.model, _planted(spark).drop("label"))
    out = mdl.prediction_confidence(rows).collect()
    for r in out:
        assert 0 <= r.prob_up <= 1
        if r.prediction == 1:
            assert r.direction == "UP" and r.confidence == round(100 * r.prob_up, 1)
        else:
            assert r.direction == "DOWN" and r.confidence == round(100 * (1 - r.prob_up), 1)


def test_confidence_examples(spark):
    df = spark.createDataFrame([(1, 0.7), (0, 0.4)], "prediction int, prob_up double")
    got = [(r.direction, r.confidence) for r in mdl.prediction_confidence(df).collect()]
    assert got == [("UP", 70.0), ("DOWN", 60.0)]


def test_unknown_ticker_and_missing_inputs(spark, trained):
    unseen = _planted(spark, tickers=("ZZZ",), n=2).drop("label")
    with_null = unseen.withColumn("ma_14", F.when(F.col("date") == dt.date(2024, 1, 2),
                                                  F.lit(None)).otherwise(F.col("ma_14")))
    got = {r.date: r for r in mdl.score(trained.model, with_null).collect()}
    assert got[dt.date(2024, 1, 1)].status == "ok"
    assert got[dt.date(2024, 1, 1)].prediction in (0, 1)
    gap = got[dt.date(2024, 1, 2)]
    assert gap.prediction is None and gap.prob_up is None and gap.status == "insufficient_history"
    vector = trained.model.transform(unseen).select("ticker_vector").first()[0]
    assert vector.size == 3 and vector.numNonzeros() == 0


def test_one_hot_and_alignment(spark):
    features = _planted(spark, tickers=("AAA", "BBB", "ZZZ"), n=1).drop("label")
    known = spark.createDataFrame([(1, "AAA"), (2, "BBB"), (3, "CCC")], "pos int, ticker string")
    encoded = mdl.one_hot_ticker(features, known, 3)
    got = {r.ticker: r.indicators for r in encoded.collect()}
    assert got == {"AAA": [1, 0, 0], "BBB": [0, 1, 0], "ZZZ": [0, 0, 0]}
    aligned = mdl.align_features(encoded.drop("ma_14"))
    row = aligned.where(F.col("ticker") == "BBB").first()
    assert row.features[6] == 0.0 and row.features[8:] == [0.0, 1.0, 0.0]


def test_training_rejects_empty_and_one_class(spark):
    data = _planted(spark)
    with pytest.raises(mdl.TrainingDataError):
        mdl.train_direction_model(data.where(F.lit(False)))
    with pytest.raises(mdl.TrainingDataError):
        mdl.train_direction_model(data.where(F.col("label") == 1))


def test_saved_model_scores_identically_and_training_repeats(spark, trained):
    path = f"{run_dir(spark, 'test-model')}/direction"
    trained.model.write().save(path)
    loaded = PipelineModel.load(path)
    rows = _planted(spark).drop("label")
    a = mdl.score(trained.model, rows).select("ticker", "date", F.col("prob_up").alias("a"))
    b2 = mdl.score(loaded, rows).select("ticker", "date", F.col("prob_up").alias("b"))
    assert a.join(b2, ["ticker", "date"]).where(F.col("a") != F.col("b")).count() == 0
    again = mdl.train_direction_model(_planted(spark))
    c = mdl.score(again.model, rows).select("ticker", "date", F.col("prob_up").alias("c"))
    assert a.join(c, ["ticker", "date"]).where(F.col("a") != F.col("c")).count() == 0


def test_training_set_needs_news_label_and_inputs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    prices, news = read_table(spark, folder, "stock_prices"), read_table(spark, folder, "news_sentiment")
    labelled = mdl.next_day_label(feat.daily_features(prices, news))
    training = mdl.training_set(labelled, feat.daily_sentiment(news))
    assert training.where(F.col("label").isNull() | F.col("ma_14").isNull()).count() == 0
    news_days = feat.daily_sentiment(news).select("ticker", "date")
    assert training.join(news_days, ["ticker", "date"], "left_anti").count() == 0
    latest = rep.latest_per_ticker(labelled)
    assert latest.where(F.col("label").isNotNull()).count() == 0


def test_one_hot_with_a_given_ticker_list(spark, data_root):
    from marketlens.plans import model as jobs

    folder = os.path.join(data_root, "sf0.001")
    first = read_table(spark, folder, "stock_prices").agg(F.min("ticker")).first()[0]
    rows = jobs.one_hot_ticker(spark, folder, tickers=["ZZZZ", first, first]).collect()
    assert {len(r.indicators) for r in rows} == {2}
    assert all(r.indicators == ([1, 0] if r.ticker == first else [0, 0]) for r in rows)


def test_absent_input_column_is_taken_as_zero(spark, trained):
    rows = _planted(spark, n=3).drop("label", "volatility_7")
    got = mdl.score(trained.model, rows).collect()
    assert len(got) == 9 and all(r.status == "ok" and r.prediction in (0, 1) for r in got)
    assert "volatility_7" not in rows.columns
