"""Model jobs: labels, training rows, encoding, training, scoring and the dashboard.

Jobs that need a model train one on the folder's tables, save it below the
shared folder and score with the copy loaded back; pass ``model_path`` to score
with a model saved earlier.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import features as feat
from marketlens.operators import model as mdl
from marketlens.operators import reports as rep
from marketlens.plans.ingest import scheduled_refresh
from marketlens.session import run_dir
from marketlens.sources import store as st
from marketlens.sources.stored import (
    has_features,
    model_path as stored_model_path,
    read_features,
    read_stored,
    save_model,
)
from marketlens.sources.tables import read_table


def _tables(spark: SparkSession, folder: str, store: str | None = None):
    return tuple(read_stored(spark, folder, t, store) for t in ("stock_prices", "news_sentiment"))


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.daily_features(*_tables(spark, folder))


def _known(daily: DataFrame, tickers: list[str] | None = None):
    """Known tickers with their 1-based positions, and how many there are.

    By default the tickers with daily price rows; a given list is used as it is,
    each ticker once, in code-point order.
    """
    if tickers is None:
        known = rep.distinct_tickers(daily)
        return known, known.count()
    ordered = sorted(set(tickers))
    known = daily.sparkSession.createDataFrame(
        list(enumerate(ordered, start=1)), "pos int, ticker string"
    )
    return known, len(ordered)


def one_hot_ticker(spark: SparkSession, folder: str, tickers: list[str] | None = None) -> DataFrame:
    """0/1 indicators of the known tickers for every feature row."""
    features = _features(spark, folder)
    known, size = _known(features, tickers)
    return mdl.one_hot_ticker(features, known, size).select("ticker", "date", "indicators")


def align_features(spark: SparkSession, folder: str, tickers: list[str] | None = None) -> DataFrame:
    """Model inputs in model order: eight numbers, then ticker indicators."""
    features = _features(spark, folder)
    known, size = _known(features, tickers)
    return mdl.align_features(mdl.one_hot_ticker(features, known, size))


def next_day_label(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day up/down target of each feature row."""
    return mdl.next_day_label(_features(spark, folder)).select("ticker", "date", "label")


def training_set(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Labelled days with price and news and complete inputs."""
    prices, news = _tables(spark, folder, store)
    labelled = mdl.next_day_label(feat.daily_features(prices, news))
    return mdl.training_set(labelled, feat.daily_sentiment(news))


def _train(spark: SparkSession, folder: str) -> tuple[mdl.TrainedModel, str]:
    trained = mdl.train_direction_model(training_set(spark, folder))
    path = f"{run_dir(spark, 'model')}/direction"
    trained.model.write().save(path)
    return trained, path


def _loaded(spark: SparkSession, folder: str, model_path: str | None) -> PipelineModel:
    if model_path is None:
        _, model_path = _train(spark, folder)
    return PipelineModel.load(model_path)


def train_direction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the forest; one row describing the training."""
    trained, _ = _train(spark, folder)
    training = training_set(spark, folder)
    scored = trained.model.transform(training)
    accuracy = scored.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double"))
    ).first()[0]
    return spark.createDataFrame(
        [(trained.training_rows, trained.up_rows, trained.tickers, trained.feature_names,
          float(accuracy))],
        "training_rows bigint, up_rows bigint, tickers array<string>, "
        "feature_names array<string>, train_accuracy double",
    )


def predict_direction(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Predicted class and up probability of every feature row."""
    model = _loaded(spark, folder, model_path)
    return mdl.score(model, _features(spark, folder)).select(
        "ticker", "date", "prediction", "prob_up", "status"
    )


def prediction_confidence(spark: SparkSession, folder: str,
                          model_path: str | None = None) -> DataFrame:
    """UP or DOWN with a confidence percentage for every scored row."""
    scored = predict_direction(spark, folder, model_path).where(F.col("status") == "ok")
    return mdl.prediction_confidence(scored).select(
        "ticker", "date", "prediction", "prob_up", "direction", "confidence"
    )


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the trained model and of its saved-and-loaded copy, side by side."""
    trained, path = _train(spark, folder)
    rows = _features(spark, folder).where(mdl.complete_inputs())
    saved = mdl.score(trained.model, rows).withColumnsRenamed(
        {"prediction": "_saved", "prob_up": "prob_up_saved"}
    ).drop("status")
    both = mdl.score(PipelineModel.load(path), saved)
    same = (F.col("prob_up_saved") == F.col("prob_up")) & (F.col("_saved") == F.col("prediction"))
    return both.select("ticker", "date", "prob_up_saved", F.col("prob_up").alias("prob_up_loaded"),
                       same.alias("same"))


def _latest_predictions(model: PipelineModel, features: DataFrame) -> DataFrame:
    return mdl.prediction_confidence(mdl.score(model, rep.latest_per_ticker(features)))


def predict_latest_direction(spark: SparkSession, folder: str, model_path: str | None = None,
                             table: str | None = None) -> DataFrame:
    """Tomorrow's direction for every ticker from its newest feature row.

    With ``table``, the rows come from the stored feature table at that path.
    """
    features = st.read_current(spark, table) if table else _features(spark, folder)
    return _latest_predictions(_loaded(spark, folder, model_path), features).select(
        "ticker", "date", "direction", "confidence", "status"
    )


def stored_feature_forecasts(spark: SparkSession, folder: str,
                             store: str | None = None) -> DataFrame:
    """Every ticker's direction after a scheduled run, from what is stored.

    The model is saved before the run, from the stored tables as they are then, and the run writes
    the feature table; the forecasts load both.  A ``store`` that has them is served as it is.
    """
    store = store or run_dir(spark, "store")
    if not stored_model_path(spark, store):
        save_model(spark, mdl.train_direction_model(training_set(spark, folder, store)).model, store)
    if not has_features(spark, store):
        scheduled_refresh(spark, folder, store)
    model = PipelineModel.load(stored_model_path(spark, store))
    return _latest_predictions(model, read_features(spark, store)).select(
        "ticker", "date", "direction", "confidence", "status"
    )


def _backtest_rows(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The training set with the day that decides each label."""
    prices, news = _tables(spark, folder, store)
    next_date = F.lead("date").over(Window.partitionBy("ticker").orderBy("date"))
    labelled = mdl.next_day_label(feat.daily_features(prices, news)).withColumn("next_date", next_date)
    return mdl.training_set(labelled, feat.daily_sentiment(news), "next_date")


def direction_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward accuracy of the direction model, month by month."""
    return mdl.direction_backtest(_backtest_rows(spark, folder))


def tune_direction_model(spark: SparkSession, folder: str, store: str | None = None,
                         settings: Iterable[tuple[int, int]] = mdl.FOREST_SETTINGS) -> DataFrame:
    """Compare forests by their accuracy on later months and save the best as the store's model.

    ``settings`` has the number of trees and the greatest depth of each forest.  The best one is
    trained again on all days; if no month could be tested, the saved model stays.
    """
    store = store or run_dir(spark, "store")
    compared, best = mdl.compare_forests(_backtest_rows(spark, folder, store), settings)
    if best:
        trees, depth = best
        training = training_set(spark, folder, store)
        trained = mdl.train_direction_model(training, num_trees=trees, max_depth=depth)
        save_model(spark, trained.model, store)
    return compared


def calibrated_confidence(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Backtest predictions with a confidence that matches how often such ones came true.

    The calibration from all months is saved at ``path``, by default a new folder below the shared
    one; :func:`marketlens.operators.model.calibrate` applies it to new forecasts.
    """
    calibrated, calibration = mdl.calibrated_backtest(_backtest_rows(spark, folder))
    if calibration:
        calibration.write().save(path or f"{run_dir(spark, 'model')}/calibration")
    return calibrated


def ticker_dashboard(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """For every ticker: KPIs, latest prediction and the ten recent headline texts."""
    prices, news = _tables(spark, folder)
    latest = _latest_predictions(
        _loaded(spark, folder, model_path), feat.daily_features(prices, news)
    )
    headlines = (
        rep.recent_headlines(news)
        .groupBy("ticker")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "headline"))).alias("_h"))
        .select("ticker", F.transform("_h", lambda h: h["headline"]).alias("headlines"))
    )
    return (
        rep.ticker_kpis(latest, "direction", "confidence", "status")
        .join(headlines, "ticker", "left")
        .select(
            "ticker", "date", "close_text", "return_text", "sentiment_text", "articles_today",
            "direction", "confidence", "status",
            F.coalesce("headlines", F.array().cast("array<string>")).alias("headlines"),
        )
    )


def materialize_features(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Write the daily features as the stored feature table, replacing it in full."""
    path = table or f"{run_dir(spark, 'tables')}/daily_features"
    st.replace_table(_features(spark, folder), path)
    return st.read_current(spark, path)


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: how many training rows the model gets and how many are up days."""
    return mdl.label_balance(training_set(spark, folder))
