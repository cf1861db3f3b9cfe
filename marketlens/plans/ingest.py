"""Ingest jobs: landed price polls and news responses to the stored tables.

Jobs that store rows keep them in a store: by default a new folder below the shared folder
(``spark.checkpoint.dir``), or the ``store`` that is passed, so that several runs extend the same
tables (see ``marketlens.sources.stored``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import bars as bar_ops
from marketlens.operators import ingest as ing
from marketlens.operators import news as news_ops
from marketlens.operators.features import daily_features
from marketlens.operators.ids import assign_ids, max_stored_id
from marketlens.operators.sentiment import label_scores, score_sentiment as score, score_texts
from marketlens.operators.watchlist import filter_watchlist as watch_filter
from marketlens.plans.storing import store_late_rows, store_news_polls, store_price_polls
from marketlens.schemas import TABLES
from marketlens.session import run_dir
from marketlens.sources.batches import current_batches, take_number, write_batch, writing
from marketlens.sources.store import clustered
from marketlens.sources.stored import (
    ROWS,
    first_ids_above,
    has_features,
    mark_read,
    newly_landed,
    read_features,
    read_one_batch,
    read_stored,
    store_rows,
    stored_path,
)
from marketlens.sources.tables import read_table, table_path


def read_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Landed price bars with the fixed schema, every row as landed."""
    return read_table(spark, folder, "price_bars")


def normalize_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Landed bars under stored names and types."""
    return bar_ops.normalize_bars(read_price_bars(spark, folder))


def latest_bar(spark: SparkSession, folder: str) -> DataFrame:
    """The newest bar of each poll of each ticker."""
    return bar_ops.latest_bar(read_price_bars(spark, folder))


def format_times(spark: SparkSession, folder: str) -> DataFrame:
    """Bar time and fetch time of each newest poll bar as stored texts."""
    return bar_ops.format_times(bar_ops.latest_bar(read_price_bars(spark, folder)))


def quarantine_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Newest poll bars that cannot be stored, written to a quarantine table."""
    rejected = bar_ops.quarantine_price_bars(bar_ops.latest_bar(read_price_bars(spark, folder)))
    path = f"{run_dir(spark, 'quarantine')}/price_bars"
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def filter_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Landed bars of watchlist tickers only."""
    return watch_filter(read_price_bars(spark, folder), read_table(spark, folder, "watchlist"))


def tickers_without_data(spark: SparkSession, folder: str) -> DataFrame:
    """Watchlist tickers with no landed bar."""
    return bar_ops.tickers_without_data(
        read_table(spark, folder, "watchlist"), read_price_bars(spark, folder)
    )


def assign_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """New ids for the newest bar of each poll, above every stored id."""
    latest = bar_ops.latest_bar(read_price_bars(spark, folder))
    base = max_stored_id(read_table(spark, folder, "stock_prices"))
    return assign_ids(latest, base, ing.ARRIVAL_ORDER).select(
        "poll_id", "ticker", "polled_at", "id"
    )


def read_news_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Landed news responses with parse flags and article counts."""
    return news_ops.read_news_responses(read_table(spark, folder, "news_responses"))


def flatten_articles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per article of every successful response."""
    ok = news_ops.accepted_responses(read_table(spark, folder, "news_responses"))
    return news_ops.flatten_articles(ok).drop("polled_at")


def drop_blank_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened articles with a present, non-empty title."""
    return news_ops.drop_blank_headlines(flatten_articles(spark, folder))


def quarantine_news_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses that cannot be ingested, written to a quarantine table."""
    rejected = news_ops.quarantine_news_responses(read_table(spark, folder, "news_responses"))
    path = f"{run_dir(spark, 'quarantine')}/news_responses"
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def match_news_to_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """For each watchlist ticker, the ten newest English articles that mention it."""
    return news_ops.match_news_to_tickers(
        read_table(spark, folder, "articles"), read_table(spark, folder, "watchlist")
    )


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per watchlist ticker: bar polls, newest accepted bar, articles fetched and stored."""
    return ing.ingest_summary(
        read_price_bars(spark, folder),
        read_table(spark, folder, "news_responses"),
        read_table(spark, folder, "watchlist"),
    )


def score_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon score of every article title."""
    return score(
        read_table(spark, folder, "articles"),
        read_table(spark, folder, "lexicon"),
        read_table(spark, folder, "modifiers"),
    )


def sentiment_label(spark: SparkSession, folder: str) -> DataFrame:
    """Score and positive/negative/neutral label of every article title."""
    return label_scores(score_sentiment(spark, folder))


def ingest_prices_batch(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Landed price polls to stored price rows; returns the rows appended.

    Only files that have landed since the last run with ``store`` are read.
    """
    store = store or run_dir(spark, "store")
    watchlist = read_table(spark, folder, "watchlist")
    bars, files = newly_landed(spark, folder, "price_bars", store, watchlist)
    above = first_ids_above(spark, folder, "stock_prices", store)
    number = store_price_polls(bars, watchlist, store, above)
    mark_read(files, store, "price_bars")
    return read_one_batch(spark, store, "stock_prices", number)


def append_prices(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The whole stored price table after appending a batch of landed polls."""
    store = store or run_dir(spark, "store")
    ingest_prices_batch(spark, folder, store)
    return read_stored(spark, folder, "stock_prices", store)


def ingest_news_batch(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Landed news responses to stored headline rows; returns the rows appended.

    Only files that have landed since the last run with ``store`` are read.
    """
    store = store or run_dir(spark, "store")
    watchlist = read_table(spark, folder, "watchlist")
    responses, files = newly_landed(spark, folder, "news_responses", store, watchlist)
    number = store_news_polls(
        responses, watchlist, read_table(spark, folder, "lexicon"),
        read_table(spark, folder, "modifiers"), store,
        first_ids_above(spark, folder, "news_sentiment", store),
    )
    mark_read(files, store, "news_responses")
    return read_one_batch(spark, store, "news_sentiment", number)


def append_news(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The whole stored headline table after appending a batch of landed responses."""
    store = store or run_dir(spark, "store")
    ingest_news_batch(spark, folder, store)
    return read_stored(spark, folder, "news_sentiment", store)


def scheduled_refresh(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """One scheduled run: store what has landed, then refresh the stored feature table.

    Polls that an earlier run with the same ``store`` has dealt with are left out, so a run with
    nothing newly landed changes nothing.
    """
    store = store or run_dir(spark, "store")
    ingest_prices_batch(spark, folder, store)
    ingest_news_batch(spark, folder, store)
    return refresh_features(spark, folder, store)


def refresh_features(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Compute the daily features of the stored tables and replace the stored feature table."""
    path = stored_path(store, "daily_features")
    with writing(path):
        number = take_number(spark, path)
        features = daily_features(
            read_stored(spark, folder, "stock_prices", store),
            read_stored(spark, folder, "news_sentiment", store),
        )
        write_batch(clustered(features), path, number, current_batches(spark, path, number))
    return read_features(spark, store)


def _rewrite(spark: SparkSession, folder: str, store: str, name: str,
             change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace stored table ``name`` by what ``change`` makes of its rows; returns the new rows.

    Readers see the old table or the new one.  Rows that other jobs store in the meantime stay as
    they are.
    """
    path = stored_path(store, name)
    with writing(path):
        number = take_number(spark, path, above=first_ids_above(spark, folder, name, store))
        kept, replaced = store_rows(spark, store, name, number)
        rows = kept.where("id IS NOT NULL")
        if 0 in replaced:
            rows = read_table(spark, folder, name).unionByName(rows, allowMissingColumns=True)
        changed = change(rows).unionByName(kept.where("id IS NULL"))
        write_batch(changed.select(*ROWS[name].fieldNames()), path, number, replaced)
    return read_one_batch(spark, store, name, number)


def rescore_stored_news(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Score and label every stored headline anew, and replace the stored headline table."""
    def rescored(news: DataFrame) -> DataFrame:
        scored = score_texts(
            news, "headline", [c for c in news.columns if not c.startswith("sentiment_")],
            read_table(spark, folder, "lexicon"), read_table(spark, folder, "modifiers"),
            score="sentiment_score",
        )
        return label_scores(scored, "sentiment_score", "sentiment_label")

    return _rewrite(spark, folder, store or run_dir(spark, "store"), "news_sentiment", rescored)


def correct_stored_prices(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Give every stored price row the final values of its bar, and replace the stored price table.

    A poll stores its newest bar, which is often still growing; later polls return it finished.
    """
    bars = read_price_bars(spark, folder)
    return _rewrite(spark, folder, store or run_dir(spark, "store"), "stock_prices",
                    lambda prices: bar_ops.with_final_values(prices, bars))


def add_late_rows(spark: SparkSession, folder: str, store: str, late: str, name: str) -> DataFrame:
    """Add table ``late`` to stored table ``name``; returns the rows of the load."""
    rows = spark.read.schema(TABLES[name]).parquet(table_path(folder, late))
    number = store_late_rows(rows, store, name, first_ids_above(spark, folder, name, store))
    return read_one_batch(spark, store, name, number)


def backfill_daily_features(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Bring the stored feature table up to date after a late bulk load.

    Only tickers with late rows are computed and written again; the files of the others stay.
    """
    store = store or run_dir(spark, "store")
    if not has_features(spark, store):
        refresh_features(spark, folder, store)
    late_prices = add_late_rows(spark, folder, store, "late_prices", "stock_prices")
    late_news = add_late_rows(spark, folder, store, "late_news", "news_sentiment")
    tickers = late_prices.select("ticker").union(late_news.select("ticker")).distinct()
    path = stored_path(store, "daily_features")
    with writing(path):
        fresh = daily_features(*[
            read_stored(spark, folder, name, store).join(tickers, "ticker", "left_semi")
            for name in ("stock_prices", "news_sentiment")
        ])
        write_batch(clustered(fresh), path, take_number(spark, path))
    return read_features(spark, store)
