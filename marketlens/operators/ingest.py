"""Batch ingestion: landed price polls and news responses to stored rows.

Prices: watchlist filter, newest bar per poll, validation (rejected bars go to a
quarantine table with a reason, other tickers proceed), new ids, append.
News: watchlist filter, validation of status and body, flattening, blank-title
filter, lexicon scoring and labelling, new ids, append.  Nothing is de-duplicated
across polls: a bar or article returned again is stored again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.labels import sentiment_label
from marketlens.functions.times import wall_clock_text
from marketlens.operators import bars as bar_ops
from marketlens.operators import news as news_ops
from marketlens.operators.ids import assign_ids
from marketlens.operators.sentiment import score_texts
from marketlens.operators.watchlist import filter_watchlist

ARRIVAL_ORDER = ["polled_at", "poll_id", "ticker"]


@dataclass
class PriceBatch:
    accepted: DataFrame  # rows in the stored price layout, with new ids and their poll_id
    rejected: DataFrame  # newest poll bars that were not stored, with the reason


@dataclass
class NewsBatch:
    accepted: DataFrame  # rows in the stored headline layout, with new ids and their poll_id
    rejected: DataFrame  # responses that could not be ingested, with the reason


def newest_poll_bars(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The newest bar of each poll of each watchlist ticker: the candidates for storing."""
    return bar_ops.latest_bar(filter_watchlist(bars, watchlist))


def prices_from_candidates(latest: DataFrame, base_id: int) -> PriceBatch:
    """Stored price rows and rejections from the newest poll bars."""
    accepted = assign_ids(bar_ops.accepted_bars(latest), base_id, ARRIVAL_ORDER)
    return PriceBatch(
        accepted=bar_ops.to_stored_prices(accepted, extra=("poll_id",)),
        rejected=bar_ops.quarantine_price_bars(latest),
    )


def prepare_prices(bars: DataFrame, watchlist: DataFrame, base_id: int) -> PriceBatch:
    """Stored price rows and rejections for a set of landed price polls."""
    return prices_from_candidates(newest_poll_bars(bars, watchlist), base_id)


def scored_headlines(
    accepted: DataFrame, lexicon: DataFrame, modifiers: DataFrame
) -> DataFrame:
    """Articles with a non-empty title of accepted, parsed responses, scored and labelled."""
    articles = news_ops.drop_blank_headlines(news_ops.flatten_articles(accepted))
    scored = score_texts(
        articles.select(
            "poll_id", "ticker", "position", "polled_at", "title", "source_name", "published_at"
        ),
        "title",
        ["poll_id", "ticker", "position", "polled_at", "title", "source_name", "published_at"],
        lexicon,
        modifiers,
        score="sentiment_score",
    )
    return scored.withColumn("sentiment_label", sentiment_label(F.col("sentiment_score")))


def parsed_poll_responses(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each (poll_id, ticker) response of a watchlist ticker once, its body parsed."""
    return news_ops.distinct_parsed(filter_watchlist(responses, watchlist))


def news_from_parsed(
    parsed: DataFrame, lexicon: DataFrame, modifiers: DataFrame, base_id: int
) -> NewsBatch:
    """Stored headline rows and rejections from parsed poll responses."""
    scored = scored_headlines(news_ops.accepted_parsed(parsed), lexicon, modifiers)
    with_ids = assign_ids(scored, base_id, [*ARRIVAL_ORDER, "position"])
    accepted = with_ids.select(
        "id",
        "ticker",
        F.col("title").alias("headline"),
        F.col("source_name").alias("source"),
        "published_at",
        "sentiment_score",
        "sentiment_label",
        wall_clock_text(F.col("polled_at")).alias("fetched_at"),
        "poll_id",
    )
    return NewsBatch(accepted=accepted, rejected=news_ops.rejected_parsed(parsed))


def prepare_news(
    responses: DataFrame,
    watchlist: DataFrame,
    lexicon: DataFrame,
    modifiers: DataFrame,
    base_id: int,
) -> NewsBatch:
    """Stored headline rows and rejections for a set of landed news responses."""
    parsed = parsed_poll_responses(responses, watchlist)
    return news_from_parsed(parsed, lexicon, modifiers, base_id)


def ingest_summary(
    bars: DataFrame, responses: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Per watchlist ticker seen in the landed data: what its polls delivered.

    Bars and responses are each read once and summed up per ticker; a ticker that occurs in
    either has a row on that side.
    """
    # The newest bar of each poll counts the polls and supplies the accepted bars.
    ok = F.size("bad_columns") == 0
    bar_side = bar_ops.with_bad_columns(newest_poll_bars(bars, watchlist)).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bar_polls"),
        F.max(F.when(ok, F.struct("bar_time", "polled_at", "Close"))).alias("_last"),
    )
    fetched = F.when((F.col("http_status") == 200) & F.col("parsed"), F.col("articles"))
    titled = F.filter(fetched, lambda a: F.length(a["title"]) > 0)
    news_side = parsed_poll_responses(responses, watchlist).groupBy("ticker").agg(
        F.sum(F.when(fetched.isNotNull(), F.size(fetched))).alias("articles_fetched"),
        F.sum(F.when(fetched.isNotNull(), F.size(titled))).alias("articles_stored"),
    )
    out = bar_side.join(news_side, "ticker", "full")
    return out.select(
        "ticker",
        F.coalesce("bar_polls", F.lit(0)).cast("bigint").alias("bar_polls"),
        F.col("_last.bar_time").alias("last_bar_time"),
        F.col("_last.Close").alias("last_close"),
        F.coalesce("articles_fetched", F.lit(0)).cast("bigint").alias("articles_fetched"),
        F.coalesce("articles_stored", F.lit(0)).cast("bigint").alias("articles_stored"),
    )
