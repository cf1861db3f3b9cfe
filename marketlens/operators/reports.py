"""Reports on the feature and stored tables: what the dashboard shows, per ticker.

All reports cover every ticker at once.  Per-ticker numbering and latest-row
picks run as windows over the daily feature rows, which the feature windows
already partitioned by ticker, so they add no exchange.  Reports over raw stored
rows aggregate first or split a ticker's rows into id ranges, so a ticker holding
a large share of the rows never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.values import safe_ratio
from marketlens.operators.bars import last_polled_bars, normalize_bars
from marketlens.operators.cleanup import dedupe_stored_news
from marketlens.operators.features import (
    daily_ohlcv,
    daily_return,
    score_sum,
    with_news_time,
    with_price_time,
)
from marketlens.operators.ranking import top_n_per_group, with_global_position
from marketlens.operators.watchlist import bounded_broadcast
from marketlens.sources.tables import scan_news, scan_news


def distinct_tickers(daily: DataFrame) -> DataFrame:
    """Sorted tickers that have daily price rows, numbered in code-point order."""
    tickers = daily.select("ticker").distinct()
    return with_global_position(tickers, [F.col("ticker")], "pos", "int").select("pos", "ticker")


def with_seq(daily: DataFrame) -> DataFrame:
    """Number each ticker's day-rows 1, 2, ... by date."""
    return daily.withColumn(
        "seq", F.row_number().over(Window.partitionBy("ticker").orderBy("date"))
    )


def latest_per_ticker(daily: DataFrame) -> DataFrame:
    """The newest day-row of each ticker, all columns as they are."""
    newest = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    return (
        daily.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1).drop("_r")
    )


def recent_headlines(news: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest stored headlines of each ticker; unreadable times last, then id."""
    rows = with_news_time(news)
    ranked = top_n_per_group(
        rows,
        ["ticker"],
        [F.col("published_utc").desc_nulls_last(), F.col("id").desc()],
        n,
    )
    return ranked.select(
        "ticker", "rank", "id", "published_utc", "headline", "sentiment_label", "source"
    )


def _text(value: Column, fmt: str) -> Column:
    return F.when(value.isNotNull(), F.format_string(fmt, value))


def ticker_kpis(latest: DataFrame, *keep: str) -> DataFrame:
    """The four tile numbers of each ticker's newest day, as numbers and display text.

    Further columns of ``latest`` named in ``keep`` are passed on.
    """
    return latest.select(
        "ticker",
        "date",
        F.col("day_close").alias("latest_close"),
        F.col("daily_return").alias("latest_return"),
        "avg_sentiment",
        F.col("num_articles").alias("articles_today"),
        _text(F.col("day_close"), "$%.2f").alias("close_text"),
        _text(F.col("daily_return") * 100, "%.2f%%").alias("return_text"),
        _text(F.col("avg_sentiment"), "%.3f").alias("sentiment_text"),
        *keep,
    )


def approx_unique_headlines(news: DataFrame, lg_registers: int = 12) -> DataFrame:
    """Stored rows and an estimate of distinct headline texts per ticker and UTC day.

    The sketch counts small groups exactly and switches to 2**``lg_registers`` registers later.
    """
    rows = with_news_time(news).where(F.col("date").isNotNull())
    return rows.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("headline", F.lit(lg_registers)))
        .cast("double").alias("approx_unique"),
    )


def _chunk_width(df: DataFrame, rows_per_chunk: int) -> int:
    """Id range per chunk so that chunks hold about ``rows_per_chunk`` rows.

    The range is taken between the 0.1 % and 99.9 % id quantiles, so a few outlying
    ids cannot stretch the chunks until one of them holds most rows.
    """
    n = df.count()
    if not n:
        return 1
    lo, hi = df.approxQuantile("id", [0.001, 0.999], 0.0001)
    chunks = max(1, n // rows_per_chunk)
    return max(1, int(hi - lo) // chunks + 1)


def prior_max(df: DataFrame, value: str, rows_per_chunk: int = 1 << 20) -> DataFrame:
    """Add ``prior_max``: the greatest ``value`` among earlier-id rows of the same ticker.

    A running maximum per ticker in id order would put a hot ticker in one task.
    Instead ids are cut into ranges of fixed width: the running maximum inside a
    range is a window over at most ``width`` rows (ids are unique), and the maximum
    of all earlier ranges comes from a small table with one row per ticker and range.
    """
    width = _chunk_width(df, rows_per_chunk)
    chunked = df.withColumn("_chunk", F.expr(f"id div {width}"))
    summary = chunked.groupBy("ticker", "_chunk").agg(F.max(value).alias("_chunk_max"))
    carried = summary.select(
        "ticker",
        "_chunk",
        F.max("_chunk_max")
        .over(
            Window.partitionBy("ticker")
            .orderBy("_chunk")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        .alias("_carry"),
    )
    inside = F.max(value).over(
        Window.partitionBy("ticker", "_chunk")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        chunked.withColumn("_inside", inside)
        .join(carried, ["ticker", "_chunk"], "left")
        .withColumn("prior_max", F.greatest("_inside", "_carry"))
        .drop("_chunk", "_inside", "_carry")
    )


def repolled_bars_report(prices: DataFrame) -> DataFrame:
    """Per ticker: stored rows, distinct bar times, repeats and rows that arrived late.

    A row is late when its bar time is earlier than the latest bar time stored
    before it (smaller id) for the same ticker.
    """
    rows = with_price_time(prices).select("id", "ticker", "timestamp", "ts")
    late = prior_max(rows, "ts").select(
        "ticker", (F.col("ts") < F.col("prior_max")).alias("_late")
    )
    counts = prices.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_distinct("timestamp").alias("distinct_bars"),
    )
    lates = late.groupBy("ticker").agg(F.count_if(F.col("_late")).alias("late_rows"))
    return counts.join(lates, "ticker", "left").select(
        "ticker",
        "stored_rows",
        "distinct_bars",
        (F.col("stored_rows") - F.col("distinct_bars")).alias("repeated_rows"),
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
    )


def sentiment_return_correlation(features: DataFrame) -> DataFrame:
    """Per ticker: how well a news day's sentiment lines up with the next day's return.

    Each price day with scored news is paired with the daily return of the ticker's next
    trading row (taken over all rows).  ``features`` must hold sentiment as it is, not
    filled with zeros.  ``pairs`` counts
    pairs with both values; ``correlation`` is their Pearson correlation, null when
    fewer than two pairs or a constant side leaves it undefined.
    """
    nxt = F.lead("daily_return").over(Window.partitionBy("ticker").orderBy("date"))
    paired = features.withColumn("next_return", nxt).where(
        F.col("avg_sentiment").isNotNull() & F.col("next_return").isNotNull()
    )
    return paired.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.nanvl(F.corr("avg_sentiment", "next_return"), F.lit(None).cast("double")).alias(
            "correlation"
        ),
    )


def sentiment_coverage(daily_prices: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Per ticker: price days, price days that also have news, and their share.

    A low share means most feature rows carry the zero-filled sentiment instead of
    real news, so the model learns mostly from price indicators for that ticker.
    """
    flagged = daily_prices.select("ticker", "date").join(
        sentiment.select("ticker", "date", F.lit(True).alias("_news")), ["ticker", "date"], "left"
    )
    counted = flagged.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("price_days"),
        F.count_if(F.col("_news").isNotNull()).alias("news_days"),
    )
    return counted.withColumn("coverage", F.col("news_days") / F.col("price_days"))


def price_day_gaps(daily_prices: DataFrame) -> DataFrame:
    """Per ticker: trading days inside its first-to-last span that have no daily bar.

    The trading calendar is every date on which some ticker has a bar.  Row windows
    skip such gaps, so a ticker with many missing days has moving averages that
    reach further back in time than their length suggests.  The count of calendar
    days in a span comes from the positions of its two end dates in the calendar,
    so no ticker is paired with every date.
    """
    calendar = with_global_position(
        daily_prices.select("date").distinct(), [F.col("date")], "_day", "long"
    )
    spans = daily_prices.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("price_days"),
    )
    first = calendar.select(F.col("date").alias("first_date"), F.col("_day").alias("_from"))
    last = calendar.select(F.col("date").alias("last_date"), F.col("_day").alias("_to"))
    return (
        spans.join(bounded_broadcast(first), "first_date")
        .join(bounded_broadcast(last), "last_date")
        .select(
            "ticker",
            "first_date",
            "last_date",
            (F.col("_to") - F.col("_from") + 1).alias("trading_days"),
            "price_days",
            (F.col("_to") - F.col("_from") + 1 - F.col("price_days")).alias("missing_days"),
        )
    )


def weekly_market_report(prices: DataFrame, news: DataFrame) -> DataFrame:
    """Each ticker's prices and news by week, Monday to Sunday.

    Prices come from the daily bars; a ticker and week with news alone has a row too.  The average
    sentiment weighs every scored headline of the week the same.
    """
    week = F.to_date(F.date_trunc("week", "date")).alias("week_start")
    bars = daily_ohlcv(prices).groupBy("ticker", week).agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.min_by("day_open", F.when(F.col("day_open").isNotNull(), F.col("date"))).alias("week_open"),
        F.max_by("day_close", F.when(F.col("day_close").isNotNull(), F.col("date")))
        .alias("week_close"),
        F.max("day_high").alias("week_high"),
        F.min("day_low").alias("week_low"),
        F.sum("day_volume").alias("week_volume"),
    )
    dated = with_news_time(scan_news(news)).where(F.col("date").isNotNull())
    scores = dated.groupBy("ticker", week).agg(
        F.count("sentiment_score").alias("num_articles"), score_sum().cast("double").alias("_sum")
    )
    zero = F.lit(0).cast("bigint")
    return bars.join(scores, ["ticker", "week_start"], "full").select(
        "ticker", "week_start", F.coalesce("trading_days", zero).alias("trading_days"),
        "week_open", "week_close", "week_high", "week_low",
        F.coalesce("week_volume", zero).alias("week_volume"),
        daily_return(F.col("week_open"), F.col("week_close")).alias("week_return"),
        F.coalesce("num_articles", zero).alias("num_articles"),
        F.try_divide("_sum", F.col("num_articles").cast("double")).alias("avg_sentiment"),
    )


def headline_price_reaction(news: DataFrame, bars: DataFrame, zone: str = "America/New_York",
                            bars_after: int = 12, bar_minutes: int = 5) -> DataFrame:
    """For every stored article, the ticker's last close before it and the close some bars later.

    ``zone`` is the exchange's, whose clock bar times use.  Bars are counted as rows, so nights and
    weekends take no time.  Publish times are looked up once each: a ticker with very many articles
    brings no more rows to the lookup than there are moments.
    """
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("published_utc"))
    articles = (
        with_news_time(dedupe_stored_news(scan_news(news))).where(F.col("published_utc").isNotNull())
        .select("id", "ticker", local.alias("published_local"), "sentiment_score")
    )
    in_time = Window.partitionBy("ticker").orderBy("bar_time")
    found = F.struct(
        F.col("bar_time").alias("before_time"), F.col("close").alias("before_close"),
        F.lead("bar_time", bars_after).over(in_time).alias("after_time"),
        F.lead("close", bars_after).over(in_time).alias("after_close"),
    )
    ended = F.timestamp_add("MINUTE", F.lit(bar_minutes), F.col("bar_time"))
    closes = (
        normalize_bars(last_polled_bars(bars)).where(F.col("close").isNotNull())
        .select("ticker", ended.alias("published_local"), found.alias("bar"))
    )
    moments = articles.select("ticker", "published_local").distinct().withColumn("asked", F.lit(True))
    until = Window.partitionBy("ticker").orderBy("published_local").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    placed = (
        closes.unionByName(moments, allowMissingColumns=True)
        .withColumn("bar", F.last("bar", ignorenulls=True).over(until))
        .where("asked").select("ticker", "published_local", "bar.*")
    )
    change = safe_ratio(F.col("after_close") - F.col("before_close"), F.col("before_close"))
    return articles.join(placed, ["ticker", "published_local"]).select(
        "id", "ticker", "published_local", "sentiment_score", "before_time", "before_close",
        "after_time", "after_close", change.alias("reaction"),
    )
