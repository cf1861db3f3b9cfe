"""Explicit schemas of the stored tables, the landed inputs and the side tables.

Reading with a fixed schema keeps a job's output stable when a file is missing a
column or a writer changed a type, and spares Spark the cost of inference.
"""

from pyspark.sql import types as T

STOCK_PRICES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

NEWS_SENTIMENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("headline", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("published_at", T.StringType()),
        T.StructField("sentiment_score", T.DoubleType()),
        T.StructField("sentiment_label", T.StringType()),
        T.StructField("fetched_at", T.StringType()),
    ]
)

PRICE_BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("polled_at", T.TimestampNTZType()),
        T.StructField("bar_time", T.TimestampNTZType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.DoubleType()),
    ]
)

NEWS_RESPONSES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("polled_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

ARTICLES = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("published_at", T.StringType()),
    ]
)

WATCHLIST = T.StructType([T.StructField("ticker", T.StringType())])

LEXICON = T.StructType(
    [T.StructField("token", T.StringType()), T.StructField("valence", T.DoubleType())]
)

MODIFIERS = T.StructType(
    [T.StructField("token", T.StringType()), T.StructField("kind", T.StringType())]
)

# The parts of an article that ingestion reads.
ARTICLE = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("source", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("publishedAt", T.StringType()),
    ]
)

# A response body.  Articles stay JSON texts here, since one that is no object would otherwise
# void the whole array; each is read by itself.
RESPONSE_BODY = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("totalResults", T.IntegerType()),
        T.StructField("articles", T.ArrayType(T.StringType())),
    ]
)

DAILY_FEATURES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("day_open", T.DoubleType()),
        T.StructField("day_close", T.DoubleType()),
        T.StructField("day_high", T.DoubleType()),
        T.StructField("day_low", T.DoubleType()),
        T.StructField("day_volume", T.LongType()),
        T.StructField("daily_return", T.DoubleType()),
        T.StructField("ma_7", T.DoubleType()),
        T.StructField("ma_14", T.DoubleType()),
        T.StructField("volatility_7", T.DoubleType()),
        T.StructField("avg_sentiment", T.DoubleType()),
        T.StructField("num_articles", T.LongType()),
        T.StructField("positive_ratio", T.DoubleType()),
    ]
)

TABLES = {
    "stock_prices": STOCK_PRICES,
    "news_sentiment": NEWS_SENTIMENT,
    "price_bars": PRICE_BARS,
    "news_responses": NEWS_RESPONSES,
    "articles": ARTICLES,
    "watchlist": WATCHLIST,
    "lexicon": LEXICON,
    "modifiers": MODIFIERS,
}

# The eight numeric inputs of the direction model, in model order.
MODEL_INPUTS = [
    "avg_sentiment",
    "num_articles",
    "positive_ratio",
    "day_volume",
    "daily_return",
    "ma_7",
    "ma_14",
    "volatility_7",
]
