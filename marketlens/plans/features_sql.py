"""Reference SQL (DuckDB dialect) stating what the feature jobs return.

Each constant is a complete query over views named after the tables.  The tests
run them in DuckDB and compare the rows with the Spark jobs.
"""

# Stored price rows with NaN prices as null and the parsed bar time.
PRICE_ROWS = r"""
price_rows AS (
  SELECT id, ticker, timestamp,
         CASE WHEN (NOT isfinite(open) AND NOT isinf(open)) THEN NULL ELSE open END AS open,
         CASE WHEN (NOT isfinite(high) AND NOT isinf(high)) THEN NULL ELSE high END AS high,
         CASE WHEN (NOT isfinite(low) AND NOT isinf(low)) THEN NULL ELSE low END AS low,
         CASE WHEN (NOT isfinite(close) AND NOT isinf(close)) THEN NULL ELSE close END AS close,
         volume,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM stock_prices
)"""

# One bar per ticker and day, open and close in id order.
DAILY_BARS = r"""
daily_bars AS (
  SELECT ticker, CAST(ts AS DATE) AS date,
         arg_min(open, id) FILTER (WHERE open IS NOT NULL) AS day_open,
         arg_max(close, id) FILTER (WHERE close IS NOT NULL) AS day_close,
         max(high) AS day_high,
         min(low) AS day_low,
         CAST(coalesce(sum(volume), 0) AS BIGINT) AS day_volume
  FROM price_rows
  WHERE ts IS NOT NULL
  GROUP BY ticker, CAST(ts AS DATE)
)"""

DAILY_RETURNS = r"""
daily_returns AS (
  SELECT *, (day_close - day_open) / nullif(day_open, 0) AS daily_return FROM daily_bars
)"""

INDICATORS = r"""
indicators AS (
  SELECT *,
    CASE WHEN count(day_close) OVER w7 = 7 THEN avg(day_close) OVER w7 END AS ma_7,
    CASE WHEN count(day_close) OVER w14 = 14 THEN avg(day_close) OVER w14 END AS ma_14,
    CASE WHEN count(daily_return) OVER w7 = 7 THEN stddev_samp(daily_return) OVER w7 END
      AS volatility_7
  FROM daily_returns
  WINDOW w7 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)"""

NEWS_TIME_PATTERN = (
    r"(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|([+-])([01]\d|2[0-3]):([0-5]\d))"
)

# Stored headlines with the UTC publish time, zone dropped.
NEWS_ROWS = rf"""
news_rows AS (
  SELECT *,
    CASE WHEN regexp_full_match(published_at, '{NEWS_TIME_PATTERN}') THEN
      try_cast(regexp_extract(published_at, '{NEWS_TIME_PATTERN}', 1) || ' ' ||
               regexp_extract(published_at, '{NEWS_TIME_PATTERN}', 2) AS TIMESTAMP)
      - to_minutes(CASE WHEN regexp_extract(published_at, '{NEWS_TIME_PATTERN}', 4) = 'Z' THEN 0
                 ELSE (CASE WHEN regexp_extract(published_at, '{NEWS_TIME_PATTERN}', 5) = '-'
                            THEN -1 ELSE 1 END)
                      * (TRY_CAST(regexp_extract(published_at, '{NEWS_TIME_PATTERN}', 6) AS INTEGER) * 60
                         + TRY_CAST(regexp_extract(published_at, '{NEWS_TIME_PATTERN}', 7) AS INTEGER))
                 END)
    END AS published_utc
  FROM (SELECT id, ticker, headline, source, published_at,
               CASE WHEN (NOT isfinite(sentiment_score) AND NOT isinf(sentiment_score)) THEN NULL ELSE sentiment_score END
                 AS sentiment_score,
               sentiment_label, fetched_at
        FROM news_sentiment)
)"""

DAILY_NEWS = r"""
daily_news AS (
  SELECT ticker, CAST(published_utc AS DATE) AS date,
         avg(sentiment_score) AS avg_sentiment,
         count(sentiment_score) AS num_articles,
         avg(CASE WHEN sentiment_label = 'positive' THEN 1.0 ELSE 0.0 END) AS positive_ratio,
         count(*) AS news_rows
  FROM news_rows
  WHERE published_utc IS NOT NULL
  GROUP BY ticker, CAST(published_utc AS DATE)
)"""

JOINED = r"""
joined AS (
  SELECT i.ticker, i.date, day_open, day_close, day_high, day_low, day_volume, daily_return,
         ma_7, ma_14, volatility_7, n.avg_sentiment, n.num_articles, n.positive_ratio
  FROM indicators i LEFT JOIN daily_news n ON i.ticker = n.ticker AND i.date = n.date
)"""

FEATURES = r"""
features AS (
  SELECT ticker, date, day_open, day_close, day_high, day_low, day_volume, daily_return,
         ma_7, ma_14, volatility_7,
         coalesce(avg_sentiment, 0) AS avg_sentiment,
         CAST(coalesce(num_articles, 0) AS BIGINT) AS num_articles,
         coalesce(positive_ratio, 0) AS positive_ratio
  FROM joined
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


FEATURE_CTES = with_ctes(PRICE_ROWS, DAILY_BARS, DAILY_RETURNS, INDICATORS, NEWS_ROWS, DAILY_NEWS,
                     JOINED, FEATURES)

DAILY_FEATURES_SQL = FEATURE_CTES + "SELECT * FROM features"

SCAN_PRICES_SQL = with_ctes(PRICE_ROWS) + (
    "SELECT id, ticker, timestamp, open, high, low, close, volume FROM price_rows"
)

SCAN_NEWS_SQL = with_ctes(NEWS_ROWS) + (
    "SELECT id, ticker, headline, source, published_at, sentiment_score, sentiment_label, "
    "fetched_at FROM news_rows"
)

PARSE_PRICE_TIME_SQL = with_ctes(PRICE_ROWS) + "SELECT id, ts, CAST(ts AS DATE) AS date FROM price_rows"

PARSE_NEWS_TIME_SQL = with_ctes(NEWS_ROWS) + (
    "SELECT id, published_utc, CAST(published_utc AS DATE) AS date FROM news_rows"
)

DAILY_OHLCV_SQL = with_ctes(PRICE_ROWS, DAILY_BARS) + "SELECT * FROM daily_bars"

DAILY_OHLCV_EVENT_TIME_SQL = with_ctes(PRICE_ROWS) + r"""
SELECT ticker, CAST(ts AS DATE) AS date,
       arg_min(open, (ts, id)) FILTER (WHERE open IS NOT NULL) AS day_open,
       arg_max(close, (ts, id)) FILTER (WHERE close IS NOT NULL) AS day_close,
       max(high) AS day_high, min(low) AS day_low,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS day_volume,
       (arg_max(close, (ts, id)) FILTER (WHERE close IS NOT NULL)
        - arg_min(open, (ts, id)) FILTER (WHERE open IS NOT NULL))
       / nullif(arg_min(open, (ts, id)) FILTER (WHERE open IS NOT NULL), 0) AS daily_return
FROM price_rows WHERE ts IS NOT NULL
GROUP BY ticker, CAST(ts AS DATE)
"""

DAILY_RETURN_SQL = with_ctes(PRICE_ROWS, DAILY_BARS, DAILY_RETURNS) + (
    "SELECT ticker, date, daily_return FROM daily_returns"
)

_INDICATOR_CTES = with_ctes(PRICE_ROWS, DAILY_BARS, DAILY_RETURNS, INDICATORS)

MA_7_SQL = _INDICATOR_CTES + "SELECT ticker, date, ma_7 FROM indicators"
MA_14_SQL = _INDICATOR_CTES + "SELECT ticker, date, ma_14 FROM indicators"
VOLATILITY_7_SQL = _INDICATOR_CTES + "SELECT ticker, date, volatility_7 FROM indicators"
MOVING_AVERAGE_7_SQL = _INDICATOR_CTES + "SELECT ticker, date, ma_7 AS ma FROM indicators"

DAILY_SENTIMENT_SQL = with_ctes(NEWS_ROWS, DAILY_NEWS) + (
    "SELECT ticker, date, avg_sentiment, num_articles, positive_ratio FROM daily_news"
)

JOIN_PRICE_SENTIMENT_SQL = with_ctes(PRICE_ROWS, DAILY_BARS, DAILY_RETURNS, INDICATORS, NEWS_ROWS,
                                 DAILY_NEWS, JOINED) + "SELECT * FROM joined"

FILL_MISSING_SENTIMENT_SQL = DAILY_FEATURES_SQL

DEDUPE_STORED_PRICES_SQL = """
SELECT id, ticker, timestamp, open, high, low, close, volume FROM stock_prices
QUALIFY row_number() OVER (PARTITION BY ticker, timestamp ORDER BY id DESC) = 1
"""

DEDUPE_STORED_NEWS_SQL = """
SELECT id, ticker, headline, source, published_at, sentiment_score, sentiment_label, fetched_at
FROM news_sentiment
QUALIFY row_number() OVER (PARTITION BY ticker, headline, source, published_at
                           ORDER BY id DESC) = 1
"""

# The feature table over de-duplicated inputs: the same chain over views of the
# cleaned tables.
DAILY_FEATURES_DEDUPLICATED_SQL = (
    FEATURE_CTES.replace("FROM stock_prices", "FROM (" + DEDUPE_STORED_PRICES_SQL + ")")
    .replace("FROM news_sentiment)", "FROM (" + DEDUPE_STORED_NEWS_SQL + "))")
    + "SELECT * FROM features"
)

NEWS_WITHOUT_PRICE_DAYS_SQL = with_ctes(PRICE_ROWS, DAILY_BARS, NEWS_ROWS, DAILY_NEWS) + """
SELECT n.ticker, n.date, n.news_rows FROM daily_news n
WHERE NOT EXISTS (SELECT 1 FROM daily_bars b WHERE b.ticker = n.ticker AND b.date = n.date)
"""
