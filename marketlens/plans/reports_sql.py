"""Reference SQL (DuckDB dialect) stating what the report jobs return."""

from marketlens.plans.features_sql import (
    DAILY_BARS,
    DAILY_NEWS,
    DAILY_RETURNS,
    DEDUPE_STORED_NEWS_SQL,
    FEATURE_CTES,
    INDICATORS,
    NEWS_ROWS,
    PRICE_ROWS,
    with_ctes,
)
from marketlens.plans.ingest_sql import NORMALIZE_BARS_SQL, RESPONSES

DISTINCT_TICKERS_SQL = with_ctes(PRICE_ROWS, DAILY_BARS) + """
SELECT CAST(row_number() OVER (ORDER BY ticker) AS INTEGER) AS pos, ticker
FROM (SELECT DISTINCT ticker FROM daily_bars)
"""

LATEST_FEATURES_SQL = FEATURE_CTES + """
SELECT * FROM features QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
"""

TICKER_HISTORY_SQL = FEATURE_CTES + """
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY date) AS INTEGER) AS seq,
       date, day_close, daily_return, ma_7, ma_14, volatility_7, avg_sentiment, num_articles,
       positive_ratio
FROM features
"""

PRICE_MA_SERIES_SQL = with_ctes(PRICE_ROWS, DAILY_BARS, DAILY_RETURNS, INDICATORS) + """
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY date) AS INTEGER) AS seq,
       date, day_close, ma_7, ma_14
FROM indicators
"""

SENTIMENT_PRICE_SERIES_SQL = FEATURE_CTES + """
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY date) AS INTEGER) AS seq,
       date, avg_sentiment, day_close
FROM features
"""

FILTER_TICKER_SQL = FEATURE_CTES + """
SELECT * FROM features
WHERE ticker = (SELECT min(ticker) FROM daily_bars)
"""

RECENT_HEADLINES_SQL = with_ctes(NEWS_ROWS) + """
SELECT ticker, CAST(rank AS INTEGER) AS rank, id, published_utc, headline, sentiment_label,
       source
FROM (SELECT *, row_number() OVER (PARTITION BY ticker
                                   ORDER BY published_utc DESC NULLS LAST, id DESC) AS rank
      FROM news_rows)
WHERE rank <= 10
"""

REPOLLED_BARS_REPORT_SQL = with_ctes(PRICE_ROWS) + """
SELECT ticker, count(*) AS stored_rows, count(DISTINCT timestamp) AS distinct_bars,
       count(*) - count(DISTINCT timestamp) AS repeated_rows,
       count(*) FILTER (WHERE ts < prior_max) AS late_rows
FROM (SELECT *, max(ts) OVER (PARTITION BY ticker ORDER BY id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM price_rows)
GROUP BY ticker
"""

SENTIMENT_RETURN_CORRELATION_SQL = FEATURE_CTES.rstrip() + """
, paired AS (
  SELECT ticker, avg_sentiment,
         lead(daily_return) OVER (PARTITION BY ticker ORDER BY date) AS next_return
  FROM joined
)
SELECT ticker, count(*) AS pairs,
       CASE WHEN count(*) < 2 OR NOT isfinite(corr(avg_sentiment, next_return)) THEN NULL
            ELSE corr(avg_sentiment, next_return) END AS correlation
FROM paired
WHERE avg_sentiment IS NOT NULL AND next_return IS NOT NULL
GROUP BY ticker
"""

SENTIMENT_COVERAGE_SQL = with_ctes(PRICE_ROWS, DAILY_BARS, NEWS_ROWS, DAILY_NEWS) + """
SELECT b.ticker, count(*) AS price_days, count(n.ticker) AS news_days,
       count(n.ticker) / count(*) AS coverage
FROM daily_bars b LEFT JOIN daily_news n ON n.ticker = b.ticker AND n.date = b.date
GROUP BY b.ticker
"""

PRICE_DAY_GAPS_SQL = with_ctes(PRICE_ROWS, DAILY_BARS) + """
, calendar AS (SELECT DISTINCT date FROM daily_bars),
spans AS (
  SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS price_days
  FROM daily_bars GROUP BY ticker
)
SELECT s.ticker, s.first_date, s.last_date,
       (SELECT count(*) FROM calendar c WHERE c.date BETWEEN s.first_date AND s.last_date)
         AS trading_days,
       s.price_days,
       (SELECT count(*) FROM calendar c WHERE c.date BETWEEN s.first_date AND s.last_date)
         - s.price_days AS missing_days
FROM spans s
"""

WEEKLY_MARKET_REPORT_SQL = with_ctes(PRICE_ROWS, DAILY_BARS, NEWS_ROWS) + """
, bars AS (
  SELECT ticker, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS trading_days,
         arg_min(day_open, date) FILTER (WHERE day_open IS NOT NULL) AS week_open,
         arg_max(day_close, date) FILTER (WHERE day_close IS NOT NULL) AS week_close,
         max(day_high) AS week_high, min(day_low) AS week_low,
         CAST(sum(day_volume) AS BIGINT) AS week_volume
  FROM daily_bars GROUP BY ALL
), scores AS (
  SELECT ticker, CAST(date_trunc('week', published_utc) AS DATE) AS week_start,
         count(sentiment_score) AS num_articles, avg(sentiment_score) AS avg_sentiment
  FROM news_rows WHERE published_utc IS NOT NULL GROUP BY ALL
)
SELECT ticker, week_start, coalesce(trading_days, 0) AS trading_days, week_open, week_close,
       week_high, week_low, coalesce(week_volume, 0) AS week_volume,
       (week_close - week_open) / nullif(week_open, 0) AS week_return,
       coalesce(num_articles, 0) AS num_articles, avg_sentiment
FROM bars FULL JOIN scores USING (ticker, week_start)
"""

_SESSION_BARS = f"""
WITH last AS (
  SELECT DISTINCT ticker, bar_time, Open, High, Low, Close, Volume FROM price_bars
  QUALIFY rank() OVER (PARTITION BY ticker, bar_time ORDER BY polled_at DESC, poll_id DESC) = 1
), price_bars AS (SELECT *, 0 AS poll_id FROM last),
normal AS ({NORMALIZE_BARS_SQL})
"""

FULL_SESSION_OHLCV_SQL = _SESSION_BARS + """
SELECT ticker, CAST(bar_time AS DATE) AS date, count(*) AS bars,
       arg_min(open, bar_time) FILTER (WHERE open IS NOT NULL) AS day_open,
       arg_max(close, bar_time) FILTER (WHERE close IS NOT NULL) AS day_close,
       max(high) AS day_high, min(low) AS day_low,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS day_volume
FROM normal GROUP BY ALL
"""

NEXT_SESSION_SENTIMENT_SQL = with_ctes(PRICE_ROWS, DAILY_BARS, NEWS_ROWS) + """
, placed AS (
  SELECT n.ticker, b.date, n.sentiment_score, n.sentiment_label,
         CAST(n.published_utc AS DATE) < b.date AS carried
  FROM news_rows n ASOF JOIN daily_bars b
    ON n.ticker = b.ticker AND CAST(n.published_utc AS DATE) <= b.date
)
SELECT b.ticker, b.date, coalesce(avg(p.sentiment_score), 0) AS avg_sentiment,
       count(p.sentiment_score) AS num_articles,
       coalesce(avg(CASE WHEN p.ticker IS NULL THEN NULL
                         WHEN p.sentiment_label = 'positive' THEN 1.0 ELSE 0.0 END), 0) AS positive_ratio,
       count(*) FILTER (WHERE p.carried) AS carried_rows
FROM daily_bars b LEFT JOIN placed p USING (ticker, date) GROUP BY ALL
"""

HEADLINE_PRICE_REACTION_SQL = (
    _SESSION_BARS + ","
    + NEWS_ROWS.replace("FROM news_sentiment)", "FROM (" + DEDUPE_STORED_NEWS_SQL + "))") + """
, articles AS (
  SELECT id, ticker, sentiment_score,
         timezone('America/New_York', timezone('UTC', published_utc)) AS published_local
  FROM news_rows WHERE published_utc IS NOT NULL
), closes AS (
  SELECT ticker, bar_time AS before_time, close AS before_close,
         lead(bar_time, 12) OVER w AS after_time, lead(close, 12) OVER w AS after_close,
         bar_time + INTERVAL 5 MINUTE AS ended
  FROM normal WHERE close IS NOT NULL WINDOW w AS (PARTITION BY ticker ORDER BY bar_time)
)
SELECT a.id, a.ticker, a.published_local, a.sentiment_score, c.before_time, c.before_close,
       c.after_time, c.after_close,
       CASE WHEN c.before_close <> 0 THEN (c.after_close - c.before_close) / c.before_close END AS reaction
FROM articles a ASOF LEFT JOIN closes c ON a.ticker = c.ticker AND a.published_local >= c.ended
""")

BAD_TICKS_SQL = _SESSION_BARS + """
, medians AS (
  SELECT ticker, bar_time, open, high, low, close,
         list(close) FILTER (WHERE close IS NOT NULL) OVER before AS closes_before,
         list(close) FILTER (WHERE close IS NOT NULL) OVER after AS closes_after
  FROM normal
  WINDOW before AS (PARTITION BY ticker ORDER BY bar_time ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
         after AS (PARTITION BY ticker ORDER BY bar_time ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)
), spreads AS (
  SELECT *, list_aggregate(closes_before, 'median') AS median_before,
         list_aggregate(closes_after, 'median') AS median_after,
         list_aggregate([abs(x - list_aggregate(closes_before, 'median')) FOR x IN closes_before], 'median') AS off_before,
         list_aggregate([abs(x - list_aggregate(closes_after, 'median')) FOR x IN closes_after], 'median') AS off_after
  FROM medians
), prices AS (
  UNPIVOT spreads ON open, high, low, close INTO NAME price VALUE value
)
SELECT ticker, bar_time, any_value(median_before) AS median_before, any_value(median_after) AS median_after,
       list(price ORDER BY list_position(['open', 'high', 'low', 'close'], price)) AS bad_columns
FROM prices
WHERE coalesce(median_before, median_after) IS NOT NULL
  AND (median_before IS NULL OR (abs(value - median_before) > 10 * off_before
                                 AND abs(value - median_before) > 0.02 * median_before))
  AND (median_after IS NULL OR (abs(value - median_after) > 10 * off_after
                                AND abs(value - median_after) > 0.02 * median_after))
GROUP BY ticker, bar_time
"""

POLL_OUTAGES_SQL = with_ctes(RESPONSES) + """
, usable AS (
  SELECT DISTINCT ticker, polled_at FROM responses WHERE http_status = 200 AND parsed
), times AS (
  SELECT ticker, polled_at FROM usable
  UNION SELECT t.ticker, unnest([b.first, b.last])
  FROM (SELECT DISTINCT ticker FROM news_responses) t,
       (SELECT min(polled_at) AS first, max(polled_at) AS last FROM news_responses) b
), gaps AS (
  SELECT ticker, polled_at AS from_time,
         lead(polled_at) OVER (PARTITION BY ticker ORDER BY polled_at) AS until_time
  FROM times
)
SELECT g.ticker, g.from_time, g.until_time,
       (SELECT count(DISTINCT r.poll_id) FROM responses r
        WHERE r.ticker = g.ticker AND r.polled_at BETWEEN g.from_time AND g.until_time
          AND NOT coalesce(r.http_status = 200 AND r.parsed, FALSE)) AS failed_requests,
       (g.ticker, g.until_time) NOT IN (SELECT (ticker, polled_at) FROM usable) AS ongoing
FROM gaps g WHERE g.until_time - g.from_time > INTERVAL 90 MINUTE
"""
