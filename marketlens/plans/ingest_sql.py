r"""Reference SQL (DuckDB dialect) stating what the ingest and scoring jobs return."""

from marketlens.plans.features_sql import NEWS_TIME_PATTERN, PRICE_ROWS, with_ctes

READ_PRICE_BARS_SQL = "SELECT * FROM price_bars"

NORMALIZE_BARS_SQL = """
SELECT ticker, poll_id, bar_time,
       CASE WHEN (NOT isfinite(Open) AND NOT isinf(Open)) THEN NULL ELSE Open END AS open,
       CASE WHEN (NOT isfinite(High) AND NOT isinf(High)) THEN NULL ELSE High END AS high,
       CASE WHEN (NOT isfinite(Low) AND NOT isinf(Low)) THEN NULL ELSE Low END AS low,
       CASE WHEN (NOT isfinite(Close) AND NOT isinf(Close)) THEN NULL ELSE Close END AS close,
       CASE WHEN (NOT isfinite(Volume) AND NOT isinf(Volume)) THEN NULL ELSE try_cast(trunc(Volume) AS BIGINT) END AS volume
FROM price_bars
"""

LATEST = """
latest AS MATERIALIZED (
  SELECT DISTINCT ticker, poll_id, polled_at, bar_time, Open, High, Low, Close, Volume
  FROM price_bars
  QUALIFY bar_time = max(bar_time) OVER (PARTITION BY poll_id, ticker)
)"""

WATCH = r"""
watch AS (
  SELECT DISTINCT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker
  FROM watchlist WHERE ticker IS NOT NULL
)"""

LATEST_BAR_SQL = with_ctes(LATEST) + "SELECT * FROM latest"

FORMAT_TIMES_SQL = with_ctes(LATEST) + """
SELECT poll_id, ticker, strftime(bar_time, '%Y-%m-%d %H:%M:%S') AS timestamp,
       strftime(polled_at, '%Y-%m-%d %H:%M:%S') AS fetched_at
FROM latest
"""

QUARANTINE_PRICE_BARS_SQL = with_ctes(LATEST) + """
SELECT poll_id, ticker, bar_time, 'missing_value' AS reason,
       list_filter([CASE WHEN Open IS NULL OR (NOT isfinite(Open) AND NOT isinf(Open)) THEN 'Open' END,
                    CASE WHEN High IS NULL OR (NOT isfinite(High) AND NOT isinf(High)) THEN 'High' END,
                    CASE WHEN Low IS NULL OR (NOT isfinite(Low) AND NOT isinf(Low)) THEN 'Low' END,
                    CASE WHEN Close IS NULL OR (NOT isfinite(Close) AND NOT isinf(Close)) THEN 'Close' END,
                    CASE WHEN Volume IS NULL OR (NOT isfinite(Volume) AND NOT isinf(Volume)) THEN 'Volume' END],
                   lambda x: x IS NOT NULL) AS bad_columns
FROM latest
WHERE Open IS NULL OR (NOT isfinite(Open) AND NOT isinf(Open)) OR High IS NULL OR (NOT isfinite(High) AND NOT isinf(High)) OR Low IS NULL OR (NOT isfinite(Low) AND NOT isinf(Low))
   OR Close IS NULL OR (NOT isfinite(Close) AND NOT isinf(Close)) OR Volume IS NULL OR (NOT isfinite(Volume) AND NOT isinf(Volume))
"""

FILTER_WATCHLIST_SQL = with_ctes(WATCH) + """
SELECT * FROM price_bars WHERE ticker IN (SELECT ticker FROM watch)
"""

TICKERS_WITHOUT_DATA_SQL = with_ctes(WATCH) + """
SELECT ticker FROM watch WHERE ticker NOT IN (SELECT ticker FROM price_bars)
"""

RESPONSES = """
responses AS (
  SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
           AS parsed
  FROM (SELECT DISTINCT ON (poll_id, ticker) * FROM news_responses)
),
accepted AS (
  SELECT * FROM responses WHERE http_status = 200 AND parsed
),
articles_json AS (
  SELECT poll_id, ticker, polled_at, json_extract(body, '$.articles') AS arr
  FROM accepted WHERE (CASE WHEN parsed THEN json_type(body, '$.articles') END) = 'ARRAY'
),
flat AS (
  SELECT poll_id, ticker, polled_at, CAST(i AS INTEGER) AS position,
         json_extract_string(arr, '$[' || i || '].title') AS title,
         json_extract_string(arr, '$[' || i || '].source.name') AS source_name,
         json_extract_string(arr, '$[' || i || '].publishedAt') AS published_at
  FROM (SELECT *, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i FROM articles_json)
)"""

READ_NEWS_RESPONSES_SQL = """
SELECT ticker, poll_id, polled_at, http_status, parsed,
       coalesce(articles_type = 'ARRAY', false) AS has_articles,
       CASE WHEN articles_type = 'ARRAY'
            THEN CAST(json_array_length(body, '$.articles') AS INTEGER) END AS n_articles,
       CASE WHEN total_type IN ('UBIGINT', 'BIGINT')
            THEN try_cast(json_extract(body, '$.totalResults') AS INTEGER) END AS totalResults
FROM (SELECT *, CASE WHEN parsed THEN json_type(body, '$.articles') END AS articles_type,
             CASE WHEN parsed THEN json_type(body, '$.totalResults') END AS total_type
      FROM (SELECT *,
                   coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
                     AS parsed
            FROM news_responses))
"""

FLATTEN_ARTICLES_SQL = with_ctes(RESPONSES) + """
SELECT poll_id, ticker, position, title, source_name, published_at FROM flat
"""

DROP_BLANK_HEADLINES_SQL = with_ctes(RESPONSES) + """
SELECT poll_id, ticker, position, title, source_name, published_at FROM flat
WHERE title IS NOT NULL AND length(title) > 0
"""

QUARANTINE_NEWS_RESPONSES_SQL = with_ctes(RESPONSES) + """
SELECT poll_id, ticker, http_status,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status <> 200 THEN 'http_error'
            ELSE 'bad_body' END AS reason
FROM responses
WHERE http_status IS NULL OR http_status <> 200 OR NOT parsed
"""

MATCH_NEWS_TO_TICKERS_SQL = with_ctes(WATCH) + rf"""
SELECT ticker, CAST(rank AS INTEGER) AS rank, article_id, published_utc FROM (
  SELECT m.ticker, m.article_id, m.published_utc,
         row_number() OVER (PARTITION BY m.ticker
                            ORDER BY m.published_utc DESC, m.article_id DESC) AS rank
  FROM (
    SELECT DISTINCT article_id, published_utc, upper(tok) AS ticker
    FROM (
      SELECT article_id,
        try_cast(regexp_extract(published_at, '{NEWS_TIME_PATTERN}', 1) || ' ' ||
                 regexp_extract(published_at, '{NEWS_TIME_PATTERN}', 2) AS TIMESTAMP)
        - to_minutes(CASE WHEN regexp_extract(published_at, '{NEWS_TIME_PATTERN}', 4) = 'Z'
                          THEN 0
                          ELSE (CASE WHEN regexp_extract(published_at, '{NEWS_TIME_PATTERN}', 5)
                                          = '-' THEN -1 ELSE 1 END)
                               * (TRY_CAST(regexp_extract(published_at, '{NEWS_TIME_PATTERN}', 6)
                                       AS INTEGER) * 60
                                  + TRY_CAST(regexp_extract(published_at, '{NEWS_TIME_PATTERN}', 7)
                                         AS INTEGER)) END) AS published_utc,
        unnest(list_concat(
          coalesce(regexp_extract_all(title, '[\p{{L}}\p{{N}}]+'), []),
          coalesce(regexp_extract_all(description, '[\p{{L}}\p{{N}}]+'), []))) AS tok
      FROM articles
      WHERE language = 'en' AND regexp_full_match(published_at, '{NEWS_TIME_PATTERN}')
    )
    WHERE published_utc IS NOT NULL
  ) m
  JOIN watch w ON w.ticker = m.ticker
)
WHERE rank <= 10
"""

WHITESPACE_RE2 = (
    r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)

# Word-level valence scoring, one row per article with a title.
SCORES = rf"""
words AS (
  SELECT article_id, title,
         regexp_matches(title, '\p{{Ll}}') AS mixed,
         least(4, length(title) - length(replace(title, '!', ''))) AS bangs,
         list_transform(list_filter(string_split_regex(title, '{WHITESPACE_RE2}'), lambda w: w <> ''),
                        lambda w: regexp_replace(w, '^[^\p{{L}}\p{{N}}]+|[^\p{{L}}\p{{N}}]+$', '', 'g'))
           AS ws
  FROM articles WHERE title IS NOT NULL
),
positions AS (
  SELECT article_id, title, mixed, bangs, ws,
         list_position(list_transform(ws, lambda w: lower(w)), 'but') AS but_at,
         unnest(range(1, len(ws) + 1)) AS p
  FROM words
),
hits AS (
  SELECT q.article_id, q.p, q.but_at, l.valence,
         regexp_matches(ws[p], '\p{{L}}') AND NOT regexp_matches(ws[p], '\p{{Ll}}') AND mixed AS caps,
         (SELECT coalesce(sum(CASE m.kind WHEN 'increase' THEN 1 WHEN 'decrease' THEN -1 ELSE 0 END), 0)
            FROM modifiers m
            WHERE m.token IN (CASE WHEN p > 1 THEN lower(ws[p - 1]) END,
                              CASE WHEN p > 2 THEN lower(ws[p - 2]) END,
                              CASE WHEN p > 3 THEN lower(ws[p - 3]) END)
         ) AS steps,
         EXISTS (SELECT 1 FROM modifiers m
                 WHERE m.kind = 'negate'
                   AND m.token IN (CASE WHEN p > 1 THEN lower(ws[p - 1]) END,
                                   CASE WHEN p > 2 THEN lower(ws[p - 2]) END,
                                   CASE WHEN p > 3 THEN lower(ws[p - 3]) END)) AS negated
  FROM positions q JOIN lexicon l ON l.token = lower(q.ws[q.p])
),
sums AS (
  SELECT article_id,
         sum(CASE WHEN negated THEN -0.74 ELSE 1 END
             * sign(valence) * (abs(valence) + CASE WHEN caps THEN 0.733 ELSE 0 END + steps * 0.293)
             * CASE WHEN but_at > 0 AND p < but_at THEN 0.5
                    WHEN but_at > 0 AND p > but_at THEN 1.5 ELSE 1 END) AS s
  FROM hits GROUP BY article_id
),
scores AS (
  SELECT w.article_id,
         round(CASE WHEN coalesce(s.s, 0) = 0 THEN 0.0
                    ELSE (sign(s.s) * (abs(s.s) + w.bangs * 0.292))
                         / sqrt(power(sign(s.s) * (abs(s.s) + w.bangs * 0.292), 2) + 15) END,
               4) AS score
  FROM words w LEFT JOIN sums s ON s.article_id = w.article_id
)"""

SCORE_SENTIMENT_SQL = with_ctes(SCORES) + "SELECT article_id, score FROM scores"

SENTIMENT_LABEL_SQL = with_ctes(SCORES) + """
SELECT article_id, score,
       CASE WHEN score >= 0.05 THEN 'positive' WHEN score <= -0.05 THEN 'negative'
            WHEN score IS NOT NULL THEN 'neutral' END AS label
FROM scores
"""

# Stored headlines take the place of the articles that are scored.
RESCORE_STORED_NEWS_SQL = with_ctes(
    "articles AS (SELECT id AS article_id, headline AS title FROM news_sentiment)", SCORES
) + """
SELECT n.id, ticker, headline, source, published_at, s.score AS sentiment_score,
       CASE WHEN s.score >= 0.05 THEN 'positive' WHEN s.score <= -0.05 THEN 'negative'
            ELSE 'neutral' END AS sentiment_label, fetched_at
FROM news_sentiment n JOIN scores s ON s.article_id = n.id
"""

INGEST_SUMMARY_SQL = with_ctes(WATCH, LATEST, RESPONSES) + """
, accepted_bars AS (
  SELECT * FROM latest
  WHERE ticker IN (SELECT ticker FROM watch)
    AND NOT (Open IS NULL OR (NOT isfinite(Open) AND NOT isinf(Open)) OR High IS NULL OR (NOT isfinite(High) AND NOT isinf(High)) OR Low IS NULL
             OR (NOT isfinite(Low) AND NOT isinf(Low)) OR Close IS NULL OR (NOT isfinite(Close) AND NOT isinf(Close)) OR Volume IS NULL OR (NOT isfinite(Volume) AND NOT isinf(Volume)))
), last_bar AS (
  SELECT ticker, bar_time AS last_bar_time, Close AS last_close FROM accepted_bars
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY bar_time DESC, polled_at DESC) = 1
)
SELECT w.ticker,
       CAST(coalesce((SELECT count(DISTINCT poll_id) FROM price_bars b WHERE b.ticker = w.ticker), 0)
            AS BIGINT) AS bar_polls,
       l.last_bar_time, l.last_close,
       CAST(coalesce((SELECT count(*) FROM flat f WHERE f.ticker = w.ticker), 0) AS BIGINT)
         AS articles_fetched,
       CAST(coalesce((SELECT count(*) FROM flat f WHERE f.ticker = w.ticker AND f.title IS NOT NULL
                      AND length(f.title) > 0), 0) AS BIGINT) AS articles_stored
FROM watch w LEFT JOIN last_bar l ON l.ticker = w.ticker
WHERE w.ticker IN (SELECT ticker FROM price_bars UNION SELECT ticker FROM news_responses)
"""

# Of the polls that saw a bar after its five minutes, the last one has its final values.
CORRECT_STORED_PRICES_SQL = with_ctes(PRICE_ROWS) + """
, final_bars AS (
  SELECT * FROM price_bars WHERE polled_at >= bar_time + INTERVAL 5 MINUTE
  QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY polled_at DESC, poll_id DESC) = 1
)
SELECT p.id, p.ticker, p.timestamp,
       coalesce(CASE WHEN NOT isnan(b.Open) THEN b.Open END, p.open) AS open,
       coalesce(CASE WHEN NOT isnan(b.High) THEN b.High END, p.high) AS high,
       coalesce(CASE WHEN NOT isnan(b.Low) THEN b.Low END, p.low) AS low,
       coalesce(CASE WHEN NOT isnan(b.Close) THEN b.Close END, p.close) AS close,
       coalesce(CAST(trunc(CASE WHEN NOT isnan(b.Volume) THEN b.Volume END) AS BIGINT), p.volume) AS volume
FROM price_rows p LEFT JOIN final_bars b ON b.ticker = p.ticker AND b.bar_time = p.ts
"""
