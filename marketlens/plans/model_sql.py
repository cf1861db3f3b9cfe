"""Reference SQL (DuckDB dialect) for the deterministic model-input jobs."""

from marketlens.plans.features_sql import FEATURE_CTES

_KNOWN = "(SELECT list(t ORDER BY t) FROM (SELECT DISTINCT ticker AS t FROM daily_bars))"

ONE_HOT_TICKER_SQL = FEATURE_CTES + f"""
SELECT ticker, date,
       CAST(list_transform({_KNOWN}, lambda k: CASE WHEN k = ticker THEN 1 ELSE 0 END)
            AS INTEGER[]) AS indicators
FROM features
"""

ALIGN_FEATURES_SQL = FEATURE_CTES + f"""
SELECT ticker, date,
       list_concat(
         [CAST(avg_sentiment AS DOUBLE), CAST(num_articles AS DOUBLE),
          CAST(positive_ratio AS DOUBLE), CAST(day_volume AS DOUBLE),
          CAST(daily_return AS DOUBLE), CAST(ma_7 AS DOUBLE), CAST(ma_14 AS DOUBLE),
          CAST(volatility_7 AS DOUBLE)],
         CAST(list_transform({_KNOWN}, lambda k: CASE WHEN k = ticker THEN 1 ELSE 0 END)
              AS DOUBLE[])) AS features,
       avg_sentiment IS NOT NULL AND num_articles IS NOT NULL AND positive_ratio IS NOT NULL
         AND day_volume IS NOT NULL AND daily_return IS NOT NULL AND ma_7 IS NOT NULL
         AND ma_14 IS NOT NULL AND volatility_7 IS NOT NULL AS complete
FROM features
"""

_LABELLED = """
, labelled AS (
  SELECT *, CAST(lead(day_close) OVER (PARTITION BY ticker ORDER BY date) > day_close AS INTEGER)
              AS label
  FROM features
)
"""

NEXT_DAY_LABEL_SQL = FEATURE_CTES.rstrip() + _LABELLED + "SELECT ticker, date, label FROM labelled"

TRAINING_SET_SQL = FEATURE_CTES.rstrip() + _LABELLED + """
SELECT l.ticker, l.date, avg_sentiment, num_articles, positive_ratio, day_volume, daily_return,
       ma_7, ma_14, volatility_7, label
FROM labelled l
WHERE EXISTS (SELECT 1 FROM daily_news n WHERE n.ticker = l.ticker AND n.date = l.date)
  AND label IS NOT NULL AND avg_sentiment IS NOT NULL AND num_articles IS NOT NULL
  AND positive_ratio IS NOT NULL AND day_volume IS NOT NULL AND daily_return IS NOT NULL
  AND ma_7 IS NOT NULL AND ma_14 IS NOT NULL AND volatility_7 IS NOT NULL
"""

LABEL_BALANCE_SQL = f"""
WITH training AS ({TRAINING_SET_SQL})
SELECT ticker, count(*) AS training_rows, CAST(sum(label) AS BIGINT) AS up_rows,
       avg(CAST(label AS DOUBLE)) AS up_share
FROM training GROUP BY ticker
"""
