"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

import os

import pytest

from marketlens.plans import (
    features,
    features_sql,
    ingest,
    ingest_sql,
    model,
    model_sql,
    reports,
    reports_sql,
)
from tests.support import assert_same_rows

CASES = [
    (features.daily_features, features_sql.DAILY_FEATURES_SQL),
    (features.scan_prices_job, features_sql.SCAN_PRICES_SQL),
    (features.scan_news_job, features_sql.SCAN_NEWS_SQL),
    (features.parse_price_time, features_sql.PARSE_PRICE_TIME_SQL),
    (features.parse_news_time, features_sql.PARSE_NEWS_TIME_SQL),
    (features.daily_ohlcv, features_sql.DAILY_OHLCV_SQL),
    (features.daily_ohlcv_event_time, features_sql.DAILY_OHLCV_EVENT_TIME_SQL),
    (features.daily_return, features_sql.DAILY_RETURN_SQL),
    (features.ma_7, features_sql.MA_7_SQL),
    (features.ma_14, features_sql.MA_14_SQL),
    (features.volatility_7, features_sql.VOLATILITY_7_SQL),
    (features.moving_average_n, features_sql.MOVING_AVERAGE_7_SQL),
    (features.daily_sentiment, features_sql.DAILY_SENTIMENT_SQL),
    (features.join_price_sentiment, features_sql.JOIN_PRICE_SENTIMENT_SQL),
    (features.fill_missing_sentiment, features_sql.FILL_MISSING_SENTIMENT_SQL),
    (features.dedupe_stored_prices, features_sql.DEDUPE_STORED_PRICES_SQL),
    (features.dedupe_stored_news, features_sql.DEDUPE_STORED_NEWS_SQL),
    (features.daily_features_deduplicated, features_sql.DAILY_FEATURES_DEDUPLICATED_SQL),
    (features.news_without_price_days, features_sql.NEWS_WITHOUT_PRICE_DAYS_SQL),
    (reports.distinct_tickers, reports_sql.DISTINCT_TICKERS_SQL),
    (reports.latest_features, reports_sql.LATEST_FEATURES_SQL),
    (reports.ticker_history, reports_sql.TICKER_HISTORY_SQL),
    (reports.price_ma_series, reports_sql.PRICE_MA_SERIES_SQL),
    (reports.sentiment_price_series, reports_sql.SENTIMENT_PRICE_SERIES_SQL),
    (reports.filter_ticker, reports_sql.FILTER_TICKER_SQL),
    (reports.recent_headlines, reports_sql.RECENT_HEADLINES_SQL),
    (reports.repolled_bars_report, reports_sql.REPOLLED_BARS_REPORT_SQL),
    (reports.sentiment_return_correlation, reports_sql.SENTIMENT_RETURN_CORRELATION_SQL),
    (reports.sentiment_coverage, reports_sql.SENTIMENT_COVERAGE_SQL),
    (reports.price_day_gaps, reports_sql.PRICE_DAY_GAPS_SQL),
    (reports.weekly_market_report, reports_sql.WEEKLY_MARKET_REPORT_SQL),
    (reports.full_session_ohlcv, reports_sql.FULL_SESSION_OHLCV_SQL),
    (reports.next_session_sentiment, reports_sql.NEXT_SESSION_SENTIMENT_SQL),
    (reports.headline_price_reaction, reports_sql.HEADLINE_PRICE_REACTION_SQL),
    (reports.bad_ticks, reports_sql.BAD_TICKS_SQL),
    (reports.poll_outages, reports_sql.POLL_OUTAGES_SQL),
    (ingest.rescore_stored_news, ingest_sql.RESCORE_STORED_NEWS_SQL),
    (ingest.correct_stored_prices, ingest_sql.CORRECT_STORED_PRICES_SQL),
    (ingest.read_price_bars, ingest_sql.READ_PRICE_BARS_SQL),
    (ingest.normalize_bars, ingest_sql.NORMALIZE_BARS_SQL),
    (ingest.latest_bar, ingest_sql.LATEST_BAR_SQL),
    (ingest.format_times, ingest_sql.FORMAT_TIMES_SQL),
    (ingest.quarantine_price_bars, ingest_sql.QUARANTINE_PRICE_BARS_SQL),
    (ingest.filter_watchlist, ingest_sql.FILTER_WATCHLIST_SQL),
    (ingest.tickers_without_data, ingest_sql.TICKERS_WITHOUT_DATA_SQL),
    (ingest.read_news_responses, ingest_sql.READ_NEWS_RESPONSES_SQL),
    (ingest.flatten_articles, ingest_sql.FLATTEN_ARTICLES_SQL),
    (ingest.drop_blank_headlines, ingest_sql.DROP_BLANK_HEADLINES_SQL),
    (ingest.quarantine_news_responses, ingest_sql.QUARANTINE_NEWS_RESPONSES_SQL),
    (ingest.match_news_to_tickers, ingest_sql.MATCH_NEWS_TO_TICKERS_SQL),
    (ingest.ingest_summary, ingest_sql.INGEST_SUMMARY_SQL),
    (ingest.score_sentiment, ingest_sql.SCORE_SENTIMENT_SQL),
    (ingest.sentiment_label, ingest_sql.SENTIMENT_LABEL_SQL),
    (model.one_hot_ticker, model_sql.ONE_HOT_TICKER_SQL),
    (model.align_features, model_sql.ALIGN_FEATURES_SQL),
    (model.next_day_label, model_sql.NEXT_DAY_LABEL_SQL),
    (model.training_set, model_sql.TRAINING_SET_SQL),
    (model.label_balance, model_sql.LABEL_BALANCE_SQL),
    (model.materialize_features, features_sql.DAILY_FEATURES_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    assert_same_rows(job(spark, folder), folder, sql)
