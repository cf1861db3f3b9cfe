"""Plan checks: no Python UDFs, no cartesian products, pruned and pushed-down scans."""

import os

import pytest

from marketlens.plans import features, ingest, model, reports

JOBS = [
    features.daily_features,
    features.daily_features_deduplicated,
    features.news_without_price_days,
    features.daily_ohlcv_event_time,
    reports.latest_features,
    reports.recent_headlines,
    reports.repolled_bars_report,
    reports.approx_unique_headlines,
    reports.ticker_kpis,
    ingest.latest_bar,
    ingest.quarantine_news_responses,
    ingest.flatten_articles,
    ingest.match_news_to_tickers,
    ingest.ingest_summary,
    ingest.score_sentiment,
    model.align_features,
    model.training_set,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_or_cartesian_product(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, op
    # No window or aggregate gathers data rows into one partition.  Ticker positions
    # sum per-partition row counts in one task: one row per partition, not per ticker.
    if job is not model.align_features:
        assert "SinglePartition" not in plan


def test_ticker_filter_reaches_the_scan(spark, data_root):
    df = reports.filter_ticker(spark, os.path.join(data_root, "sf0.001"), ticker="ABCD")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(ticker), EqualTo(ticker,ABCD)]" in plan


def test_scans_read_only_the_needed_columns(spark, data_root):
    df = features.daily_sentiment(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<ticker:string,published_at:string,sentiment_score:double," \
           "sentiment_label:string>" in plan


def test_raw_rows_are_pre_aggregated_before_the_shuffle(spark, data_root):
    plan = _plan(ingest.latest_bar(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_max_by" in plan
    plan = _plan(features.daily_ohlcv(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_min_by" in plan and "SortAggregate" not in plan
