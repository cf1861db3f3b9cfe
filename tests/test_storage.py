"""Stored tables: append keeps earlier rows, replace-in-full swaps whole versions."""

import os

from pyspark.sql import functions as F

from marketlens.operators import features as feat
from marketlens.session import run_dir
from marketlens.sources import store as st
from marketlens.sources.tables import read_at, read_table
from tests import builders as b


def test_append_keeps_earlier_rows_and_repeats(spark):
    path = f"{run_dir(spark, 'test-append')}/stock_prices"
    first = b.prices(spark, [(1, "AAA", "2024-01-02 10:00:00", 1.0, 1.0, 1.0, 1.0, 1)])
    st.append_rows(first, path)
    again = b.prices(spark, [(2, "AAA", "2024-01-02 10:00:00", 1.0, 1.0, 1.0, 1.0, 1)])
    st.append_rows(again, path)
    rows = read_at(spark, path, "stock_prices").orderBy("id").collect()
    assert [r.id for r in rows] == [1, 2]


def test_replace_table_swaps_versions(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    features = feat.daily_features(read_table(spark, folder, "stock_prices"),
                                   read_table(spark, folder, "news_sentiment"))
    path = f"{run_dir(spark, 'test-replace')}/daily_features"
    first = st.replace_table(features, path)
    second = st.replace_table(features, path)
    assert first != second and second.endswith("v=00000002")
    current = st.read_current(spark, path)
    assert current.exceptAll(features).count() == 0 and features.exceptAll(current).count() == 0
    # A version whose write has not committed is never read.
    os.makedirs(os.path.join(path.replace("file:", ""), "v=00000009"))
    assert st.read_current(spark, path).count() == features.count()


def test_create_tables_is_repeatable(spark):
    root = run_dir(spark, "test-tables")
    paths = st.create_tables(spark, root)
    again = st.create_tables(spark, root)
    assert paths == again
    assert spark.table("stock_prices").columns[:3] == ["id", "ticker", "timestamp"]
    assert spark.table("news_sentiment").where(F.lit(False)).count() == 0
    spark.sql("DROP TABLE IF EXISTS stock_prices")
    spark.sql("DROP TABLE IF EXISTS news_sentiment")


def test_landed_files_in_text_formats(spark):
    import tempfile

    from marketlens.sources.tables import read_landed

    folder = tempfile.mkdtemp(prefix="marketlens-landed-")
    csv = os.path.join(folder, "bars.csv")
    with open(csv, "w") as out:
        out.write("ticker,poll_id,polled_at,bar_time,Open,High,Low,Close,Volume\n")
        out.write("AAA,1,2024-01-02 09:41:00,2024-01-02 09:40:00,1.5,2,1,1.75,100\n")
        out.write("BBB,1,2024-01-02 09:41:00,2024-01-02 09:40:00,NaN,2,1,1.75,\n")
    rows = read_landed(spark, csv, "price_bars", "csv").orderBy("ticker").collect()
    assert rows[0].bar_time.isoformat() == "2024-01-02T09:40:00" and rows[0].Close == 1.75
    assert rows[1].Volume is None and rows[1].Open != rows[1].Open
    js = os.path.join(folder, "responses.json")
    with open(js, "w") as out:
        out.write('{"ticker": "AAA", "poll_id": 3, "polled_at": "2024-01-02T10:00:00", '
                  '"http_status": 200, "body": "{}"}\n')
    r = read_landed(spark, js, "news_responses", "json").collect()[0]
    assert (r.ticker, r.poll_id, r.http_status, r.body) == ("AAA", 3, 200, "{}")
