"""Time parsing against a plain-Python statement of the rules, on generated texts."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions.times import parse_news_time, parse_price_time

two = st.integers(0, 99).map(lambda v: f"{v:02d}")
year = st.integers(1900, 2100).map(str)
date = st.tuples(year, st.integers(0, 13).map(lambda v: f"{v:02d}"),
                 st.integers(0, 32).map(lambda v: f"{v:02d}")).map("-".join)
clock = st.tuples(st.integers(0, 25).map(lambda v: f"{v:02d}"),
                  st.integers(0, 61).map(lambda v: f"{v:02d}"),
                  st.integers(0, 61).map(lambda v: f"{v:02d}")).map(":".join)
fraction = st.one_of(st.just(""), st.text("0123456789", min_size=1, max_size=12).map(
    lambda d: "." + d))
zone = st.one_of(st.just("Z"), st.just(""), st.just("+0500"),
                 st.tuples(st.sampled_from("+-"), st.integers(0, 30), st.integers(0, 70)).map(
                     lambda z: f"{z[0]}{z[1]:02d}:{z[2]:02d}"))


def price_rule(text):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def news_rule(text):
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})",
                     text)
    if not m:
        return None
    try:
        local = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if m.group(3):
        local += dt.timedelta(microseconds=int(m.group(3)[1:].ljust(6, "0")[:6]))
    z = m.group(4)
    if z != "Z":
        if int(z[1:3]) > 23 or int(z[4:6]) > 59:
            return None
        sign = -1 if z[0] == "-" else 1
        local -= sign * dt.timedelta(hours=int(z[1:3]), minutes=int(z[4:6]))
    return local


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(date, st.sampled_from([" ", "T"]), clock, fraction, zone),
                min_size=150, max_size=150), st.sampled_from(["", "\n"]))
def test_parsers_follow_the_rules(spark, parts, end):
    texts = ["".join(p) + end for p in parts] + [f"2024-01-02 10:00:00{end}"] + ["", "NaT", "2024-01-01 10:00:00 ", "2024-1-1 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(
        "text",
        parse_price_time(F.col("text")).alias("price"),
        parse_news_time(F.col("text")).alias("news"),
    ).collect()
    for r in rows:
        assert r.price == price_rule(r.text), r.text
        assert r.news == news_rule(r.text), r.text
