"""Checks of the collected data: prices far off their neighbours, and gaps in news collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.bars import last_polled_bars, normalize_bars
from marketlens.operators.news import accepted_parsed, distinct_parsed, rejection_reason

PRICES = ["open", "high", "low", "close"]


def _median(sorted_values: Column) -> Column:
    """The middle value of a sorted array, or the mean of the middle two; null if it is empty."""
    n = F.size(sorted_values)
    low, high = (F.get(sorted_values, F.floor((n + i) / 2).cast("int") - i) for i in (1, 0))
    return F.when(n % 2 == 1, F.get(sorted_values, F.floor(n / 2).cast("int"))).otherwise((low + high) / 2)


def bad_ticks(bars: DataFrame, neighbours: int = 5, deviations: float = 10.0,
              share: float = 0.02) -> DataFrame:
    """Bars with a price far off the closes before and after them.

    ``bars`` are landed bars; of each ticker and bar time the one polled last counts.  A price is far
    from a group of neighbours if it differs from the median of their closes by more than
    ``deviations`` times the median deviation and by more than ``share`` of the median.  It is bad if
    it is far from every group that has closes, so a price that merely starts a new level is not.

    A window holds a few rows around each bar; a ticker's bars are bounded by the calendar.
    """
    series = Window.partitionBy("ticker").orderBy("bar_time")
    groups = {
        "before": series.rowsBetween(-neighbours, -1), "after": series.rowsBetween(1, neighbours),
    }
    rows = normalize_bars(last_polled_bars(bars)).select(
        "ticker", "bar_time", *PRICES,
        *[F.sort_array(F.collect_list("close").over(w)).alias(f"_{side}") for side, w in groups.items()],
    )
    rows = rows.select("*", *[_median(F.col(f"_{side}")).alias(f"median_{side}") for side in groups])

    def differences(side: str) -> Column:
        median = F.col(f"median_{side}")
        return F.sort_array(F.transform(f"_{side}", lambda x: F.abs(x - median)))

    rows = rows.select("*", *[differences(side).alias(f"_off_{side}") for side in groups])
    rows = rows.select("*", *[_median(F.col(f"_off_{side}")).alias(f"_spread_{side}") for side in groups])

    def far(price: str, side: str) -> Column:
        off = F.abs(F.col(price) - F.col(f"median_{side}"))
        return (off > deviations * F.col(f"_spread_{side}")) & (off > share * F.col(f"median_{side}"))

    known = F.col("median_before").isNotNull() | F.col("median_after").isNotNull()
    bad = F.array(*[
        F.when(known & F.coalesce(far(p, "before"), F.col(p).isNotNull())
               & F.coalesce(far(p, "after"), F.col(p).isNotNull()), F.lit(p))
        for p in PRICES
    ])
    return rows.select(
        "ticker", "bar_time", "median_before", "median_after", F.array_compact(bad).alias("bad_columns")
    ).where(F.size("bad_columns") > 0)


def poll_outages(responses: DataFrame, minutes: int = 90) -> DataFrame:
    """Periods of more than ``minutes`` without a usable news response of a ticker.

    The provider returns only the newest articles, so what it published in the meantime may be lost.
    The first and the last poll of the whole table bound every ticker's periods.
    """
    first, last = responses.agg(F.min("polled_at"), F.max("polled_at")).first()
    if first is None:
        first = last = F.lit(None)
    parsed = distinct_parsed(responses)
    bounds = responses.select("ticker").distinct().select(
        "ticker", F.explode(F.array(F.lit(first), F.lit(last)).cast("array<timestamp_ntz>")).alias("polled_at"),
        F.lit(False).alias("usable"),
    )
    times = (
        accepted_parsed(parsed).select("ticker", "polled_at", F.lit(True).alias("usable"))
        .union(bounds).groupBy("ticker", "polled_at").agg(F.max("usable").alias("usable"))
    )
    series = Window.partitionBy("ticker").orderBy("polled_at")
    gaps = times.select(
        "ticker", F.col("polled_at").alias("from_time"), F.lead("polled_at").over(series).alias("until_time"),
        F.lead("usable").over(series).alias("_ended"),
    ).where(F.col("until_time") - F.col("from_time") > F.expr(f"INTERVAL '{minutes}' MINUTE"))
    failed = parsed.where(
        rejection_reason(F.col("http_status"), F.col("parsed")).isNotNull()
    ).select("poll_id", "polled_at", F.col("ticker").alias("_ticker"))
    inside = (F.col("ticker") == F.col("_ticker")) & F.col("polled_at").between(
        F.col("from_time"), F.col("until_time")
    )
    return gaps.join(failed, inside, "left").groupBy("ticker", "from_time", "until_time", "_ended").agg(
        F.count_distinct("poll_id").alias("failed_requests")
    ).select("ticker", "from_time", "until_time", "failed_requests", (~F.col("_ended")).alias("ongoing"))
