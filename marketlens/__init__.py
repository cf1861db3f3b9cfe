"""marketlens: price and news analytics on Spark.

The library turns landed price polls and news responses into stored price and
headline tables, scores headline sentiment against a valence lexicon, builds one
feature row per ticker and trading day (daily bar, return, moving averages,
volatility, news sentiment) and trains and applies a random-forest classifier of
next-day direction.  Every operator is a ``DataFrame -> DataFrame`` function that
works on all tickers at once; the jobs in :mod:`marketlens.plans` wire them to
tables in a folder.
"""

__version__ = "0.1.0"
