"""Filtering captured pages by domain lists as they stood when each page was fetched.

A list is a history of dated entries: a domain is added, perhaps removed, perhaps added again.
Entries become validity intervals, and every capture is joined to the intervals that were open on
its day, for its host and each parent domain.  Captures are first reduced to distinct hosts and
days, so a host with very many pages costs no more than one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.shared import settled, small_side

# Scheme, optional user, then an IPv6 address in brackets, or the host up to its port, path, query or
# fragment.
_HOST = r"(?i)^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@\s]*@)?(\[[0-9a-f:.]+\]|[^/:?#\s]+)"


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without a final dot; null if there is none."""
    host = F.rtrim(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit("."))
    return F.when(host != "", host)


def parent_domains(host: Column) -> Column:
    """The host and every domain above it: a.b.c gives a.b.c, b.c and c."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list``, ``domain``, ``valid_from`` and ``valid_to`` (exclusive, null while open).

    ``entries`` has ``list``, ``domain``, ``changed_on`` (a date) and ``listed`` (true: added,
    false: removed).  An entry holds until the next one of its list and domain.  Where several
    have one date, an addition wins.  Entries with a null in any of these columns are ignored.
    """
    daily = (
        entries.dropna(subset=["list", "domain", "changed_on", "listed"])
        .groupBy("list", F.rtrim(F.lower(F.trim("domain")), F.lit(".")).alias("domain"), "changed_on")
        .agg(F.bool_or("listed").alias("listed"))
    )
    later = F.lead("changed_on").over(Window.partitionBy("list", "domain").orderBy("changed_on"))
    return daily.withColumn("valid_to", later).where("listed").select(
        "list", "domain", F.col("changed_on").alias("valid_from"), "valid_to"
    )


def match_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add to every capture the lists that named its host when it was fetched.

    ``captures`` has ``url`` and ``fetched_on`` (a date).  Added columns: ``host``, ``lists``
    (sorted names of the lists with a valid entry for the host or a parent domain) and
    ``listed_domain`` (the longest domain that matched).  Captures without a host or a date match
    nothing; repeated rows stay.  Empty tables on either side are fine.  Columns of ``captures``
    named like an added one are replaced.
    """
    captures = captures.drop("lists", "listed_domain").withColumn("host", host_of(F.col("url")))
    visits = captures.where("host IS NOT NULL AND fetched_on IS NOT NULL").select(
        F.col("host").alias("_host"), F.col("fetched_on").alias("_day")
    ).distinct()
    intervals = settled(validity_intervals(entries))
    matched = (
        visits.withColumn("domain", F.explode(parent_domains(F.col("_host"))))
        .join(small_side(intervals), "domain")
        .where("_day >= valid_from AND (valid_to IS NULL OR _day < valid_to)")
        .groupBy("_host", "_day")
        .agg(F.array_sort(F.collect_set("list")).alias("lists"),
             F.max_by("domain", F.length("domain")).alias("listed_domain"))
    )
    return (
        captures.join(
            small_side(settled(matched)),
            (F.col("host") == F.col("_host")) & (F.col("fetched_on") == F.col("_day")), "left",
        )
        .withColumn("lists", F.coalesce("lists", F.array().cast("array<string>")))
        .drop("_host", "_day")
    )


def drop_listed(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The captures that no list named when they were fetched, columns as they were."""
    rows = captures.select("url", "fetched_on", F.struct("*").alias("_row"))
    return match_lists(rows, entries).where(F.size("lists") == 0).select("_row.*")
