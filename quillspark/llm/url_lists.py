"""Screening of fetched pages against dated URL lists, as the lists stood at fetch time.

A list is a log: an entry is listed at one time and removed at another, perhaps
more than once. Its log becomes validity intervals, and each page is joined to
the entries that its URL falls under and that were valid when it was fetched. An
entry is a host, which covers its subdomains, or a host with a path, which
covers everything below that path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Intervals up to which the list is sent to every executor; a longer one is joined by a shuffle.
INTERVALS_TO_SEND = 500_000


def validity_intervals(log: DataFrame) -> DataFrame:
    """Intervals (entry, valid_from, valid_to) in which entries were listed; valid_to is null for those still listed.

    ``log`` has entry, logged_at and listed (false: removed). Of several lines
    of one entry at one time a removal wins. Repeated listings extend an
    interval, removals of what is not listed do nothing, and lines with a null
    are left out. Entries are compared in lower case, without a final slash.
    """
    entry = F.regexp_replace(F.lower(F.trim("entry")), "/+$", "")
    states = (log.select(entry.alias("entry"), "logged_at", "listed").where("entry != '' and logged_at is not null and listed is not null")
              .groupBy("entry", "logged_at").agg(F.min("listed").alias("listed")))
    order = Window.partitionBy("entry").orderBy("logged_at")
    changes = states.withColumn("_before", F.lag("listed", 1, False).over(order)).where("listed != _before")
    return (changes.withColumn("valid_to", F.lead("logged_at").over(order)).where("listed")
            .select("entry", F.col("logged_at").alias("valid_from"), "valid_to"))


def covering_entries(url: Column) -> Column:
    """Every entry that would cover a URL: its host and parent domains, and its host with each leading part of the path."""
    host = F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    path = F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*(/[^?#\s]*)", 1))
    labels, steps = F.split(host, r"\."), F.filter(F.split(path, "/"), lambda s: s != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    paths = F.when(F.size(steps) > 0, F.transform(F.sequence(F.lit(1), F.size(steps)), lambda k: F.concat(
        host, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), k), "/")))).otherwise(F.array().cast("array<string>"))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def screened(captures: DataFrame, log: DataFrame, id_col: str = "page_id", url_col: str = "url",
             time_col: str = "fetched_at") -> DataFrame:
    """Every capture with the list entry that barred it when it was fetched.

    Returns ``id_col``, ``url_col``, ``time_col``, barred, entry and valid_from
    (of the longest covering entry, the first in the alphabet of equally long
    ones; null if none was valid). A capture at the very time of a listing is
    barred, at the time of a removal it is not. Captures with a null time or a
    URL without a host are not barred. Repeated rows stay repeated.
    """
    intervals = validity_intervals(log).select(F.struct("entry", "valid_from", "valid_to").alias("i"), F.col("entry").alias("_key"))
    if intervals.count() <= INTERVALS_TO_SEND:
        intervals = F.broadcast(intervals)
    rows = captures.select(F.struct(id_col, url_col, time_col).alias("c"), F.monotonically_increasing_id().alias("_row"))
    spread = rows.select("c", "_row", F.explode_outer(covering_entries(F.col(f"c.{url_col}"))).alias("_key"))
    valid = (F.col("i.valid_from") <= F.col(f"c.{time_col}")) & (
        F.col("i.valid_to").isNull() | (F.col(f"c.{time_col}") < F.col("i.valid_to")))
    found = spread.alias("s").join(intervals.alias("l"), (F.col("s._key") == F.col("l._key")) & valid, "left")
    rank = F.struct(-F.length("i.entry"), "i.entry", "i.valid_from")
    best = found.groupBy("_row").agg(F.first("c").alias("c"), F.min(F.when(F.col("i").isNotNull(), rank)).alias("best"))
    return best.select("c.*", F.col("best").isNotNull().alias("barred"), F.col("best.entry").alias("entry"),
                       F.col("best.valid_from").alias("valid_from"))
