"""Block lists over time: every capture is judged by the entries of its day.

Lists of addresses change, and a page must be judged by what was listed when
it was fetched. Dated additions and removals become intervals of validity, and
captures meet the interval that holds at their time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
_PATH = r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]+/([^?#]*)"


def validity(changes: DataFrame) -> DataFrame:
    """Intervals in which each entry was listed.

    ``changes`` has ``entry`` (a domain, or a domain and path), ``changed_at``
    and ``listed``, true where the entry is added and false where it is removed. An interval
    starts with an addition and ends with the next removal; repeated additions or removals change
    nothing, and at equal times a removal comes last. Returns ``entry``, ``valid_from`` and
    ``valid_to``, which is null while the entry is listed.
    """
    order = Window.partitionBy("entry").orderBy("changed_at", F.desc("listed"))
    known = changes.where("entry IS NOT NULL AND changed_at IS NOT NULL AND listed IS NOT NULL").select(
        F.lower(F.rtrim("entry", F.lit("/"))).alias("entry"), "changed_at", "listed").distinct()
    turns = known.withColumn("before", F.lag("listed", 1, False).over(order)).where("listed <> before")
    return turns.withColumn("valid_to", F.lead("changed_at").over(order)).where("listed").select(
        "entry", F.col("changed_at").alias("valid_from"), "valid_to").where("valid_to IS NULL OR valid_to > valid_from")


def _entries_for(url: Column) -> Column:
    """All entries that would cover an address: its host, the domains above it, and these with each path prefix."""
    labels = F.split(F.lower(F.regexp_extract(url, _HOST, 1)), r"\.")
    parts = F.filter(F.split(F.regexp_extract(url, _PATH, 1), "/"), lambda p: p != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.when(n == 0, F.lit("")).otherwise(
        F.concat(F.lit("/"), F.lower(F.array_join(F.slice(parts, 1, n), "/")))))
    return F.array_distinct(F.flatten(F.transform(domains, lambda d: F.transform(paths, lambda p: F.concat(d, p)))))


def judged_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Every capture with the most specific entry that was listed when it was fetched.

    Reads ``page_id``, ``url`` and ``fetched_at`` and ignores other columns;
    for ``changes`` see ``validity``. Returns these three with ``blocked``, ``entry`` and ``valid_from``;
    the last two are null for allowed captures. Without an address or a time
    nothing is listed. Every row returns, repeated ones too.

    The as-of join meets on entry and month. Intervals are repeated for each
    month they touch up to the last capture, so the captures of a large host spread over
    the months and never meet all of its intervals.
    """
    month = lambda time: F.trunc(time, "month")
    last = captures.select(F.max("fetched_at").alias("last_capture"))
    intervals = validity(changes).crossJoin(F.broadcast(last)).where("valid_from <= last_capture").select(
        "entry", "valid_from", "valid_to", F.explode(F.sequence(
            month("valid_from"), month(F.least("valid_to", "last_capture")), F.expr("interval 1 month"))).alias("month"))
    asked = captures.where("url IS NOT NULL AND fetched_at IS NOT NULL").select("url", "fetched_at").distinct().select(
        "*", month("fetched_at").alias("month"), F.explode(_entries_for(F.col("url"))).alias("entry"))
    valid = (asked["fetched_at"] >= intervals["valid_from"]) & (
        intervals["valid_to"].isNull() | (asked["fetched_at"] < intervals["valid_to"]))
    met = asked.join(intervals, (asked["entry"] == intervals["entry"]) & (asked["month"] == intervals["month"]) & valid)
    best = F.max(F.struct(F.length(intervals["entry"]).alias("size"), intervals["entry"].alias("entry"), "valid_from")).alias("best")
    listed = met.groupBy("url", "fetched_at").agg(best)
    return captures.select("page_id", "url", "fetched_at").join(listed, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.col("best").isNotNull().alias("blocked"), "best.entry", "best.valid_from")
