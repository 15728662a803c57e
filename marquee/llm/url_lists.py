"""URL filtering by the lists as they stood when each page was fetched.

A list is kept as dated changes: an entry was added or removed on a day.  The changes
become intervals in which an entry holds, and every capture is judged by the entries
that held at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import saved, sized_join

PATH_PARTS = r"[?#].*$"


def plain_url(url: Column) -> Column:
    """Host and path of a URL or a list entry, without scheme, user, port and empty path parts.

    The host is in lower case; the path keeps its case.
    """
    bare = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?", "")
    parts = F.filter(F.split(F.regexp_replace(bare, PATH_PARTS, ""), "/"), lambda p: p != "")
    host = F.regexp_replace(F.lower(F.get(parts, F.lit(0))), r":[0-9]*$|\.$", "")
    return F.concat_ws("/", host, F.slice(parts, 2, F.greatest(F.size(parts), F.lit(1))))


def entry_intervals(changes: DataFrame) -> DataFrame:
    """(list_name, entry, valid_from, valid_to) from dated additions and removals.

    ``changes`` has list_name, entry, added (boolean) and changed_at.  An entry holds from an
    addition up to the next removal.  Repeated additions change nothing, and of an
    addition and a removal at the same time the removal counts.  Entries may be written as
    domains, domains with a path, or whole URLs.  Rows with a null in any
    of the four columns are left out.
    """
    rows = changes.select("list_name", plain_url(F.col("entry")).alias("entry"), "added", "changed_at").dropna()
    rows = rows.groupBy("list_name", "entry", "changed_at").agg(F.min("added").alias("added"))
    by_entry = Window.partitionBy("list_name", "entry").orderBy("changed_at")
    turns = rows.withColumn("before", F.lag("added", 1, False).over(by_entry)).filter("added <> before")
    return (
        turns.withColumn("valid_to", F.lead("changed_at").over(by_entry))
        .filter("added")
        .select("list_name", "entry", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def url_keys(url: Column) -> Column:
    """What an entry may say to match a URL: a domain at or above its host, or host and path start."""
    parts = F.filter(F.split(plain_url(url), "/"), lambda p: p != "")
    host = F.split(F.element_at(parts, 1), r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(host)), lambda i: F.array_join(F.slice(host, i, F.size(host)), ".")
    )
    below = F.when(
        F.size(parts) > 1,
        F.transform(
            F.sequence(F.lit(2), F.size(parts)),
            lambda n: F.concat_ws("/", F.array_join(host, "."), F.array_join(F.slice(parts, F.lit(2), n - 1), "/")),
        ),
    ).otherwise(F.array().cast("array<string>"))
    return F.when(F.size(parts) > 0, F.array_distinct(F.concat(domains, below))).otherwise(
        F.array().cast("array<string>")
    )


def judged_captures(captures: DataFrame, changes: DataFrame, allow_list: str = "allow") -> DataFrame:
    """One row per capture: page_id, url, fetched_at, blocked, list_name, entry.

    ``captures`` has page_id, url and fetched_at; the other columns of ``changes`` are those of
    ``entry_intervals``.  The longest entry that held at the fetch time decides; of equally long ones,
    ``allow_list`` before any other list, then the last list by name.  A capture is blocked if that
    entry is on another list than ``allow_list``.  Without an entry, a URL or a
    fetch time it is not blocked.  Rows that repeat a page_id are answered one by one.
    """
    intervals = saved(entry_intervals(changes), "intervals")
    rows = captures.select("page_id", "url", "fetched_at").withColumn(
        "capture", F.struct("page_id", "url", "fetched_at")
    )
    keys = rows.filter("fetched_at is not null").select("capture", F.explode(url_keys(F.col("url"))).alias("entry"))
    held = (F.col("capture.fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("capture.fetched_at") < F.col("valid_to"))
    )
    rank = F.struct(
        F.length("entry").alias("length"), (F.col("list_name") == allow_list).alias("allowed"), "list_name", "entry"
    )
    decided = (
        sized_join(keys.distinct(), intervals, "entry")
        .filter(held)
        .groupBy("capture")
        .agg(F.max(rank).alias("hit"))
    )
    return rows.join(decided, "capture", "left").select(
        "page_id",
        "url",
        "fetched_at",
        F.coalesce(~F.col("hit.allowed"), F.lit(False)).alias("blocked"),
        "hit.list_name",
        "hit.entry",
    )
