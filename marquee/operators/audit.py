"""Load audits and data-quality profiles of the landed lines and the catalog.

All of these are grouped aggregates that combine map-side, so a file or a
device holding a large share of the lines never concentrates raw rows in one
task.  Landed lines carry ``feed`` ('a' or 'b') once both feeds are stacked
with :func:`landed_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.dates import VISIT_SPAN, strict_date, utc_date
from marquee.functions.fields import block_key, split_fields
from marquee.sources import lines as src
from marquee.sources.layouts import FEED_A, FEED_B

FILE_KEY = ["feed", "src_file"]


def landed_lines(tab_lines: DataFrame, pipe_lines: DataFrame) -> DataFrame:
    """Both feeds' landed lines with ``feed`` and a ``kept`` flag from the width rule."""

    def tag(lines: DataFrame, layout) -> DataFrame:
        return lines.select(
            F.lit(layout.source).alias("feed"),
            "src_file",
            "line_no",
            "received_at",
            "line",
            (F.size(split_fields("line", layout.separator)) >= layout.min_fields).alias("kept"),
            _is_header("line", layout.header).alias("header"),
        )

    return tag(tab_lines, FEED_A).unionByName(tag(pipe_lines, FEED_B))


def _is_header(line: Column | str, header: str) -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(line, r"\r\z", "") == F.lit(header)


def delivery_load_audit(landed: DataFrame) -> DataFrame:
    """Per delivered file: landed, distinct, kept and rejected lines, loads and landing times.

    ``loads`` counts distinct ``received_at`` values, a null counting as one.
    """
    audit = landed.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("landed_lines"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.count(F.when(F.col("kept"), 1)).alias("kept_lines"),
        (
            F.count_distinct("received_at")
            + F.max(F.col("received_at").isNull()).cast("long")
        ).alias("loads"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count(F.when(F.col("header"), 1)).alias("header_lines"),
    )
    return audit.select(
        *FILE_KEY,
        "landed_lines",
        "distinct_lines",
        "kept_lines",
        (F.col("landed_lines") - F.col("kept_lines")).alias("rejected_lines"),
        "loads",
        "first_received",
        "last_received",
        "header_lines",
    )


def dedup_landed_lines(landed: DataFrame, *parts: str) -> DataFrame:
    """One row per delivered line (feed, src_file, line_no), keeping its first landing.

    ``received_at`` is the least non-null landing time of the copies (null if
    all are null) and ``line`` the text of that copy.  Applying it to its own
    output changes nothing.  ``parts`` names columns that follow from file and line
    number; lines that already lie together by them are not moved again.
    """
    first = F.min(
        F.struct(
            F.col("received_at").isNull().alias("unknown"),
            F.col("received_at").alias("received_at"),
            F.col("line").alias("line"),
        )
    )
    return (
        landed.groupBy("feed", "src_file", "line_no", *parts)
        .agg(first.alias("_c"))
        .select(
            "feed",
            "src_file",
            "line_no",
            F.col("_c.received_at").alias("received_at"),
            F.col("_c.line").alias("line"),
        )
    )


def redelivered_files(landed: DataFrame) -> DataFrame:
    """Files landed more than once: several landing times, or a line landed twice.

    ``loads`` is the greatest number of copies of any one line; ``gap_hours``
    the hours between the first and last landing.
    """
    copies = (
        landed.groupBy("feed", "src_file", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy(*FILE_KEY)
        .agg(F.max("copies").alias("loads"))
    )
    times = landed.groupBy(*FILE_KEY).agg(
        F.count_distinct("received_at").alias("landings"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    gap = (F.unix_micros("last_received") - F.unix_micros("first_received")) / F.lit(3.6e9)
    return (
        copies.join(times, FILE_KEY)
        .where((F.col("landings") >= 2) | (F.col("loads") >= 2))
        .select(*FILE_KEY, "loads", "first_received", "last_received", gap.alias("gap_hours"))
    )


def with_visit_date(visits: DataFrame) -> DataFrame:
    """Parsed visits with ``visit_date``: the date field read strictly as YYYY-MM-DD."""
    return visits.withColumn("visit_date", strict_date("date"))


def visit_date_quality(visits: DataFrame, span=VISIT_SPAN) -> DataFrame:
    """Per feed, rows and distinct devices whose date is in span, out of span, or invalid."""
    start, end = span
    d = strict_date("date")
    quality = (
        F.when(d.isNull(), F.lit("invalid"))
        .when(d.between(F.lit(start), F.lit(end)), F.lit("in_span"))
        .otherwise(F.lit("out_of_span"))
    )
    return (
        visits.withColumn("quality", quality)
        .groupBy("feed", "quality")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("device").alias("devices"))
    )


def lag_band(lag: Column) -> Column:
    """Band of a landing lag in days."""
    return (
        F.when(lag < 0, F.lit("negative"))
        .when(lag <= 1, F.lit("<=1"))
        .when(lag <= 7, F.lit("2-7"))
        .when(lag <= 30, F.lit("8-30"))
        .otherwise(F.lit(">30"))
    )


def late_visits(dedup: DataFrame) -> DataFrame:
    """Per feed and lag band, lines and devices by days between visit and landing.

    Input: de-duplicated landed lines (feed, src_file, line_no, received_at,
    line); each feed's lines are parsed by its reader.
    """
    parsed = src.stack_visits(
        src.parse_feed_a(dedup.where(F.col("feed") == "a").drop("feed")),
        src.parse_feed_b(dedup.where(F.col("feed") == "b").drop("feed")),
    )
    lag = F.datediff(utc_date("received_at"), strict_date("date"))
    return (
        parsed.where(strict_date("date").isNotNull() & F.col("received_at").isNotNull())
        .withColumn("band", lag_band(lag))
        .groupBy("feed", "band")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("device").alias("devices"))
    )


def device_first_seen(visits: DataFrame) -> DataFrame:
    """Per feed and device: first valid visit date, first landing time, and rows."""
    return visits.groupBy("feed", "device").agg(
        F.min(strict_date("date")).alias("first_visit"),
        F.min("received_at").alias("first_received"),
        F.count(F.lit(1)).alias("visits"),
    )


def feed_daily_volume(visits: DataFrame) -> DataFrame:
    """Per feed and valid visit date: rows, distinct devices and distinct venues."""
    return (
        with_visit_date(visits)
        .where(F.col("visit_date").isNotNull())
        .groupBy("feed", "visit_date")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_distinct("device").alias("devices"),
            F.count_distinct("name", "city", "state").alias("venues"),
        )
    )


def top_devices_by_visits(visits: DataFrame, k: int = 20) -> DataFrame:
    """Per feed, the ``k`` devices with the most rows (ties by device), with their share.

    The per-feed limit is a window group limit, which Spark applies to each
    partition before the shuffle, so only ``k`` rows per feed and partition move.
    """
    per_device = visits.groupBy("feed", "device").agg(F.count(F.lit(1)).alias("visits"))
    totals = visits.groupBy("feed").agg(F.count(F.lit(1)).alias("_rows"))
    order = Window.partitionBy("feed").orderBy(F.col("visits").desc(), F.col("device").asc())
    top = per_device.withColumn("position", F.row_number().over(order)).where(
        F.col("position") <= k
    )
    return top.join(F.broadcast(totals), "feed").select(
        "feed",
        F.col("position").cast("int").alias("position"),
        "device",
        "visits",
        (F.col("visits") / F.col("_rows")).alias("share"),
    )


def catalog_rank_issues(catalog: DataFrame) -> DataFrame:
    """Catalog rows with no usable rank, or a rank shared with a different theater.

    A theater is told apart by its lower-cased name, city and state, so exact
    duplicate rows alone do not make a rank shared.
    """
    identity = F.struct(F.lower("name"), F.lower("city"), F.lower("state"))
    shared_ranks = (
        catalog.where(F.col("rank").isNotNull())
        .groupBy("rank")
        .agg(F.count_distinct(identity).alias("_theaters"))
        .where(F.col("_theaters") >= 2)
        .select("rank", F.lit(True).alias("_shared"))
    )
    flagged = catalog.join(shared_ranks, "rank", "left")
    issue = F.when(F.col("rank").isNull(), F.lit("unranked")).when(
        F.col("_shared"), F.lit("shared")
    )
    return flagged.select(
        "line_no", issue.alias("issue"), "seq", "rank", "name", "city", "state"
    ).where(F.col("issue").isNotNull())


def catalog_duplicate_venues(catalog: DataFrame) -> DataFrame:
    """Theaters listed more than once (same block and lower-cased name).

    The catalog is bounded in size, so the per-group lists are small.
    """
    return (
        catalog.groupBy(block_key("city", "state").alias("block"), F.lower("name").alias("name_lower"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_list("line_no")).alias("line_nos"),
            F.array_sort(F.collect_set("rank")).alias("ranks"),
        )
        .where(F.col("copies") >= 2)
    )


def device_case_links(visits: DataFrame) -> DataFrame:
    """Devices that the two partners spell in different letter case.

    One row per lower-cased id that both feeds report and whose spellings differ between
    them, with each feed's spellings and visit rows.  ``lost`` is true if the feeds share no
    spelling, so that comparing ids exactly misses the device.
    """
    spelled = visits.groupBy(F.lower("device").alias("device_key"), "device", "feed").agg(
        F.count(F.lit(1)).alias("visits")
    )

    def of_feed(feed: str) -> list[Column]:
        own = F.col("feed") == feed
        return [
            F.array_sort(F.collect_list(F.when(own, F.col("device")))).alias(f"spellings_{feed}"),
            F.sum(F.when(own, F.col("visits"))).alias(f"visits_{feed}"),
        ]

    (names_a, visits_a), (names_b, visits_b) = of_feed("a"), of_feed("b")
    both = spelled.groupBy("device_key").agg(names_a, names_b, visits_a, visits_b)
    a, b = F.col("spellings_a"), F.col("spellings_b")
    differ = (F.size(a) > 0) & (F.size(b) > 0) & ((F.size(a) > 1) | (F.size(b) > 1) | (a != b))
    return both.where(differ).withColumn("lost", ~F.arrays_overlap(a, b))


def case_link_summary(visits: DataFrame, links: DataFrame) -> DataFrame:
    """(overlap, devices): devices in both feeds that exact comparison finds ('exact') and misses ('lost')."""
    exact = visits.groupBy("device").agg((F.min("feed") != F.max("feed")).alias("both")).where("both")
    return exact.agg(F.lit("exact").alias("overlap"), F.count(F.lit(1)).alias("devices")).unionByName(
        links.agg(F.lit("lost").alias("overlap"), F.count_if("lost").alias("devices"))
    )
