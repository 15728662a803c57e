"""Audience per catalog theater, circuit and market, and segment mixes.

Strict attribution: a visit belongs to a catalog theater when its exact
(feed, name, city, state) has a ``whole`` best match; each venue has at most
one such match, so attribution never multiplies visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.dates import strict_date
from marquee.functions.fields import block_key
from marquee.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_join
from marquee.operators.venues import VENUE_KEY


def whole_matches(best: DataFrame) -> DataFrame:
    """Each venue's best match in the whole catalog: venue key, line_no, rank, catalog_name, block."""
    return best.where(F.col("segment") == "whole").select(
        *VENUE_KEY, "line_no", "rank", "catalog_name", "block"
    )


def attributed_visits(
    visits: DataFrame, best: DataFrame, *, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Visits whose venue has a whole-catalog match, with that theater's line_no.

    The visit's own line number is renamed ``line_in_file`` so that
    ``line_no`` names the catalog line.
    """
    return bounded_join(
        visits.withColumnRenamed("line_no", "line_in_file"),
        whole_matches(best),
        VENUE_KEY,
        max_broadcast_rows=max_broadcast_rows,
        salt_by=["device", "src_file", "line_in_file"],
    )


def theater_audience(attributed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog line: visit rows and distinct devices overall and per feed.

    Visits are first reduced to one row per theater and device; the theater's own fields are
    looked up in the catalog for the counted lines only.
    """
    per_device = attributed.groupBy("line_no", "device").agg(
        F.count(F.lit(1)).alias("visits"),
        F.max(F.col("feed") == "a").alias("in_a"),
        F.max(F.col("feed") == "b").alias("in_b"),
    )
    counts = per_device.groupBy("line_no").agg(
        F.sum("visits").alias("visits"),
        F.count(F.lit(1)).alias("devices"),
        F.count_if("in_a").alias("devices_a"),
        F.count_if("in_b").alias("devices_b"),
    )
    theaters = catalog.select(
        "line_no", "rank", F.col("name").alias("catalog_name"), block_key("city", "state").alias("block")
    ).dropDuplicates(["line_no"])
    return counts.join(theaters, "line_no").select(
        "line_no", "rank", "catalog_name", "block", "visits", "devices", "devices_a", "devices_b"
    )


def top_theaters_by_state(audience: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` theaters with most devices in each state (upper-cased catalog state)."""
    with_state = audience.join(
        catalog.select("line_no", F.upper("state").alias("state_key")), "line_no"
    )
    order = Window.partitionBy("state_key").orderBy(
        F.col("devices").desc(), F.col("visits").desc(), F.col("line_no").asc()
    )
    return (
        with_state.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= k)
        .select(
            "state_key",
            F.col("position").cast("int").alias("position"),
            "line_no",
            "catalog_name",
            "devices",
            "visits",
        )
    )


def circuit_audience(attributed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog circuit: attributed theaters, visit rows and distinct devices."""
    circuits = catalog.select("line_no", "circuit")
    return (
        attributed.join(circuits, "line_no")
        .groupBy("circuit")
        .agg(
            F.count_distinct("line_no").alias("theaters"),
            F.count(F.lit(1)).alias("visits"),
            F.count_distinct("device").alias("devices"),
        )
    )


def feed_overlap_venues(attributed: DataFrame) -> DataFrame:
    """Per (block, catalog_name), devices that both partners place there."""
    per_device = attributed.groupBy("block", "catalog_name", "device").agg(
        (F.min("feed") != F.max("feed")).alias("both")
    )
    return (
        per_device.where("both")
        .groupBy("block", "catalog_name")
        .agg(F.count(F.lit(1)).alias("devices"))
    )


def unified_visits(attributed: DataFrame) -> DataFrame:
    """One row per visit, however many lines of either partner report it.

    All reports of one device at one theater on one day are one visit.  Devices are compared in
    lower case, since one partner upper-cases some; a theater is a (block, catalog_name), so its
    spellings meet.  Lines without a valid date are left out.  ``reports_a`` and ``reports_b``
    count the delivered lines behind the visit, a line landed twice once.
    """
    visit = ["device_key", "block", "catalog_name", "visit_date"]
    reports = (
        attributed.withColumn("visit_date", strict_date("date"))
        .where(F.col("visit_date").isNotNull())
        .withColumn("device_key", F.lower("device"))
        .select(*visit, "feed", "src_file", "line_in_file")
        .distinct()
    )
    return reports.groupBy(*visit).agg(
        *[F.count_if(F.col("feed") == feed).alias(f"reports_{feed}") for feed in ("a", "b")]
    )


def visits_by_reporter(unified: DataFrame) -> DataFrame:
    """(seen_by, visits): how many visits only partner A, only partner B or both reported."""
    seen_by = (
        F.when(F.col("reports_b") == 0, "a_only").when(F.col("reports_a") == 0, "b_only").otherwise("both")
    )
    return unified.groupBy(seen_by.alias("seen_by")).agg(F.count(F.lit(1)).alias("visits"))


def same_theater_overlap(
    visits: DataFrame, best: DataFrame, *, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """(segment, device, theaters): devices that both partners saw at one theater at least.

    A visit counts at the theater that its exact venue is matched to in the segment.  A
    theater is a (block, catalog_name), so different spellings of it meet.  The days may differ.
    """
    matches = best.select(*VENUE_KEY, "segment", "block", "catalog_name")
    seen = bounded_join(
        visits.select(*VENUE_KEY, "device"),
        matches,
        VENUE_KEY,
        max_broadcast_rows=max_broadcast_rows,
        salt_by=["device"],
    )
    return (
        seen.groupBy("segment", "device", "block", "catalog_name")
        .agg((F.min("feed") != F.max("feed")).alias("both"))
        .where("both")
        .groupBy("segment", "device")
        .agg(F.count(F.lit(1)).alias("theaters"))
    )


def feed_coverage_by_theater(tiers: DataFrame, best: DataFrame, venues: DataFrame) -> DataFrame:
    """For each whole-catalog row: which feeds match it, and their matched venues' visits."""
    matched = whole_matches(best).join(venues.select(*VENUE_KEY, "visits"), VENUE_KEY)
    per_line = matched.groupBy("line_no").agg(
        F.max(F.col("feed") == "a").alias("matched_a"),
        F.max(F.col("feed") == "b").alias("matched_b"),
        F.sum(F.when(F.col("feed") == "a", F.col("visits"))).alias("visits_a"),
        F.sum(F.when(F.col("feed") == "b", F.col("visits"))).alias("visits_b"),
    )
    whole = tiers.where(F.col("segment") == "whole").select("line_no", "rank", "name", "block")
    joined = whole.join(per_line, "line_no", "left")
    a = F.coalesce("matched_a", F.lit(False))
    b = F.coalesce("matched_b", F.lit(False))
    coverage = (
        F.when(a & b, F.lit("both"))
        .when(a, F.lit("a_only"))
        .when(b, F.lit("b_only"))
        .otherwise(F.lit("none"))
    )
    zero = F.lit(0).cast("long")
    return joined.select(
        "line_no",
        "rank",
        "name",
        "block",
        a.alias("matched_a"),
        b.alias("matched_b"),
        coverage.alias("coverage"),
        F.coalesce("visits_a", zero).alias("visits_a"),
        F.coalesce("visits_b", zero).alias("visits_b"),
    )


def spelling_variants(best: DataFrame, venues: DataFrame) -> DataFrame:
    """Per catalog line and feed, the distinct feed spellings matched to it."""
    matched = whole_matches(best).join(venues.select(*VENUE_KEY, "visits"), VENUE_KEY)
    return matched.groupBy("line_no", "feed").agg(
        F.first("catalog_name").alias("catalog_name"),
        F.array_sort(F.collect_set("name")).alias("spellings"),
        F.count(F.lit(1)).alias("venues"),
        F.sum("visits").alias("visits"),
    )


def unmatched_catalog_theaters(tiers: DataFrame, best: DataFrame, venues: DataFrame) -> DataFrame:
    """Whole-catalog rows no feed venue matched, and whether any feed venue shares their block."""
    whole = tiers.where(F.col("segment") == "whole")
    matched_lines = whole_matches(best).select("line_no").distinct()
    feed_blocks = venues.select("block").distinct().withColumn("in_feed_block", F.lit(True))
    return (
        whole.join(matched_lines, "line_no", "left_anti")
        .join(feed_blocks, "block", "left")
        .select(
            "line_no",
            "rank",
            "name",
            "city",
            "state",
            F.coalesce("in_feed_block", F.lit(False)).alias("in_feed_block"),
        )
    )


def unmatched_feed_venues(venues: DataFrame, scores: DataFrame, best: DataFrame) -> DataFrame:
    """Feed venues in a catalog block that match no whole-catalog theater, with their best score."""
    whole_scores = scores.where(F.col("segment") == "whole").groupBy(*VENUE_KEY).agg(
        F.max("score").alias("best_score")
    )
    return (
        venues.join(whole_scores, VENUE_KEY)
        .join(whole_matches(best).select(*VENUE_KEY), VENUE_KEY, "left_anti")
        .select(*VENUE_KEY, "best_score", "visits", "devices")
    )


def state_key() -> F.Column:
    """A visit's state in upper case without spaces around it."""
    return F.upper(F.trim("state"))


def daytype_key() -> F.Column:
    """'weekday', 'weekend' or 'other'."""
    low = F.lower("daytype")
    return F.when(low.isin("weekday", "weekend"), low).otherwise(F.lit("other"))


def segment_state_reach(matched: DataFrame) -> DataFrame:
    """Per segment and visited state (upper-cased, spaces trimmed): devices and visits."""
    return (
        matched.withColumn("state_key", state_key())
        .groupBy("segment", "state_key")
        .agg(F.count_distinct("device").alias("devices"), F.count(F.lit(1)).alias("visits"))
    )


def segment_daytype_mix(matched: DataFrame) -> DataFrame:
    """Per segment, weekday / weekend / other visits and devices."""
    return (
        matched.withColumn("daytype_key", daytype_key())
        .groupBy("segment", "daytype_key")
        .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("device").alias("devices"))
    )


def segment_os_mix(matched: DataFrame) -> DataFrame:
    """Per segment, partner B devices and visits by operating system."""
    low = F.lower("os")
    key = (
        F.when(low.isin("ios", "android"), low)
        .when(low == "", F.lit("unknown"))
        .otherwise(F.lit("other"))
    )
    return (
        matched.where(F.col("feed") == "b")
        .withColumn("os_key", key)
        .groupBy("segment", "os_key")
        .agg(F.count_distinct("device").alias("devices"), F.count(F.lit(1)).alias("visits"))
    )
