"""Venue lists, catalog tiers and blocks: the inputs of name matching.

A venue is a ``(name, city, state)`` triple as spelled in one feed.  A block is
the set of venues sharing a city-and-state key; names are compared only within
a block.  The catalog is cut into rank tiers; every row is also in ``whole``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.fields import block_key

# Segment names: three rank tiers and the whole catalog.
SEGMENTS = ("group1", "group2", "group3", "whole")
# Default tier bounds: group1 ranks up to 99, group2 100-249, group3 250 and above.
DEFAULT_BOUNDS = (99, 249)

VENUE_KEY = ["feed", "name", "city", "state"]


def feed_venues(visits: DataFrame) -> DataFrame:
    """Distinct venues of each feed with their block, visit rows and distinct devices.

    Venues compare exactly (case and spaces matter).  Columns: feed, name,
    city, state, block, visits, devices.
    """
    return (
        visits.groupBy(*VENUE_KEY)
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_distinct("device").alias("devices"),
        )
        .select(*VENUE_KEY, block_key("city", "state").alias("block"), "visits", "devices")
    )


def tier_of(rank, bounds: tuple[int, int] = DEFAULT_BOUNDS):
    """Tier name of a rank: group1 up to the first bound, group2 up to the second, group3 above."""
    low, high = bounds
    return (
        F.when(rank <= low, F.lit("group1"))
        .when(rank <= high, F.lit("group2"))
        .when(rank > high, F.lit("group3"))
    )


def assign_tiers(catalog: DataFrame, bounds: tuple[int, int] = DEFAULT_BOUNDS) -> DataFrame:
    """Catalog rows tagged with their segments: their tier (if ranked) and ``whole``.

    A row with a null rank is in ``whole`` only; duplicate catalog rows stay
    duplicated.  Columns: segment, line_no, rank, name, city, state, block.
    """
    segments = F.array_compact(F.array(tier_of(F.col("rank"), bounds), F.lit("whole")))
    return catalog.select(
        F.explode(segments).alias("segment"),
        "line_no",
        "rank",
        "name",
        "city",
        "state",
        block_key("city", "state").alias("block"),
    )


def keep_one_feed_venue_per_block(venues: DataFrame) -> DataFrame:
    """Per (feed, block), the venue with the greatest name, then city, then state.

    Columns: feed, name, city, state, block.
    """
    return (
        venues.where(F.col("block").isNotNull())
        .groupBy("feed", "block")
        .agg(F.max(F.struct("name", "city", "state")).alias("_v"))
        .select(
            "feed",
            F.col("_v.name").alias("name"),
            F.col("_v.city").alias("city"),
            F.col("_v.state").alias("state"),
            "block",
        )
    )


def keep_one_catalog_row_per_block(tiers: DataFrame) -> DataFrame:
    """Per (segment, block), the row with the greatest rank (null ranks last),
    then the greatest name, city, state and line_no."""
    order = F.struct(
        F.col("rank").isNotNull().alias("ranked"),
        "rank",
        "name",
        "city",
        "state",
        "line_no",
    )
    return (
        tiers.where(F.col("block").isNotNull())
        .groupBy("segment", "block")
        .agg(F.max(order).alias("_k"))
        .select(
            "segment",
            F.col("_k.line_no").alias("line_no"),
            F.col("_k.rank").alias("rank"),
            F.col("_k.name").alias("name"),
            F.col("_k.city").alias("city"),
            F.col("_k.state").alias("state"),
            "block",
        )
    )


def one_venue_per_block(venues: DataFrame, tiers: DataFrame) -> DataFrame:
    """Both sides' single kept venue per block, as one table.

    Columns: side ('feed' or 'catalog'), scope (the feed or the segment),
    block, name, city, state, line_no (null on the feed side).
    """
    feed_side = keep_one_feed_venue_per_block(venues).select(
        F.lit("feed").alias("side"),
        F.col("feed").alias("scope"),
        "block",
        "name",
        "city",
        "state",
        F.lit(None).cast("long").alias("line_no"),
    )
    catalog_side = keep_one_catalog_row_per_block(tiers).select(
        F.lit("catalog").alias("side"),
        F.col("segment").alias("scope"),
        "block",
        "name",
        "city",
        "state",
        "line_no",
    )
    return feed_side.unionByName(catalog_side)


def block_inventory(venues: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per block, venues of each feed, whole-catalog rows and the pairs they imply.

    Columns: block, venues_a, venues_b, catalog_rows, pairs_a, pairs_b.
    """
    feed_side = (
        venues.where(F.col("block").isNotNull())
        .groupBy("block")
        .agg(
            F.count(F.when(F.col("feed") == "a", 1)).alias("venues_a"),
            F.count(F.when(F.col("feed") == "b", 1)).alias("venues_b"),
        )
    )
    catalog_side = (
        tiers.where((F.col("segment") == "whole") & F.col("block").isNotNull())
        .groupBy("block")
        .agg(F.count(F.lit(1)).alias("catalog_rows"))
    )
    joined = feed_side.join(catalog_side, "block", "full_outer")
    zero = F.lit(0).cast("long")
    va = F.coalesce("venues_a", zero)
    vb = F.coalesce("venues_b", zero)
    cr = F.coalesce("catalog_rows", zero)
    return joined.select(
        "block",
        va.alias("venues_a"),
        vb.alias("venues_b"),
        cr.alias("catalog_rows"),
        (va * cr).alias("pairs_a"),
        (vb * cr).alias("pairs_b"),
    )
