"""From accepted matches to visit selections, device segments and their sizes.

Visits are selected with one join against the distinct selection keys of all
segments at once (``segment`` is a column), so the feeds are scanned once for
every segment.  The keys are counted and broadcast when small; otherwise the
join is salted on the visit side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_join
from marquee.operators.venues import SEGMENTS

# Visit selection rules: by accepted name in any city, or by the matched venue itself.
RULES = {
    "name": ["feed", "name"],
    "venue": ["feed", "name", "city", "state"],
}

MATCHED_COLUMNS = [
    "feed",
    "segment",
    "src_file",
    "line_no",
    "device",
    "date",
    "daytype",
    "name",
    "city",
    "state",
    "os",
]


def selection_keys(best: DataFrame, rule: str = "name") -> DataFrame:
    """Distinct keys that select visits into segments under ``rule``."""
    return best.select(*RULES[rule], "segment").distinct()


def matched_visits(
    visits: DataFrame,
    best: DataFrame,
    rule: str = "name",
    *,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Every visit tagged with each segment that selects it.

    Under the ``name`` rule a visit is selected when its name exactly equals a
    name accepted for its own feed and the segment, in any city.  Under the
    ``venue`` rule its exact (name, city, state) must itself be matched.
    Visits keep their multiplicity; a visit in several segments appears once
    per segment.  Columns: the visit columns plus ``segment``.
    """
    keys = selection_keys(best, rule)
    on = RULES[rule]
    joined = bounded_join(
        visits,
        keys,
        on,
        max_broadcast_rows=max_broadcast_rows,
        salt_by=["device", "src_file", "line_no", "date"],
    )
    ordered = [c for c in MATCHED_COLUMNS if c in joined.columns]
    rest = [c for c in joined.columns if c not in ordered]
    return joined.select(*ordered, *rest)


def segment_devices(matched: DataFrame) -> DataFrame:
    """Distinct (segment, device) over selected visits of both feeds: a union."""
    return matched.select("segment", "device").distinct()


def devices_by_state(matched: DataFrame) -> DataFrame:
    """Distinct (segment, state_key, device): a device is in every state that it visited.

    ``state_key`` is the visit's state in upper case without spaces around it; an empty state
    is a key of its own.
    """
    return matched.select("segment", F.upper(F.trim("state")).alias("state_key"), "device").distinct()


def _segment_names(spark: SparkSession, names=SEGMENTS) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], "segment string")


def segment_sizes(segments: DataFrame, names=SEGMENTS) -> DataFrame:
    """Distinct devices per segment, with 0 for a segment that has none."""
    counts = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("devices"))
    return (
        _segment_names(segments.sparkSession, names)
        .join(counts, "segment", "left")
        .select("segment", F.coalesce("devices", F.lit(0).cast("long")).alias("devices"))
    )


def device_feeds(matched: DataFrame) -> DataFrame:
    """Per (segment, device), whether feed A and feed B reported it."""
    return matched.groupBy("segment", "device").agg(
        F.max(F.col("feed") == "a").alias("in_a"),
        F.max(F.col("feed") == "b").alias("in_b"),
    )


def feed_overlap_segments(matched: DataFrame) -> DataFrame:
    """(segment, device) reported by both partners: the cross-feed overlap."""
    return device_feeds(matched).where(F.col("in_a") & F.col("in_b")).select("segment", "device")


def segment_feed_breakdown(matched: DataFrame, names=SEGMENTS) -> DataFrame:
    """Per segment, devices reported only by A, only by B, or by both."""
    flags = device_feeds(matched)
    counts = flags.groupBy("segment").agg(
        F.count(F.when(F.col("in_a") & ~F.col("in_b"), 1)).alias("a_only"),
        F.count(F.when(~F.col("in_a") & F.col("in_b"), 1)).alias("b_only"),
        F.count(F.when(F.col("in_a") & F.col("in_b"), 1)).alias("both"),
    )
    zero = F.lit(0).cast("long")
    out = _segment_names(matched.sparkSession, names).join(counts, "segment", "left")
    a, b, both = (F.coalesce(c, zero) for c in ("a_only", "b_only", "both"))
    return out.select(
        "segment",
        a.alias("a_only"),
        b.alias("b_only"),
        both.alias("both"),
        (a + b + both).alias("total"),
    )


def segment_membership(segments: DataFrame) -> DataFrame:
    """One row per device with a flag per segment and the number of tiers it is in."""
    flags = [F.max(F.col("segment") == s).alias(f"in_{s}") for s in SEGMENTS]
    per_device = segments.groupBy("device").agg(*flags)
    tiers = sum(F.col(f"in_{s}").cast("int") for s in SEGMENTS if s != "whole")
    return per_device.select(
        "device", *[F.col(f"in_{s}") for s in SEGMENTS], tiers.cast("int").alias("tiers")
    )


def segment_pair_overlap(segments: DataFrame) -> DataFrame:
    """Pairwise overlap of the four segments: common devices, either, and Jaccard.

    One pass: per-device membership flags, then one aggregate of pair counts,
    unpivoted to six rows.  No self-join.
    """
    per_device = segments.groupBy("device").agg(
        *[F.max(F.col("segment") == s).alias(s) for s in SEGMENTS]
    )
    pairs = [(x, y) for i, x in enumerate(sorted(SEGMENTS)) for y in sorted(SEGMENTS)[i + 1 :]]
    aggs = []
    for x, y in pairs:
        aggs.append(F.count(F.when(F.col(x) & F.col(y), 1)).alias(f"c_{x}_{y}"))
        aggs.append(F.count(F.when(F.col(x) | F.col(y), 1)).alias(f"e_{x}_{y}"))
    totals = per_device.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(x).alias("left_segment"),
                    F.lit(y).alias("right_segment"),
                    F.col(f"c_{x}_{y}").alias("common"),
                    F.col(f"e_{x}_{y}").alias("either"),
                )
                for x, y in pairs
            ]
        )
    )
    return totals.select(rows.alias("p")).select(
        "p.left_segment",
        "p.right_segment",
        "p.common",
        "p.either",
        F.when(F.col("p.either") > 0, F.col("p.common") / F.col("p.either")).alias("jaccard"),
    )
