"""Approximate and sampled audience figures: distinct-count sketches, quantiles, samples.

Sketches are mergeable aggregates, so every estimate is a single map-side
combinable aggregation with no shuffle of distinct devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.segments import _segment_names
from marquee.operators.venues import SEGMENTS, VENUE_KEY

# HyperLogLog precision (log2 of the register count) for overlap estimates:
# 2^16 registers give a relative error of about 0.4 %.
OVERLAP_LG_K = 16
# Relative standard deviation asked of approx_count_distinct.
RSD = 0.01


def approx_segment_sizes(matched: DataFrame, names=SEGMENTS) -> DataFrame:
    """Estimated distinct devices per segment from selected visits, 0 for an empty segment."""
    est = matched.groupBy("segment").agg(
        F.approx_count_distinct("device", rsd=RSD).alias("devices_est")
    )
    return (
        _segment_names(matched.sparkSession, names)
        .join(est, "segment", "left")
        .select("segment", F.coalesce("devices_est", F.lit(0).cast("long")).alias("devices_est"))
    )


def approx_theater_audience(attributed: DataFrame) -> DataFrame:
    """Per catalog line: exact visit rows and estimated distinct devices."""
    return attributed.groupBy("line_no").agg(
        F.count(F.lit(1)).alias("visits"),
        F.approx_count_distinct("device", rsd=RSD).alias("devices_est"),
    )


def approx_feed_overlap_sizes(matched: DataFrame, names=SEGMENTS) -> DataFrame:
    """Estimated devices reported by both partners per segment, by inclusion-exclusion
    of per-feed HyperLogLog sketches: |A and B| = |A| + |B| - |A or B|."""
    per_feed = matched.groupBy("segment", "feed").agg(
        F.hll_sketch_agg("device", OVERLAP_LG_K).alias("sk")
    )
    per_segment = per_feed.groupBy("segment").agg(
        F.sum(F.when(F.col("feed") == "a", F.hll_sketch_estimate("sk"))).alias("na"),
        F.sum(F.when(F.col("feed") == "b", F.hll_sketch_estimate("sk"))).alias("nb"),
        F.hll_sketch_estimate(F.hll_union_agg("sk")).alias("n_union"),
    )
    both = F.greatest(
        F.lit(0).cast("long"),
        F.coalesce("na", F.lit(0)) + F.coalesce("nb", F.lit(0)) - F.coalesce("n_union", F.lit(0)),
    )
    return (
        _segment_names(matched.sparkSession, names)
        .join(per_segment, "segment", "left")
        .select("segment", F.coalesce(both, F.lit(0)).cast("long").alias("both_est"))
    )


def approx_visit_quantiles(
    matched: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles of visit rows per device in each segment."""
    per_device = matched.groupBy("segment", "device").agg(F.count(F.lit(1)).alias("n"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = per_device.groupBy("segment").agg(
        F.percentile_approx("n", qs, accuracy).alias("values")
    )
    return est.select(
        "segment",
        F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("z"),
    ).select("segment", F.col("z.q").alias("q"), F.col("z.value").cast("long").alias("value"))


def sampled_devices(segments: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each (segment, device) kept with probability ``fraction``, decided by a seeded hash.

    The decision depends only on the row and the seed, never on partitioning
    or order, so the same seed and data give the same sample.
    """
    bucket = F.pmod(F.xxhash64(F.lit(int(seed)), "segment", "device"), F.lit(1 << 30))
    return segments.where(bucket < F.lit(int(fraction * (1 << 30)))).select("segment", "device")


def heavy_hitter_venues(visits: DataFrame, share: float = 0.005) -> DataFrame:
    """Venues holding at least ``share`` of their feed's rows.

    Counts combine map-side per venue, so the exact count is as cheap as a
    sketch here; the reported count is exact.
    """
    per_venue = visits.groupBy(*VENUE_KEY).agg(F.count(F.lit(1)).alias("visits_est"))
    totals = per_venue.groupBy("feed").agg(F.sum("visits_est").alias("_rows"))
    return (
        per_venue.join(F.broadcast(totals), "feed")  # one row for each of the two feeds
        .where(F.col("visits_est") >= F.lit(float(share)) * F.col("_rows"))
        .select(*VENUE_KEY, "visits_est")
    )
