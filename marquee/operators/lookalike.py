"""Lookalike extension of a tier segment.

A device outside the seed segment resembles its members when it spends its
visits in the places the members frequent.  Each block (city and state) gets
an affinity: the share of its distinct devices that belong to the seed.  A
non-member's score is the visit-weighted mean affinity of the blocks it
visited; devices whose score reaches ``min_score`` over at least
``min_visits`` visits extend the segment.  Everything is grouped aggregates
and one join against a per-block table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.fields import block_key
from marquee.operators.joins import bounded_join


def lookalike_devices(
    visits: DataFrame,
    segments: DataFrame,
    seed_segment: str = "group1",
    min_score: float = 0.5,
    min_visits: int = 2,
) -> DataFrame:
    """Devices outside ``seed_segment`` whose visited blocks resemble the members' blocks.

    Columns: segment, device, score, visits.
    """
    members = (
        segments.where(F.col("segment") == seed_segment)
        .select("device")
        .distinct()
        .withColumn("member", F.lit(True))
    )
    # One row per device and block, so neither a busy device nor a large city brings its visits
    # to one task.
    places = visits.groupBy("device", block_key("city", "state").alias("block")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    # A device has one row per block at most, so no device needs its own copies of the members.
    tagged = places.join(members, "device", "left").withColumn("member", F.coalesce("member", F.lit(False)))
    affinity = tagged.groupBy("block").agg(
        (F.count_if("member") / F.count(F.lit(1))).alias("affinity")
    )
    others = tagged.where(~F.col("member"))
    scored = (
        bounded_join(others, affinity, ["block"], salt_by=["device"])
        .groupBy("device")
        .agg(
            (F.sum(F.col("affinity") * F.col("visits")) / F.sum("visits")).alias("score"),
            F.sum("visits").alias("visits"),
        )
    )
    return scored.where(
        (F.col("score") >= F.lit(float(min_score))) & (F.col("visits") >= F.lit(int(min_visits)))
    ).select(F.lit(seed_segment).alias("segment"), "device", "score", "visits")
