"""Diagnostics of the name matcher: leaks, near misses, score distribution, thresholds.

Threshold studies use monotonicity instead of re-running the job per
threshold: a name is accepted at threshold ``t`` exactly when its best score
over all its venues is greater than ``t``, and a device is in a segment at
``t`` exactly when the best score among the names that select it is greater
than ``t``.  One pass computes that per-device score; every threshold is then
a count over a table bounded by the number of distinct scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.names import name_tokens, overlap_score, shared_tokens
from marquee.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_join
from marquee.operators.segments import _segment_names
from marquee.operators.venues import SEGMENTS, VENUE_KEY


def name_only_leaks(matched_by_name: DataFrame, best: DataFrame, names=SEGMENTS) -> DataFrame:
    """Per (segment, feed): visits selected by a name accepted elsewhere, not at their own venue.

    ``only_by_leak`` counts the segment's devices that no venue-matched visit
    selects (the same value on both feed rows).  All segment and feed pairs
    are reported, zeros included.
    """
    venue_keys = best.select(*VENUE_KEY, "segment").distinct().withColumn("_own", F.lit(True))
    flagged = bounded_join(
        matched_by_name,
        venue_keys,
        [*VENUE_KEY, "segment"],
        "left",
        salt_by=["device", "src_file", "line_no"],
    )
    leak = F.col("_own").isNull()
    per_feed = flagged.groupBy("segment", "feed").agg(
        F.count(F.when(leak, 1)).alias("leaked_visits"),
        F.count_distinct(F.when(leak, F.col("device"))).alias("leaked_devices"),
    )
    per_device = flagged.groupBy("segment", "device").agg(
        F.max(F.coalesce("_own", F.lit(False))).alias("_by_venue")
    )
    only = per_device.groupBy("segment").agg(
        F.count(F.when(~F.col("_by_venue"), 1)).alias("only_by_leak")
    )
    spark = matched_by_name.sparkSession
    grid = _segment_names(spark, names).select(
        "segment", F.explode(F.array(F.lit("a"), F.lit("b"))).alias("feed")
    )
    zero = F.lit(0).cast("long")
    return (
        grid.join(per_feed, ["segment", "feed"], "left")
        .join(only, "segment", "left")
        .select(
            "segment",
            "feed",
            F.coalesce("leaked_visits", zero).alias("leaked_visits"),
            F.coalesce("leaked_devices", zero).alias("leaked_devices"),
            F.coalesce("only_by_leak", zero).alias("only_by_leak"),
        )
    )


def best_score_histogram(scores: DataFrame, venues: DataFrame) -> DataFrame:
    """Per feed and tenth of a score: venues whose best whole-catalog score falls there.

    Bin -1 holds venues whose candidate scores are all null; 1.0 is bin 10.
    """
    best = (
        scores.where(F.col("segment") == "whole")
        .groupBy(*VENUE_KEY)
        .agg(F.max("score").alias("best"))
    )
    binned = best.withColumn(
        "bin",
        F.when(F.col("best").isNull(), F.lit(-1)).otherwise(
            F.floor(F.col("best") * F.lit(10.0)).cast("int")
        ),
    )
    return (
        binned.join(venues.select(*VENUE_KEY, "visits"), VENUE_KEY)
        .groupBy("feed", "bin")
        .agg(F.count(F.lit(1)).alias("venues"), F.sum("visits").alias("visits"))
    )


def _relaxed_block(city: str, state: str) -> F.Column:
    return F.concat(F.lower(F.trim(city)), F.lit(" "), F.lower(F.trim(state)))


def padded_state_misses(venues: DataFrame, tiers: DataFrame) -> DataFrame:
    """Venues that miss every catalog block only because of spaces or case in city or state."""
    whole = tiers.where(F.col("segment") == "whole")
    catalog_blocks = whole.select("block").distinct()
    relaxed_catalog = whole.groupBy(_relaxed_block("city", "state").alias("relaxed_block")).agg(
        F.count(F.lit(1)).alias("catalog_rows")
    )
    missing = venues.join(catalog_blocks, "block", "left_anti")
    return missing.withColumn("relaxed_block", _relaxed_block("city", "state")).join(
        relaxed_catalog, "relaxed_block"
    ).select(*VENUE_KEY, "relaxed_block", "catalog_rows", "visits")


def state_fallback_matches(
    venues: DataFrame,
    tiers: DataFrame,
    min_score: float = 0.5,
    *,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Best same-state catalog theater for venues whose block has no catalog theater.

    Kept when the score is at least ``min_score``; ties as in the block matcher.
    """
    whole = tiers.where(F.col("segment") == "whole")
    orphan = venues.join(whole.select("block").distinct(), "block", "left_anti")
    left = orphan.select(
        *VENUE_KEY, F.lower("state").alias("_state"), name_tokens("name").alias("_lt")
    )
    right = whole.select(
        F.lower("state").alias("_state"),
        "line_no",
        "rank",
        F.col("name").alias("catalog_name"),
        F.col("city").alias("catalog_city"),
        name_tokens("name").alias("_rt"),
    )
    pairs = bounded_join(
        left, right, ["_state"], max_broadcast_rows=max_broadcast_rows, salt_by=VENUE_KEY
    )
    scored = pairs.withColumn(
        "score",
        overlap_score(shared_tokens("_lt", "_rt"), F.size("_lt"), F.size("_rt")),
    ).where(F.col("score") >= F.lit(float(min_score)))
    best = F.min(
        F.struct(
            (-F.col("score")).alias("neg_score"),
            F.col("rank").isNull().alias("unranked"),
            "rank",
            "catalog_name",
            "line_no",
            "catalog_city",
        )
    )
    return scored.groupBy(*VENUE_KEY).agg(best.alias("_b")).select(
        *VENUE_KEY,
        F.col("_b.line_no").alias("line_no"),
        F.col("_b.catalog_name").alias("catalog_name"),
        F.col("_b.catalog_city").alias("catalog_city"),
        (-F.col("_b.neg_score")).alias("score"),
    )


# ---- thresholds ---------------------------------------------------------------------


def name_best_scores(top: DataFrame) -> DataFrame:
    """Per (feed, segment, name), the best score over all its venues."""
    return top.groupBy("feed", "segment", "name").agg(F.max("score").alias("best"))


def device_best_scores(
    visits: DataFrame, top: DataFrame, *, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Per (segment, device), the best score among the names that can select it.

    The device belongs to the segment at threshold ``t`` exactly when this
    score is greater than ``t``.
    """
    keyed = bounded_join(
        visits.select("feed", "name", "device", "src_file", "line_no"),
        name_best_scores(top),
        ["feed", "name"],
        max_broadcast_rows=max_broadcast_rows,
        salt_by=["device", "src_file", "line_no"],
    )
    return keyed.groupBy("segment", "device").agg(F.max("best").alias("best"))


def threshold_sweep(
    visits: DataFrame,
    top: DataFrame,
    thresholds=tuple(round(0.1 * i, 1) for i in range(10)),
    names=SEGMENTS,
    *,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Segment sizes and accepted-name counts at each threshold (score > t)."""
    device_scores = device_best_scores(visits, top, max_broadcast_rows=max_broadcast_rows)
    device_hist = device_scores.groupBy("segment", "best").agg(F.count(F.lit(1)).alias("n"))
    name_hist = (
        name_best_scores(top).groupBy("segment", "best").agg(F.count(F.lit(1)).alias("n"))
    )
    ts = F.array(*[F.lit(float(t)) for t in thresholds])

    def at_thresholds(hist: DataFrame, out: str) -> DataFrame:
        return (
            hist.select("segment", "best", "n", F.explode(ts).alias("threshold"))
            .where(F.col("best") > F.col("threshold"))
            .groupBy("threshold", "segment")
            .agg(F.sum("n").alias(out))
        )

    spark = visits.sparkSession
    grid = _segment_names(spark, names).select("segment", F.explode(ts).alias("threshold"))
    zero = F.lit(0).cast("long")
    return (
        grid.join(at_thresholds(device_hist, "devices"), ["threshold", "segment"], "left")
        .join(at_thresholds(name_hist, "accepted_names"), ["threshold", "segment"], "left")
        .select(
            "threshold",
            "segment",
            F.coalesce("devices", zero).alias("devices"),
            F.coalesce("accepted_names", zero).alias("accepted_names"),
        )
    )


def threshold_for_target_size(
    visits: DataFrame,
    top: DataFrame,
    scores: DataFrame,
    segment: str,
    target: int,
    *,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Least strict threshold at which ``segment`` has at most ``target`` devices.

    Candidates are 0 and every distinct non-null pair score of the segment.
    The size at a candidate is the number of devices whose best selecting
    score is greater than it; both tables are bounded by the number of
    distinct scores, so the running sum runs over a small table.
    """
    seg_top = top.where(F.col("segment") == segment)
    device_scores = device_best_scores(visits, seg_top, max_broadcast_rows=max_broadcast_rows)
    values = device_scores.groupBy(F.col("best").alias("x")).agg(
        F.count(F.lit(1)).alias("n"), F.lit(False).alias("candidate")
    )
    candidates = (
        scores.where((F.col("segment") == segment) & F.col("score").isNotNull())
        .select(F.col("score").alias("x"))
        .union(visits.sparkSession.createDataFrame([(0.0,)], "x double"))
        .distinct()
        .select("x", F.lit(0).cast("long").alias("n"), F.lit(True).alias("candidate"))
    )
    merged = values.unionByName(candidates).groupBy("x").agg(
        F.sum("n").alias("n"), F.max("candidate").alias("candidate")
    )
    above = Window.orderBy(F.col("x").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sized = merged.withColumn("size", F.coalesce(F.sum("n").over(above), F.lit(0).cast("long")))
    cands = sized.where("candidate")
    # Size never rises with the threshold, so among fitting candidates the
    # smallest threshold has the largest size; with none fitting, report the
    # size at the largest candidate, which is the smallest size.
    fits = F.col("size") <= F.lit(int(target))
    return cands.agg(
        F.min(F.when(fits, F.col("x"))).alias("threshold"),
        F.coalesce(F.max(F.when(fits, F.col("size"))), F.min("size")).alias("devices"),
    ).select(
        F.lit(segment).alias("segment"),
        F.lit(int(target)).cast("long").alias("target"),
        "threshold",
        F.col("devices").cast("long").alias("devices"),
    )
