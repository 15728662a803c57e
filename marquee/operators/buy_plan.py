"""Which theaters to buy, one after another, to reach the most devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def devices_by_theaters(attributed: DataFrame) -> DataFrame:
    """(theaters, devices): how many devices were seen at exactly this set of catalog lines.

    Most devices visit few theaters, so there are far fewer sets than devices.  A set holds at
    most the whole catalog, also for a placeholder id.
    """
    return (
        attributed.select("line_no", "device")
        .distinct()
        .groupBy("device")
        .agg(F.sort_array(F.collect_set("line_no")).alias("theaters"))
        .groupBy("theaters")
        .agg(F.count(F.lit(1)).alias("devices"))
    )


def theater_buy_plan(sets: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` theaters, each the one that adds the most devices to those before it.

    ``sets`` is the stored result of :func:`devices_by_theaters`; each choice is one aggregation
    over it, of which only the best theater comes back.  Ties go to the lowest line.  The plan
    ends early when no theater adds a device.  Columns: position, line_no, new_devices, reached,
    share (of the devices of all theaters).
    """
    total = sets.agg(F.sum("devices")).first()[0]
    plan, chosen, reached = [], [], 0
    left = sets
    while len(plan) < n:
        best = (
            left.select(F.explode("theaters").alias("line_no"), "devices")
            .groupBy("line_no")
            .agg(F.sum("devices").alias("new_devices"))
            .orderBy(F.desc("new_devices"), "line_no")
            .first()
        )
        if best is None:
            break
        chosen.append(best.line_no)
        reached += best.new_devices
        plan.append((len(chosen), best.line_no, best.new_devices, reached, reached / total))
        bought = F.array(*[F.lit(line).cast("long") for line in chosen])
        left = sets.where(~F.arrays_overlap(F.col("theaters").cast("array<long>"), bought))
    return sets.sparkSession.createDataFrame(
        plan, "position int, line_no long, new_devices long, reached long, share double"
    )
