"""Theaters that share devices, counted through an inverted index.

The index holds each device's theaters.  Most devices visit few theaters, and their
pairs of theaters are counted directly.  A placeholder id is seen at a large part of all
theaters; such devices take one bit each of a 64-bit mask per theater, so one
comparison of two theaters counts 64 of them.  Either way a device is counted
exactly, and the work for one device is bounded by the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A device at more than this share of all theaters is counted by masks.
DENSE_SHARE = 1 / 8
MASK_BITS = 64
# Tasks that the comparisons of one mask are spread over.
MASK_SALTS = 16


def theaters_of_devices(attributed: DataFrame) -> DataFrame:
    """(device, theaters): the distinct catalog lines of each device, in order."""
    return (
        attributed.select("device", "line_no")
        .distinct()
        .groupBy("device")
        .agg(F.array_sort(F.collect_list("line_no")).alias("theaters"))
    )


def pairs_by_device(index: DataFrame) -> DataFrame:
    """(low, high, shared): devices per pair of theaters, from each device's own pairs."""
    lows = index.select("theaters", F.posexplode("theaters").alias("at", "low"))
    highs = F.slice("theaters", F.col("at") + 2, F.size("theaters"))
    return (
        lows.select("low", F.explode(highs).alias("high"))
        .groupBy("low", "high")
        .agg(F.count(F.lit(1)).alias("shared"))
    )


def pairs_by_mask(index: DataFrame) -> DataFrame:
    """(low, high, shared) as :func:`pairs_by_device`, for devices at very many theaters."""
    part = F.pmod(F.xxhash64("device"), F.lit(MASK_SALTS)).alias("part")
    place = F.row_number().over(Window.partitionBy("part").orderBy("device")) - 1
    masks = (
        index.select("device", "theaters", part)
        .withColumn("place", place)
        .select(
            "part",
            F.floor(F.col("place") / MASK_BITS).alias("mask_no"),
            F.expr(f"shiftleft(1L, place % {MASK_BITS})").alias("bit"),
            F.explode("theaters").alias("line_no"),
        )
        .groupBy("part", "mask_no", "line_no")
        .agg(F.bit_or("bit").alias("mask"))
    )
    salt = F.pmod("line_no", F.lit(MASK_SALTS)).alias("salt")
    lows = masks.select("part", "mask_no", salt, F.col("line_no").alias("low"), F.col("mask").alias("a"))
    highs = masks.select(
        "part",
        "mask_no",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(MASK_SALTS - 1).cast("long"))).alias("salt"),
        F.col("line_no").alias("high"),
        F.col("mask").alias("b"),
    )
    return (
        lows.join(highs, ["part", "mask_no", "salt"])
        .where(F.col("low") < F.col("high"))
        .groupBy("low", "high")
        .agg(F.sum(F.bit_count(F.col("a").bitwiseAND(F.col("b"))).cast("long")).alias("shared"))
        .where(F.col("shared") > 0)
    )


def theaters_sharing_audience(
    index: DataFrame, theaters: int, n: int = 5, *, dense_share: float = DENSE_SHARE
) -> DataFrame:
    """For each theater, the ``n`` others that most of its devices also visit.

    ``index`` is the result of :func:`theaters_of_devices`; it is read several times, so pass a
    stored table.  ``theaters`` is the number of catalog lines.  Others are ordered by shared
    devices, then by line_no.  Columns: line_no, position (from 1), other_line_no, shared, and
    share, the part of the theater's own devices that is shared.
    """
    dense = F.size("theaters") > max(theaters * dense_share, 1)
    pairs = (
        pairs_by_device(index.where(~dense))
        .unionByName(pairs_by_mask(index.where(dense)))
        .groupBy("low", "high")
        .agg(F.sum("shared").alias("shared"))
    )
    both = pairs.select(F.col("low").alias("line_no"), F.col("high").alias("other_line_no"), "shared")
    both = both.unionByName(
        pairs.select(F.col("high").alias("line_no"), F.col("low").alias("other_line_no"), "shared")
    )
    order = Window.partitionBy("line_no").orderBy(F.col("shared").desc(), F.col("other_line_no").asc())
    sizes = index.select(F.explode("theaters").alias("line_no")).groupBy("line_no").agg(
        F.count(F.lit(1)).alias("devices")
    )
    return (
        both.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= n)
        .join(sizes, "line_no")
        .select(
            "line_no",
            F.col("position").cast("int").alias("position"),
            "other_line_no",
            "shared",
            (F.col("shared") / F.col("devices")).alias("share"),
        )
    )
