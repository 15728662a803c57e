"""Erase devices from the landed lines on request, and account for every request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import bounded_join
from marquee.plans.workspace import stored
from marquee.sources.layouts import FEED_A, FEED_B
from marquee.sources.lines import LANDED_TABLES, table_path

KEY = "_device_key"


def line_device(separator: str) -> Column:
    """The device that a landed line starts with, in lower case; spaces stay.

    It is the text before the first separator, or the whole line if it has none, so lines that
    are too short to be visits have a device too.
    """
    return F.lower(F.substring_index("line", separator, 1))


def erase_devices(
    tab_lines: DataFrame, pipe_lines: DataFrame, requests: DataFrame, out_root: str
) -> DataFrame:
    """Write both landed tables under ``out_root`` without the lines of the requested devices.

    ``requests`` has a column ``device``; letter case, repeats and nulls in it don't matter.
    Kept lines keep all their columns.  The inputs are only read.  The receipts are written
    last, so a folder without ``receipts`` belongs to a run that stopped; switch to the new
    tables only when it is there.

    Returns the receipts, one row per requested device: device_key, lines_a, lines_b (lines
    erased in each feed, 0 if none) and files (distinct delivery files they were in).
    """
    root = out_root.rstrip("/")
    wanted = stored(requests.select(F.lower("device").alias(KEY)).where(F.col(KEY).isNotNull()).distinct())
    erased = []
    for lines, layout in ((tab_lines, FEED_A), (pipe_lines, FEED_B)):
        keyed = lines.withColumn(KEY, line_device(layout.separator))

        def of_requests(how: str, keyed: DataFrame = keyed) -> DataFrame:
            return bounded_join(keyed, wanted, [KEY], how, salt_by=["src_file", "line_no"], persist_small=False)

        kept = of_requests("left_anti").drop(KEY)
        kept.write.mode("errorifexists").parquet(table_path(root, LANDED_TABLES[layout.source]))
        erased.append(
            of_requests("left_semi")
            .groupBy(KEY, "src_file")
            .agg(F.count(F.lit(1)).alias("lines"))
            .withColumn("feed", F.lit(layout.source))
        )
    per_file = erased[0].unionByName(erased[1])
    counts = per_file.groupBy(KEY).agg(
        *[F.sum(F.when(F.col("feed") == f, F.col("lines"))).alias(f"lines_{f}") for f in ("a", "b")],
        F.count_distinct("src_file").alias("files"),
    )
    zero = F.lit(0).cast("long")
    receipts = wanted.join(counts, KEY, "left").select(
        F.col(KEY).alias("device_key"),
        *[F.coalesce(c, zero).alias(c) for c in ("lines_a", "lines_b", "files")],
    )
    receipts.write.mode("errorifexists").parquet(f"{root}/receipts")
    return receipts.sparkSession.read.parquet(f"{root}/receipts")
