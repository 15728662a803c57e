"""CSV export of device segments: one folder per segment under an output root.

Each folder is overwritten as a whole and holds one CSV file with the header
``device``.  Ids are written exactly as they are (no padding is stripped and
empty ids stay distinct from missing ones), and an empty segment still gets a
header-only file.  ``single_file=False`` lets a very large segment be written
by many tasks instead of one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.venues import SEGMENTS

# Writer and reader options that keep ids byte-exact through a round trip.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "nullValue": "",
}
# Ids are never null, so the reader's null marker is a character no text line
# holds; an empty quoted field then reads back as an empty id.
READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "nullValue": "\u0000", "mode": "FAILFAST"}


def write_segments(
    segments: DataFrame,
    out_root: str,
    names=SEGMENTS,
    *,
    single_file: bool = True,
    parallel: bool = True,
) -> None:
    """Overwrite ``<out_root>/<name>`` with the devices of each segment.

    The segment table is persisted for the duration of the writes so that the
    four exports share one computation; the writes run concurrently.
    """
    cached = segments.select("segment", "device").persist(StorageLevel.MEMORY_AND_DISK)
    root = out_root.rstrip("/")

    def write_one(name: str) -> None:
        part = cached.where(F.col("segment") == name).select("device")
        if single_file:
            part = part.repartition(1)
        part.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{root}/{name}")

    try:
        if parallel:
            with ThreadPoolExecutor(max_workers=len(names)) as pool:
                list(pool.map(write_one, names))
        else:
            for name in names:
                write_one(name)
    finally:
        cached.unpersist()


def read_segments(spark: SparkSession, out_root: str, names=SEGMENTS) -> DataFrame:
    """The exported segments read back as (segment, device)."""
    root = out_root.rstrip("/")
    reader = spark.read.schema("device string")
    for key, value in READ_OPTIONS.items():
        if value is not None:
            reader = reader.option(key, value)
    parts = [
        reader.csv(f"{root}/{name}").select(F.lit(name).alias("segment"), "device")
        for name in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
