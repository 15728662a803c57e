"""CSV export of devices by segment and state, one folder for each pair that has devices.

Folders are named ``segment=<segment>/state=<state>``.  States are written as they are if
they consist of plain letters and digits; other characters are encoded, so that no two
states share a folder, whatever they hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sinks.segment_csv import CSV_OPTIONS, READ_OPTIONS

# File systems allow names of 255 bytes; longer states end in a digest.
LONGEST_NAME = 150
EXPORT, COUNTS = "devices", "counts"


def folder_name(state: Column) -> Column:
    """A folder name for a state: never empty, unique, and safe on any file system.

    URL encoding leaves ``!`` and ``~`` free: ``!`` stands for its percent sign, which paths
    would encode again, and ``~`` marks the empty and the shortened names.  Underscores are
    encoded too, as Spark's name for a missing partition value has some.
    """
    encoded = F.url_encode(state)
    for plain, code in (("*", "%2A"), ("_", "%5F"), ("%", "!")):
        encoded = F.replace(encoded, F.lit(plain), F.lit(code))
    short = F.concat(F.substring(encoded, 1, LONGEST_NAME - 65), F.lit("~"), F.sha2(state, 256))
    return (
        F.when(state == "", F.lit("~"))
        .when(F.length(encoded) > LONGEST_NAME, short)
        .otherwise(encoded)
    )


def write_markets(devices: DataFrame, out_root: str) -> DataFrame:
    """Write distinct (segment, state_key, device) rows under ``out_root``; return the counts.

    The folder ``devices`` holds the CSV folders and is replaced as a whole, so nothing of an
    earlier export stays.  ``counts`` beside it tells each folder's segment, state_key and number
    of devices.
    """
    root = out_root.rstrip("/")
    named = devices.select("segment", "state_key", folder_name(F.col("state_key")).alias("state"), "device")
    (
        # A market is written by one task, a very large one by several.
        named.select("segment", "state", "device")
        .hint("rebalance", "segment", "state")
        .write.mode("overwrite")
        .partitionBy("segment", "state")
        .options(**CSV_OPTIONS)
        .csv(f"{root}/{EXPORT}")
    )
    counts = named.groupBy("segment", "state_key", "state").agg(F.count(F.lit(1)).alias("devices"))
    counts.write.mode("overwrite").parquet(f"{root}/{COUNTS}")
    return read_counts(devices.sparkSession, root)


def read_counts(spark: SparkSession, out_root: str) -> DataFrame:
    schema = "segment string, state_key string, state string, devices bigint"
    return spark.read.schema(schema).parquet(f"{out_root.rstrip('/')}/{COUNTS}")


def read_markets(spark: SparkSession, out_root: str) -> DataFrame:
    """The exported devices read back as (segment, state_key, device).

    The files hold every id, but Spark's CSV reader skips lines of white space alone.
    """
    exported = (
        spark.read.schema("device string, segment string, state string")
        .options(**READ_OPTIONS)
        .csv(f"{out_root.rstrip('/')}/{EXPORT}")
    )
    folders = read_counts(spark, out_root).drop("devices")
    return exported.join(folders, ["segment", "state"]).select("segment", "state_key", "device")
