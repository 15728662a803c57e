"""The per-file delivery audit maintained by streams while files land.

Streaming aggregations cannot count distinct values directly, so each
distinct figure is a de-duplication followed by a count: distinct line
numbers per file, and distinct non-null landing times per file.  Three
complete-mode aggregations publish their tables after every batch
(overwritten, so a replayed batch writes the same table); the audit joins
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.audit import FILE_KEY, landed_lines


def _publish(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = (
        df.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_audit_streams(
    tab_stream: DataFrame, pipe_stream: DataFrame, root: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the three aggregations behind the delivery audit under ``root``."""
    landed = landed_lines(tab_stream, pipe_stream)
    totals = landed.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("landed_lines"),
        F.count(F.when(F.col("kept"), 1)).alias("kept_lines"),
        F.max(F.col("received_at").isNull()).alias("null_landing"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count(F.when(F.col("header"), 1)).alias("header_lines"),
    )
    lines = (
        landed.dropDuplicates([*FILE_KEY, "line_no"])
        .groupBy(*FILE_KEY)
        .agg(F.count(F.lit(1)).alias("distinct_lines"))
    )
    landings = (
        landed.where(F.col("received_at").isNotNull())
        .dropDuplicates([*FILE_KEY, "received_at"])
        .groupBy(*FILE_KEY)
        .agg(F.count(F.lit(1)).alias("landings"))
    )
    return [
        _publish(totals, f"{root}/totals", f"{root}/_checkpoints/totals", available_now),
        _publish(lines, f"{root}/lines", f"{root}/_checkpoints/lines", available_now),
        _publish(landings, f"{root}/landings", f"{root}/_checkpoints/landings", available_now),
    ]


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    """The current audit assembled from the published aggregation tables."""
    totals = spark.read.parquet(f"{root}/totals")
    lines = spark.read.parquet(f"{root}/lines")
    landings = spark.read.schema("feed string, src_file string, landings bigint").parquet(
        f"{root}/landings"
    )
    joined = totals.join(lines, FILE_KEY, "left").join(landings, FILE_KEY, "left")
    return joined.select(
        *FILE_KEY,
        "landed_lines",
        "distinct_lines",
        "kept_lines",
        (F.col("landed_lines") - F.col("kept_lines")).alias("rejected_lines"),
        (F.coalesce("landings", F.lit(0).cast("long")) + F.col("null_landing").cast("long")).alias(
            "loads"
        ),
        "first_received",
        "last_received",
        "header_lines",
    )
