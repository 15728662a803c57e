"""The segment job as Structured Streaming queries over landed visit lines.

Venue matching needs no cross-batch state: a venue's best catalog row depends
only on the venue and the static catalog, so each arriving venue is scored
against its block's catalog rows (grouped into one array per block and
segment) with built-in higher-order functions.  Selection is exact and does
not depend on batching: distinct (feed, name, device) keys and distinct
accepted (feed, segment, name) keys are joined stream-to-stream, so a name
accepted later still selects devices seen earlier.  The join state is salted
by device so a very popular name is spread over several state partitions.
Progress lives in checkpoints; the file sinks commit each batch exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.fields import block_key
from marquee.functions.names import DEFAULT_THRESHOLD, name_tokens, overlap_score, shared_tokens
from marquee.operators import venues as venue_ops
from marquee.sources import lines as src
from marquee.sources.layouts import FEED_A, FEED_B

# State partitions a popular name is spread over in the selection join.
STREAM_SALTS = 8


def landed_stream(
    spark: SparkSession,
    folder: str,
    schema,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed-line parquet files read as a stream in landing order.

    ``folder`` is where the files land; ``file_glob`` narrows it to one
    table's files when several tables share the folder.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm_path.getFileSystem(conf).getFileStatus(jvm_path).isDirectory()


def landed_table_stream(spark: SparkSession, base_dir: str, source: str) -> DataFrame:
    """The landed table ``<base_dir>/<table>.parquet``, a file or a folder of part files, as a stream.

    A missing table is an error.
    """
    table = src.LANDED_TABLES[source]
    path = src.table_path(base_dir, table)
    schema = spark.read.parquet(path).schema
    if _is_folder(spark, path):
        return landed_stream(spark, path, schema)
    return landed_stream(spark, base_dir, schema, file_glob=f"{table}.parquet")


def catalog_candidates(tiers: DataFrame) -> DataFrame:
    """Static catalog rows grouped per (block, segment) with their name tokens."""
    return tiers.where(F.col("block").isNotNull()).groupBy("block", "segment").agg(
        F.collect_list(
            F.struct(
                "line_no",
                "rank",
                F.col("name").alias("catalog_name"),
                name_tokens("name").alias("tokens"),
            )
        ).alias("cands")
    )


def accepted_venue_matches(
    venues: DataFrame, candidates: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Each venue's best catalog row per segment, when it passes the threshold.

    Row-level: works on streams and batches alike, with the same tie rules as
    the batch matcher (greatest score, lowest rank with nulls last, smallest
    catalog name, smallest line number).
    """
    with_tokens = venues.withColumn("_lt", name_tokens("name"))
    joined = with_tokens.join(candidates, "block")

    def keyed(c):
        rt = c["tokens"]
        score = overlap_score(shared_tokens(F.col("_lt"), rt), F.size("_lt"), F.size(rt))
        return F.struct(
            (-score).alias("neg_score"),
            c["rank"].isNull().alias("unranked"),
            c["rank"].alias("rank"),
            c["catalog_name"].alias("catalog_name"),
            c["line_no"].alias("line_no"),
        )

    passing = F.filter(
        F.transform("cands", keyed),
        lambda k: -k["neg_score"] > F.lit(float(threshold)),
    )
    best = F.array_min(passing)
    return (
        joined.withColumn("_best", best)
        .where(F.col("_best").isNotNull())
        .select(
            "feed",
            "name",
            "city",
            "state",
            "segment",
            F.col("_best.line_no").alias("line_no"),
            F.col("_best.rank").alias("rank"),
            F.col("_best.catalog_name").alias("catalog_name"),
            (-F.col("_best.neg_score")).alias("score"),
        )
    )


def stream_visits(tab_stream: DataFrame, pipe_stream: DataFrame) -> DataFrame:
    return src.stack_visits(src.parse_feed_a(tab_stream), src.parse_feed_b(pipe_stream))


def stream_rejected(tab_stream: DataFrame, pipe_stream: DataFrame) -> DataFrame:
    return src.rejected_lines(tab_stream, FEED_A).unionByName(
        src.rejected_lines(pipe_stream, FEED_B)
    )


def selected_segments(
    visits: DataFrame,
    candidates: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    salts: int = STREAM_SALTS,
) -> DataFrame:
    """Distinct (segment, device) selected by accepted names (name rule), as a stream."""
    keys = (
        visits.select("feed", "name", "device")
        .dropDuplicates(["feed", "name", "device"])
        .withColumn("_salt", F.pmod(F.xxhash64("device"), F.lit(salts)))
    )
    venues = visits.select("feed", "name", "city", "state").dropDuplicates(
        ["feed", "name", "city", "state"]
    )
    accepted = (
        accepted_venue_matches(
            venues.withColumn("block", block_key("city", "state")), candidates, threshold
        )
        .select("feed", "segment", "name")
        .dropDuplicates(["feed", "segment", "name"])
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    )
    return (
        keys.join(accepted, ["feed", "name", "_salt"])
        .select("segment", "device")
        .dropDuplicates(["segment", "device"])
    )


@dataclass
class SegmentStream:
    """Folders of one streaming segment job: outputs and checkpoints under ``root``."""

    root: str

    @property
    def segments(self) -> str:
        return f"{self.root}/segments"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def sizes(self) -> str:
        return f"{self.root}/sizes"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_segment_stream(
    tab_stream: DataFrame,
    pipe_stream: DataFrame,
    catalog_lines: DataFrame,
    job: SegmentStream,
    *,
    bounds=venue_ops.DEFAULT_BOUNDS,
    threshold: float = DEFAULT_THRESHOLD,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the segment query: distinct (segment, device) appended exactly once."""
    tiers = venue_ops.assign_tiers(src.parse_catalog(catalog_lines), bounds)
    segments = selected_segments(
        stream_visits(tab_stream, pipe_stream), catalog_candidates(tiers), threshold
    )
    return _start(segments, job.segments, job.checkpoint("segments"), available_now)


def start_quarantine_stream(
    tab_stream: DataFrame, pipe_stream: DataFrame, job: SegmentStream, available_now: bool = True
) -> StreamingQuery:
    """Start the quarantine query: every dropped visit line appended exactly once."""
    return _start(
        stream_rejected(tab_stream, pipe_stream),
        job.quarantine,
        job.checkpoint("quarantine"),
        available_now,
    )


def start_size_stream(spark: SparkSession, job: SegmentStream, available_now: bool = True) -> StreamingQuery:
    """Keep the four segment sizes current from the segment table as it grows.

    Each batch republishes the complete counts (overwrite), so a replayed
    batch writes the same table again.
    """
    schema = "segment string, device string"
    counts = spark.readStream.schema(schema).parquet(job.segments).groupBy("segment").count()

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(job.sizes)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", job.checkpoint("sizes"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_sizes(spark: SparkSession, job: SegmentStream) -> DataFrame:
    """Published sizes with all four segments, zeros included."""
    published = spark.read.parquet(job.sizes).withColumnRenamed("count", "devices")
    names = spark.createDataFrame([(s,) for s in venue_ops.SEGMENTS], "segment string")
    return names.join(published, "segment", "left").select(
        "segment", F.coalesce("devices", F.lit(0).cast("long")).alias("devices")
    )


