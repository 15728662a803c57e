"""Streaming jobs run to completion over the landed tables, each a function of (spark, base_dir).

Each run keeps its outputs and checkpoints in a new folder under the
session's shared checkpoint folder; calling the same ``start_*`` functions
again on that folder resumes from the checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.venues import assign_tiers
from marquee.plans.incremental import SegmentMembership
from marquee.plans.workspace import run_dir
from marquee.sources import lines as src
from marquee.streaming import audit as audit_stream
from marquee.streaming import segments as seg_stream
from marquee.streaming.daily_reach import DailyReachStream
from marquee.streaming.segments import SegmentStream

SEGMENT_SCHEMA = "segment string, device string"
REJECTED_SCHEMA = "source string, src_file string, line_no bigint, fields int, reason string, line string"


def _feeds(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        seg_stream.landed_table_stream(spark, base_dir, "a"),
        seg_stream.landed_table_stream(spark, base_dir, "b"),
    )


def _run_segments(spark: SparkSession, base_dir: str, job: SegmentStream) -> None:
    tab, pipe = _feeds(spark, base_dir)
    catalog = src.read_landed(spark, base_dir, "catalog")
    queries = [
        seg_stream.start_segment_stream(tab, pipe, catalog, job),
        seg_stream.start_quarantine_stream(tab, pipe, job),
    ]
    for query in queries:
        query.awaitTermination()


def streamed_theater_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The segment job as a stream over the landed lines, run until all lines are processed."""
    job = SegmentStream(run_dir(spark, "stream_theater_segments"))
    _run_segments(spark, base_dir, job)
    return spark.read.schema(SEGMENT_SCHEMA).parquet(job.segments)


def streamed_segment_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment sizes kept current by a stream over the streamed segment table."""
    job = SegmentStream(run_dir(spark, "stream_segment_sizes"))
    _run_segments(spark, base_dir, job)
    seg_stream.start_size_stream(spark, job).awaitTermination()
    return seg_stream.read_sizes(spark, job)


def streamed_rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dropped visit lines quarantined by a stream as they land."""
    job = SegmentStream(run_dir(spark, "stream_rejected_lines"))
    tab, pipe = _feeds(spark, base_dir)
    seg_stream.start_quarantine_stream(tab, pipe, job).awaitTermination()
    return spark.read.schema(REJECTED_SCHEMA).parquet(job.quarantine)


def streamed_delivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-file delivery audit maintained by streams over the landed lines."""
    root = run_dir(spark, "stream_delivery_audit")
    tab, pipe = _feeds(spark, base_dir)
    for query in audit_stream.start_audit_streams(tab, pipe, root):
        query.awaitTermination()
    return audit_stream.read_audit(spark, root)


def streamed_daily_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily reach of visits that landed on time, closed day by day as lines stream in."""
    tiers = assign_tiers(src.parse_catalog(src.read_landed(spark, base_dir, "catalog")))
    job = DailyReachStream(spark, run_dir(spark, "stream_daily_reach"), tiers)
    job.start(*_feeds(spark, base_dir)).awaitTermination()
    job.close_all()
    return job.reach()


def upserted_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take on the landed history as a new membership table, as a daily job would find it.

    All delivery days but the last week's are the first load, merged in one step.  Each day of
    the last week is then upserted into that table on its own.
    """
    table = SegmentMembership(
        spark, run_dir(spark, "segment_membership"), src.read_landed(spark, base_dir, "catalog")
    )
    tab = src.read_landed(spark, base_dir, "a")
    pipe = src.read_landed(spark, base_dir, "b")
    table.merge(tab, pipe, sorted(table.changed_days(tab, pipe))[:-7])
    table.merge_pending(tab, pipe)
    return table.membership()
