"""Lists of devices for activation systems, written as CSV folders with their sizes.

Each job takes a :class:`VenueMatching` and an output root.  It overwrites one folder per
list, with a header-only file for an empty list, and returns the number of devices of
every list, zeros included, computed from the written files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import attribution, calendar, segments
from marquee.operators.joins import bounded_join, released_join_sides
from marquee.operators.venues import SEGMENTS
from marquee.plans.audience import DEFAULT_ANCHOR
from marquee.plans.venue_matching import VenueMatching
from marquee.plans.workspace import run_dir, stored
from marquee.sinks.segment_csv import read_segments, write_segments

# Lists of a delivery, as folders below each segment's.
WEEKLY_ACTIONS = ("add", "keep", "remove")
CATALOG_ACTIONS = ("add", "remove")


def _delivered(lists: DataFrame, out_root: str, names: tuple[str, ...]) -> DataFrame:
    write_segments(lists, out_root, names)
    return segments.segment_sizes(read_segments(lists.sparkSession, out_root, names), names)


def deliver_same_theater_overlap(overlap: DataFrame, out_root: str) -> DataFrame:
    """Write the devices that both partners saw at one theater; return (segment, devices)."""
    return _delivered(overlap.select("segment", "device"), out_root, SEGMENTS)


def deliver_actions(
    changes: DataFrame, out_root: str, actions: tuple[str, ...] = WEEKLY_ACTIONS
) -> DataFrame:
    """Write one list per segment and action; return (segment, action, devices)."""
    lists = tuple(f"{segment}/{action}" for segment in SEGMENTS for action in actions)
    named = changes.select(F.concat_ws("/", "segment", "action").alias("segment"), "device")
    parts = F.split("segment", "/")
    return _delivered(named, out_root, lists).select(
        parts[0].alias("segment"), parts[1].alias("action"), "devices"
    )


def weekly_changes(m: VenueMatching, anchor: dt.date | str) -> DataFrame:
    """(segment, device, action) for the week before ``anchor``, against the week before that."""
    return calendar.weekly_actions(calendar.weekly_segments(m.matched("name"), anchor))


def catalog_changes(m: VenueMatching, new_catalog: DataFrame) -> DataFrame:
    """(segment, device, action): what replacing the catalog of ``m`` changes in the segments.

    'add' is for devices that only the new catalog selects, 'remove' for those that only the old
    one does.  The names accepted under either catalog are joined with the visits in one pass.
    """
    old, new = (
        segments.selection_keys(job.best).withColumn("is_new", F.lit(is_new))
        for job, is_new in ((m, False), (m.with_catalog(new_catalog), True))
    )
    before, after = F.max(~F.col("is_new")), F.max("is_new")
    keys = old.unionByName(new).groupBy("feed", "name", "segment").agg(
        before.alias("before"), after.alias("after")
    )
    selected = bounded_join(
        m.visits.select("feed", "name", "device"),
        keys,
        ["feed", "name"],
        max_broadcast_rows=m.params.max_broadcast_rows,
        salt_by=["device"],
    )
    members = selected.groupBy("segment", "device").agg(
        F.max("before").alias("before"), F.max("after").alias("after")
    )
    action = F.when(F.col("after"), "add").otherwise("remove")
    return members.where(F.col("before") != F.col("after")).select(
        "segment", "device", action.alias("action")
    )


def catalog_refresh_changes(m: VenueMatching, new_catalog: DataFrame) -> DataFrame:
    """What a new catalog changes in each segment's list: written, counted and returned."""
    with released_join_sides():
        changes = stored(catalog_changes(m, new_catalog))
    out = run_dir(m.spark, "catalog_refresh_changes")
    deliver_actions(changes, f"{out}/lists", CATALOG_ACTIONS).write.parquet(f"{out}/sizes")
    return changes


def same_theater_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices that both partners saw at the same theater: written, counted and returned."""
    m = VenueMatching.from_landed(spark, base_dir)
    overlap = stored(attribution.same_theater_overlap(m.visits, m.best))
    out = run_dir(spark, "same_theater_overlap")
    deliver_same_theater_overlap(overlap, f"{out}/lists").write.parquet(f"{out}/sizes")
    return overlap


def weekly_segment_delivery(
    spark: SparkSession, base_dir: str, anchor: dt.date | str = DEFAULT_ANCHOR
) -> DataFrame:
    """What one week changes in each segment's list: written, counted and returned."""
    changes = stored(weekly_changes(VenueMatching.from_landed(spark, base_dir), anchor))
    out = run_dir(spark, "weekly_segment_delivery")
    deliver_actions(changes, f"{out}/lists").write.parquet(f"{out}/sizes")
    return changes
