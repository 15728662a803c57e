"""Incremental upsert of segment membership, one delivery day at a time.

The membership table holds one row per (segment, device) with the first landing
time of a selected visit and the number of selected visit lines.  Beside it, the state
holds for each delivery day (the day is in the file path, ``dt=YYYY-MM-DD``) the landing
time, venue and device of each visit, with repeated landings of a line removed, and the
names that the day's venues are accepted under.

Merging a day computes the rows of the devices that it touches and carries all others
over: devices seen on that day, and those seen at a venue name whose acceptance the day
changes.  When lines land for a day that was merged before, or the catalog or threshold
changes, the day's new state replaces the old one; merging an unchanged day changes nothing.

A merge ends with a marker that names its days, their landed lines, and the state and
table that count from then on.  Whatever lacks a marker is ignored, so a merge that
stopped half-way is redone on restart.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marquee.functions.fields import block_key
from marquee.functions.names import DEFAULT_THRESHOLD
from marquee.operators import matching, venues
from marquee.operators.audit import dedup_landed_lines
from marquee.operators.joins import bounded_join, released_join_sides
from marquee.sources import lines as src

MEMBERSHIP_SCHEMA = "segment string, device string, first_received timestamp, selected_visits bigint"
MARKER_SCHEMA = "step int, day date, state int, lines bigint, rules string"
STATE_SCHEMAS = {
    "name_stats": "day date, feed string, name string, device string, first_received timestamp, lines bigint",
    "accepted": "day date, feed string, segment string, name string",
}
# Lines whose path carries no delivery day are merged with the earliest step.
UNDATED = dt.date(1900, 1, 1)
# So many tasks share the lines of one delivery day, unless there are fewer tasks.
DAY_PARTS = 8
# Touched devices are known by a hash.  If two devices share one, both are computed anew.
DEVICE_HASH = "xxhash64(device) AS device_hash"
# So many hashes, of 8 bytes each, may be broadcast.
MAX_TOUCHED = 5_000_000


def delivery_day(src_file) -> F.Column:
    """Delivery day written in a file path as ``dt=YYYY-MM-DD``."""
    day = F.try_to_date(F.regexp_extract(src_file, r"dt=(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    return F.coalesce(day, F.lit(UNDATED))


def _of_devices(rows: DataFrame, touched: DataFrame, how: str) -> DataFrame:
    """``rows`` of the ``touched`` devices, or of all others, without moving ``rows`` if the devices fit a broadcast."""
    hashed = rows.selectExpr("*", DEVICE_HASH)
    return bounded_join(hashed, touched, ["device_hash"], how, max_broadcast_rows=MAX_TOUCHED, salts=1).drop("device_hash")


class SegmentMembership:
    """A persistent membership table under ``root``, merged one step at a time."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog_lines: DataFrame,
        *,
        bounds=venues.DEFAULT_BOUNDS,
        threshold: float = DEFAULT_THRESHOLD,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.tiers = venues.assign_tiers(src.parse_catalog(catalog_lines), bounds)
        self.threshold = threshold

    # ---- stored tables ---------------------------------------------------------------

    def _path(self, table: str, step: int | None = None) -> str:
        base = f"{self.root}/{table}"
        return base if step is None else f"{base}/step={step}"

    def _file_system(self, path: str):
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def _merged(self) -> dict[dt.date, Row]:
        """The latest marker of each merged day: step, day, state, lines, rules."""
        files, path = self._file_system(self._path("steps"))
        if not files.exists(path):
            return {}
        markers = self.spark.read.schema(MARKER_SCHEMA).parquet(self._path("steps")).collect()
        return {marker.day: marker for marker in sorted(markers, key=lambda m: m.step)}

    def merged_days(self) -> set[dt.date]:
        return set(self._merged())

    def membership(self) -> DataFrame:
        """The current membership table (empty before the first merge)."""
        return self._members(max((m.step for m in self._merged().values()), default=None))

    def _members(self, step: int | None) -> DataFrame:
        if step is None:
            return self.spark.createDataFrame([], MEMBERSHIP_SCHEMA)
        return self.spark.read.schema(MEMBERSHIP_SCHEMA).parquet(self._path("members", step))

    def _state(self, table: str, states: dict[dt.date, int]) -> DataFrame:
        """Rows of a state table for the given days, each from the state that counts for it."""
        schema = STATE_SCHEMAS[table]
        if not states:
            return self.spark.createDataFrame([], schema)
        wanted = self.spark.createDataFrame(list(states.items()), "day date, step int")
        stored = self.spark.read.schema(f"{schema}, step int").parquet(self._path(table))
        return stored.join(F.broadcast(wanted), ["day", "step"], "left_semi").drop("step")

    # ---- merging ---------------------------------------------------------------------

    @cached_property
    def rules(self) -> str:
        """A digest of what decides which names are accepted: the catalog's tiers and the threshold."""
        row = F.xxhash64(*self.tiers.columns).cast("decimal(38,0)")
        return f"{self.tiers.agg(F.sum(row)).first()[0]} {self.threshold}"

    def changed_days(self, tab_lines: DataFrame, pipe_lines: DataFrame) -> dict[dt.date, int]:
        """Landed lines of each delivery day that has new ones or was merged under other rules."""
        day = delivery_day("src_file").alias("day")
        landed = tab_lines.select(day).unionByName(pipe_lines.select(day)).groupBy("day").count()
        merged = {day: (m.lines, m.rules) for day, m in self._merged().items()}
        return {
            r["day"]: r["count"]
            for r in landed.collect()
            if merged.get(r["day"]) != (r["count"], self.rules)
        }

    def merge(self, tab_lines: DataFrame, pipe_lines: DataFrame, days) -> list[int]:
        """Merge those of ``days`` that have changed, in one step; returns the steps written."""
        return self.merge_pending(tab_lines, pipe_lines, days_per_step=None, among=set(days))

    def merge_pending(
        self,
        tab_lines: DataFrame,
        pipe_lines: DataFrame,
        days_per_step: int | None = 1,
        among: set[dt.date] | None = None,
    ) -> list[int]:
        """Merge the changed delivery days in order and return the steps written.

        ``tab_lines`` and ``pipe_lines`` hold all lines landed so far; those of the changed
        days are parsed and matched in one pass.  Each step then upserts ``days_per_step``
        days, or all of them if None, which suits the first load of a long history.
        """
        changed = self.changed_days(tab_lines, pipe_lines)
        todo = sorted(day for day in changed if among is None or day in among)
        if not todo:
            return []
        merged = self._merged()
        last = max((m.step for m in merged.values()), default=None)
        first = 0 if last is None else last + 1
        self._write_state(tab_lines, pipe_lines, todo, first)
        states = {day: m.state for day, m in merged.items()}
        size = days_per_step or len(todo)
        steps = []
        for start in range(0, len(todo), size):
            days, step = todo[start : start + size], first + len(steps)
            after = states | dict.fromkeys(days, first)
            self._upsert(last, step, states, after, days)
            markers = [(step, day, first, changed[day], self.rules) for day in days]
            self.spark.createDataFrame(markers, MARKER_SCHEMA).coalesce(1).write.mode("append").parquet(
                self._path("steps")
            )
            if steps:  # the table that this run wrote just before
                files, path = self._file_system(self._path("members", last))
                files.delete(path, True)
            steps.append(step)
            states, last = after, step
        return steps

    def _write_state(self, tab_lines: DataFrame, pipe_lines: DataFrame, days: list[dt.date], step: int) -> None:
        """Parse and match the lines of ``days`` and store what membership needs of them."""
        day = delivery_day("src_file")
        part = F.pmod(F.xxhash64("src_file", "line_no"), F.lit(DAY_PARTS))

        def delivered(landed: DataFrame, feed: str) -> DataFrame:
            of_days = landed.where(day.isin(*days)).select("*", F.lit(feed).alias("feed"), day.alias("day"), part.alias("part"))
            return dedup_landed_lines(of_days.repartition("day", "part"), "day", "part").drop("feed")

        visits = src.stack_visits(
            src.parse_feed_a(delivered(tab_lines, "a")), src.parse_feed_b(delivered(pipe_lines, "b"))
        )
        venue = ["feed", "name", "city", "state"]
        stats = visits.select(
            day.alias("day"),
            *venue,
            "device",
            F.col("received_at").alias("first_received"),
            F.lit(1).cast("long").alias("lines"),
        )
        # Days lie together in the files, so that later steps skip the rest of them.
        path = self._path("name_stats", step)
        stats.sortWithinPartitions("day").write.mode("overwrite").parquet(path)
        visited = self.spark.read.schema(stats.schema).parquet(path).select("day", *venue).distinct()
        with released_join_sides():
            places = visited.select(*venue, block_key("city", "state").alias("block")).distinct()
            scores = matching.name_scores(places, self.tiers)
            matches = matching.best_matches(scores, self.threshold)
            accepted = (
                visited.join(matches.select("segment", *venue), venue)
                .select("day", "feed", "segment", "name")
                .distinct()
            )
            accepted.write.mode("overwrite").parquet(self._path("accepted", step))

    def _upsert(
        self, last: int | None, step: int, before: dict[dt.date, int], after: dict[dt.date, int], days: list[dt.date]
    ) -> None:
        """Write the table of ``last`` anew, with the rows of all touched devices replaced."""

        venue_name = ["feed", "segment", "name"]
        names = (
            self._state("accepted", after).select(*venue_name, F.lit(True).alias("after"))
            .unionByName(self._state("accepted", before).select(*venue_name, F.lit(False).alias("after")))
            .groupBy(*venue_name)
            .agg(F.bool_or("after").alias("now"), F.bool_or(~F.col("after")).alias("earlier"))
        )
        accepted = names.where("now").select(*venue_name)
        stats, members = self._state("name_stats", after), self._members(last)
        with released_join_sides():
            if last is not None:
                switched = names.where("now != earlier").select("feed", "name").distinct()
                replaced = {day: before[day] for day in days if day in before}
                touched = (
                    self._state("name_stats", {day: after[day] for day in days}).selectExpr(DEVICE_HASH)
                    .unionByName(self._state("name_stats", replaced).selectExpr(DEVICE_HASH))
                    .unionByName(
                        bounded_join(stats, switched, ["feed", "name"], "left_semi", salt_by=["device"]).selectExpr(DEVICE_HASH)
                    )
                    .distinct()
                )
                stats = _of_devices(stats, touched, "left_semi")
                members = _of_devices(members, touched, "left_anti")
            rows = bounded_join(stats, accepted, ["feed", "name"], salt_by=["device"]).groupBy("segment", "device").agg(
                F.min("first_received").alias("first_received"),
                F.sum("lines").cast("long").alias("selected_visits"),
            )
            members.unionByName(rows).write.mode("overwrite").parquet(self._path("members", step))
