"""Daily segment reach from a stream of landed lines, closed once late lines no longer count.

A visit counts if its line lands within the allowance after the visit day; later lines go to a
side table.  Whether a line counts thus depends on the line alone, not on the order in which
files are read.  The watermark is the latest landing time read so far.  When it passes the end of
a day's allowance, the day is closed and its figures are written.

Two things can still change a closed day: files read out of landing order, and a name that
is accepted only later and selects earlier visits.  Its figures are then written anew, so the
published table always equals a batch computation over the lines read.

Each micro-batch writes its share of the state under its own number and replaces whole days of
the published table.  A batch that is repeated after a failure writes the same again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.dates import strict_date
from marquee.functions.names import DEFAULT_THRESHOLD
from marquee.operators import matching
from marquee.operators.joins import bounded_join
from marquee.operators.venues import feed_venues
from marquee.sources import lines as src

ALLOWANCE_DAYS = 3
REACH = "segment string, visit_date date, devices bigint, visits bigint"
VISITS = "feed string, name string, device string, visits bigint, visit_date date, batch bigint"
NAMES = "feed string, segment string, name string, batch bigint"
BATCHES = "landed_until timestamp, batch bigint"
LATE = (
    "feed string, src_file string, line_no bigint, received_at timestamp, device string, "
    "visit_date date, name string, city string, state string, batch bigint"
)


def _column_names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


@dataclass
class DailyReachStream:
    """A daily reach job: the ranked catalog it matches against, and its folders under ``root``.

    ``tiers`` are the catalog rows with their segments.
    """

    spark: SparkSession
    root: str
    tiers: DataFrame
    threshold: float = DEFAULT_THRESHOLD
    allowance_days: int = ALLOWANCE_DAYS

    def start(
        self, tab_stream: DataFrame, pipe_stream: DataFrame, available_now: bool = True
    ) -> StreamingQuery:
        """Start the query, or resume it after its last complete batch."""
        feeds = ((tab_stream, "a"), (pipe_stream, "b"))
        columns = ["src_file", "line_no", "received_at", "line"]
        tab, pipe = (lines.select(F.lit(feed).alias("feed"), *columns) for lines, feed in feeds)
        writer = (
            tab.unionByName(pipe)
            .writeStream.foreachBatch(self.take_in)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
        )
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    # ---- stored tables ----------------------------------------------------------------

    def _write(self, rows: DataFrame, table: str, batch: int, *parts: str) -> None:
        writer = rows.write.mode("overwrite").partitionBy(*parts) if parts else rows.write.mode("overwrite")
        writer.parquet(f"{self.root}/{table}/batch={batch}")

    def _read(self, table: str, schema: str, until: int | None = None) -> DataFrame:
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{table}")
        return rows if until is None else rows.where(F.col("batch") <= until)

    def reach(self) -> DataFrame:
        """The closed days: segment, visit_date, devices, visits."""
        return self.spark.read.schema(REACH).parquet(f"{self.root}/reach").select(*_column_names(REACH))

    def late_lines(self) -> DataFrame:
        """Visits that do not count, because they landed too late or at an unknown time."""
        return self._read("late", LATE).drop("batch")

    # ---- batches ----------------------------------------------------------------------

    def take_in(self, lines: DataFrame, batch: int) -> None:
        """Add a batch of landed lines to the state and publish the days that it closes or changes."""
        # One parse serves the visits, the late lines and the venues of the batch.
        lines = lines.persist()
        try:
            a, b = (lines.where(F.col("feed") == feed).drop("feed") for feed in ("a", "b"))
            parsed = src.stack_visits(src.parse_feed_a(a), src.parse_feed_b(b))
            visits = parsed.withColumn("visit_date", strict_date("date")).where("visit_date is not null")
            closing = F.unix_seconds(F.col("received_at")) < (
                F.unix_date("visit_date") + 1 + self.allowance_days
            ) * 86_400
            on_time = F.coalesce(closing, F.lit(False))
            counted = visits.where(on_time).groupBy("feed", "name", "device", "visit_date").agg(
                F.count(F.lit(1)).alias("visits")
            )
            self._write(counted.hint("rebalance", "visit_date"), "visits", batch, "visit_date")
            late = [c for c in _column_names(LATE) if c != "batch"]
            self._write(visits.where(~on_time).select(*late), "late", batch)
            scores = matching.name_scores(feed_venues(parsed), self.tiers, self.threshold)
            names = matching.best_matches(scores, self.threshold).select("feed", "segment", "name").distinct()
            if batch:
                known = self._read("names", NAMES, batch - 1)
                names = names.join(known, ["feed", "segment", "name"], "left_anti")
            self._write(names, "names", batch)
            self._write(lines.agg(F.max("received_at").alias("landed_until")), "batches", batch)
        finally:
            lines.unpersist()
        self._publish(self._changed_days(batch), batch)

    def _closed_until(self, batch: int) -> dt.date | None:
        """The last visit day whose allowance had passed when ``batch`` was read."""
        landed = F.floor(F.unix_seconds(F.max("landed_until")) / 86_400).cast("int")
        last = F.date_from_unix_date(landed - 1 - self.allowance_days)
        return self._read("batches", BATCHES, batch).agg(last.alias("day")).first().day

    def _changed_days(self, batch: int) -> list[dt.date]:
        """Closed days to write: closed by this batch, or changed by its visits or names."""
        closed = self._closed_until(batch)
        if closed is None:
            return []
        before = self._closed_until(batch - 1) if batch else None
        visits = self._read("visits", VISITS, batch).where(F.col("visit_date") <= F.lit(closed))
        new_names = self._read("names", NAMES, batch).where(F.col("batch") == batch)
        fresh = F.col("batch") == batch
        if before is None:
            fresh = F.lit(True)
        else:
            fresh = fresh | (F.col("visit_date") > F.lit(before))
        renamed = bounded_join(
            visits.where(~fresh).select("feed", "name", "visit_date"),
            new_names.select("feed", "name").distinct(),
            ["feed", "name"],
            "left_semi",
            persist_small=False,
        )
        days = visits.where(fresh).select("visit_date").union(renamed.select("visit_date")).distinct()
        return sorted(r.visit_date for r in days.collect())

    def _publish(self, days: list[dt.date], batch: int) -> None:
        """Compute the figures of whole days from the state and replace them in ``reach``."""
        visits = self._read("visits", VISITS, batch).where(F.col("visit_date").isin(*days))
        names = self._read("names", NAMES, batch).select("feed", "segment", "name").distinct()
        figures = (
            bounded_join(visits, names, ["feed", "name"], salt_by=["device"], persist_small=False)
            .groupBy("segment", "visit_date", "device")
            .agg(F.sum("visits").alias("visits"))
            .groupBy("segment", "visit_date")
            .agg(F.count(F.lit(1)).alias("devices"), F.sum("visits").alias("visits"))
        )
        (
            figures.hint("rebalance", "visit_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("visit_date")
            .parquet(f"{self.root}/reach")
        )

    def close_all(self) -> None:
        """Publish the days whose allowance has not passed yet, when no more lines will come."""
        last = self._read("batches", BATCHES).agg(F.max("batch")).first()[0]
        if last is None:
            return
        closed = self._closed_until(last)
        visits = self._read("visits", VISITS, last)
        open_days = visits if closed is None else visits.where(F.col("visit_date") > F.lit(closed))
        self._publish([r.visit_date for r in open_days.select("visit_date").distinct().collect()], last)
