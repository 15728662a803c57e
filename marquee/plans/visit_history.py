"""One typed table of all visits, split by visit day and kept up to date by delivery.

Later jobs read this table instead of parsing raw lines again.  A delivery day's files
are parsed once and kept as typed rows.  When files of a delivery day land,
late or again, only that delivery day is parsed anew, and only the visit days that it
touches are rebuilt; their partitions are replaced as a whole.  Doing so twice therefore
changes nothing, and a run that stopped half-way is mended by repeating it.

Folders under the root: ``visits`` (by visit_date), ``quarantine`` (by delivery_day) and
``deliveries`` (the visits of each delivery day, from which ``visits`` is rebuilt).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.calendar import dated
from marquee.plans.incremental import delivery_day
from marquee.plans.workspace import run_dir
from marquee.sources import lines as src
from marquee.sources.layouts import FEED_A, FEED_B

VISIT_KEY = ["feed", "device", "visit_date", "daytype", "name", "city", "state", "os"]
VISIT_COLUMNS = (
    "feed string, device string, visit_date date, daytype string, name string, city string, "
    "state string, os string, lines bigint, first_received timestamp"
)
# So many tasks share the visits of one day, unless there are fewer tasks.
DAY_PARTS = 8
DELIVERY_COLUMNS = VISIT_COLUMNS + ", delivery_day date"
QUARANTINE_COLUMNS = (
    "source string, src_file string, line_no bigint, fields int, reason string, line string, "
    "delivery_day date"
)


def _dealt(visits: DataFrame, day: str) -> DataFrame:
    """``visits`` moved once, so that those of a key and day lie together, and each day in few tasks.

    The added column ``part`` follows from the key.  Grouping by it as well needs no other move.
    """
    part = F.pmod(F.xxhash64(*VISIT_KEY), F.lit(DAY_PARTS)).alias("part")
    return visits.select("*", part).repartition(day, "part")


def delivered_visits(visits: DataFrame) -> DataFrame:
    """Dated visits per delivery day, with the lines that report them and their first landing.

    A line counts once however often its file landed; repeats within a file and in other
    files count again.
    """
    key = [*VISIT_KEY, "delivery_day", "part"]
    columns = [*VISIT_KEY, "src_file", "line_no", "received_at", delivery_day("src_file").alias("delivery_day")]
    lines = (
        _dealt(dated(visits).select(*columns), "delivery_day")
        .groupBy(*key, "src_file", "line_no")
        .agg(F.min("received_at").alias("received_at"))
    )
    return (
        lines.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("lines"), F.min("received_at").alias("first_received"))
        .drop("part")
    )


def quarantined(tab_lines: DataFrame, pipe_lines: DataFrame) -> DataFrame:
    """Lines that give no visit, once each: too short for the reader, or without a valid date."""
    rejected = [
        part(lines, layout)
        for lines, layout in ((tab_lines, FEED_A), (pipe_lines, FEED_B))
        for part in (src.rejected_lines, src.undated_lines)
    ]
    rows = rejected[0]
    for more in rejected[1:]:
        rows = rows.unionByName(more)
    return rows.distinct().withColumn("delivery_day", delivery_day("src_file"))


class VisitHistory:
    """The visit table under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _replace(self, rows: DataFrame, table: str, day: str, *order: str) -> None:
        # Few tasks write a day; only the days in ``rows`` change.
        (
            rows.sortWithinPartitions(day, *order)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(day)
            .parquet(f"{self.root}/{table}")
        )

    def _read(self, table: str, columns: str) -> DataFrame:
        return self.spark.read.schema(columns).parquet(f"{self.root}/{table}")

    def update(
        self, tab_lines: DataFrame, pipe_lines: DataFrame, days: Collection[dt.date] | None = None
    ) -> list[dt.date]:
        """Take in the lines of the given delivery days (all by default).

        The inputs hold all lines landed so far.  Returns the visit days that were rebuilt.
        """
        if days is not None:
            of_days = delivery_day("src_file").isin(*days)
            tab_lines, pipe_lines = tab_lines.where(of_days), pipe_lines.where(of_days)
        visits = src.stack_visits(src.parse_feed_a(tab_lines), src.parse_feed_b(pipe_lines))
        rejected = quarantined(tab_lines, pipe_lines).hint("rebalance", "delivery_day")
        self._replace(rejected, "quarantine", "delivery_day")
        # In order of visit days, so that a rebuild skips the parts that hold none of its days.
        self._replace(delivered_visits(visits), "deliveries", "delivery_day", "visit_date")
        deliveries = self._read("deliveries", DELIVERY_COLUMNS)
        taken = deliveries if days is None else deliveries.where(F.col("delivery_day").isin(*days))
        touched = sorted(r.visit_date for r in taken.select("visit_date").distinct().collect())
        merged = (
            _dealt(deliveries.where(F.col("visit_date").isin(*touched)), "visit_date")
            .groupBy(*VISIT_KEY, "part")
            .agg(F.sum("lines").alias("lines"), F.min("first_received").alias("first_received"))
            .drop("part")
        )
        self._replace(merged, "visits", "visit_date")
        return touched

    def visits(self) -> DataFrame:
        """One row per distinct visit as reported: its key, lines and first_received."""
        names = [column.split()[0] for column in VISIT_COLUMNS.split(", ")]
        return self._read("visits", VISIT_COLUMNS).select(*names)

    def quarantine(self) -> DataFrame:
        """The lines that gave no visit, with the reason."""
        return self._read("quarantine", QUARANTINE_COLUMNS)


def visit_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the visit table from all landed lines and return it."""
    history = VisitHistory(spark, run_dir(spark, "visit_history"))
    history.update(src.read_landed(spark, base_dir, "a"), src.read_landed(spark, base_dir, "b"))
    return history.visits()
