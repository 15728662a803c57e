"""How long new visitors keep coming, and audiences by every combination of features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.dates import VISIT_SPAN
from marquee.operators.attribution import daytype_key, state_key
from marquee.operators.calendar import dated

CUBE_FEATURES = ("state_key", "daytype_key", "week")
# Orders of the features in which each of their subsets comes first once.
CUBE_ORDERS = {
    ("state_key", "daytype_key", "week"): (0, 1, 2, 3),
    ("daytype_key", "week", "state_key"): (1, 2),
    ("week", "state_key", "daytype_key"): (1, 2),
}


def monday(day: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def cohort_retention(matched: DataFrame, span=VISIT_SPAN) -> DataFrame:
    """Of each week's new visitors of a segment, how many come back in each later week.

    Only visits dated within ``span`` count.  A device belongs to the week (from Monday) of its
    first such visit in the segment.  Weeks up to the end of the span are listed, with 0 where
    nobody came back.  Columns: segment, cohort_week, weeks_later, devices, share (of the cohort).
    """
    first, last = (F.lit(day) for day in span)
    device = ["segment", "device"]
    weeks = (
        dated(matched)
        .where(F.col("visit_date").between(first, last))
        .select(*device, monday("visit_date").alias("week"))
        .distinct()
    )
    seen = (
        weeks.groupBy(*device)
        .agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
        .select("segment", "cohort_week", F.explode("weeks").alias("week"))
        .groupBy("segment", "cohort_week", "week")
        .agg(F.count(F.lit(1)).alias("devices"))
    )
    later = F.floor(F.datediff("week", "cohort_week") / 7).cast("int")
    # One entry per week of the span at most.
    cohorts = seen.groupBy("segment", "cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct(later, "devices"))).alias("returned")
    )
    last_week = F.floor(F.datediff(monday(last), "cohort_week") / 7).cast("int")
    listed = cohorts.withColumn("weeks_later", F.explode(F.sequence(F.lit(0), last_week)))
    devices = F.coalesce(F.try_element_at("returned", F.col("weeks_later")), F.lit(0).cast("long"))
    size = F.try_element_at("returned", F.lit(0))
    return listed.select(
        "segment", "cohort_week", "weeks_later", devices.alias("devices"), (devices / size).alias("share")
    )


def audience_cube(matched: DataFrame) -> DataFrame:
    """Devices and visits of each segment for every combination of state, day type and week.

    A null feature stands for all its values, so the row without any is the whole segment.
    Visits without a valid date are left out.  A device's rows lie together, in an order that
    shows which of them is its first in a combination, so no copies of rows are moved for the
    eight subsets of features.
    """
    visits = dated(matched).select(
        "segment",
        "device",
        state_key().alias("state_key"),
        daytype_key().alias("daytype_key"),
        monday("visit_date").alias("week"),
    )
    columns = ["segment", "device", *CUBE_FEATURES]
    finest = visits.groupBy(*columns).agg(F.count(F.lit(1)).alias("visits")).repartition("segment", "device")
    parts = []
    for order, sizes in CUBE_ORDERS.items():
        rows = Window.partitionBy("segment", "device").orderBy(*order)
        for size in sizes:
            chosen = order[:size]
            values = F.struct(F.lit(0), *chosen)
            first = (~values.eqNullSafe(F.lag(values).over(rows))).cast("long").alias("first")
            shown = [F.when(F.lit(c in chosen), F.col(c)).alias(c) for c in CUBE_FEATURES]
            parts.append(F.struct(*shown, first))
    names = [f"_part{i}" for i in range(len(parts))]
    marked = finest.select("segment", "visits", *[part.alias(name) for part, name in zip(parts, names, strict=True)])
    return (
        marked.select("segment", "visits", F.inline(F.array(*names)))
        .groupBy("segment", *CUBE_FEATURES)
        .agg(F.sum("first").alias("devices"), F.sum("visits").alias("visits"))
    )
