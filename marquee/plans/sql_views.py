"""The parsed inputs as named views, for users who write SQL.

:func:`register_views` opens both visit feeds and the theater catalog to every
SQL statement of the session, as text, the way the files deliver them::

    register_views(VenueMatching.from_landed(spark, base_dir))
    spark.sql("SELECT state, count(*) FROM catalog GROUP BY state")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.venue_matching import VenueMatching
from marquee.sources.layouts import CATALOG, FEED_A, FEED_B

# Columns of each view, in order.
VIEWS = {"feed_a": FEED_A.names, "feed_b": FEED_B.names, "catalog": CATALOG.names}


def register_views(m: VenueMatching) -> list[str]:
    """Create or replace the session's views ``feed_a``, ``feed_b`` and ``catalog``."""
    for name, columns in VIEWS.items():
        getattr(m, name).select(*columns).createOrReplaceTempView(name)
    return list(VIEWS)


def profile_view(rows: DataFrame, view: str) -> DataFrame:
    """One row per column: its position, and the view's rows, empty and distinct values.

    All columns are profiled in one pass.  Values are counted per column before the
    shuffle, so a value that most rows share stays one row.  A view without rows
    gives zeros.
    """
    cells = F.array(
        *[
            F.struct(F.lit(place).alias("position"), F.col(name).alias("value"))
            for place, name in enumerate(rows.columns, 1)
        ]
    )
    values = (
        rows.select(F.explode(cells).alias("cell"))
        .groupBy("cell.position", "cell.value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = values.groupBy("position").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).alias("empty_rows"),
        F.count("value").alias("distinct_values"),
    )
    fields = rows.sparkSession.createDataFrame(
        list(enumerate(rows.columns, 1)), "position int, field string"
    )
    return fields.join(counts, "position", "left").select(
        F.lit(view).alias("view"),
        "position",
        "field",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "empty_rows", "distinct_values")],
    )


def profiled_input_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the three views and profile every column of them, through SQL."""
    first, *rest = register_views(VenueMatching.from_landed(spark, base_dir))
    profile = profile_view(spark.sql(f"SELECT * FROM {first}"), first)
    for view in rest:
        profile = profile.unionByName(profile_view(spark.sql(f"SELECT * FROM {view}"), view))
    return profile
