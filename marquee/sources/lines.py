"""Readers and positional parsers for the raw visit feeds and the theater catalog.

Raw input comes in two shapes:

* landed tables, one row per delivered line with ``src_file``, ``line_no``,
  ``received_at`` and the raw ``line`` (the catalog has ``line_no`` and
  ``line`` only); and
* the delivered text files themselves (plain or gzip, globs allowed), read
  with Spark's text source.

Both are parsed by the same column expressions: split on the layout's
separator, drop trailing empty fields, keep lines with at least the layout's
width, project fields by position and trim the layout's one trimmed column.
Lines that fail the width rule are not lost: :func:`rejected_lines` returns
them with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.dates import strict_date
from marquee.functions.fields import field, jvm_trim, split_fields, strict_int
from marquee.sources.layouts import CATALOG, FEED_A, FEED_B, LineLayout

# Landed table of each source, stored as <name>.parquet under a base folder.
LANDED_TABLES = {
    "a": "tab_visit_lines",
    "b": "pipe_visit_lines",
    "catalog": "theater_lines",
    "reviews": "match_reviews",
}

_FIELDS = "_fields"
_PASSTHROUGH = ("src_file", "line_no", "received_at")


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, base_dir: str, source: str) -> DataFrame:
    """Landed table of a source (``'a'``, ``'b'``, ``'catalog'`` or ``'reviews'``)."""
    return spark.read.parquet(table_path(base_dir, LANDED_TABLES[source]))


def read_text_lines(spark: SparkSession, path: str, *, numbered: bool = False) -> DataFrame:
    """Delivered text files as landed-line rows.

    ``src_file`` is the file path; ``received_at`` is null because plain files carry no
    landing time.  ``line_no`` is null unless ``numbered``: only then are the lines of each
    file sorted into byte order (split start, then position within the split) to give them
    1-based numbers, which takes a shuffle and one task per file.
    """
    file = F.col("_metadata.file_path").alias("src_file")
    received_at = F.lit(None).cast("timestamp").alias("received_at")
    line = F.col("value").alias("line")
    if not numbered:
        return spark.read.text(path).select(file, F.lit(None).cast("long").alias("line_no"), received_at, line)
    raw = spark.read.text(path).select(
        file,
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        line,
    )
    order = Window.partitionBy("src_file").orderBy("_block", "_pos")
    return raw.select("src_file", F.row_number().over(order).cast("long").alias("line_no"), received_at, "line")


def with_fields(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Add the split field array used by the width rule."""
    return lines.withColumn(_FIELDS, split_fields("line", layout.separator))


def parse_lines(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Rows of the lines that pass the layout's width rule, projected by position.

    ``src_file``, ``line_no`` and ``received_at`` are carried along when the
    input has them.  Empty interior fields become empty strings, never null.
    """
    carried = [c for c in _PASSTHROUGH if c in lines.columns]

    def value(position: int) -> Column:
        # Never null after the width rule.  Saying so keeps Spark from splitting each line
        # again for every null check that it would infer.
        return F.coalesce(field(_FIELDS, position), F.lit(""))

    projected = [
        (jvm_trim(value(pos)) if name == layout.trimmed else value(pos)).alias(name)
        for name, pos in layout.columns
    ]
    return (
        with_fields(lines, layout)
        .where(F.size(_FIELDS) >= layout.min_fields)
        .select(*carried, *projected)
    )


def rejected_lines(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Lines that fail the layout's width rule, with the field count and reason.

    ``reason`` is ``'blank'`` when no field is left (an empty line or one made
    only of separators) and ``'short'`` otherwise.  ``line`` is unchanged.
    """
    src_file = F.col("src_file") if "src_file" in lines.columns else F.lit(None).cast("string")
    counted = with_fields(lines, layout).withColumn("fields", F.size(_FIELDS))
    return counted.where(F.col("fields") < layout.min_fields).select(
        F.lit(layout.source).alias("source"),
        src_file.alias("src_file"),
        F.col("line_no").cast("long").alias("line_no"),
        F.col("fields").cast("int").alias("fields"),
        F.when(F.col("fields") == 0, F.lit("blank")).otherwise(F.lit("short")).alias("reason"),
        F.col("line"),
    )


def undated_lines(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Visit lines that are wide enough but have no valid visit date, header lines among them.

    Columns as :func:`rejected_lines`, with the reason ``'undated'``.
    """
    date = field(_FIELDS, dict(layout.columns)["date"])
    wide = with_fields(lines, layout).where(F.size(_FIELDS) >= layout.min_fields)
    return wide.where(strict_date(date).isNull()).select(
        F.lit(layout.source).alias("source"),
        "src_file",
        F.col("line_no").cast("long").alias("line_no"),
        F.size(_FIELDS).cast("int").alias("fields"),
        F.lit("undated").alias("reason"),
        "line",
    )


def parse_feed_a(lines: DataFrame) -> DataFrame:
    """Partner A visits: src_file, line_no, received_at, device, type, date, daytype, name, city, state."""
    return parse_lines(lines, FEED_A)


def parse_feed_b(lines: DataFrame) -> DataFrame:
    """Partner B visits: src_file, line_no, received_at, device, date, daytype, name, city, state, os."""
    return parse_lines(lines, FEED_B)


def parse_catalog(lines: DataFrame) -> DataFrame:
    """Catalog rows: line_no, seq, circuit, name, address, city, state, area, boxoffice, rank.

    ``rank`` is ``seq`` as a base-10 32-bit integer (sign and digits only,
    surrounding blanks ignored), otherwise null.
    """
    parsed = parse_lines(lines.drop("src_file", "received_at"), CATALOG)
    return parsed.withColumn("rank", strict_int("seq"))


def stack_visits(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Both feeds as one visit table tagged with ``feed`` ('a' or 'b').

    Columns: feed, src_file, line_no, received_at, device, type, date,
    daytype, name, city, state, os.  ``type`` exists only in feed A and ``os``
    only in feed B; the other feed has nulls there.
    """
    order = [
        "feed",
        "src_file",
        "line_no",
        "received_at",
        "device",
        "type",
        "date",
        "daytype",
        "name",
        "city",
        "state",
        "os",
    ]
    a = feed_a.withColumn("feed", F.lit("a"))
    b = feed_b.withColumn("feed", F.lit("b"))
    both = a.unionByName(b, allowMissingColumns=True)
    for name in order:
        if name not in both.columns:
            both = both.withColumn(name, F.lit(None).cast("string"))
    return both.select(*order)
