"""Segment job reports, each a function of (spark, base_dir) returning a DataFrame.

``base_dir`` is the folder holding the landed tables (``tab_visit_lines``,
``pipe_visit_lines``, ``theater_lines`` and ``match_reviews`` as parquet).
Every report is built from the lazy stages of :class:`VenueMatching` with the
default parameters (tier bounds 99/249, threshold 0.2); the functions in the
operator modules take the parameters for other settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import matching, segments, venues
from marquee.operators.joins import released_join_sides
from marquee.plans.venue_matching import MatchParams, VenueMatching
from marquee.plans.workspace import run_dir, stored
from marquee.sinks.market_csv import write_markets
from marquee.sinks.segment_csv import read_segments, write_segments
from marquee.sources import lines as src
from marquee.sources.layouts import CATALOG, FEED_A, FEED_B


def _matching(spark: SparkSession, base_dir: str, **params) -> VenueMatching:
    return VenueMatching.from_landed(spark, base_dir, MatchParams(**params))


# ---- parsing and quarantine ---------------------------------------------------------


def parsed_tab_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partner A's landed lines parsed with the tab layout and width rule."""
    m = _matching(spark, base_dir)
    return m.feed_a.select(
        "src_file", "line_no", "device", "type", "date", "daytype", "name", "city", "state"
    )


def parsed_pipe_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partner B's landed lines parsed with the pipe layout and width rule."""
    m = _matching(spark, base_dir)
    return m.feed_b.select(
        "src_file", "line_no", "device", "date", "daytype", "name", "city", "state", "os"
    )


def parsed_theater_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ranked catalog parsed with its layout, with each row's integer rank."""
    m = _matching(spark, base_dir)
    return m.catalog.select(
        "line_no",
        "seq",
        "circuit",
        "name",
        "address",
        "city",
        "state",
        "area",
        "boxoffice",
        "rank",
    )


def all_rejected_lines(m: VenueMatching) -> DataFrame:
    """Lines of the three sources that the readers drop, with reasons."""
    return (
        src.rejected_lines(m.tab_lines, FEED_A)
        .unionByName(src.rejected_lines(m.pipe_lines, FEED_B))
        .unionByName(src.rejected_lines(m.theater_lines, CATALOG))
    )


def quarantined_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every dropped raw line to a quarantine table and return that table."""
    m = _matching(spark, base_dir)
    out = run_dir(spark, "rejected_lines")
    all_rejected_lines(m).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---- venues, tiers and matching -----------------------------------------------------


def feed_venue_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feed's distinct venues with block, visits and distinct devices."""
    return _matching(spark, base_dir).venues


def catalog_tier_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog rows with their tier and 'whole' segment rows."""
    return _matching(spark, base_dir).tiers


def block_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per block: feed venues, whole-catalog rows and implied comparisons."""
    m = _matching(spark, base_dir)
    return venues.block_inventory(m.venues, m.tiers)


def candidate_pair_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """All comparisons the matcher makes: feed venue x catalog row of its block."""
    return _matching(spark, base_dir).pairs


def scored_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate pairs with token counts, similarity and acceptance."""
    return _matching(spark, base_dir).scores.select(
        "feed",
        "name",
        "city",
        "state",
        "segment",
        "line_no",
        "catalog_name",
        "shared",
        "a",
        "b",
        "score",
        "accepted",
    )


def best_match_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best accepted catalog row per feed venue and segment."""
    return _matching(spark, base_dir).best.drop("block")


def accepted_name_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted feed spellings per feed and segment."""
    return _matching(spark, base_dir).accepted


def one_venue_per_block_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The single venue kept per block on each side, a deterministic stand-in for a
    last-write-wins index."""
    m = _matching(spark, base_dir)
    return venues.one_venue_per_block(m.venues, m.tiers)


def tied_best_match_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Venues whose accepted best score is shared by several catalog names."""
    return matching.tied_best_matches(_matching(spark, base_dir).scores)


# ---- selections and segments ----------------------------------------------------------


def matched_visit_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every parsed visit tagged with each segment whose accepted names select it."""
    return _matching(spark, base_dir).matched("name").select(*segments.MATCHED_COLUMNS)


def run_segment_export(
    m: VenueMatching, out_root: str, rule: str = "name", *, single_file: bool = True
) -> DataFrame:
    """Build the segments, overwrite one CSV folder per segment, return the sizes.

    The sizes are computed from the written files, so they report exactly what
    was exported.
    """
    segs = m.segments(rule)
    write_segments(segs, out_root, single_file=single_file)
    exported = read_segments(m.spark, out_root)
    return segments.segment_sizes(exported)


def _exported_segments(spark: SparkSession, base_dir: str, rule: str, **params) -> DataFrame:
    m = _matching(spark, base_dir, **params)
    out = run_dir(spark, "theater_segments")
    with released_join_sides():
        run_segment_export(m, f"{out}/lists", rule).coalesce(1).write.parquet(f"{out}/sizes")
    return read_segments(spark, f"{out}/lists")


def exported_theater_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job: segments written as CSV folders, read back as (segment, device)."""
    return _exported_segments(spark, base_dir, "name")


def exported_segments_by_venue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job with strict selection (the matched venue itself), exported and read back."""
    return _exported_segments(spark, base_dir, "venue")


def exported_segments_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each segment's devices per visited state, written as CSV folders with their counts."""
    devices = stored(segments.devices_by_state(_matching(spark, base_dir).matched("name")))
    write_markets(devices, run_dir(spark, "segment_exports_by_state"))
    return devices


def segments_one_per_block(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job with one venue per block on each side before matching."""
    return _matching(spark, base_dir, one_per_block=True).segments("name")


def segment_device_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct devices per segment, zeros included."""
    return _matching(spark, base_dir).sizes("name")


def feed_overlap_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """(segment, device) reported by both partners at selected theaters."""
    return segments.feed_overlap_segments(_matching(spark, base_dir).matched("name"))


def segment_feed_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment, devices from only A, only B, or both."""
    return segments.segment_feed_breakdown(_matching(spark, base_dir).matched("name"))


def device_segment_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per device with a flag per segment."""
    return segments.segment_membership(_matching(spark, base_dir).segments("name"))


def segment_overlap_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise overlap of the four segments."""
    return segments.segment_pair_overlap(_matching(spark, base_dir).segments("name"))
