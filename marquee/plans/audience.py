"""Audience reports: theaters, circuits, markets, segment mixes, time views and sketches.

Each report is a function of (spark, base_dir) with the default job
parameters; the weekly views use an anchor date parameter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import (
    attribution,
    buy_plan,
    calendar,
    cohorts,
    lookalike,
    name_clusters,
    shared_audience,
    sketches,
)
from marquee.operators.joins import released_join_sides
from marquee.plans.venue_matching import VenueMatching
from marquee.plans.workspace import run_dir, stored

# Anchor date of the weekly views when none is given.
DEFAULT_ANCHOR = dt.date(2025, 8, 15)


def _m(spark: SparkSession, base_dir: str) -> VenueMatching:
    return VenueMatching.from_landed(spark, base_dir)


def _attributed(m: VenueMatching) -> DataFrame:
    return attribution.attributed_visits(
        m.visits, m.best, max_broadcast_rows=m.params.max_broadcast_rows
    )


# ---- theaters and circuits ----------------------------------------------------------


def theater_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit rows and distinct devices per catalog theater (strict venue attribution)."""
    m = _m(spark, base_dir)
    return attribution.theater_audience(_attributed(m), m.catalog)


def top_theaters_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five theaters with most devices in each state."""
    m = _m(spark, base_dir)
    audience = attribution.theater_audience(_attributed(m), m.catalog)
    return attribution.top_theaters_by_state(audience, m.catalog)


def circuit_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Theaters, visits and distinct devices per catalog circuit."""
    m = _m(spark, base_dir)
    return attribution.circuit_audience(_attributed(m), m.catalog)


def cross_feed_theater_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (block, catalog_name): devices both partners place at that theater."""
    return attribution.feed_overlap_venues(_attributed(_m(spark, base_dir)))


def theater_feed_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which partners report each catalog theater."""
    m = _m(spark, base_dir)
    return attribution.feed_coverage_by_theater(m.tiers, m.best, m.venues)


def theater_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed spellings matched to each catalog theater."""
    m = _m(spark, base_dir)
    return attribution.spelling_variants(m.best, m.venues)


def clustered_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The spellings of one place across both feeds, as clusters of similar names."""
    return name_clusters.venue_name_clusters(_m(spark, base_dir).venues, stored)


def unmatched_theaters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog theaters no feed venue matched."""
    m = _m(spark, base_dir)
    return attribution.unmatched_catalog_theaters(m.tiers, m.best, m.venues)


def unmatched_venues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed venues in a catalog block that matched no theater."""
    m = _m(spark, base_dir)
    return attribution.unmatched_feed_venues(m.venues, m.scores, m.best)


def overlapping_theaters(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """For each theater, the ``n`` others that share most devices with it."""
    m = _m(spark, base_dir)
    index = stored(shared_audience.theaters_of_devices(_attributed(m)))
    return shared_audience.theaters_sharing_audience(index, m.catalog.count(), n)


def unified_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the visits of both partners as one table, beside how many each reported; return it."""
    out = run_dir(spark, "unified_visits")
    with released_join_sides():
        unified = attribution.unified_visits(_attributed(_m(spark, base_dir)))
        unified.write.parquet(f"{out}/visits")
    visits = spark.read.parquet(f"{out}/visits")
    attribution.visits_by_reporter(visits).write.parquet(f"{out}/visits_by_reporter")
    return visits


def theaters_to_buy(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` theaters that together reach the most devices, chosen one by one."""
    sets = stored(buy_plan.devices_by_theaters(_attributed(_m(spark, base_dir))))
    return buy_plan.theater_buy_plan(sets, n)


# ---- segment mixes ------------------------------------------------------------------


def cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices and visits for every combination of segment, state, day type and week."""
    return cohorts.audience_cube(_m(spark, base_dir).matched("name"))


def retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of each week's new visitors, how many come back in later weeks."""
    return cohorts.cohort_retention(_m(spark, base_dir).matched("name"))


def state_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices and visits per segment and visited state."""
    return attribution.segment_state_reach(_m(spark, base_dir).matched("name"))


def daytype_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday and weekend attendance per segment."""
    return attribution.segment_daytype_mix(_m(spark, base_dir).matched("name"))


def os_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partner B audience per segment and operating system."""
    return attribution.segment_os_mix(_m(spark, base_dir).matched("name"))


# ---- time views ---------------------------------------------------------------------


def visit_weeks(spark: SparkSession, base_dir: str, anchor=DEFAULT_ANCHOR) -> DataFrame:
    """Every parsed visit labelled this week / last week before the anchor."""
    m = _m(spark, base_dir)
    return calendar.label_weeks(m.visits, anchor).select(
        "feed", "src_file", "line_no", "device", "visit_date", "period"
    )


def weekly_segments(spark: SparkSession, base_dir: str, anchor=DEFAULT_ANCHOR) -> DataFrame:
    """Distinct (period, segment, device) for the two weeks before the anchor."""
    return calendar.weekly_segments(_m(spark, base_dir).matched("name"), anchor)


def weekly_change(spark: SparkSession, base_dir: str, anchor=DEFAULT_ANCHOR) -> DataFrame:
    """Devices retained, gained and lost between last week and this week, per segment."""
    weekly = calendar.weekly_segments(_m(spark, base_dir).matched("name"), anchor)
    return calendar.weekly_segment_change(weekly)


def daily_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct devices and visits per segment and visit day."""
    return calendar.daily_segment_reach(_m(spark, base_dir).matched("name"))


def rolling_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct devices over the seven days ending each day of the span, per segment."""
    return calendar.rolling_week_reach(_m(spark, base_dir).matched("name"))


def returning_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices with selected visits on at least two days within a segment."""
    return calendar.repeat_visitors(_m(spark, base_dir).matched("name"))


def periods_of_membership(spark: SparkSession, base_dir: str, lifetime: int = 37) -> DataFrame:
    """From when to when each device belongs to each segment, if visits lapse."""
    return calendar.membership_periods(_m(spark, base_dir).matched("name"), lifetime)


def frequency_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices and visits per segment and visits-per-device bucket."""
    return calendar.visit_frequency(_m(spark, base_dir).matched("name"))


# ---- sketches and samples -----------------------------------------------------------


def estimated_segment_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct-count sketch estimates of the four segment sizes."""
    return sketches.approx_segment_sizes(_m(spark, base_dir).matched("name"))


def estimated_theater_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact visits and estimated distinct devices per catalog theater."""
    return sketches.approx_theater_audience(_attributed(_m(spark, base_dir)))


def estimated_feed_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated devices both partners report per segment, from per-feed sketches."""
    return sketches.approx_feed_overlap_sizes(_m(spark, base_dir).matched("name"))


def estimated_visit_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate percentiles of visits per device in each segment."""
    return sketches.approx_visit_quantiles(_m(spark, base_dir).matched("name"))


def sampled_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reproducible 1 % sample of each segment's devices."""
    return sketches.sampled_devices(_m(spark, base_dir).segments("name"))


def dominant_venues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Venues holding at least half a percent of their feed's visits."""
    return sketches.heavy_hitter_venues(_m(spark, base_dir).visits)


def extended_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices outside group1 whose visited places resemble group1 members' places."""
    m = _m(spark, base_dir)
    return lookalike.lookalike_devices(m.visits, m.segments("name"))
