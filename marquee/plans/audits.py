"""Load and data-quality reports over the landed lines, each a function of (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import audit
from marquee.plans.venue_matching import VenueMatching
from marquee.plans.workspace import run_dir, stored
from marquee.sources import lines as src


def _landed(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.landed_lines(src.read_landed(spark, base_dir, "a"), src.read_landed(spark, base_dir, "b"))


def delivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: landed, distinct, kept and rejected lines, loads, landing times, headers."""
    return audit.delivery_load_audit(_landed(spark, base_dir))


def deduplicated_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the landing table without double landings and return the written table."""
    dedup = audit.dedup_landed_lines(_landed(spark, base_dir))
    out = run_dir(spark, "dedup_landed_lines")
    dedup.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def redelivered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery files landed more than once, with the gap between landings."""
    return audit.redelivered_files(_landed(spark, base_dir))


def date_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: rows and devices with in-span, out-of-span and invalid visit dates."""
    return audit.visit_date_quality(VenueMatching.from_landed(spark, base_dir).visits)


def landing_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and lag band: de-duplicated lines and devices by days from visit to landing."""
    return audit.late_visits(audit.dedup_landed_lines(_landed(spark, base_dir)))


def first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and device: first valid visit date, first landing and rows."""
    return audit.device_first_seen(VenueMatching.from_landed(spark, base_dir).visits)


def daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and visit day: rows, devices and venues."""
    return audit.feed_daily_volume(VenueMatching.from_landed(spark, base_dir).visits)


def top_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 devices with most rows per feed, with their share of the feed."""
    return audit.top_devices_by_visits(VenueMatching.from_landed(spark, base_dir).visits)


def rank_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog rows that are unranked or share a rank with another theater."""
    return audit.catalog_rank_issues(VenueMatching.from_landed(spark, base_dir).catalog)


def duplicate_theaters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Theaters listed more than once in the catalog."""
    return audit.catalog_duplicate_venues(VenueMatching.from_landed(spark, base_dir).catalog)


def devices_spelled_differently(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices that the partners spell in different case; their number is written beside the
    overlap found by exact comparison."""
    visits = VenueMatching.from_landed(spark, base_dir).visits
    links = stored(audit.device_case_links(visits))
    audit.case_link_summary(visits, links).write.parquet(run_dir(spark, "device_case_links"))
    return links
