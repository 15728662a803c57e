"""The matching chain over one set of raw inputs, built lazily and shared by jobs.

:class:`VenueMatching` holds the three raw line tables and exposes every stage
of the segment job as a lazy DataFrame: parsed feeds, stacked visits, catalog
and tiers, feed venues, scored candidate pairs, best matches, accepted names,
visit selections and segments.  Nothing runs until a caller acts on a result,
except the size checks that decide whether a join side may be broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.names import DEFAULT_THRESHOLD
from marquee.operators import matching, segments, venues
from marquee.operators.joins import DEFAULT_BROADCAST_ROWS
from marquee.sources import lines as src


@dataclass(frozen=True)
class MatchParams:
    """Parameters of the segment job."""

    bounds: tuple[int, int] = venues.DEFAULT_BOUNDS
    threshold: float = DEFAULT_THRESHOLD
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
    one_per_block: bool = False


class VenueMatching:
    """Parsed inputs and the lazily built matching chain."""

    def __init__(
        self,
        tab_lines: DataFrame,
        pipe_lines: DataFrame,
        theater_lines: DataFrame,
        params: MatchParams | None = None,
    ) -> None:
        self.tab_lines = tab_lines
        self.pipe_lines = pipe_lines
        self.theater_lines = theater_lines
        self.params = params or MatchParams()

    # ---- construction -------------------------------------------------------------

    @classmethod
    def from_landed(
        cls, spark: SparkSession, base_dir: str, params: MatchParams | None = None
    ) -> VenueMatching:
        """Read the three landed-line tables stored under ``base_dir``."""
        return cls(
            src.read_landed(spark, base_dir, "a"),
            src.read_landed(spark, base_dir, "b"),
            src.read_landed(spark, base_dir, "catalog"),
            params,
        )

    @classmethod
    def from_text(
        cls,
        spark: SparkSession,
        feed_a_path: str,
        feed_b_path: str,
        catalog_path: str,
        params: MatchParams | None = None,
    ) -> VenueMatching:
        """Read delivered text files (plain or gzip; globs and any Hadoop URI).

        Only the catalog's lines are numbered, since ties between theaters are settled by number.
        """
        return cls(
            src.read_text_lines(spark, feed_a_path),
            src.read_text_lines(spark, feed_b_path),
            src.read_text_lines(spark, catalog_path, numbered=True),
            params,
        )

    def with_params(self, **changes) -> VenueMatching:
        """The same inputs with other parameters (a fresh lazy chain)."""
        return VenueMatching(
            self.tab_lines, self.pipe_lines, self.theater_lines, replace(self.params, **changes)
        )

    def with_catalog(self, theater_lines: DataFrame) -> VenueMatching:
        """The same visits and parameters with another catalog."""
        return VenueMatching(self.tab_lines, self.pipe_lines, theater_lines, self.params)

    @property
    def spark(self) -> SparkSession:
        return self.tab_lines.sparkSession

    # ---- parsed inputs --------------------------------------------------------------

    @cached_property
    def feed_a(self) -> DataFrame:
        return src.parse_feed_a(self.tab_lines)

    @cached_property
    def feed_b(self) -> DataFrame:
        return src.parse_feed_b(self.pipe_lines)

    @cached_property
    def visits(self) -> DataFrame:
        """Both feeds stacked with a ``feed`` column."""
        return src.stack_visits(self.feed_a, self.feed_b)

    @cached_property
    def catalog(self) -> DataFrame:
        return src.parse_catalog(self.theater_lines)

    @cached_property
    def tiers(self) -> DataFrame:
        return venues.assign_tiers(self.catalog, self.params.bounds)

    # ---- venues and matching --------------------------------------------------------

    @cached_property
    def venues(self) -> DataFrame:
        return venues.feed_venues(self.visits)

    @cached_property
    def match_venues(self) -> DataFrame:
        """Feed venues that take part in matching (one per block when so configured)."""
        if self.params.one_per_block:
            return venues.keep_one_feed_venue_per_block(self.venues)
        return self.venues

    @cached_property
    def match_tiers(self) -> DataFrame:
        """Catalog rows that take part in matching (one per block when so configured)."""
        if self.params.one_per_block:
            return venues.keep_one_catalog_row_per_block(self.tiers)
        return self.tiers

    @cached_property
    def pairs(self) -> DataFrame:
        return matching.candidate_pairs(
            self.match_venues, self.match_tiers, max_broadcast_rows=self.params.max_broadcast_rows
        )

    @cached_property
    def scores(self) -> DataFrame:
        return matching.name_scores(
            self.match_venues,
            self.match_tiers,
            self.params.threshold,
            max_broadcast_rows=self.params.max_broadcast_rows,
        )

    @cached_property
    def top(self) -> DataFrame:
        """Best catalog row per venue and segment, before the threshold."""
        return matching.top_candidates(self.scores)

    @cached_property
    def best(self) -> DataFrame:
        return matching.best_matches(self.scores, self.params.threshold)

    @cached_property
    def accepted(self) -> DataFrame:
        return matching.accepted_names(self.best)

    # ---- selections and segments ----------------------------------------------------

    def matched(self, rule: str = "name", best: DataFrame | None = None) -> DataFrame:
        """Visits tagged with each segment that selects them under ``rule``."""
        return segments.matched_visits(
            self.visits,
            self.best if best is None else best,
            rule,
            max_broadcast_rows=self.params.max_broadcast_rows,
        )

    def segments(self, rule: str = "name", best: DataFrame | None = None) -> DataFrame:
        """Distinct (segment, device) under ``rule``."""
        return segments.segment_devices(self.matched(rule, best))

    def sizes(self, rule: str = "name") -> DataFrame:
        return segments.segment_sizes(self.segments(rule))
