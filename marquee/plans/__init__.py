"""End-to-end jobs and reports assembled from the operators."""

from marquee.plans.venue_matching import MatchParams, VenueMatching

__all__ = ["MatchParams", "VenueMatching"]
