"""Audience segments from venue visits, built on Spark DataFrames.

Two partner feeds of device visits are matched by venue name to a ranked
theater catalog within each city and state; the catalog's rank tiers turn the
matched visits into device segments, reports and exports.
"""

__version__ = "0.1.0"
