"""Raw sources: positional layouts, landed-line tables and delivered text files."""

from marquee.sources.layouts import CATALOG, FEED_A, FEED_B, LAYOUTS, LineLayout
from marquee.sources.lines import (
    LANDED_TABLES,
    parse_catalog,
    parse_feed_a,
    parse_feed_b,
    parse_lines,
    read_landed,
    read_text_lines,
    rejected_lines,
    stack_visits,
    table_path,
)

__all__ = [
    "CATALOG",
    "FEED_A",
    "FEED_B",
    "LANDED_TABLES",
    "LAYOUTS",
    "LineLayout",
    "parse_catalog",
    "parse_feed_a",
    "parse_feed_b",
    "parse_lines",
    "read_landed",
    "read_text_lines",
    "rejected_lines",
    "stack_visits",
    "table_path",
]
