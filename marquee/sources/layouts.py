"""Positional layouts of the three raw sources.

Each layout names the separator, the minimum number of fields a line must have
after trailing empty fields are dropped, the zero-based position of every kept
column, and the single column whose surrounding characters up to U+0020 are
trimmed.  No other column is trimmed, and quotes are ordinary data.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LineLayout:
    source: str
    separator: str
    min_fields: int
    columns: tuple[tuple[str, int], ...]
    trimmed: str
    header: str

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]


# Partner A visits: tab-separated, at least 7 fields, columns at positions 0-6, state trimmed.
FEED_A = LineLayout(
    source="a",
    separator="\t",
    min_fields=7,
    columns=(
        ("device", 0),
        ("type", 1),
        ("date", 2),
        ("daytype", 3),
        ("name", 4),
        ("city", 5),
        ("state", 6),
    ),
    trimmed="state",
    header="device\ttype\tdate\tdaytype\tname\tcity\tstate",
)

# Partner B visits: pipe-separated, at least 14 fields; device 0, date 1, daytype 2,
# name 6, city 10, state 11, os 13; only os is trimmed.
FEED_B = LineLayout(
    source="b",
    separator="|",
    min_fields=14,
    columns=(
        ("device", 0),
        ("date", 1),
        ("daytype", 2),
        ("name", 6),
        ("city", 10),
        ("state", 11),
        ("os", 13),
    ),
    trimmed="os",
    header="device|date|daytype|hour|lat|lon|name|category|dwell|zip|city|state|country|os",
)

# Ranked theater catalog: tab-separated, at least 8 fields at positions 0-7, boxoffice trimmed.
CATALOG = LineLayout(
    source="catalog",
    separator="\t",
    min_fields=8,
    columns=(
        ("seq", 0),
        ("circuit", 1),
        ("name", 2),
        ("address", 3),
        ("city", 4),
        ("state", 5),
        ("area", 6),
        ("boxoffice", 7),
    ),
    trimmed="boxoffice",
    header="seq\tcircuit\tname\taddress\tcity\tstate\tarea\tboxoffice",
)

LAYOUTS = {layout.source: layout for layout in (FEED_A, FEED_B, CATALOG)}
